"""Standard team queries: win rate, match duration, top players and hero win rates.

Each query covers one team, or all teams when ``team_id`` is None. Results are grouped by name, so
ids that share a name are merged, and descending sorts put nulls first. Facts are pre-aggregated by
id before names are joined, which reduces a skewed team, account or hero key to a single row.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.metrics import (
    count_wins,
    kda_hundredths,
    mean_kda,
    win_percentage,
)
from matchlake.functions.rounding import percentage, round_scaled_ratio
from matchlake.functions.times import FORM_WEEKS, cutoff_epoch
from matchlake.operators.keys import (
    prefilter_history,
    semi_join,
    top_n_per_key,
    top_n_rows,
)
from matchlake.operators.merge import union_all
from matchlake.operators.reuse import broadcast_if_small, materialize

# Minimum sample size for reporting a win rate.
MIN_GAMES = 5


def filter_by_team(facts: DataFrame, team_id: int | None) -> DataFrame:
    """Return the rows for ``team_id``, or all rows if it is None."""
    return facts if team_id is None else facts.filter(F.col("team_id") == team_id)


def compute_recent_win_rate(
    teams: DataFrame,
    team_facts: DataFrame,
    matches: DataFrame,
    team_id: int | None = None,
    as_of: int | None = None,
    weeks: int = FORM_WEEKS,
) -> DataFrame:
    """Return the win rate and match count since ``weeks`` weeks before ``as_of``.

    ``as_of`` is in epoch seconds and defaults to the current time.
    """
    recent_matches = matches.filter(F.col("start_time") >= cutoff_epoch(as_of, weeks))
    return (
        prefilter_history(
            filter_by_team(team_facts, team_id), recent_matches, "match_id"
        )
        .join(recent_matches, "match_id")
        .join(teams, "team_id")
        .groupBy("team_name")
        .agg(
            win_percentage().alias("win_rate"),
            F.count_distinct("match_id").alias("matches_played"),
        )
    )


def compute_average_duration(
    teams: DataFrame,
    team_facts: DataFrame,
    matches: DataFrame,
    team_id: int | None = None,
) -> DataFrame:
    """Return the mean match duration per team name in whole minutes, longest first."""
    avg_minutes = round_scaled_ratio("sum(seconds)", "60 * sum(timed_matches)")
    return (
        filter_by_team(team_facts, team_id)
        .join(matches, "match_id")
        .groupBy("team_id")
        .agg(
            F.sum("duration").alias("seconds"),
            F.count("duration").alias("timed_matches"),
        )
        .join(teams, "team_id")
        .groupBy("team_name")
        .agg(avg_minutes.alias("avg_duration_minutes"))
        .orderBy(F.desc_nulls_first("avg_duration_minutes"), "team_name")
    )


def get_top_players(
    player_facts: DataFrame,
    players: DataFrame,
    top_n: int,
    team_id: int | None = None,
    min_matches: int = 1,
) -> DataFrame:
    """Return the ``top_n`` player names by mean per-match KDA."""
    return top_n_rows(
        filter_by_team(player_facts, team_id)
        .select("account_id", kda_hundredths().alias("kda"))
        .groupBy("account_id")
        .agg(
            F.sum("kda").alias("kda"),
            F.count("kda").alias("rated"),
            F.count("*").alias("played"),
        )
        .join(players, "account_id")
        .groupBy("player_name")
        .agg(
            mean_kda("sum(kda)", "sum(rated)").alias("avg_kda"),
            F.sum("played").alias("matches_played"),
        )
        .filter(F.col("matches_played") >= min_matches),
        [F.desc_nulls_first("avg_kda"), F.asc_nulls_last("player_name")],
        top_n,
    )


def compute_hero_win_rates(
    player_facts: DataFrame,
    heroes: DataFrame,
    team_id: int | None = None,
    min_picks: int = MIN_GAMES,
) -> DataFrame:
    """Return the win rate of each hero name with at least ``min_picks`` picks, highest first."""
    return (
        filter_by_team(player_facts, team_id)
        .groupBy("hero_id")
        .agg(F.count("*").alias("picks"), count_wins().alias("wins"))
        .join(heroes, "hero_id")
        .groupBy("hero_name")
        .agg(
            percentage("sum(wins)", "sum(picks)").alias("win_rate"),
            F.sum("picks").alias("total_matches_played"),
        )
        .filter(F.col("total_matches_played") >= min_picks)
        .orderBy(F.desc("win_rate"), "hero_name")
    )


def preview(player_facts: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` player facts in key order, to spot-check a new load."""
    return player_facts.orderBy("match_id", "account_id").limit(num_rows)


def compute_answers_per_team(
    tables: Mapping[str, DataFrame], as_of: int | None = None, top_n: int = 3
) -> DataFrame:
    """Run all four queries for every team in the star schema, returning results in long format.

    Each row has a ``name``, a ``value``, a ``matches`` count where applicable, and its rank
    (``place``) within the team and ``question``. Teams that share a name are not merged.
    """
    teams = tables["dim_teams"]
    player_facts = tables["fact_player_match_stats"]
    is_recent = F.col("start_time") >= cutoff_epoch(as_of, FORM_WEEKS)
    team_stats = materialize(
        tables["fact_team_match_stats"]
        .join(tables["fact_matches"], "match_id")
        .groupBy("team_id")
        .agg(
            F.count_if(is_recent).alias("matches"),
            F.count_if(is_recent & F.col("win_flag")).alias("wins"),
            round_scaled_ratio("sum(duration)", "60 * count(duration)").alias(
                "minutes"
            ),
        )
        .join(teams.selectExpr("team_id", "team_name AS name"), "team_id")
    )
    player_stats = (
        player_facts.select("team_id", "account_id", kda_hundredths().alias("kda"))
        .groupBy("team_id", "account_id")
        .agg(F.sum("kda").alias("kda"), F.count("kda").alias("rated"))
        .join(tables["dim_players"], "account_id")
        .groupBy("team_id", F.col("player_name").alias("name"))
        .agg(mean_kda("sum(kda)", "sum(rated)").alias("value"))
    )
    hero_stats = (
        player_facts.groupBy("team_id", "hero_id")
        .agg(F.count("*").alias("picks"), count_wins().alias("wins"))
        .join(broadcast_if_small(tables["dim_heroes"]), "hero_id")
        .groupBy("team_id", F.col("hero_name").alias("name"))
        .agg(
            percentage("sum(wins)", "sum(picks)").alias("value"),
            F.sum("picks").alias("matches"),
        )
    )
    sort_order = [F.desc_nulls_first("value"), F.asc_nulls_last("name")]
    results = {
        "team_win_rate": team_stats.filter("matches > 0").withColumn(
            "value", percentage("wins", "matches")
        ),
        "avg_match_duration": team_stats.selectExpr(
            "team_id", "name", "double(minutes) AS value"
        ),
        "top_players_by_kda": top_n_per_key(
            player_stats, ["team_id"], sort_order, top_n
        ).drop("place"),
        "hero_win_rates": hero_stats.filter(F.col("matches") >= MIN_GAMES),
    }
    combined = union_all(
        df.withColumn("question", F.lit(name)) for name, df in results.items()
    )
    rank = F.row_number().over(
        Window.partitionBy("team_id", "question").orderBy(*sort_order)
    )
    matched = semi_join(combined, teams, "team_id")
    return matched.select(
        "team_id", "question", rank.alias("place"), "name", "value", "matches"
    )
