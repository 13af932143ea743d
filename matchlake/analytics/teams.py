"""Reports on teams and their matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.questions import MIN_GAMES
from matchlake.functions.metrics import (
    count_wins,
    kda_hundredths,
    mean_kda,
    win_percentage,
)
from matchlake.functions.rounding import percentage, rounded_mean
from matchlake.functions.times import FORM_WEEKS, HOUR, WEEK
from matchlake.operators.facts import SIDE_SIZE
from matchlake.operators.keys import first_per_key, top_n_per_key
from matchlake.operators.sequences import (
    MATCH_ORDER,
    merge_overlapping_spans,
    with_running_totals,
    find_streaks,
    sessionize,
)

# Maximum gap between the start times of consecutive games in a series.
SERIES_GAP_SECONDS = 3 * HOUR


def get_team_games(team_facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Join team results to match start times, dropping matches with a null start time."""
    start_times = matches.select(*MATCH_ORDER).dropna()
    return team_facts.select("match_id", "team_id", "win_flag").join(
        start_times, "match_id"
    )


def meetings(matches: DataFrame) -> DataFrame:
    """Return matches between two distinct, valid teams, with the lower id as ``team_a``.

    ``winner`` is null if the match has no result.
    """
    radiant, dire, radiant_won = map(
        F.col, ("radiant_team_id", "dire_team_id", "radiant_win")
    )
    return matches.filter((radiant > 0) & (dire > 0) & (radiant != dire)).select(
        *MATCH_ORDER,
        F.least(radiant, dire).alias("team_a"),
        F.greatest(radiant, dire).alias("team_b"),
        F.when(radiant_won, radiant).when(~radiant_won, dire).alias("winner"),
    )


def _count_wins_per_team() -> list[Column]:
    return [
        F.count_if(F.col("winner") == F.col(f"team_{team}")).alias(f"{team}_wins")
        for team in "ab"
    ]


def get_top_accounts_per_team(
    player_facts: DataFrame, players: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each team's ``top_n`` accounts by mean KDA. Accounts sharing a name are not merged."""
    account_stats = (
        player_facts.filter(F.col("team_id") > 0)
        .select("team_id", "account_id", kda_hundredths().alias("kda"))
        .groupBy("team_id", "account_id")
        .agg(
            mean_kda("sum(kda)", "count(kda)").alias("avg_kda"),
            F.count("kda").alias("rated_matches"),
        )
        .filter(F.col("rated_matches") > 0)
    )
    top_accounts = top_n_per_key(
        account_stats, ["team_id"], [F.desc("avg_kda"), "account_id"], top_n
    )
    return top_accounts.join(players, "account_id", "left").select(
        "team_id", "place", "account_id", "player_name", "avg_kda", "rated_matches"
    )


def get_top_hero_per_team(
    player_facts: DataFrame, heroes: DataFrame, min_picks: int = MIN_GAMES
) -> DataFrame:
    """Return each team's highest win rate hero, breaking ties by most picks, then lowest id."""
    hero_stats = (
        player_facts.filter(F.col("team_id") > 0)
        .groupBy("team_id", "hero_id")
        .agg(F.count("*").alias("picks"), win_percentage().alias("win_rate"))
        .filter(F.col("picks") >= min_picks)
        .join(heroes, "hero_id")
        .select("team_id", "hero_id", "hero_name", "picks", "win_rate")
    )
    return first_per_key(
        hero_stats, ["team_id"], [F.desc("win_rate"), F.desc("picks"), "hero_id"]
    )


def compute_head_to_head(matches: DataFrame) -> DataFrame:
    """Return head-to-head stats for each pair of teams that have played each other.

    ``last_winner`` comes from the latest match that has both a result and a start time.
    """
    has_result_and_time = F.col("winner").isNotNull() & F.col("start_time").isNotNull()
    return (
        meetings(matches)
        .groupBy("team_a", "team_b")
        .agg(
            F.count("*").alias("matches"),
            *_count_wins_per_team(),
            F.max("start_time").alias("last_start_time"),
            F.max_by(
                "winner", F.when(has_result_and_time, F.struct(*MATCH_ORDER))
            ).alias("last_winner"),
        )
    )


def compute_pre_match_form(
    team_facts: DataFrame, matches: DataFrame, lookback_weeks: int = FORM_WEEKS
) -> DataFrame:
    """Return each team's trailing match count, win rate and rest time before each match.

    The sliding window is computed as a running total over events. Each game emits a +1 event at
    its start time and a -1 event ``lookback_weeks`` later. Each match reads the total before any
    changes at its own start time are applied.
    """
    start_time = F.col("start_time")
    win_indicator = F.when(F.col("win_flag"), 1).otherwise(0)

    def make_event(event_time: Column, delta: int) -> Column:
        return F.struct(event_time.alias("time"), F.lit(delta).alias("change"))

    expiry_time = F.try_add(start_time, F.lit(lookback_weeks * WEEK))
    delta = F.col("change")
    events = (
        get_team_games(team_facts, matches)
        .select(
            "*",
            F.inline(
                F.array(
                    make_event(start_time, 0),
                    make_event(start_time, 1),
                    make_event(expiry_time, -1),
                )
            ),
        )
        .dropna(subset="time")
        .select(
            "team_id",
            "time",
            (delta != 0).alias("is_change"),
            "match_id",
            delta.alias("games"),
            (delta * win_indicator).alias("wins"),
            F.when(delta == 1, start_time).alias("last_played"),
        )
    )
    running_totals = with_running_totals(
        events,
        "team_id",
        ["time", "is_change", "match_id"],
        ["games", "wins"],
        ["last_played"],
    )
    return running_totals.filter(~F.col("is_change")).select(
        "match_id",
        "team_id",
        F.col("time").alias("start_time"),
        F.col("games").alias("prior_matches"),
        percentage("wins", "games").alias("prior_win_rate"),
        (F.col("time") - F.col("last_played")).alias("rest_seconds"),
    )


def compute_streaks(team_facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each team's longest win and loss streaks and current streak (negative if losing)."""
    decided_games = get_team_games(team_facts, matches).dropna(subset="win_flag")
    signed_length = F.when(F.col("win_flag"), F.col("matches")).otherwise(
        -F.col("matches")
    )
    return (
        find_streaks(decided_games, "team_id", "win_flag")
        .groupBy("team_id")
        .agg(
            F.sum("matches").alias("decided_matches"),
            F.greatest(F.max(signed_length), F.lit(0)).alias("longest_wins"),
            F.greatest(F.max(-signed_length), F.lit(0)).alias("longest_losses"),
            F.max_by(signed_length, "run").alias("current_streak"),
        )
    )


def group_matches_into_series(
    matches: DataFrame, max_gap_seconds: int = SERIES_GAP_SECONDS
) -> DataFrame:
    """Sessionize each team pair's games into series, using the first match id as ``series_id``."""
    pair_keys = ["team_a", "team_b"]
    spans = sessionize(
        meetings(matches).dropna(subset="start_time"),
        pair_keys,
        max_gap_seconds,
        [
            F.min_by("match_id", F.struct(*MATCH_ORDER)).alias("series_id"),
            F.count("*").alias("games"),
            *_count_wins_per_team(),
        ],
    )
    count_cols = ["games", "a_wins", "b_wins"]
    sum_exprs = [F.sum(column).alias(column) for column in count_cols]
    first_match_id = F.min_by("series_id", "span_start").alias("series_id")
    win_margin = F.col("a_wins") - F.col("b_wins")
    return merge_overlapping_spans(
        spans, pair_keys, max_gap_seconds, [first_match_id, *sum_exprs]
    ).select(
        "series_id",
        *pair_keys,
        F.col("span_start").alias("start_time"),
        *count_cols,
        F.when(win_margin > 0, F.col("team_a"))
        .when(win_margin < 0, F.col("team_b"))
        .alias("winner"),
    )


def compute_lineup_stats(player_facts: DataFrame) -> DataFrame:
    """Return match and win stats per team and lineup, for sides with exactly five accounts."""
    side_keys = ["match_id", "team_id"]
    # Cap each side at SIDE_SIZE + 1 rows, which is enough to detect and reject oversized sides.
    members = top_n_per_key(
        player_facts.filter(F.col("team_id") > 0),
        side_keys,
        ["account_id"],
        SIDE_SIZE + 1,
    )
    account_ids = F.sort_array(F.collect_list("account_id")).cast("array<string>")
    return (
        members.groupBy(*side_keys)
        .agg(
            F.count("*").alias("members"),
            F.array_join(account_ids, ",").alias("lineup"),
            (count_wins() == SIDE_SIZE).alias("win_flag"),
            F.min("start_time").alias("first_start_time"),
            F.max("start_time").alias("last_start_time"),
        )
        .filter(F.col("members") == SIDE_SIZE)
        .groupBy("team_id", "lineup")
        .agg(
            F.count("*").alias("matches"),
            count_wins().alias("wins"),
            win_percentage().alias("win_rate"),
            F.min("first_start_time").alias("first_start_time"),
            F.max("last_start_time").alias("last_start_time"),
        )
    )


def compute_side_and_pace_stats(matches: DataFrame) -> DataFrame:
    """Return Radiant win rate and pace metrics by patch and game mode, with all cube subtotals."""
    grouping_levels = F.lit(["patch_mode", "patch", "mode", "all"])
    metrics = [
        F.count("*").alias("matches"),
        percentage("count_if(radiant_win)", "count(*)").alias("radiant_win_rate"),
        *[
            rounded_mean(column).alias(f"avg_{column}")
            for column in ("duration", "first_blood_time", "team_fights")
        ],
    ]
    level = F.get(grouping_levels, F.grouping_id().cast("int")).alias("level")
    summary = matches.cube("patch", "game_mode").agg(*metrics, level)
    return summary.select("level", *summary.columns[:-1])
