"""Post-load reports built from the persisted warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.facts import get_team_appearances
from matchlake.operators.integrity import PRIMARY_KEYS
from matchlake.operators.keys import with_exists_flag, anti_join
from matchlake.operators.lookups import join_lookups
from matchlake.operators.merge import union_all
from matchlake.operators.selection import classify_listed_matches, with_load_state
from matchlake.sources.layouts import MATCH
from matchlake.sources.listings import parse_all_listed_matches, parse_latest_listings
from matchlake.warehouse.schema import PLAYER_FACTS, TEAM_FACTS
from matchlake.warehouse.store import Warehouse


def denormalize_player_facts(warehouse: Warehouse) -> DataFrame:
    """Left join player facts to every other star table, leaving nulls for unmatched keys."""
    facts = warehouse.read(PLAYER_FACTS)
    dimensions = {
        "account_id": warehouse.read("dim_players").select("account_id", "player_name"),
        "team_id": warehouse.read("dim_teams").select(
            "team_id", "team_name", "total_matches"
        ),
        "hero_id": warehouse.read("dim_heroes").select("hero_id", "hero_name"),
    }
    return (
        join_lookups(facts, PRIMARY_KEYS[PLAYER_FACTS], dimensions)
        .join(warehouse.read("fact_matches"), "match_id", "left")
        .join(
            warehouse.read(TEAM_FACTS).drop("win_flag"), ["match_id", "team_id"], "left"
        )
        .select(
            "match_id",
            "account_id",
            "team_id",
            "win_flag",
            "kda",
            "player_name",
            "hero_name",
            "duration",
            "team_name",
            "total_matches",
            "gold_earned",
        )
    )


def build_team_overview(warehouse: Warehouse) -> DataFrame:
    """Return each team's statistics, player fact and known account counts, and last match time."""
    appearances = warehouse.read(PLAYER_FACTS).groupBy("team_id", "account_id").count()
    player_counts = (
        with_exists_flag(
            appearances, warehouse.read("dim_players"), "account_id", "is_known"
        )
        .groupBy("team_id")
        .agg(
            F.sum("count").alias("player_rows"),
            F.count_if("is_known").alias("known_accounts"),
        )
    )
    last_start_times = (
        get_team_appearances(warehouse.read("fact_matches"))
        .groupBy("team_id")
        .agg(F.max("start_time").alias("last_start_time"))
    )
    return (
        warehouse.read("dim_teams")
        .select("team_id", "team_name", "total_matches", "win_count", "avg_match_gold")
        .join(player_counts, "team_id", "left")
        .join(last_start_times, "team_id", "left")
        .fillna(0, ["player_rows", "known_accounts"])
    )


def build_restatement_report(
    warehouse: Warehouse, restated_ids: DataFrame
) -> DataFrame:
    """Return each team's statistics, player fact totals, time played and restated match count."""
    player_totals = (
        warehouse.read(PLAYER_FACTS)
        .groupBy("team_id")
        .agg(
            F.count("*").alias("player_rows"), F.sum("total_gold").alias("player_gold")
        )
    )
    matches = with_exists_flag(
        warehouse.read("fact_matches"), restated_ids, "match_id", "is_restated"
    )
    match_totals = (
        get_team_appearances(matches)
        .groupBy("team_id")
        .agg(
            F.count_if("is_restated").alias("restated_matches"),
            F.sum("duration").alias("seconds_played"),
        )
    )
    stat_columns = "total_matches", "win_count", "loss_count", "avg_match_gold"
    return (
        warehouse.read("dim_teams")
        .select("team_id", "team_name", *stat_columns)
        .join(player_totals, "team_id", "left")
        .join(match_totals, "team_id", "left")
        .fillna(0, ["player_rows", "player_gold", "restated_matches", "seconds_played"])
    )


def build_backfill_overview(
    listings: DataFrame,
    matches: DataFrame,
    loaded_matches: DataFrame,
    published_facts: DataFrame,
) -> DataFrame:
    """Summarize a backfill per listed team: loaded matches, load state, gaps and published rows."""

    def aggregate_by_team(df: DataFrame, **aggregations: str) -> DataFrame:
        return df.groupBy("team_id").agg(
            *[F.expr(sql).alias(name) for name, sql in aggregations.items()]
        )

    gaps = anti_join(
        parse_all_listed_matches(listings).dropna(subset="start_time"),
        matches,
        "match_id",
    )
    teams = listings.select("team_id").distinct()
    team_metrics = [
        aggregate_by_team(
            get_team_appearances(loaded_matches), loaded_matches="count(*)"
        ),
        with_load_state(teams, matches).drop("batch_limit"),
        aggregate_by_team(
            classify_listed_matches(parse_latest_listings(listings), matches),
            listed_existing="count_if(status = 'Already exists')",
            listed_new="count_if(status = 'New')",
            listed_too_old="count_if(status = 'Too old')",
        ),
        aggregate_by_team(gaps, open_gaps="count(DISTINCT match_id)"),
        aggregate_by_team(
            published_facts,
            published_rows="count(*)",
            named_rows="count(player_name, team_name, hero_name)",
        ),
    ]
    return reduce(
        lambda left, right: left.join(right, "team_id", "left"), team_metrics, teams
    ).fillna(0)


def _summarize_facts_per_match(warehouse: Warehouse) -> DataFrame:
    """Return each staged match with its batch id, row count per fact table and total player gold."""
    count_columns = {
        "fact_matches": "match_rows",
        TEAM_FACTS: "team_rows",
        PLAYER_FACTS: "player_rows",
    }
    facts = union_all(
        warehouse.read(name).withColumn(column, F.lit(1))
        for name, column in count_columns.items()
    )
    totals = facts.groupBy("match_id").agg(
        *[F.count(column).alias(column) for column in count_columns.values()],
        F.sum("total_gold").alias("player_gold"),
    )
    staged = warehouse.read("stg_matches").select("match_id", "batch_id")
    return staged.join(totals, "match_id", "left").fillna(0)


def summarize_loaded_matches(warehouse: Warehouse) -> DataFrame:
    """Return each match loaded from staging with its batch id and a summary of its facts."""
    return (
        _summarize_facts_per_match(warehouse)
        .join(warehouse.read("fact_matches"), "match_id")
        .select(
            "match_id",
            "batch_id",
            "start_time",
            "duration",
            "radiant_win",
            "team_rows",
            "player_rows",
            "player_gold",
        )
    )


def count_rows_per_batch(warehouse: Warehouse, match_payloads: DataFrame) -> DataFrame:
    """Count the rejected payloads, staged matches and rows in each fact table per landed batch."""
    rejected = warehouse.read("rejected_payloads").filter(F.col("source") == MATCH.name)
    dfs = [
        match_payloads.select("batch_id"),
        rejected.select("batch_id", "reason"),
        _summarize_facts_per_match(warehouse),
    ]
    return (
        union_all(dfs)
        .groupBy("batch_id")
        .agg(
            F.count("reason").alias("rejected_payloads"),
            F.count("match_id").alias("staged_matches"),
            F.sum("match_rows").alias("match_facts"),
            F.sum("team_rows").alias("team_facts"),
            F.sum("player_rows").alias("player_facts"),
        )
        .fillna(0)
    )
