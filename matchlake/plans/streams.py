"""Streaming jobs. Each processes the available data and stops; rerun it with the same
``warehouse_dir`` to resume from where it stopped or failed.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics.questions import compute_answers_per_team
from matchlake.plans.defaults import LANDING_END
from matchlake.sources.layouts import TEAM
from matchlake.sources.tables import read_table, read_table_or_empty
from matchlake.streaming import arrivals, matches, windows
from matchlake.streaming.sources import read_stream
from matchlake.warehouse.reports import summarize_loaded_matches
from matchlake.warehouse.schema import STAR_SCHEMAS
from matchlake.warehouse.staging import stage_heroes, stage_payloads
from matchlake.warehouse.steps import merge_heroes
from matchlake.warehouse.store import HAS_HISTORY_MARKER, open_warehouse


def stream_warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    dimensions: bool = False,
) -> DataFrame:
    """Stream match documents into staging and three new fact tables; return the loaded matches.

    With ``dimensions``, also update the player and team dimensions and the team statistics.
    """
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, heroes_only=True)
    if dimensions:
        stage_payloads(warehouse, read_table(spark, data_dir, "team_payloads"), TEAM)
    match_history = read_table_or_empty(spark, data_dir, "match_history")
    payloads = read_stream(warehouse, data_dir, "match_payloads")
    matches.stream_facts(payloads, warehouse, match_history, dimensions)
    return summarize_loaded_matches(warehouse)


def stream_load_and_answer(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: int | None = LANDING_END,
) -> DataFrame:
    """Stream all matches into the full star schema and run the four standard queries per team.

    The resulting tables match those of ``full_warehouse_load``, regardless of micro-batch
    boundaries or restarts.
    """
    warehouse = open_warehouse(spark, warehouse_dir)

    def load_heroes() -> None:
        if warehouse.is_blank("stg_heroes") or warehouse.is_blank("dim_heroes"):
            stage_heroes(warehouse, read_table(spark, data_dir, "hero_payloads"))
            merge_heroes(warehouse)

    payloads, *_ = warehouse.together(
        lambda: read_stream(warehouse, data_dir, "match_payloads"),
        lambda: stage_payloads(
            warehouse, read_table(spark, data_dir, "team_payloads"), TEAM
        ),
        load_heroes,
    )
    match_history = read_table_or_empty(spark, data_dir, "match_history")
    matches_to_skip = (
        match_history
        if warehouse.progress(HAS_HISTORY_MARKER)
        else match_history.limit(0)
    )
    matches.stream_facts(payloads, warehouse, matches_to_skip, dimensions=True)
    return compute_answers_per_team(warehouse.tables(STAR_SCHEMAS), as_of)


def stream_team_standings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each team's win and loss counts as match documents arrive."""
    warehouse = open_warehouse(spark, warehouse_dir)
    payloads = read_stream(warehouse, data_dir, "match_payloads")
    team_match_history = read_table_or_empty(spark, data_dir, "team_match_history")
    return matches.stream_standings(payloads, warehouse, team_match_history)


def stream_latest_profiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the latest profile for each account, so that name changes are picked up."""
    warehouse = open_warehouse(spark, warehouse_dir)
    payloads = read_stream(warehouse, data_dir, "player_payloads")
    return arrivals.stream_profiles(payloads, warehouse).drop("batch_id", "landed_as")


def stream_listing_fulfilment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the listing and match streams to check which match documents arrived within a day."""
    warehouse = open_warehouse(spark, warehouse_dir)
    listings, payloads = warehouse.together(
        lambda: read_stream(warehouse, data_dir, "listing_payloads"),
        lambda: read_stream(warehouse, data_dir, "match_payloads"),
    )
    match_history = read_table_or_empty(spark, data_dir, "match_history")
    return arrivals.stream_fulfilment(listings, payloads, warehouse, match_history)


def stream_daily_hero_picks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count each hero's picks and wins per event-time day from the player fact stream."""
    warehouse = open_warehouse(spark, warehouse_dir)
    columns = ["start_time", "hero_id", "win_flag"]
    facts = read_stream(warehouse, data_dir, "player_match_history", columns)
    return windows.stream_daily_picks(
        facts, warehouse, read_table(spark, data_dir, "known_heroes")
    )


def stream_sliding_win_rate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each team's win rate from the match stream over a ten-week window, sliding weekly."""
    warehouse = open_warehouse(spark, warehouse_dir)
    return windows.stream_win_rates(
        read_stream(warehouse, data_dir, "match_history"), warehouse
    )


def stream_player_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each player's matches from the player fact stream."""
    warehouse = open_warehouse(spark, warehouse_dir)
    columns = ["account_id", "start_time", "win_flag"]
    facts = read_stream(warehouse, data_dir, "player_match_history", columns)
    return windows.stream_sessions(facts, warehouse)
