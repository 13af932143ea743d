"""Jobs that use the teams' match listings to decide what to load next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.analytics.questions import filter_by_team
from matchlake.functions.times import format_epoch
from matchlake.operators import selection
from matchlake.operators.keys import semi_join
from matchlake.operators.reuse import broadcast_if_small, materialize
from matchlake.plans.inputs import read_current_table
from matchlake.schemas import columns
from matchlake.sources.documents import parse_unique_documents
from matchlake.sources.layouts import MATCH, TEAM
from matchlake.sources.listings import (
    HISTORY_DEPTH,
    parse_all_listed_matches,
    parse_latest_listings,
)
from matchlake.sources.tables import read_table, read_tables, scan_table
from matchlake.warehouse.extraction import stage_selected_matches
from matchlake.warehouse.loads import load_staged, load_star
from matchlake.warehouse.maintenance import count_table_rows
from matchlake.warehouse.publishing import MonthlyPublisher, enrich_player_facts
from matchlake.warehouse.reports import build_backfill_overview
from matchlake.warehouse.schema import PLAYER_FACTS, STAGING_SCHEMAS, STAR_SCHEMAS
from matchlake.warehouse.staging import stage_payloads
from matchlake.warehouse.store import Warehouse, open_warehouse

RETRY_LIST_SCHEMA = columns("match_id bigint, start_time bigint, listing_teams bigint")


def read_match_listings(
    spark: SparkSession, data_dir: str, depth: int = HISTORY_DEPTH
) -> DataFrame:
    """Return the valid entries among the first ``depth`` of each team's latest listing."""
    return parse_latest_listings(read_table(spark, data_dir, "listing_payloads"), depth)


def team_load_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each listed team's load mode, batch limit and high-water mark."""
    teams = scan_table(spark, data_dir, "listing_payloads").select("team_id").distinct()
    stored_matches = read_current_table(spark, data_dir, warehouse_dir, "match_history")
    return selection.with_load_state(teams, stored_matches)


def listing_skip_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report whether each listed match is new, already loaded or too old for the next run."""
    listings = read_match_listings(spark, data_dir)
    stored_matches = read_current_table(spark, data_dir, warehouse_dir, "match_history")
    return selection.classify_listed_matches(listings, stored_matches).select(
        *listings.columns,
        "status",
        format_epoch(F.col("start_time")).alias("start_text"),
    )


def select_oldest_first(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    match_limit: int | None = None,
) -> DataFrame:
    """Select each team's next batch, oldest first, so repeated runs catch up chronologically."""
    listings = read_match_listings(spark, data_dir)
    stored_matches = read_current_table(spark, data_dir, warehouse_dir, "match_history")
    return selection.select_next_batch(
        listings, stored_matches, match_limit=match_limit, oldest_first=True
    )


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    team_id: int | None = None,
    match_limit: int | None = None,
    oldest_first: bool = False,
    backfill: bool = False,
    depth: int = HISTORY_DEPTH,
) -> DataFrame:
    """Select each listed team's next matches and stage them with their new players and teams.

    Runs for one team if ``team_id`` is given. Returns each selected match, marked as ``staged`` or
    ``missing``.
    """
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    listing_payloads = filter_by_team(
        read_table(spark, data_dir, "listing_payloads"), team_id
    )
    batch = selection.select_next_batch(
        parse_latest_listings(listing_payloads, depth),
        warehouse.read("fact_matches"),
        match_limit=match_limit,
        oldest_first=oldest_first,
        backfill=backfill,
    )
    payloads = read_tables(
        spark, data_dir, "match_payloads", "team_payloads", "hero_payloads"
    )
    return stage_selected_matches(warehouse, batch, *payloads, oldest_first)


def extract_and_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    team_id: int | None = None,
    match_limit: int | None = None,
    oldest_first: bool = False,
) -> DataFrame:
    """Extract the next matches, then load all staged data into the star schema.

    Each scheduled run on the same warehouse advances the teams' high-water marks. Returns the row
    count of every table.
    """
    warehouse_root = open_warehouse(spark, warehouse_dir, data_dir).root
    incremental_extract(
        spark, data_dir, warehouse_root, team_id, match_limit, oldest_first
    )
    warehouse = open_warehouse(spark, warehouse_root)
    load_staged(warehouse)
    return count_table_rows(warehouse.tables(STAGING_SCHEMAS | STAR_SCHEMAS))


def _find_gaps_and_write_retries(
    warehouse: Warehouse, listing_payloads: DataFrame, match_payloads: DataFrame
) -> DataFrame:
    """Return the missing matches, and write those without a valid document to ``retry_list``."""
    listings = parse_all_listed_matches(listing_payloads)
    documents = parse_unique_documents(match_payloads, MATCH)
    gaps = materialize(
        selection.find_missing_matches(
            listings, warehouse.read("fact_matches"), documents
        )
    )
    warehouse.declare({"retry_list": RETRY_LIST_SCHEMA})
    warehouse.replace(
        "retry_list",
        gaps.filter(F.col("action") == "refetch").select(*RETRY_LIST_SCHEMA),
    )
    return gaps


def backfill_gaps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all listed matches missing from the warehouse, regardless of listing depth or age.

    Matches without a valid document are marked ``refetch`` and written to the ``retry_list`` table.
    """
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    return _find_gaps_and_write_retries(
        warehouse, *read_tables(spark, data_dir, "listing_payloads", "match_payloads")
    )


def backfill_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    without_history: bool = False,
) -> DataFrame:
    """Load every listed match missing from the warehouse, then publish all player facts.

    Output is published to the warehouse's ``monthly`` directory. Returns a summary of each listed
    team's loaded matches and its load state, listing, gaps and published facts after the backfill.
    """
    warehouse = open_warehouse(
        spark, warehouse_dir, data_dir, needs_history=not without_history
    )
    listing_payloads, match_payloads = read_tables(
        spark, data_dir, "listing_payloads", "match_payloads"
    )
    loadable = _find_gaps_and_write_retries(
        warehouse, listing_payloads, match_payloads
    ).filter(F.col("action") == "load")
    selected_payloads = semi_join(
        match_payloads, broadcast_if_small(loadable.select("fetch_id")), "fetch_id"
    )
    warehouse.together(
        lambda: stage_payloads(warehouse, selected_payloads, MATCH),
        lambda: stage_payloads(
            warehouse, read_table(spark, data_dir, "team_payloads"), TEAM
        ),
    )
    load_star(warehouse)
    publisher = MonthlyPublisher(spark, f"{warehouse.root}/monthly")
    tables = warehouse.tables([PLAYER_FACTS, "dim_players", "dim_teams", "dim_heroes"])
    publisher.publish(enrich_player_facts(*tables.values()))
    matches = warehouse.read("fact_matches")
    loaded_matches = semi_join(matches, loadable, "match_id")
    return build_backfill_overview(
        listing_payloads, matches, loaded_matches, publisher.read()
    )
