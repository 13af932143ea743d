"""Jobs that load the warehouse as a whole."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.sources.layouts import TEAM
from matchlake.sources.tables import read_table, read_table_or_empty, read_tables
from matchlake.warehouse import corrections, loads, reports
from matchlake.warehouse.maintenance import count_table_rows
from matchlake.warehouse.schema import STAR_SCHEMAS
from matchlake.warehouse.staging import stage_payloads
from matchlake.warehouse.steps import add_match_facts
from matchlake.warehouse.store import Warehouse, open_warehouse


def full_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the initial load from landed JSON into staging, three dimensions and three fact tables.

    Returns every written player fact joined to the other five tables.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    payloads = read_tables(
        spark, data_dir, "match_payloads", "team_payloads", "hero_payloads"
    )
    loads.stage_all_payloads(warehouse, *payloads, strict=strict)
    loads.load_staged(warehouse, verify=True)
    return reports.denormalize_player_facts(warehouse)


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    without_history: bool = False,
) -> DataFrame:
    """Stage all payloads, including full player profiles, and rebuild the star schema from staging.

    Use this after a transformation has changed. Rows without a staged document are lost, so
    rebuilding a warehouse with historical matches requires ``without_history``. Returns the row
    count of each star table.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    table_names = "match_payloads", "team_payloads", "hero_payloads", "player_payloads"
    with warehouse.transaction():
        loads.truncate_star_tables(warehouse, without_history)
        loads.stage_all_payloads(warehouse, *read_tables(spark, data_dir, *table_names))
        loads.load_staged(warehouse, verify=True)
    return count_table_rows(warehouse.tables(STAR_SCHEMAS))


def incremental_warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
    without_history: bool = False,
) -> DataFrame:
    """Incrementally load the landed batches, one at a time, into a copy of the stored warehouse.

    Only new matches are added, including those from late-arriving files in a completed batch.
    Their orphaned facts are reported, or fail the batch if ``strict`` is set. Returns each team
    with its statistics over existing and new rows.
    """
    warehouse = open_warehouse(
        spark, warehouse_dir, data_dir, needs_history=not without_history
    )
    since = warehouse.progress(loads.DIMENSIONS_LOADED_MARKER, 0) + 1
    load_fn = loads.load_star_strictly if strict else loads.load_star
    stage_payloads(warehouse, read_table(spark, data_dir, "team_payloads"), TEAM)
    loads.load_batches(
        warehouse, read_table(spark, data_dir, "match_payloads"), load_fn
    )
    # Other jobs may have left staged rows even if no batch was pending.
    load_fn(warehouse)
    if not strict:
        loads.report_orphans(warehouse, since)
    return reports.build_team_overview(warehouse)


def restate_revised_matches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Restate the stored matches that the source resent, in all fact tables and team statistics.

    Each match is rebuilt from its latest valid payload. Returns each team's updated statistics.
    """
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, needs_history=True)
    stage_payloads(warehouse, read_table(spark, data_dir, "team_payloads"), TEAM)
    payloads = read_table(spark, data_dir, "match_payloads")
    match_history = read_table_or_empty(spark, data_dir, "match_history")
    restated = corrections.restate_matches(warehouse, payloads, match_history)
    return reports.build_restatement_report(warehouse, restated)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery by interrupting a fact load in its last batch and restarting it.

    The interrupted batch is staged and written to the match facts, but not to the team or player
    facts. The restart uses only persisted state. Returns row counts per batch and table.
    """
    payloads = read_table(spark, data_dir, "match_payloads")
    interrupted = open_warehouse(spark, warehouse_dir, data_dir, heroes_only=True)
    batches = loads.find_pending_batches(interrupted, payloads)
    for batch_id, fingerprint in batches.items():
        loads.stage_batch(interrupted, payloads, batch_id)
        if batch_id == max(batches):
            add_match_facts(
                interrupted, loads.read_pending_rows(interrupted, "stg_matches")
            )
        else:
            loads.finish_batch(interrupted, batch_id, fingerprint, loads.load_facts)

    restarted = Warehouse(spark, interrupted.root)
    loads.load_batches(restarted, payloads, loads.load_facts)
    return reports.count_rows_per_batch(restarted, payloads)
