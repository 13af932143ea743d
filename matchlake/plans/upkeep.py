"""Jobs that set up, maintain, publish and query the warehouse."""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.integrity import nullify_foreign_key, resolve_delete_ids
from matchlake.operators.reuse import broadcast_if_small
from matchlake.plans.inputs import read_history
from matchlake.sources.storage import Location, generate_scratch_path
from matchlake.sources.tables import read_table
from matchlake.warehouse import maintenance
from matchlake.warehouse.publishing import MonthlyPublisher, enrich_player_facts
from matchlake.warehouse.schema import (
    PLAYER_FACTS,
    STAGING_SCHEMAS,
    STAR_SCHEMAS,
    STORED_TABLE_NAMES,
)
from matchlake.warehouse.sql import register_views, run_script
from matchlake.warehouse.store import Warehouse, open_warehouse, require_history
from matchlake.warehouse.stored import read_stored_star


def create_warehouse_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create the ten staging and star tables, import the historical rows and register SQL views.

    Returns each table's row count after reopening the warehouse, which redeclares every table.
    """
    root = warehouse_dir or generate_scratch_path(spark, "warehouse")
    require_history(Warehouse(spark, root), data_dir)
    maintenance.import_tables(Warehouse(spark, root), read_stored_star(spark, data_dir))
    tables = open_warehouse(spark, root).tables(STAGING_SCHEMAS | STAR_SCHEMAS)
    register_views(tables)
    return maintenance.count_table_rows(tables)


def compact_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact each fragmented star table into a single part, sorted by its key.

    Staging tables are compacted too. No rows change. Returns the row count of each star table.
    """
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    maintenance.compact_tables(warehouse)
    return maintenance.count_table_rows(warehouse.tables(STAR_SCHEMAS))


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str | None = None,
    script_path: str | None = None,
) -> DataFrame:
    """Run a SQL string or script file against the star tables, defaulting to an example query.

    If ``data_dir`` is a warehouse root, its staging and quarantine tables can be queried too.
    """
    warehouse = Warehouse(spark, data_dir)
    register_views(
        warehouse.tables() if warehouse.exists() else read_stored_star(spark, data_dir)
    )
    if script_path:
        sql = Location(spark, script_path).read_text()
    elif sql is None:
        sql = (
            files(__package__)
            .joinpath("examples/role_results_by_region.sql")
            .read_text()
        )
    return run_script(spark, sql)


def cascade_deletes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the requested matches, players, teams and heroes, cascading to dependent facts."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    counts = maintenance.apply_deletes(
        warehouse, read_table(spark, data_dir, "delete_requests")
    )
    return counts.replace(STORED_TABLE_NAMES, subset=["table_name"])


def clear_deleted_references(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Null out player fact foreign keys to deleted heroes and teams; return the changed rows."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    requests = read_table(spark, data_dir, "delete_requests")
    dimensions = warehouse.tables(["dim_heroes", "dim_teams"])
    facts = warehouse.read(PLAYER_FACTS)
    for foreign_key in ("hero_id", "team_id"):
        deleted_ids = broadcast_if_small(
            resolve_delete_ids(requests, dimensions, foreign_key)
        )
        facts = nullify_foreign_key(facts, deleted_ids, foreign_key)
    return (
        warehouse.replace(PLAYER_FACTS, facts)
        .filter(F.col("hero_cleared") | F.col("team_cleared"))
        .select(
            "match_id",
            "account_id",
            "hero_id",
            "team_id",
            "hero_cleared",
            "team_cleared",
        )
    )


def publish_monthly_player_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Publish player facts enriched with dimension names, partitioned by month.

    If ``months`` is given, only those partitions are published. ``data_dir`` may be a warehouse
    root. Returns control totals for every month, computed from the published files.
    """
    table_names = "player_match_history", "known_players", "known_teams", "known_heroes"
    publisher = MonthlyPublisher(
        spark, output_dir or generate_scratch_path(spark, "monthly")
    )
    publisher.publish(
        enrich_player_facts(*read_history(spark, data_dir, *table_names)), months
    )
    return (
        publisher.read()
        .groupBy("match_month")
        .agg(
            F.count("*").alias("player_rows"),
            F.count_distinct("match_id").alias("matches"),
            F.expr("count(player_name, team_name, hero_name)").alias("named_rows"),
            (F.sum(F.rint(F.col("kda") * 100).cast("bigint")) / 100).alias("kda_sum"),
        )
    )
