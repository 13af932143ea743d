"""Maintenance between loads: history imports, compaction, deletes and rejected row recovery."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.dimensions import build_hero_candidates, with_team_statistics
from matchlake.operators.facts import filter_accepted
from matchlake.operators.integrity import (
    PARENT_TABLES,
    PRIMARY_KEYS,
    Tables,
    cascade_deletes,
    resolve_delete_ids,
)
from matchlake.operators.keys import semi_join, anti_join
from matchlake.operators.merge import union_all
from matchlake.operators.reuse import broadcast_if_small, materialize
from matchlake.schemas import to_ddl
from matchlake.sources.hero_lists import explode_hero_documents
from matchlake.warehouse.quarantine import REJECTED_ROW_KEY
from matchlake.warehouse.schema import (
    PLAYER_FACTS,
    STAGING_SCHEMAS,
    STAGING_TABLES,
    STAR_SCHEMAS,
    TEAM_FACTS,
)
from matchlake.warehouse.steps import put_into
from matchlake.warehouse.store import HAS_HISTORY_MARKER, Warehouse


def import_tables(warehouse: Warehouse, tables: Tables) -> None:
    """Declare the staging tables and ``tables``, and import rows into those that are still empty."""
    with warehouse.transaction():
        warehouse.declare(
            STAGING_SCHEMAS | {name: dict(df.dtypes) for name, df in tables.items()}
        )
        if empty_tables := [name for name in tables if warehouse.is_blank(name)]:
            warehouse.together(
                *[
                    partial(warehouse.append, name, tables[name])
                    for name in empty_tables
                ]
            )
        warehouse.record_progress(HAS_HISTORY_MARKER, True)


def compact_tables(warehouse: Warehouse) -> None:
    """Compact the keyed tables that loads have fragmented, so that each file holds a key range.

    This keeps the index small and lets a batch skip files that can't contain its keys.
    """

    def compact_table(name: str) -> None:
        warehouse.replace(name, warehouse.read(name).orderBy(sort_keys[name]))

    # Sort staging tables by load version first, because reads filter on it.
    sort_keys = PRIMARY_KEYS | {
        name: ["staged_in", key] for key, name in STAGING_TABLES.items()
    }
    if fragmented_tables := [
        name for name in sort_keys if not warehouse.is_compact(name)
    ]:
        warehouse.together(
            *[partial(compact_table, name) for name in fragmented_tables]
        )


def count_table_rows(tables: Tables) -> DataFrame:
    """Return one row per table with its ``row_count``."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _count_deletions(table_name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    combined = union_all(
        [before.selectExpr("true AS was_stored"), after.select("cleared")]
    )
    return combined.selectExpr(
        f"'{table_name}' AS table_name",
        "count(was_stored) AS rows_before",
        "count(was_stored) - count(cleared) AS rows_deleted",
        "count_if(cleared) AS rows_cleared",
        "count(cleared) AS rows_after",
    )


def apply_deletes(warehouse: Warehouse, delete_requests: DataFrame) -> DataFrame:
    """Delete the requested ids, cascade to dependent facts, and return counts per star table.

    Also deletes the staged documents keyed by those ids and recomputes team statistics from the
    remaining facts.
    """
    before = warehouse.tables(STAR_SCHEMAS)

    def resolve_ids(column: str) -> tuple[str, DataFrame]:
        return column, broadcast_if_small(
            resolve_delete_ids(delete_requests, before, column)
        )

    delete_ids = dict(
        warehouse.together(*[partial(resolve_ids, column) for column in PARENT_TABLES])
    )
    remaining = {
        name: cascade_deletes(name, df, delete_ids) for name, df in before.items()
    }
    remaining["dim_teams"] = with_team_statistics(
        remaining["dim_teams"], remaining[TEAM_FACTS]
    )
    with warehouse.transaction():
        for column, name in STAGING_TABLES.items():
            warehouse.remove(name, delete_ids[column])
        rewrites = [
            partial(warehouse.replace, name, remaining[name]) for name in STAR_SCHEMAS
        ]
        after = dict(zip(STAR_SCHEMAS, warehouse.together(*rewrites)))
    return union_all(
        _count_deletions(name, before[name], after[name]) for name in STAR_SCHEMAS
    )


def recover_hero_rows(warehouse: Warehouse, hero_payloads: DataFrame) -> DataFrame:
    """Add new heroes from the latest list and load the quarantined player facts that reference them.

    The new heroes' documents are saved so that a rebuild includes them. Returns every fact that
    was quarantined as ``unknown_hero``, with ``recovered`` and ``hero_name`` columns.
    """
    documents = explode_hero_documents(hero_payloads, latest=True)
    valid_heroes = build_hero_candidates(documents).filter("reason IS NULL")
    new_heroes = materialize(
        anti_join(valid_heroes, warehouse.read("dim_heroes"), "hero_id")
    )
    unstaged = anti_join(
        new_heroes, build_hero_candidates(warehouse.read("added_heroes")), "hero_id"
    )
    quarantined_facts = (
        warehouse.read("rejected_rows")
        .filter(F.col("reason") == "unknown_hero")
        .withColumn("fact", F.from_json("row_json", to_ddl(STAR_SCHEMAS[PLAYER_FACTS])))
        .select(*REJECTED_ROW_KEY, "fact.*")
    )
    with warehouse.transaction():
        warehouse.append(
            "added_heroes", semi_join(documents, unstaged, "list_position")
        )
        warehouse.append("dim_heroes", filter_accepted(new_heroes).drop("raw_json"))
        heroes = warehouse.read("dim_heroes").withColumn("recovered", F.lit(True))
        report = quarantined_facts.join(heroes, "hero_id", "left").fillna(
            {"recovered": False}
        )
        recovered = report.filter("recovered")
        warehouse.together(
            lambda: put_into(
                warehouse, PLAYER_FACTS, recovered.select(*STAR_SCHEMAS[PLAYER_FACTS])
            ),
            lambda: warehouse.remove(
                "rejected_rows", recovered.select(*REJECTED_ROW_KEY)
            ),
        )
    return report
