"""Jobs that load or maintain individual tables of the star schema."""

import logging

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics.questions import preview
from matchlake.operators.dimensions import (
    get_distinct_team_ids,
    player_rows,
    build_team_rows,
    with_team_statistics,
)
from matchlake.operators.facts import (
    player_fact_candidates,
    sparse_match_totals,
    with_player_metrics,
)
from matchlake.plans.inputs import read_history
from matchlake.schemas import ITEM_SLOTS
from matchlake.sources.documents import parse_unique_documents
from matchlake.sources.layouts import MATCH, PLAYER, TEAM
from matchlake.sources.tables import read_table
from matchlake.warehouse import steps
from matchlake.warehouse.corrections import reload_matches, replace_matches
from matchlake.warehouse.maintenance import recover_hero_rows
from matchlake.warehouse.quarantine import quarantine_rows, filter_valid_documents
from matchlake.warehouse.schema import PLAYER_FACTS, TEAM_FACTS
from matchlake.warehouse.staging import stage_heroes
from matchlake.warehouse.store import Warehouse, open_warehouse

log = logging.getLogger(__name__)

_PLAYER_CONTEXT_COLUMNS = [
    "match_id",
    "account_id",
    "hero_id",
    "start_time",
    "team_id",
    "win_flag",
]
_PLAYER_METRIC_COLUMNS = ["kills", "deaths", "assists", "total_gold", "total_xp"]
_PLAYER_FACT_COLUMNS = [
    *_PLAYER_CONTEXT_COLUMNS,
    "kda",
    *_PLAYER_METRIC_COLUMNS,
    "objectives",
    "tower_kills",
    "ancient_kills",
    "hero_kills",
    "hero_damage",
    "actions_per_minute",
    *ITEM_SLOTS,
]


def _read_landed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_unique_documents(read_table(spark, data_dir, "match_payloads"), MATCH)


def load_hero_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the first valid hero list into the hero dimension; return each row's ``action``."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    stage_heroes(warehouse, read_table(spark, data_dir, "hero_payloads"))
    return steps.merge_heroes(warehouse)


def load_player_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each account's first valid profile into the player dimension, including nulls."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    with warehouse.transaction():
        profiles = filter_valid_documents(
            warehouse, read_table(spark, data_dir, "player_payloads"), PLAYER
        )
        return steps.merge_into(warehouse, "dim_players", player_rows(profiles))


def load_team_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the name and region of every team in a landed match, preserving its statistics."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    team_ids = get_distinct_team_ids(_read_landed_matches(spark, data_dir))
    documents = parse_unique_documents(
        read_table(spark, data_dir, "team_payloads"), TEAM
    )
    teams = build_team_rows(team_ids, documents, warehouse.read("dim_teams"))
    merged = steps.merge_into(warehouse, "dim_teams", teams)
    return merged.select("team_id", "team_name", "region", "action")


def update_team_statistics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the team dimension with each team's match counts and averages."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    teams = with_team_statistics(
        warehouse.read("dim_teams"), warehouse.read(TEAM_FACTS)
    )
    return warehouse.replace("dim_teams", teams)


def load_match_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the match fact table with one row per landed match.

    Facts orphaned by the reload are reported, and fail the run if ``strict`` is set.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    payloads = read_table(spark, data_dir, "match_payloads")
    if not warehouse.is_started():
        return replace_matches(warehouse, payloads)
    reload_matches(warehouse, payloads, strict)
    return warehouse.read("fact_matches")


def verify_match_reload(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reload a populated warehouse's match table and classify orphans as new or pre-existing."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    return reload_matches(
        warehouse, read_table(spark, data_dir, "match_payloads"), strict
    )


def load_team_match_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert one fact per side for each landed match without team facts; return the new rows."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    matches = filter_valid_documents(
        warehouse, read_table(spark, data_dir, "match_payloads"), MATCH
    )
    inserted = steps.add_team_facts(warehouse, matches)
    log.info("%s holds %d rows", TEAM_FACTS, warehouse.read(TEAM_FACTS).count())
    return inserted.select(
        "match_id",
        "team_id",
        "total_kills",
        "total_deaths",
        "total_assists",
        "gold_earned",
        "gold_spent",
        "xp_earned",
        "tower_kills",
        "roshan_kills",
        "win_flag",
    )


def load_player_match_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the player fact table with one row per landed match and non-anonymous player."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, heroes_only=True)
    matches = filter_valid_documents(
        warehouse, read_table(spark, data_dir, "match_payloads"), MATCH
    )
    facts = steps.load_player_facts(warehouse, matches, write=Warehouse.replace)
    log.info("First player facts:\n%s", "\n".join(map(str, preview(facts).collect())))
    return facts.select(*_PLAYER_FACT_COLUMNS)


def upsert_player_match_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert player facts from the landed matches, overwriting any rows that were resent."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    matches = filter_valid_documents(
        warehouse, read_table(spark, data_dir, "match_payloads"), MATCH
    )
    merged = steps.load_player_facts(warehouse, matches)
    return merged.select(
        *_PLAYER_CONTEXT_COLUMNS, *_PLAYER_METRIC_COLUMNS, "hero_damage", "action"
    )


def recover_new_hero_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add newly released heroes and reprocess the player facts quarantined for an unknown hero."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir, heroes_only=True)
    matches = _read_landed_matches(spark, data_dir)
    candidates = player_fact_candidates(matches, warehouse.read("dim_heroes"))
    quarantine_rows(warehouse, PLAYER_FACTS, candidates)
    result = recover_hero_rows(warehouse, read_table(spark, data_dir, "hero_payloads"))
    return result.select("match_id", "account_id", "hero_id", "recovered", "hero_name")


def sparse_match_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fallback team totals for matches with one to five non-anonymous players."""
    tables = read_history(spark, data_dir, "match_history", "player_match_history")
    return sparse_match_totals(*tables)


def preview_player_facts(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the first ``count`` stored player facts by match and account, with derived columns."""
    facts = preview(*read_history(spark, data_dir, "player_match_history"), count)
    return with_player_metrics(facts).select(*_PLAYER_FACT_COLUMNS)
