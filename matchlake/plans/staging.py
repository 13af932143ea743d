"""Jobs that move landed documents into staging or quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.dimensions import find_missing_teams, with_name_key_flags
from matchlake.operators.keys import with_exists_flag
from matchlake.plans.inputs import read_current_table
from matchlake.schemas import LANDING_SCHEMAS
from matchlake.sources.documents import (
    deduplicate_documents,
    parse_unique_documents,
    deduplicate_classified,
    parse_documents,
    classify_payloads,
)
from matchlake.sources.hero_lists import parse_hero_fields
from matchlake.sources.layouts import MATCH, PLAYER, TEAM, DocumentKind
from matchlake.sources.tables import read_table, read_tables
from matchlake.warehouse import staging
from matchlake.warehouse.quarantine import (
    route_payloads,
    rejected_payloads,
    require_valid_payloads,
)
from matchlake.warehouse.schema import STAGING_TABLES
from matchlake.warehouse.store import open_warehouse


def _run_staging(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, kind: DocumentKind
) -> DataFrame:
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    staging.stage_payloads(
        warehouse, read_table(spark, data_dir, f"{kind.name}_payloads"), kind
    )
    return warehouse.read(STAGING_TABLES[kind.key]).select(
        kind.key, "batch_id", "fetch_id", "raw_json"
    )


def stage_new_matches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the first valid document of each new match; return staged rows with their byte size."""
    staged = _run_staging(spark, data_dir, warehouse_dir, MATCH)
    raw_bytes = F.octet_length("raw_json").cast("bigint")
    return staged.withColumn("raw_bytes", raw_bytes).drop("raw_json")


def stage_new_teams(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the first valid document of each new team."""
    return _run_staging(spark, data_dir, warehouse_dir, TEAM)


def stage_new_players(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the first valid profile of each new, non-anonymous account."""
    return _run_staging(spark, data_dir, warehouse_dir, PLAYER)


def stage_heroes_once(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the first valid hero list as one document per hero, unless heroes are already staged."""
    warehouse = open_warehouse(spark, warehouse_dir)
    staging.stage_heroes(warehouse, read_table(spark, data_dir, "hero_payloads"))
    return parse_hero_fields(warehouse.read("stg_heroes")).drop("raw_json")


def discover_players(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage a minimal profile for each new account from its first occurrence in landed matches."""
    warehouse = open_warehouse(spark, warehouse_dir, data_dir)
    documents = parse_documents(read_table(spark, data_dir, "match_payloads"), MATCH)
    matches = deduplicate_documents(with_name_key_flags(documents), MATCH)
    staged = staging.stage_discovered_players(warehouse, matches)
    return staged.select("account_id", "match_id", "personaname", "name")


def discover_teams(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find new teams in landed matches and flag whether a team document has landed for each."""
    match_payloads, team_payloads = read_tables(
        spark, data_dir, "match_payloads", "team_payloads"
    )
    teams = read_current_table(spark, data_dir, warehouse_dir, "known_teams")
    new_teams = find_missing_teams(parse_unique_documents(match_payloads, MATCH), teams)
    return with_exists_flag(
        new_teams,
        parse_unique_documents(team_payloads, TEAM),
        "team_id",
        "has_document",
    )


def quarantine_match_payloads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Route each match payload to ``accepted_payloads`` or, with a reason, ``rejected_payloads``.

    Returns the rejected payloads. With ``strict``, any invalid payload fails the run.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    payloads = read_table(spark, data_dir, "match_payloads")
    if strict:
        require_valid_payloads(payloads, MATCH)
    warehouse.declare({"accepted_payloads": LANDING_SCHEMAS["match_payloads"]})
    classified = classify_payloads(payloads, MATCH).drop(*MATCH.columns)
    deduplicated = deduplicate_classified(
        classified.withColumn("slot", F.col("fetch_id"))
    )
    accepted_ids = warehouse.read("accepted_payloads").select("fetch_id")
    route_payloads(warehouse, deduplicated, MATCH, "accepted_payloads", accepted_ids)
    return rejected_payloads(warehouse, MATCH).select(
        "fetch_id", "batch_id", "team_id", "reason"
    )
