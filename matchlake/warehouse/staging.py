"""Stage the first valid document per key unmodified, so that downstream tables can be rebuilt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.metrics import is_identified
from matchlake.operators.dimensions import (
    get_first_seen_names,
    stub_profile_json,
    with_name_key_flags,
)
from matchlake.operators.integrity import PARENT_TABLES
from matchlake.operators.keys import prefilter_history, semi_join, anti_join
from matchlake.operators.merge import union_all
from matchlake.sources.documents import (
    extract_raw_keys,
    deduplicate_classified,
    classify_payloads,
)
from matchlake.sources.hero_lists import explode_hero_documents
from matchlake.sources.layouts import MATCH, PLAYER, DocumentKind
from matchlake.warehouse.quarantine import route_payloads, require_valid_payloads
from matchlake.warehouse.schema import STAGING_TABLES
from matchlake.warehouse.store import Warehouse

# Predicate for stub profiles: staged players that are only known from a match entry.
IS_STUB = "match_id IS NOT NULL"


def _get_known_keys(
    warehouse: Warehouse, key: str, batch: DataFrame, staging_filter: str = "true"
) -> DataFrame:
    """Return a superset of the batch keys that are staged, or loaded but no longer in staging."""
    tables = warehouse.read(STAGING_TABLES[key]).filter(staging_filter), warehouse.read(
        PARENT_TABLES[key]
    )
    return prefilter_history(union_all(df.select(key) for df in tables), batch, key)


def with_staging_columns(
    warehouse: Warehouse, documents: DataFrame, kind: DocumentKind
) -> DataFrame:
    """Add the ``staged_in`` version column and, for matches, the name key flags."""
    versioned = documents.withColumn("staged_in", F.lit(warehouse.next_version))
    return with_name_key_flags(versioned) if kind is MATCH else versioned


def read_staged_since(warehouse: Warehouse, table_name: str, version: int) -> DataFrame:
    """Return the rows staged in ``version`` or later. Parquet statistics let it skip older files."""
    return warehouse.read(table_name).filter(F.col("staged_in") >= version)


def stage_payloads(
    warehouse: Warehouse, payloads: DataFrame, kind: DocumentKind, strict: bool = False
) -> None:
    """Stage the first valid document for each new key and quarantine invalid payloads.

    A full player profile replaces a stub that hasn't been loaded yet. With ``strict``, an invalid
    payload raises ``RejectedPayloadError`` before anything is written.
    """
    if strict:
        require_valid_payloads(payloads, kind)
    deduplicated = with_staging_columns(
        warehouse, deduplicate_classified(classify_payloads(payloads, kind)), kind
    )
    if kind is PLAYER:
        deduplicated = deduplicated.filter(f"{is_identified()} OR NOT is_valid")
    staging_filter = f"NOT {IS_STUB}" if kind is PLAYER else "true"
    known_keys = _get_known_keys(
        warehouse, kind.key, extract_raw_keys(payloads, kind), staging_filter
    )
    had_staged_players = not warehouse.is_blank("stg_players")
    with warehouse.transaction():
        route_payloads(
            warehouse, deduplicated, kind, STAGING_TABLES[kind.key], known_keys
        )
        if kind is PLAYER and had_staged_players:
            stubs = (
                warehouse.read("stg_players")
                .filter(IS_STUB)
                .select("account_id", "match_id")
            )
            profiles = read_staged_since(
                warehouse, "stg_players", warehouse.next_version
            )
            warehouse.remove("stg_players", semi_join(stubs, profiles, "account_id"))


def stage_documents(
    warehouse: Warehouse, documents: DataFrame, kind: DocumentKind
) -> DataFrame:
    """Stage and return the parsed documents with new keys. Expects one document per key."""
    new_documents = anti_join(
        documents, _get_known_keys(warehouse, kind.key, documents), kind.key
    )
    return warehouse.append(
        STAGING_TABLES[kind.key], with_staging_columns(warehouse, new_documents, kind)
    )


def stage_heroes(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Stage the first usable hero list, unless one is already staged."""
    if warehouse.is_blank("stg_heroes"):
        warehouse.append("stg_heroes", explode_hero_documents(payloads))


def stage_discovered_players(
    warehouse: Warehouse, matches: DataFrame, oldest_first: bool = False
) -> DataFrame:
    """Stage a stub profile for each new account in matches prepared by ``with_name_key_flags``.

    Returns the staged rows with the ``match_id`` in which each account was first seen.
    """
    profiles = get_first_seen_names(matches, oldest_first).withColumn(
        "raw_json", stub_profile_json()
    )
    return stage_documents(warehouse, profiles, PLAYER)
