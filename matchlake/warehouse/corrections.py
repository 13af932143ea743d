"""Corrections to already loaded data: match restatements and full reloads of the match table."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.dimensions import (
    get_distinct_team_ids,
    get_first_seen_names,
    player_rows,
)
from matchlake.operators.facts import build_match_facts
from matchlake.operators.integrity import IntegrityError, audit_match_references
from matchlake.operators.keys import (
    latest_per_key,
    prefilter_history,
    semi_join,
    anti_join,
)
from matchlake.operators.reuse import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from matchlake.sources.documents import (
    ARRIVAL_ORDER,
    parse_documents,
    filter_payloads_by_key,
)
from matchlake.sources.layouts import MATCH
from matchlake.warehouse.loads import DIMENSIONS_LOADED_MARKER, load_star
from matchlake.warehouse.quarantine import filter_valid_documents
from matchlake.warehouse.schema import (
    FACT_TABLES,
    PLAYER_FACTS,
    STAR_SCHEMAS,
    TEAM_FACTS,
)
from matchlake.warehouse.staging import IS_STUB, with_staging_columns
from matchlake.warehouse.store import HAS_HISTORY_MARKER, Warehouse

log = logging.getLogger(__name__)


def retract_matches(
    warehouse: Warehouse, matches: DataFrame, staged_documents: DataFrame
) -> None:
    """Delete all facts for ``matches``, plus ``staged_documents`` and their rejected rows."""
    table_name_col = F.explode(F.lit([TEAM_FACTS, PLAYER_FACTS])).alias("table_name")
    warehouse.together(
        partial(warehouse.remove, "stg_matches", staged_documents.select("fetch_id")),
        partial(
            warehouse.remove,
            "rejected_rows",
            staged_documents.select("fetch_id", table_name_col),
        ),
        *[
            partial(warehouse.remove, name, matches.select("match_id"))
            for name in FACT_TABLES
        ],
    )


def _retract_stubs(warehouse: Warehouse, stubs: DataFrame) -> None:
    """Delete stub profiles from staging, along with dimension rows that hold only stub data."""
    stubs, stub_count = materialize_with_count(stubs)
    if stub_count:
        stub_rows = player_rows(stubs).select(*STAR_SCHEMAS["dim_players"])
        unchanged = (
            warehouse.read("dim_players").select(stub_rows.columns).intersect(stub_rows)
        )
        warehouse.remove("dim_players", unchanged.select("account_id"))
        warehouse.remove("stg_players", stubs.select("account_id"))


def retract_superseded_discoveries(warehouse: Warehouse, matches: DataFrame) -> None:
    """Delete stubs whose names a single combined load would have taken from ``matches`` instead."""
    if warehouse.is_blank("stg_players"):
        return
    sort_key = "struct(batch_id, start_time IS NULL, -start_time, match_id)"
    incoming = get_first_seen_names(matches).selectExpr(
        "account_id", f"{sort_key} AS turn"
    )
    stubs = prefilter_history(
        warehouse.read("stg_players").filter(IS_STUB), incoming, "account_id"
    )
    _retract_stubs(
        warehouse,
        stubs.join(incoming, "account_id").filter(f"turn < {sort_key}").drop("turn"),
    )


def retract_discoveries(warehouse: Warehouse, retracted_documents: DataFrame) -> None:
    """Delete the players and teams that were discovered in the retracted documents.

    The next dimension load rescans all of staging and restores any that appear in other documents.
    """
    if not warehouse.progress(DIMENSIONS_LOADED_MARKER):
        return
    _retract_stubs(
        warehouse,
        semi_join(warehouse.read("stg_players"), retracted_documents, "match_id"),
    )
    if not warehouse.progress(HAS_HISTORY_MARKER):
        remaining_teams = get_distinct_team_ids(warehouse.read("stg_matches"))
        warehouse.remove(
            "dim_teams",
            anti_join(
                get_distinct_team_ids(retracted_documents), remaining_teams, "team_id"
            ),
        )
    warehouse.record_progress(DIMENSIONS_LOADED_MARKER, -1)


def restate_matches(
    warehouse: Warehouse, match_payloads: DataFrame, requested_matches: DataFrame
) -> DataFrame:
    """Rebuild the rows of each requested match from its latest valid document.

    Returns the ids of the requested matches that are loaded and have a valid document. Matches
    that are already restated, or are no longer in the warehouse, are left unchanged.
    """
    existing = semi_join(warehouse.read("fact_matches"), requested_matches, "match_id")
    documents = parse_documents(
        filter_payloads_by_key(match_payloads, MATCH, existing), MATCH
    )
    latest = materialize(latest_per_key(documents, ["match_id"], ARRIVAL_ORDER))
    staged = prefilter_history(warehouse.read("stg_matches"), latest, "match_id")
    revised, revised_count = materialize_with_count(
        anti_join(latest, staged, "fetch_id")
    )
    if revised_count:
        with warehouse.transaction():
            retract_matches(warehouse, revised, semi_join(staged, revised, "match_id"))
            warehouse.append(
                "stg_matches", with_staging_columns(warehouse, revised, MATCH)
            )
            load_star(warehouse)
    return latest.select("match_id")


def replace_matches(warehouse: Warehouse, match_payloads: DataFrame) -> DataFrame:
    """Overwrite ``fact_matches`` with the landed matches and return the new table."""
    with warehouse.transaction():
        matches = filter_valid_documents(
            warehouse, match_payloads, MATCH, ignore=["players"]
        )
        return warehouse.replace("fact_matches", build_match_facts(matches))


def reload_matches(
    warehouse: Warehouse, match_payloads: DataFrame, strict: bool = False
) -> DataFrame:
    """Run ``replace_matches`` and recheck the referential integrity of the other fact tables.

    Returns the result of ``audit_match_references`` and logs the orphaned fact and pending match
    counts. With ``strict``, an orphaned fact raises ``IntegrityError`` and nothing is committed.
    """
    previous_matches, *child_facts = warehouse.tables(FACT_TABLES).values()
    with warehouse.transaction():
        references = audit_match_references(
            replace_matches(warehouse, match_payloads), previous_matches, *child_facts
        )
        orphan_count_sql = (
            "ifnull(sum(if(status LIKE '{}', team_rows + player_rows, 0)), 0)".format
        )
        references, counts = materialize_with_metrics(
            references,
            orphaned_facts=orphan_count_sql("%orphan"),
            newly_orphaned_facts=orphan_count_sql("new_orphan"),
            pending_matches="count_if(pending)",
        )
        level = logging.WARNING if counts["orphaned_facts"] else logging.INFO
        log.log(level, "After the reload: %s", counts)
        if strict and counts["orphaned_facts"]:
            raise IntegrityError(
                f"The reload would leave facts without their match: {counts}"
            )
        return references
