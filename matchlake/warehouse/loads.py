"""End-to-end loads from landed payloads through staging to the star schema.

Staging and the star tables are committed in separate transactions. The second records watermarks
for how much of staging has been loaded into the facts and into the dimensions. If a run stops
between the two, or loads only the facts, the next run completes it.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.integrity import (
    IntegrityError,
    find_orphans,
    validate_integrity,
)
from matchlake.operators.keys import prefilter_history, semi_join, anti_join
from matchlake.operators.reuse import scratch_step
from matchlake.sources.layouts import MATCH, PLAYER, TEAM
from matchlake.warehouse import steps
from matchlake.warehouse.schema import FACT_TABLES, STAR_SCHEMAS
from matchlake.warehouse.staging import (
    stage_discovered_players,
    stage_heroes,
    stage_payloads,
    read_staged_since,
)
from matchlake.warehouse.store import HAS_HISTORY_MARKER, HistoryError, Warehouse

FINISHED_BATCHES_MARKER = "finished_batch_fingerprints"
FACTS_LOADED_MARKER = "staging_loaded_through"
DIMENSIONS_LOADED_MARKER = "dimensions_loaded_through"

Loader = Callable[[Warehouse], None]

log = logging.getLogger(__name__)


def read_pending_rows(
    warehouse: Warehouse, table_name: str, marker: str = FACTS_LOADED_MARKER
) -> DataFrame:
    """Return the rows staged after the fact or dimension watermark named by ``marker``."""
    return read_staged_since(warehouse, table_name, warehouse.progress(marker, 0) + 1)


def load_facts(warehouse: Warehouse) -> None:
    """Load newly staged matches into the three fact tables without updating the dimensions."""
    matches = read_pending_rows(warehouse, "stg_matches")
    with warehouse.transaction():
        warehouse.together(
            lambda: steps.add_match_facts(warehouse, matches),
            lambda: steps.add_team_facts(warehouse, matches),
            lambda: steps.load_player_facts(warehouse, matches),
        )
        warehouse.record_progress(FACTS_LOADED_MARKER, warehouse.next_version)


def load_star(warehouse: Warehouse) -> None:
    """Load newly staged matches into the facts, and missing players and teams into the dimensions."""
    fact_input = read_pending_rows(warehouse, "stg_matches")
    # The dimension watermark is never ahead of the fact watermark, so this includes fact_input.
    dimension_input = read_pending_rows(
        warehouse, "stg_matches", DIMENSIONS_LOADED_MARKER
    )
    if (
        dimension_input.isEmpty()
        and read_pending_rows(
            warehouse, "stg_players", DIMENSIONS_LOADED_MARKER
        ).isEmpty()
    ):
        return

    def load_teams() -> None:
        steps.add_team_facts(warehouse, fact_input)
        steps.add_teams(warehouse, dimension_input)

    def load_players() -> None:
        stage_discovered_players(warehouse, dimension_input)
        steps.add_players(
            warehouse,
            read_pending_rows(warehouse, "stg_players", DIMENSIONS_LOADED_MARKER),
        )

    with warehouse.transaction():
        warehouse.together(
            load_teams,
            load_players,
            lambda: steps.add_match_facts(warehouse, fact_input),
            lambda: steps.load_player_facts(warehouse, fact_input),
        )
        for marker in (FACTS_LOADED_MARKER, DIMENSIONS_LOADED_MARKER):
            warehouse.record_progress(marker, warehouse.next_version)


def report_orphans(
    warehouse: Warehouse, since_version: int, strict: bool = False
) -> dict[str, int]:
    """Count orphaned facts per foreign key for the matches staged in ``since_version`` or later.

    Logs a warning if there are any. With ``strict``, also raises ``IntegrityError``.
    """
    matches = read_staged_since(warehouse, "stg_matches", since_version)
    tables = warehouse.tables(STAR_SCHEMAS)
    for name in FACT_TABLES:
        prefiltered = prefilter_history(tables[name], matches, "match_id")
        tables[name] = semi_join(prefiltered, matches, "match_id")
    foreign_key = F.concat_ws(".", "child_table", "child_column")
    if counts := dict(
        find_orphans(tables).groupBy(foreign_key).sum("child_rows").collect()
    ):
        log.warning("Facts of the loaded matches without a parent: %s", counts)
        if strict:
            raise IntegrityError(
                f"Facts of the loaded matches without a parent: {counts}"
            )
    return counts


def load_star_strictly(warehouse: Warehouse) -> None:
    """Run ``load_star``, but raise and commit nothing if the new matches have orphaned facts."""
    since_version = warehouse.progress(DIMENSIONS_LOADED_MARKER, 0) + 1
    with warehouse.transaction():
        load_star(warehouse)
        report_orphans(warehouse, since_version, strict=True)


def load_staged(warehouse: Warehouse, verify: bool = False) -> None:
    """Load all newly staged data, starting with heroes because player facts reference them.

    With ``verify``, nothing is committed unless all primary and foreign key checks pass.
    """
    with warehouse.transaction():
        steps.merge_heroes(warehouse)
        load_star(warehouse)
        if verify:
            validate_integrity(warehouse.tables(STAR_SCHEMAS))


def stage_all_payloads(
    warehouse: Warehouse,
    match_payloads: DataFrame,
    team_payloads: DataFrame,
    hero_payloads: DataFrame,
    player_payloads: DataFrame | None = None,
    strict: bool = False,
) -> None:
    """Stage match, team, hero and player payloads in a single transaction.

    Without ``player_payloads``, players have only the names found in matches. With ``strict``,
    an invalid payload fails the run instead of being quarantined.
    """
    with warehouse.transaction():
        warehouse.together(
            lambda: stage_payloads(warehouse, match_payloads, MATCH, strict),
            lambda: stage_payloads(warehouse, team_payloads, TEAM, strict),
            lambda: stage_heroes(warehouse, hero_payloads),
        )
        if player_payloads is not None:
            stage_payloads(warehouse, player_payloads, PLAYER, strict)


def truncate_star_tables(warehouse: Warehouse, without_history: bool = False) -> None:
    """Truncate the star tables so that the next load rebuilds them from all of staging.

    Imported historical matches have no staged documents and cannot be rebuilt. Raises
    ``HistoryError`` if any exist, unless ``without_history`` is set.
    """
    if warehouse.progress(HAS_HISTORY_MARKER) and not without_history:
        unstaged = anti_join(
            warehouse.read("fact_matches"), warehouse.read("stg_matches"), "match_id"
        )
        if not unstaged.isEmpty():
            raise HistoryError(
                "A rebuild loses the stored matches; allow it with without_history"
            )
    with warehouse.transaction():
        for name in [*STAR_SCHEMAS, "rejected_rows"]:
            warehouse.clear(name)
        for marker in (FACTS_LOADED_MARKER, DIMENSIONS_LOADED_MARKER):
            warehouse.record_progress(marker, 0)
        warehouse.record_progress(HAS_HISTORY_MARKER, False)


def find_pending_batches(
    warehouse: Warehouse, match_payloads: DataFrame
) -> dict[int, str]:
    """Return the fingerprint of each batch that is not fully loaded, by batch id, oldest first.

    The fingerprint covers a batch's fetch ids, so a late-arriving file makes it pending again.
    """
    fingerprint_col = F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64("fetch_id").cast("decimal(20)"))
    )
    finished = warehouse.progress(FINISHED_BATCHES_MARKER, {})
    landed = sorted(match_payloads.groupBy("batch_id").agg(fingerprint_col).collect())
    return {
        batch_id: fingerprint
        for batch_id, fingerprint in landed
        if finished.get(str(batch_id)) != fingerprint
    }


def stage_batch(warehouse: Warehouse, match_payloads: DataFrame, batch_id: int) -> None:
    """Stage one batch's match payloads. This first phase of a batch load is idempotent."""
    stage_payloads(
        warehouse, match_payloads.filter(F.col("batch_id") == batch_id), MATCH
    )


def finish_batch(
    warehouse: Warehouse, batch_id: int, fingerprint: str, loader: Loader
) -> None:
    """Atomically load the staged data and mark the batch finished (phase two of a batch load)."""
    finished = warehouse.progress(FINISHED_BATCHES_MARKER, {}) | {
        str(batch_id): fingerprint
    }
    with warehouse.transaction():
        loader(warehouse)
        warehouse.record_progress(FINISHED_BATCHES_MARKER, finished)


def load_batches(
    warehouse: Warehouse, match_payloads: DataFrame, loader: Loader = load_star
) -> None:
    """Load every pending batch in order, resuming any partially loaded batch."""
    for batch_id, fingerprint in find_pending_batches(
        warehouse, match_payloads
    ).items():
        with scratch_step():
            stage_batch(warehouse, match_payloads, batch_id)
            finish_batch(warehouse, batch_id, fingerprint, loader)
