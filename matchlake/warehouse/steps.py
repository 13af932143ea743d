"""Idempotent load steps, each of which updates one star schema table.

``matches`` holds parsed match documents, one row per match. A step scans it more than once, so it
should be a materialized table, such as staging, where each scan reads only the fields it needs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.dimensions import (
    get_distinct_team_ids,
    build_hero_candidates,
    player_rows,
    build_team_rows,
    team_totals,
    with_statistics_from_totals,
)
from matchlake.operators.facts import (
    filter_accepted,
    build_match_facts,
    player_fact_candidates,
    build_team_fact_candidates,
)
from matchlake.operators.integrity import PRIMARY_KEYS, find_pending_matches
from matchlake.operators.keys import prefilter_history, anti_join
from matchlake.operators.merge import union_all, upsert
from matchlake.warehouse.quarantine import quarantine_rows
from matchlake.warehouse.schema import PLAYER_FACTS, TEAM_FACTS
from matchlake.warehouse.store import Warehouse

Writer = Callable[[Warehouse, str, DataFrame], DataFrame]

# Progress key for the checkpoint of the team facts already aggregated into ``team_totals``.
_TEAM_TOTALS_MARKER = "team_facts_totalled"


def merge_into(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Upsert a subset of columns by rewriting the table. Return all rows with their ``action``."""
    return warehouse.replace(
        name, upsert(warehouse.read(name), rows, PRIMARY_KEYS[name])
    )


def put_into(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Upsert full rows like ``merge_into``, but rewrite only the files with a matching key."""
    keys = PRIMARY_KEYS[name]
    with warehouse.transaction():
        updated_keys = warehouse.remove(name, rows.select(*keys)).withColumn(
            "action", F.lit("updated")
        )
        unchanged = warehouse.read(name).withColumn("action", F.lit("kept"))
        written = warehouse.append(name, rows)
    return union_all(
        [
            unchanged,
            written.join(updated_keys, keys, "left").fillna({"action": "inserted"}),
        ]
    )


def _write_and_quarantine(
    warehouse: Warehouse, name: str, candidates: DataFrame, write: Writer
) -> DataFrame:
    """Write the accepted candidate rows and quarantine the rejected ones."""
    rows = filter_accepted(candidates)
    if "team_id" in rows.columns:
        # Sort by team so that queries filtering on one team can skip most Parquet pages.
        rows = rows.sortWithinPartitions("team_id")
    written, _ = warehouse.together(
        lambda: write(warehouse, name, rows),
        lambda: quarantine_rows(warehouse, name, candidates),
    )
    return written


def merge_heroes(warehouse: Warehouse) -> DataFrame:
    """Upsert the staged heroes, plus any added later, into the hero dimension."""
    heroes = build_hero_candidates(warehouse.read("stg_heroes"))
    if not warehouse.is_blank("added_heroes"):
        added_heroes = build_hero_candidates(warehouse.read("added_heroes"))
        heroes = union_all([heroes, anti_join(added_heroes, heroes, "hero_id")])
    return _write_and_quarantine(warehouse, "dim_heroes", heroes, merge_into)


def add_players(warehouse: Warehouse, profiles: DataFrame) -> None:
    """Insert new players into the dimension. Existing players keep their original name."""
    existing = prefilter_history(warehouse.read("dim_players"), profiles, "account_id")
    warehouse.append(
        "dim_players", anti_join(player_rows(profiles), existing, "account_id")
    )


def _refresh_team_totals(warehouse: Warehouse) -> DataFrame:
    """Update the team totals incrementally, or recompute them if existing facts have changed."""
    checkpoint = warehouse.progress(_TEAM_TOTALS_MARKER)
    new_facts = warehouse.appended_since(TEAM_FACTS, checkpoint) if checkpoint else None
    if new_facts is None:
        totals = team_totals(warehouse.read(TEAM_FACTS))
    else:
        totals = team_totals(new_facts, warehouse.read("team_totals"))
    with warehouse.transaction():
        warehouse.record_progress(_TEAM_TOTALS_MARKER, warehouse.mark(TEAM_FACTS))
        return warehouse.replace("team_totals", totals)


def add_teams(warehouse: Warehouse, matches: DataFrame) -> None:
    """Insert new teams from the matches and refresh all team statistics from the team facts."""
    teams = warehouse.read("dim_teams").select("team_id", "team_name", "region")
    new_teams = build_team_rows(
        anti_join(get_distinct_team_ids(matches), teams, "team_id"),
        warehouse.read("stg_teams"),
    )
    totals = _refresh_team_totals(warehouse)
    warehouse.replace(
        "dim_teams", with_statistics_from_totals(union_all([teams, new_teams]), totals)
    )


def add_match_facts(warehouse: Warehouse, matches: DataFrame) -> None:
    """Append the match facts that have not been loaded yet."""
    existing = prefilter_history(warehouse.read("fact_matches"), matches, "match_id")
    warehouse.append(
        "fact_matches", anti_join(build_match_facts(matches), existing, "match_id")
    )


def add_team_facts(warehouse: Warehouse, matches: DataFrame) -> DataFrame:
    """Append and return team facts for matches that have none. Existing rows are never updated."""
    existing = prefilter_history(warehouse.read(TEAM_FACTS), matches, "match_id")
    candidates = find_pending_matches(build_team_fact_candidates(matches), existing)
    return _write_and_quarantine(warehouse, TEAM_FACTS, candidates, Warehouse.append)


def load_player_facts(
    warehouse: Warehouse, matches: DataFrame, write: Writer = put_into
) -> DataFrame:
    """Write the matches' player facts, and quarantine duplicate accounts and unknown heroes."""
    candidates = player_fact_candidates(matches, warehouse.read("dim_heroes"))
    return _write_and_quarantine(warehouse, PLAYER_FACTS, candidates, write)
