"""Extraction run that stages the matches selected from the listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.dimensions import find_missing_teams, with_name_key_flags
from matchlake.operators.reuse import materialize, materialize_with_count
from matchlake.schemas import columns
from matchlake.sources.documents import parse_unique_documents, filter_payloads_by_key
from matchlake.sources.layouts import MATCH, TEAM
from matchlake.warehouse.staging import (
    stage_discovered_players,
    stage_documents,
    stage_heroes,
)
from matchlake.warehouse.store import Warehouse

EXTRACT_REPORT_SCHEMA = columns(
    "team_id bigint, match_id bigint, pick int, start_time bigint, fetch_id bigint, status string"
)


def stage_selected_matches(
    warehouse: Warehouse,
    selected: DataFrame,
    match_payloads: DataFrame,
    team_payloads: DataFrame,
    hero_payloads: DataFrame,
    oldest_first: bool = False,
) -> DataFrame:
    """Stage the selected matches, their new players and teams, and the heroes if not yet staged.

    Returns the run report, which is also saved as the ``last_extract`` table. Each selected match
    has status ``staged``, or ``missing`` if no valid document has landed for it. Nothing is staged
    if the selection is empty.
    """
    selected, selected_count = materialize_with_count(selected)
    matches = materialize(
        parse_unique_documents(
            filter_payloads_by_key(match_payloads, MATCH, selected), MATCH
        )
    )
    new_teams = find_missing_teams(matches, warehouse.read("dim_teams"))

    def stage_teams() -> None:
        teams = parse_unique_documents(
            filter_payloads_by_key(team_payloads, TEAM, new_teams), TEAM
        )
        stage_documents(warehouse, teams, TEAM)

    status = F.when(F.isnull("fetch_id"), "missing").otherwise("staged")
    report = selected.join(matches.select("match_id", "fetch_id"), "match_id", "left")
    with warehouse.transaction():
        if selected_count:
            warehouse.together(
                lambda: stage_documents(warehouse, matches, MATCH),
                lambda: stage_discovered_players(
                    warehouse, with_name_key_flags(matches), oldest_first
                ),
                stage_teams,
                lambda: stage_heroes(warehouse, hero_payloads),
            )
        warehouse.declare({"last_extract": EXTRACT_REPORT_SCHEMA})
        return warehouse.replace(
            "last_extract",
            report.withColumn("status", status).select(*EXTRACT_REPORT_SCHEMA),
        )
