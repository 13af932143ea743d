"""Test scheduled extraction runs, which select matches from the listings."""

import pytest

from matchlake.operators.integrity import validate_integrity
from matchlake.plans.extraction import (
    backfill_gaps,
    extract_and_load,
    incremental_extract,
    team_load_state,
)
from matchlake.schemas import STORED_SCHEMAS
from matchlake.warehouse.schema import TEAM_FACTS
from matchlake.warehouse.store import Warehouse
from tests.support.builders import make_player_entry, match, make_payloads, write_tables
from tests.support.checks import snapshot_warehouse, collect_sorted


@pytest.fixture
def landing(tmp_path):
    """Write landing data with no stored tables.

    Team 1's listing contains matches 5 to 1, and every match except 2 has a payload.
    """
    return write_tables(
        tmp_path,
        **dict.fromkeys(STORED_SCHEMAS),
        listing_payloads=make_payloads(
            [{"match_id": i, "start_time": i} for i in (5, 4, 3, 2, 1)]
        ),
        match_payloads=make_payloads(
            *[match(i, make_player_entry(i), dire_team_id=10 + i) for i in (1, 3, 4, 5)]
        ),
        team_payloads=make_payloads(
            *[{"team_id": i, "name": f"T{i}"} for i in (1, 11, 15)]
        ),
        hero_payloads=make_payloads([{"id": 1}]),
    )


def read_table_keys(spark, root, table_name, key_column):
    return [
        value
        for (value,) in collect_sorted(
            Warehouse(spark, root).read(table_name), key_column
        )
    ]


def test_missing_match_table_triggers_initial_load(spark, landing):
    assert collect_sorted(team_load_state(spark, landing)) == [(1, 0, 0, "initial", 50)]


def test_extraction_stages_only_data_for_selected_matches(spark, landing, root):
    report_df = incremental_extract(
        spark, landing, root, match_limit=2, oldest_first=True
    )
    assert collect_sorted(report_df, "pick", "match_id", "status") == [
        (1, 1, "staged"),
        (2, 2, "missing"),
    ]
    assert read_table_keys(spark, root, "stg_matches", "match_id") == [1]
    assert read_table_keys(spark, root, "stg_players", "account_id") == [1]
    assert read_table_keys(spark, root, "stg_teams", "team_id") == [1, 11]
    assert read_table_keys(spark, root, "stg_heroes", "list_position") == [1]


def test_empty_selection_stages_nothing(spark, landing, root):
    assert incremental_extract(spark, landing, root, team_id=99).isEmpty()
    assert not any(snapshot_warehouse(spark, root).values())


def test_oldest_first_runs_load_matches_chronologically(spark, landing, root):
    for expected_ids in ([1, 3], [1, 3, 4, 5]):
        row_counts = dict(
            extract_and_load(spark, landing, root, None, 3, oldest_first=True).collect()
        )
        assert read_table_keys(spark, root, "fact_matches", "match_id") == expected_ids
        assert (row_counts[TEAM_FACTS], row_counts["dim_teams"]) == (
            2 * len(expected_ids),
            1 + len(expected_ids),
        )
    validate_integrity(Warehouse(spark, root).tables())


def test_only_backfill_selects_matches_skipped_by_newest_first_run(
    spark, landing, root
):
    extract_and_load(spark, landing, root, match_limit=2)
    assert incremental_extract(spark, landing, root).isEmpty()
    backfill_df = incremental_extract(spark, landing, root, backfill=True)
    assert collect_sorted(backfill_df, "pick", "match_id") == [(1, 3), (2, 2), (3, 1)]


def test_matches_without_payload_are_added_to_retry_list(spark, landing, root):
    backfill_gaps(spark, landing, root)
    assert read_table_keys(spark, root, "retry_list", "match_id") == [2]
