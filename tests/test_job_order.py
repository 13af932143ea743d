"""Test jobs against a warehouse already written by another job or an earlier run."""

import json

import pytest

from matchlake.cli import discover_jobs
from matchlake.operators.integrity import IntegrityError, validate_integrity
from matchlake.plans import extraction, quality, tables
from matchlake.plans.loads import (
    full_warehouse_load,
    incremental_warehouse_refresh,
    rebuild_warehouse,
    restate_revised_matches,
)
from matchlake.plans.staging import discover_teams
from matchlake.plans.streams import stream_warehouse_refresh
from matchlake.plans.upkeep import compact_warehouse, publish_monthly_player_facts
from matchlake.warehouse import steps
from matchlake.warehouse.schema import PLAYER_FACTS, STAR_SCHEMAS
from matchlake.warehouse.store import HistoryError, Warehouse
from tests.support.builders import (
    make_player_entry,
    match,
    make_payload,
    make_payloads,
    write_rows,
    write_tables,
)
from tests.support.checks import (
    assert_matches_definition,
    snapshot_warehouse,
    collect_sorted,
    submit_job_checks,
)

LANDING_TABLES = {
    "match_payloads": make_payloads(
        match(
            20,
            make_player_entry(6),
            make_player_entry(7, 128, hero_id=9),
            dire_team_id=3,
        )
    ),
    "listing_payloads": make_payloads(
        [{"match_id": i, "start_time": i} for i in (30, 20, 10)]
    ),
    "team_payloads": make_payloads({"team_id": 3, "name": "Third"}),
    "player_payloads": make_payloads(
        {"profile": {"account_id": 6, "profileurl": "made-up"}}
    ),
    "hero_payloads": make_payloads([{"id": 1}], [{"id": 1}, {"id": 9}]),
    "known_heroes": [{"hero_id": 1}],
}
HISTORY_TABLES = {
    "match_history": [
        {"match_id": 10, "start_time": 10, "radiant_team_id": 1, "dire_team_id": 2}
    ],
    "team_match_history": [
        {"match_id": 10, "team_id": team, "gold_earned": 8} for team in (1, 2)
    ],
    "player_match_history": [
        {"match_id": 10, "account_id": 5, "team_id": 2, "hero_id": 1}
    ],
    "known_players": [{"account_id": 5}],
    "known_teams": [
        {"team_id": 1, "team_name": "One"},
        {"team_id": 2, "team_name": "Two"},
    ],
}

# Jobs that by design build the star schema without the stored history, then the other writer jobs.
JOBS_WITHOUT_HISTORY = (
    """full_warehouse_load rebuild_warehouse resume_interrupted_load load_match_facts
    load_player_match_facts recover_new_hero_rows stream_warehouse_refresh stream_load_and_answer
    """.split()
)
JOBS_WITH_HISTORY = (
    """stage_heroes_once quarantine_match_payloads stage_new_matches stage_new_teams
    stage_new_players discover_players incremental_extract extract_and_load backfill_gaps
    backfill_warehouse restate_revised_matches load_hero_dimension load_player_dimension
    load_team_dimension update_team_statistics load_team_match_facts upsert_player_match_facts
    create_warehouse_tables cascade_deletes clear_deleted_references stream_team_standings
    stream_latest_profiles compact_warehouse""".split()
)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """Write one stored match and one landed match with a new team, a new hero and two new players."""
    return write_tables(
        tmp_path_factory.mktemp("landing"), **LANDING_TABLES, **HISTORY_TABLES
    )


@pytest.fixture(scope="module")
def refreshes(request, landing):
    def check_refresh_after_job(spark, job, root):
        discover_jobs()[job](spark, landing, root)
        if job in JOBS_WITHOUT_HISTORY:
            with pytest.raises(HistoryError, match="without the stored tables"):
                incremental_warehouse_refresh(spark, landing, root)
        else:
            teams_df = incremental_warehouse_refresh(spark, landing, root)
            assert_matches_definition(
                teams_df, "incremental_warehouse_refresh", landing
            )
            validate_integrity(Warehouse(spark, root).tables())

    return submit_job_checks(request, check_refresh_after_job)


@pytest.mark.parametrize("job", JOBS_WITHOUT_HISTORY + JOBS_WITH_HISTORY)
def test_refresh_after_any_job_includes_full_history_or_raises(refreshes, job):
    refreshes[job].result()


@pytest.mark.parametrize("as_lines", [False, True])
def test_late_file_in_completed_batch_is_loaded_exactly_once(
    spark, tmp_path, root, as_lines
):
    data_dir = write_tables(tmp_path, match_payloads=None)
    for match_id in (1, 2):
        if as_lines:
            (tmp_path / "match_payloads.jsonl").mkdir(exist_ok=True)
            (tmp_path / f"match_payloads.jsonl/{match_id}").write_text(
                json.dumps(match(match_id))
            )
        else:
            path = tmp_path / f"match_payloads.parquet/{match_id}.parquet"
            write_rows(
                path, "match_payloads", [make_payload(match_id, match(match_id))]
            )
        incremental_warehouse_refresh(spark, data_dir, root)
    warehouse = Warehouse(spark, root)
    assert collect_sorted(warehouse.read("fact_matches"), "match_id") == [(1,), (2,)]
    incremental_warehouse_refresh(spark, data_dir, root)
    assert Warehouse(spark, root).next_version == warehouse.next_version


@pytest.mark.parametrize(
    ("job", "option"),
    [
        (incremental_warehouse_refresh, "without_history"),
        (stream_warehouse_refresh, "dimensions"),
    ],
)
def test_later_run_backfills_dimensions_for_streamed_facts(
    spark, landing, root, job, option
):
    stream_warehouse_refresh(spark, landing, root)
    job(spark, landing, root, **{option: True})
    star_tables = Warehouse(spark, root).tables()
    assert collect_sorted(star_tables["dim_players"], "account_id") == [(6,), (7,)]
    assert collect_sorted(star_tables["dim_teams"], "team_name", "total_matches") == [
        ("Team 1", 1),
        ("Third", 1),
    ]


def test_rebuild_loads_full_profiles_and_preserves_recovered_rows(spark, landing, root):
    full_warehouse_load(spark, landing, root)
    for warehouse_root in (root, f"{root}-fresh"):
        rebuild_warehouse(spark, landing, warehouse_root)
    rebuilt = snapshot_warehouse(spark, root)
    fresh = snapshot_warehouse(spark, f"{root}-fresh")
    assert all(rebuilt[name] == fresh[name] for name in STAR_SCHEMAS)
    assert "made-up" in str(rebuilt["dim_players"])
    tables.recover_new_hero_rows(spark, landing, root)
    rebuild_warehouse(spark, landing, root)
    star_tables = Warehouse(spark, root).tables()
    assert collect_sorted(star_tables[PLAYER_FACTS], "account_id", "hero_id") == [
        (6, 1),
        (7, 9),
    ]
    assert star_tables["rejected_rows"].isEmpty()


def test_rebuild_drops_stored_matches_only_when_requested(spark, landing, root):
    tables.update_team_statistics(spark, landing, root)
    with pytest.raises(HistoryError):
        rebuild_warehouse(spark, landing, root)
    rebuild_warehouse(spark, landing, root, without_history=True)
    assert collect_sorted(Warehouse(spark, root).read("fact_matches"), "match_id") == [
        (20,)
    ]


def test_load_state_is_read_from_live_warehouse(spark, landing, root):
    assert collect_sorted(discover_teams(spark, landing, root), "team_id") == [(3,)]
    incremental_warehouse_refresh(spark, landing, root)
    assert collect_sorted(extraction.team_load_state(spark, landing, root)) == [
        (1, 2, 20, "incremental", 3)
    ]
    statuses = collect_sorted(
        extraction.listing_skip_report(spark, landing, root), "match_id", "status"
    )
    assert statuses == [(10, "Already exists"), (20, "Already exists"), (30, "New")]
    assert collect_sorted(
        extraction.select_oldest_first(spark, landing, root), "match_id"
    ) == [(30,)]
    assert collect_sorted(
        extraction.backfill_gaps(spark, landing, root), "match_id"
    ) == [(30,)]
    assert discover_teams(spark, landing, root).isEmpty()
    assert quality.late_arrival_report(spark, landing, root).isEmpty()
    published_df = publish_monthly_player_facts(spark, root)
    assert collect_sorted(published_df, "match_month", "player_rows") == [
        ("1970-01", 1),
        ("unknown", 1),
    ]


def test_later_batches_update_team_statistics_incrementally(
    spark, tmp_path, root, monkeypatch
):
    input_row_counts = []
    original_team_totals = steps.team_totals

    def spy_team_totals(facts, *args):
        input_row_counts.append(facts.count())
        return original_team_totals(facts, *args)

    monkeypatch.setattr(steps, "team_totals", spy_team_totals)
    payloads = [
        make_payload(i, match(i, make_player_entry(5, total_gold=i)), batch_id=i)
        for i in (1, 2, 3)
    ]
    data_dir = write_tables(tmp_path, match_payloads=payloads, **HISTORY_TABLES)
    teams_df = incremental_warehouse_refresh(spark, data_dir, root)
    assert collect_sorted(teams_df, "team_id", "total_matches", "avg_match_gold") == [
        (1, 4, 4),
        (2, 4, 2),
    ]
    assert input_row_counts == [4, 2, 2]


def test_reload_reports_newly_orphaned_facts(spark, landing, root, caplog):
    with pytest.raises(IntegrityError):
        tables.verify_match_reload(spark, landing, root, strict=True)
    assert collect_sorted(Warehouse(spark, root).read("fact_matches"), "match_id") == [
        (10,)
    ]
    assert collect_sorted(tables.verify_match_reload(spark, landing, root)) == [
        (10, "new_orphan", 2, 1, False),
        (20, "added", 0, 0, True),
    ]
    assert (
        "'orphaned_facts': 3, 'newly_orphaned_facts': 3, 'pending_matches': 1"
        in caplog.text
    )


def test_refresh_reports_injected_orphan_row(spark, landing, root, monkeypatch, caplog):
    monkeypatch.setattr(steps, "add_players", lambda warehouse, profiles: None)
    with pytest.raises(IntegrityError):
        incremental_warehouse_refresh(spark, landing, root, strict=True)
    assert collect_sorted(Warehouse(spark, root).read("fact_matches"), "match_id") == [
        (10,)
    ]
    caplog.clear()
    incremental_warehouse_refresh(spark, landing, root)
    assert "{'fact_player_match_stats.account_id': 1}" in caplog.text


def test_restatement_reassigns_match_to_new_team_and_player(spark, tmp_path, root):
    revised_match = match(
        10, make_player_entry(6, 128, total_gold=50), dire_team_id=3, duration=60
    )
    landing_tables = LANDING_TABLES | {
        "match_payloads": make_payloads(match(10), revised_match, "{", match(11))
    }
    data_dir = write_tables(tmp_path, **landing_tables, **HISTORY_TABLES)
    assert collect_sorted(restate_revised_matches(spark, data_dir, root)) == [
        (1, "One", 1, 1, 0, 0, 0, 0, 1, 60),
        (2, "Two", None, None, None, None, 0, 0, 0, 0),
        (3, "Third", 1, 0, 1, 50, 1, 50, 1, 60),
    ]
    assert collect_sorted(Warehouse(spark, root).read("stg_matches"), "fetch_id") == [
        (2,)
    ]
    assert set(
        collect_sorted(
            quality.resent_match_conflicts(spark, data_dir, root), "fetch_id"
        )
    ) == {(1,)}


def test_compaction_preserves_rows_and_is_idempotent(spark, landing, root):
    incremental_warehouse_refresh(spark, landing, root)
    before = snapshot_warehouse(spark, root)
    compact_warehouse(spark, landing, root)
    compacted = Warehouse(spark, root)
    assert (
        all(map(compacted.is_compact, STAR_SCHEMAS))
        and snapshot_warehouse(spark, root) == before
    )
    compact_warehouse(spark, landing, root)
    assert Warehouse(spark, root).next_version == compacted.next_version
