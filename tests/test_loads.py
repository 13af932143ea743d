"""Tests for the output, idempotency and failure recovery of the warehouse write jobs.

The malformed payloads and the failures in these tests are synthetic.
"""

import json

import pytest

from matchlake.cli import discover_jobs
from matchlake.operators import keys
from matchlake.operators.integrity import (
    IntegrityError,
    find_orphans,
    validate_integrity,
)
from matchlake.plans.loads import full_warehouse_load, rebuild_warehouse
from matchlake.plans.staging import quarantine_match_payloads
from matchlake.plans.tables import (
    load_player_match_facts,
    load_team_dimension,
    recover_new_hero_rows,
)
from matchlake.plans.upkeep import cascade_deletes, create_warehouse_tables
from matchlake.sources.tables import read_table
from matchlake.warehouse import loads, steps
from matchlake.warehouse.quarantine import RejectedPayloadError
from matchlake.warehouse.reports import count_rows_per_batch
from matchlake.warehouse.schema import (
    PLAYER_FACTS,
    STAGING_SCHEMAS,
    STAR_SCHEMAS,
    STORED_TABLE_NAMES,
    TEAM_FACTS,
)
from matchlake.warehouse.store import Warehouse, open_warehouse
from matchlake.warehouse.stored import read_stored_star
from tests.support.builders import (
    make_player_entry,
    match,
    make_payload,
    make_payloads,
    write_tables,
)
from tests.support.checks import (
    assert_matches_definition,
    snapshot_warehouse,
    get_file_mtimes,
    collect_sorted,
    submit_job_checks,
)

HEROES = [{"id": 1, "localized_name": "One"}]


@pytest.fixture
def landing(tmp_path):
    """Two batches with a resent match, malformed JSON, a duplicate account and one team on both sides."""
    return write_tables(
        tmp_path,
        match_payloads=[
            make_payload(
                1,
                match(
                    10,
                    make_player_entry(1, kills=1),
                    make_player_entry(1, 128, kills=2),
                    make_player_entry(2, hero_id=9),
                ),
            ),
            make_payload(2, '{"match_id": 11, "pla'),
            make_payload(3, match(10, make_player_entry(3)), batch_id=2),
            make_payload(
                4,
                match(
                    11, make_player_entry(1), make_player_entry(4, 128), dire_team_id=1
                ),
                batch_id=2,
            ),
            make_payload(5, match(12, duration=1.5), batch_id=2),
        ],
        team_payloads=make_payloads({"team_id": 1, "name": "First"}, {"team_id": "x"}),
        player_payloads=make_payloads(
            {"profile": {"account_id": 4, "loccountrycode": "SE"}}
        ),
        hero_payloads=make_payloads([*HEROES, {"id": "tba"}], [*HEROES, {"id": 9}]),
        known_heroes=[{"hero_id": 1, "hero_name": "Stored"}],
    )


@pytest.fixture(scope="module")
def second_runs(request, awkward_dir):
    def assert_idempotent(spark, job, root):
        input_mtimes = get_file_mtimes(awkward_dir)
        discover_jobs()[job](spark, awkward_dir, root)
        first_snapshot = snapshot_warehouse(spark, root)
        discover_jobs()[job](spark, awkward_dir, root)
        assert first_snapshot and snapshot_warehouse(spark, root) == first_snapshot
        assert get_file_mtimes(awkward_dir) == input_mtimes

    return submit_job_checks(request, assert_idempotent)


@pytest.mark.parametrize(
    "job",
    [
        "full_warehouse_load",
        "incremental_extract",
        "incremental_warehouse_refresh",
        "stage_new_matches",
        "stage_new_teams",
        "stage_new_players",
        "stage_heroes_once",
        "discover_players",
        "quarantine_match_payloads",
        "load_hero_dimension",
        "load_player_dimension",
        "load_team_dimension",
        "load_match_facts",
        "load_team_match_facts",
        "upsert_player_match_facts",
        "recover_new_hero_rows",
        "create_warehouse_tables",
        "cascade_deletes",
        "backfill_warehouse",
        "restate_revised_matches",
    ],
)
def test_job_is_idempotent(second_runs, job):
    second_runs[job].result()


def test_full_load_stages_and_quarantines_raw_json_unchanged(spark, landing, root):
    full_warehouse_load(spark, landing, root)
    tables = Warehouse(spark, root).tables()
    raw_json_by_fetch_id = dict(
        collect_sorted(
            read_table(spark, landing, "match_payloads"), "fetch_id", "raw_json"
        )
    )
    staged_rows = collect_sorted(tables["stg_matches"], "fetch_id", "raw_json")
    assert staged_rows == [(1, raw_json_by_fetch_id[1]), (4, raw_json_by_fetch_id[4])]
    assert collect_sorted(
        tables["rejected_payloads"], "source", "reason", "raw_json"
    ) == [
        ("match", "bad_value", raw_json_by_fetch_id[5]),
        ("match", "not_object", raw_json_by_fetch_id[2]),
        ("team", "bad_value", '{"team_id": "x"}'),
    ]
    assert collect_sorted(tables["rejected_rows"].drop("row_json")) == [
        ("dim_heroes", 1, 2, "bad_value"),
        (PLAYER_FACTS, 1, 2, "repeated_account"),
        (PLAYER_FACTS, 1, 3, "unknown_hero"),
        (TEAM_FACTS, 4, 2, "team_on_both_sides"),
    ]
    profile = json.loads(
        tables["stg_players"].filter("account_id = 2").first().raw_json
    )
    assert profile == {
        "profile": {"account_id": 2, "personaname": "Unknown", "name": "Unknown"}
    }


@pytest.mark.parametrize("job", [full_warehouse_load, quarantine_match_payloads])
def test_strict_mode_fails_without_publishing(spark, landing, root, job):
    with pytest.raises(RejectedPayloadError):
        job(spark, landing, root, strict=True)
    assert snapshot_warehouse(spark, root) == {}


def test_load_violating_referential_integrity_is_not_published(
    spark, landing, root, monkeypatch
):
    monkeypatch.setattr(steps, "add_players", lambda warehouse, profiles: None)
    with pytest.raises(IntegrityError, match="fact_player_match_stats.account_id"):
        full_warehouse_load(spark, landing, root)
    assert not snapshot_warehouse(spark, root).keys() & STAR_SCHEMAS.keys()


def test_rebuild_loads_player_profiles_and_restores_star_schema_from_staging(
    spark, landing, root
):
    rebuild_warehouse(spark, landing, root)
    warehouse = Warehouse(spark, root)
    countries = collect_sorted(
        warehouse.read("dim_players"), "account_id", "country_code"
    )
    assert countries == [(1, None), (2, None), (4, "SE")]
    initial_snapshot = snapshot_warehouse(spark, root)
    warehouse.append("fact_matches", spark.sql("SELECT 99L AS match_id"))
    rebuild_warehouse(spark, landing, root)
    assert snapshot_warehouse(spark, root) == initial_snapshot


def test_crash_between_fact_writes_causes_no_data_loss_or_duplicates(
    spark, landing, root, monkeypatch
):
    def simulate_crash(warehouse, matches):
        raise OSError("lost the cluster")

    payloads_df = read_table(spark, landing, "match_payloads")
    warehouse = open_warehouse(spark, root, landing)
    loads.load_batches(warehouse, payloads_df.filter("batch_id = 1"))
    first_batch_mtimes = get_file_mtimes(root)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(steps, "load_player_facts", simulate_crash)
        loads.load_batches(warehouse, payloads_df)

    reopened = Warehouse(spark, root)
    assert collect_sorted(reopened.read("stg_matches"), "match_id") == [(10,), (11,)]
    assert collect_sorted(reopened.read("fact_matches"), "match_id") == [(10,)]
    assert collect_sorted(reopened.read("dim_teams"), "team_id", "total_matches") == [
        (1, 1),
        (2, 1),
    ]
    assert list(loads.find_pending_batches(reopened, payloads_df)) == [2]
    loads.load_batches(reopened, payloads_df)
    assert_matches_definition(
        count_rows_per_batch(reopened, payloads_df), "resume_interrupted_load", landing
    )
    assert collect_sorted(reopened.read("dim_teams"), "team_id", "total_matches") == [
        (1, 2),
        (2, 1),
    ]
    assert first_batch_mtimes.items() <= get_file_mtimes(root).items()
    validate_integrity(reopened.tables())


def test_team_upsert_preserves_statistics(spark, tmp_path, root):
    data_dir = write_tables(
        tmp_path,
        match_payloads=make_payloads(match(5)),
        team_payloads=make_payloads({"team_id": 1, "name": "Renamed"}),
        known_teams=[{"team_id": 1, "team_name": "Old", "region": "north"}],
        team_match_history=[
            {
                "match_id": i,
                "team_id": 1,
                "total_kills": 2 + (i < 99),
                "total_deaths": 0,
            }
            for i in range(200)
        ],
    )
    load_team_dimension(spark, data_dir, root)
    columns = "team_id", "team_name", "region", "avg_match_kills", "avg_match_kda"
    assert collect_sorted(Warehouse(spark, root).read("dim_teams"), *columns) == [
        (1, "Renamed", "unknown", 3, 2.5),
        (2, "Team 2", "unknown", None, None),
    ]


def test_recovered_rows_match_facts_loaded_with_known_hero(spark, tmp_path, root):
    player_stats = {"kills": 3, "deaths": 8, "assists": 10, "item_2": 7}
    tables = {
        "match_payloads": make_payloads(
            match(
                1,
                make_player_entry(5, 128, 9, **player_stats),
                make_player_entry(6, hero_id=77),
            )
        ),
        "hero_payloads": make_payloads([*HEROES, {"id": 9, "localized_name": "Nine"}]),
    }
    unknown_hero_dir = write_tables(
        tmp_path / "before", **tables, known_heroes=[{"hero_id": 1}]
    )
    known_hero_dir = write_tables(
        tmp_path / "after", **tables, known_heroes=[{"hero_id": 9}]
    )
    recover_new_hero_rows(spark, unknown_hero_dir, root)
    output_tables = Warehouse(spark, root).tables()
    expected_df = load_player_match_facts(spark, known_hero_dir)
    assert (
        collect_sorted(output_tables[PLAYER_FACTS], *expected_df.columns)
        == collect_sorted(expected_df)
        != []
    )
    assert collect_sorted(output_tables["dim_heroes"], "hero_id", "hero_name") == [
        (1, None),
        (9, "Nine"),
    ]
    assert collect_sorted(
        output_tables["rejected_rows"], "list_position", "reason"
    ) == [(2, "unknown_hero")]


def test_cascade_deletes_create_no_new_orphans(spark, awkward_dir, root):
    cascade_deletes(spark, awkward_dir, root)
    columns = "child_table", "child_column", "missing_id"
    existing_orphans = collect_sorted(
        find_orphans(read_stored_star(spark, awkward_dir)), *columns
    )
    assert set(
        collect_sorted(find_orphans(Warehouse(spark, root).tables()), *columns)
    ) <= set(existing_orphans)


def test_cascade_deletes_update_team_statistics(spark, tmp_path, root):
    data_dir = write_tables(
        tmp_path,
        known_teams=[{"team_id": 1}],
        match_history=[{"match_id": 5}, {"match_id": 6}],
        team_match_history=[
            {"match_id": i, "team_id": 1, "win_flag": i == 5} for i in (5, 6)
        ],
        delete_requests=[{"request_id": 1, "match_id": 5}],
    )
    cascade_deletes(spark, data_dir, root)
    teams_df = Warehouse(spark, root).read("dim_teams")
    assert collect_sorted(teams_df, "total_matches", "win_count", "loss_count") == [
        (1, 0, 1)
    ]


def test_imported_tables_preserve_source_columns_and_are_queryable_with_sql(
    spark, awkward_dir, root
):
    create_warehouse_tables(spark, awkward_dir, root)
    catalog_tables = {row.tableName for row in spark.sql("SHOW TABLES").collect()}
    assert catalog_tables >= {*STAGING_SCHEMAS, *STAR_SCHEMAS}
    for name, stored_name in STORED_TABLE_NAMES.items():
        stored_df = read_table(spark, awkward_dir, stored_name)
        catalog_dtypes = collect_sorted(
            spark.sql(f"DESCRIBE {name}"), "col_name", "data_type"
        )
        assert set(catalog_dtypes) >= set(stored_df.dtypes)
        assert collect_sorted(spark.table(name), *stored_df.columns) == collect_sorted(
            stored_df
        )
