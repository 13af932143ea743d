"""Test that streaming results match batch results regardless of batching, ordering or failures."""

import json
import random
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from matchlake.cli import discover_jobs
from matchlake.plans.loads import full_warehouse_load
from matchlake.plans.streams import (
    stream_latest_profiles,
    stream_load_and_answer,
    stream_player_sessions,
    stream_warehouse_refresh,
)
from matchlake.streaming import increments
from matchlake.warehouse.schema import PLAYER_FACTS, STAR_SCHEMAS
from matchlake.warehouse.store import Warehouse
from matchlake.warehouse.versions import VersionLog
from tests.support.awkward import generate_edge_case_tables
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
)

# The tables that each job reads as a stream.
STREAMING_JOB_SOURCES = {
    "stream_warehouse_refresh": ["match_payloads"],
    "stream_load_and_answer": ["match_payloads"],
    "stream_team_standings": ["match_payloads"],
    "stream_latest_profiles": ["player_payloads"],
    "stream_listing_fulfilment": ["listing_payloads", "match_payloads"],
    "stream_daily_hero_picks": ["player_match_history"],
    "stream_sliding_win_rate": ["match_history"],
    "stream_player_sessions": ["player_match_history"],
}


@contextmanager
def crash_at_publish(monkeypatch, published: bool):
    """A made-up crash just before or just after an increment's changes become visible."""
    original_publish = VersionLog.publish

    def failing_publish(version_log, index):
        if published:
            original_publish(version_log, index)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(VersionLog, "publish", failing_publish)
        yield


@pytest.mark.parametrize("job", STREAMING_JOB_SOURCES)
def test_out_of_order_input_and_crashes_do_not_affect_results(
    spark, tmp_path, root, monkeypatch, job
):
    monkeypatch.setattr(increments, "MERGE_EVERY", 2)
    tables = generate_edge_case_tables()
    data_dir = write_tables(
        tmp_path, **tables | dict.fromkeys(STREAMING_JOB_SOURCES[job])
    )
    run_job = partial(discover_jobs()[job], spark, data_dir, root)

    def write_batch(batch_index: int) -> None:
        for name in STREAMING_JOB_SOURCES[job]:
            rows = random.Random(0).sample(tables[name], len(tables[name]))
            write_rows(
                tmp_path / f"{name}.parquet" / f"{batch_index}.parquet",
                name,
                rows[batch_index::3],
            )

    write_batch(0)
    assert_matches_definition(run_job(), job, data_dir)
    write_batch(1)
    with crash_at_publish(monkeypatch, published=True):
        run_job()
    write_batch(2)
    with crash_at_publish(monkeypatch, published=False):
        run_job()
    assert_matches_definition(run_job(), job, data_dir)


def test_earlier_fetch_replaces_all_rows_from_later_fetch(spark, tmp_path, root):
    data_dir = write_tables(
        tmp_path, match_payloads=None, known_heroes=[{"hero_id": 1}]
    )
    later_doc = match(1, make_player_entry(5), make_player_entry(6, hero_id=77))
    earlier_doc = match(1, make_player_entry(7))
    for batch_index, row in enumerate(
        [make_payload(9, later_doc), make_payload(2, earlier_doc)]
    ):
        write_rows(
            tmp_path / f"match_payloads.parquet/{batch_index}.parquet",
            "match_payloads",
            [row],
        )
        stream_warehouse_refresh(spark, data_dir, root)
    tables = Warehouse(spark, root).tables()
    assert collect_sorted(tables["stg_matches"], "fetch_id") == [(2,)]
    assert collect_sorted(tables[PLAYER_FACTS], "account_id") == [(7,)]
    assert tables["rejected_rows"].isEmpty()


def test_ingests_jsonl_files_incrementally(spark, tmp_path, root):
    for batch_id, name in [(2, "Renamed"), (1, "Original")]:
        path = tmp_path / f"player_payloads.jsonl/batch_id={batch_id}/part.jsonl"
        path.parent.mkdir(parents=True)
        path.write_text(json.dumps({"profile": {"account_id": 7, "personaname": name}}))
        profiles_df = stream_latest_profiles(spark, str(tmp_path), root)
    assert collect_sorted(profiles_df, "account_id", "player_name", "fetches") == [
        (7, "Renamed", 2)
    ]


def test_snapshot_is_replayed_exactly_once_in_multiple_micro_batches(
    spark, awkward_dir, root
):
    stream_player_sessions(spark, awkward_dir, root)
    assert Warehouse(spark, root).progress("stream:player_sessions") == 2
    rerun_df = stream_player_sessions(spark, awkward_dir, root)
    assert_matches_definition(rerun_df, "stream_player_sessions", awkward_dir)


def test_streamed_star_schema_matches_full_load_with_late_data(spark, tmp_path, root):
    data_dir = write_tables(
        tmp_path, match_payloads=None, hero_payloads=make_payloads([{"id": 1}])
    )
    initial_rows = [
        make_payload(
            9,
            match(
                1,
                make_player_entry(5),
                make_player_entry(6, personaname="in the copy"),
                dire_team_id=3,
            ),
        ),
        make_payload(
            3, match(2, make_player_entry(7, personaname="in the older match"))
        ),
        make_payload(4, match(0, make_player_entry(6, personaname="elsewhere"))),
    ]
    late_rows = [
        make_payload(1, match(1, make_player_entry(8))),
        make_payload(5, match(3, make_player_entry(7, personaname="newer"))),
    ]
    for batch_index, rows in enumerate([initial_rows, late_rows]):
        write_rows(
            tmp_path / f"match_payloads.parquet/{batch_index}.parquet",
            "match_payloads",
            rows,
        )
        stream_load_and_answer(spark, data_dir, root)
    full_warehouse_load(spark, data_dir, f"{root}-loaded")
    streamed = snapshot_warehouse(spark, root)
    loaded = snapshot_warehouse(spark, f"{root}-loaded")
    assert {name: streamed[name] for name in STAR_SCHEMAS} == {
        name: loaded[name] for name in STAR_SCHEMAS
    }


def test_small_profile_batch_writes_only_changed_rows(spark, tmp_path, root):
    data_dir = write_tables(tmp_path, player_payloads=None)
    rows = make_payloads(
        *[{"profile": {"account_id": 1 + i % 500}} for i in range(503)]
    )
    for batch_index, batch_rows in enumerate([rows[:500], rows[500:]]):
        write_rows(
            tmp_path / f"player_payloads.parquet/{batch_index}.parquet",
            "player_payloads",
            batch_rows,
        )
        assert stream_latest_profiles(spark, data_dir, root).count() == 500
    assert spark.read.parquet(f"{root}/latest_profiles/*").count() == 503
