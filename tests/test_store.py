"""Tests for the warehouse's atomic multi-table transactions and immutable files."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from matchlake.sources.storage import get_checkpoint_dir
from matchlake.warehouse import store
from matchlake.warehouse.store import Warehouse, open_warehouse
from tests.support.checks import get_file_mtimes


@pytest.fixture
def warehouse(spark, root):
    instance = Warehouse(spark, root)
    instance.declare(
        {"numbers": {"id": "bigint"}, "small": {"id": "int", "note": "string"}}
    )
    instance.append("numbers", spark.range(0, 6, numPartitions=3))
    return instance


def ids(warehouse, table_name="numbers"):
    """Return a table's sorted IDs, reopening the warehouse so that only committed data is read."""
    reopened = Warehouse(warehouse.spark, warehouse.root)
    return sorted(row.id for row in reopened.read(table_name).collect())


def test_table_can_be_overwritten_by_query_that_reads_it(warehouse):
    original_df = warehouse.read("numbers")
    warehouse.replace("numbers", original_df.filter("id > 3"))
    assert ids(warehouse) == [4, 5]
    assert original_df.count() == 6


def test_transaction_changes_are_isolated_until_commit(spark, warehouse):
    with warehouse.transaction():
        warehouse.replace("numbers", spark.range(1))
        assert warehouse.read("numbers").count() == 1
        assert len(ids(warehouse)) == 6
    assert ids(warehouse) == [0]


def test_failed_step_rolls_back_transaction(spark, warehouse):
    failing_df = spark.range(3).selectExpr(
        "if(id < 2, id, raise_error('made-up failure')) AS id"
    )
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        warehouse.together(
            lambda: warehouse.append("small", spark.range(1)),
            lambda: warehouse.record_progress("job", 1),
            lambda: warehouse.replace("numbers", failing_df),
        )
    assert (ids(warehouse), ids(warehouse, "small")) == (list(range(6)), [])
    assert (warehouse.read("numbers").count(), warehouse.progress("job")) == (6, None)


def test_conflicting_concurrent_write_is_rejected(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        concurrent_writer.append("numbers", spark.range(10, 12))
    assert ids(warehouse) == [0]


def test_redeclare_and_empty_append_create_no_new_version(spark, warehouse):
    version = warehouse.next_version
    warehouse.declare({"numbers": {"other": "string"}})
    warehouse.append("numbers", spark.range(0))
    assert (warehouse.next_version, len(ids(warehouse))) == (version, 6)


def test_remove_rewrites_only_affected_files(spark, warehouse):
    mtimes_before = get_file_mtimes(warehouse.root)
    warehouse.remove("numbers", spark.range(2, 3))
    mtimes_after = get_file_mtimes(warehouse.root)
    new_files = [
        path
        for path in mtimes_after.keys() - mtimes_before
        if path.endswith(".parquet")
    ]
    assert ids(warehouse) == [0, 1, 3, 4, 5]
    assert pq.read_table(new_files)["id"].to_pylist() == [3]
    assert mtimes_before.items() <= mtimes_after.items()


def test_remove_rewrites_table_when_many_files_are_affected(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(store, "MAX_RETIRED_FILES", 1)
    warehouse.remove("numbers", spark.range(0, 6, 2))
    assert ids(warehouse) == [1, 3, 5]


def test_int_column_widening_keeps_existing_rows_readable(spark, warehouse):
    warehouse.append("small", spark.sql("SELECT 1 AS id"))
    assert warehouse.read("small").dtypes == [("id", "int"), ("note", "string")]
    warehouse.append("small", spark.range(2**40, 2**40 + 1))
    assert ids(warehouse, "small") == [1, 2**40]


def test_append_routed_writes_to_multiple_tables(spark, warehouse):
    df = spark.range(10, 14).selectExpr("id", "id < 11 AS is_low")
    warehouse.append_routed(df, "is_low", {"true": "small", "false": "numbers"})
    assert (ids(warehouse, "small"), ids(warehouse)[6:]) == ([10], [11, 12, 13])


def test_only_replaced_folders_are_stale(spark, warehouse):
    (original_dir,) = Path(warehouse.root, "numbers").iterdir()
    warehouse.append_routed(
        spark.range(1).withColumn("to", F.lit("s")), "to", {"s": "small"}
    )
    assert warehouse.stale_folders() == []
    warehouse.replace("numbers", spark.range(1))
    assert warehouse.stale_folders() == [str(original_dir)]


def test_open_warehouse_raises_on_missing_data_dir(spark, root, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_warehouse(spark, root, str(tmp_path / "nowhere"))


def test_checkpoint_dir_must_be_configured_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
