"""Streaming file sources that read the input tables in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from matchlake.sources.json_lines import find_jsonl_dir, read_jsonl_payloads
from matchlake.sources.storage import Location, generate_unique_name
from matchlake.sources.tables import scan_table, table_path
from matchlake.warehouse.store import Warehouse

# Minimum number of micro-batches for a backlog, and maximum number of files per micro-batch.
MIN_INCREMENTS = 3
MAX_INCREMENT_FILES = 10_000

# Fewer payloads than this don't justify the overhead of a separate file and task.
_MIN_FILE_PAYLOADS = 2_000


def _get_files_per_trigger(df: DataFrame) -> int:
    return min(max(len(df.inputFiles()) // MIN_INCREMENTS, 1), MAX_INCREMENT_FILES)


def _copy_to_multiple_files(rows: DataFrame, folder: str) -> int:
    """Copy rows unchanged into several files and return the number of files per trigger."""
    rows.write.option("maxRecordsPerFile", rows.count() // MIN_INCREMENTS + 1).parquet(
        folder
    )
    return _get_files_per_trigger(
        rows.sparkSession.read.schema(rows.schema).parquet(folder)
    )


def _copy_by_batch(payloads: DataFrame, folder: str) -> int:
    """Like ``_copy_to_multiple_files``, but with one micro-batch per ``batch_id``, oldest first."""
    batch_sizes = dict(payloads.groupBy("batch_id").count().collect()) or {0: 0}
    num_cores = payloads.sparkSession.sparkContext.defaultParallelism
    files_per_batch = min(
        max(batch_sizes.values()) // _MIN_FILE_PAYLOADS + 1, num_cores
    )
    for batch_id in sorted(batch_sizes):
        batch_df = payloads.filter(F.col("batch_id") == batch_id)
        batch_df.repartition(files_per_batch).write.mode("append").parquet(folder)
    return files_per_batch


def _replay_snapshot(warehouse: Warehouse, snapshot: DataFrame, name: str) -> DataFrame:
    """Stream a table from a copy under the warehouse root, written once and reused on restart."""
    progress_key = f"replay:{name}:{','.join(snapshot.columns)}"
    if not warehouse.progress(progress_key):
        copy_fn = (
            _copy_by_batch
            if "batch_id" in snapshot.columns
            else _copy_to_multiple_files
        )
        replay_dir = f"replay/{generate_unique_name(name)}"
        warehouse.record_progress(
            progress_key,
            [replay_dir, copy_fn(snapshot, f"{warehouse.root}/{replay_dir}")],
        )
    replay_dir, files_per_trigger = warehouse.progress(progress_key)
    reader = _build_stream_reader(warehouse.spark, files_per_trigger).schema(
        snapshot.schema
    )
    return reader.parquet(f"{warehouse.root}/{replay_dir}")


def _build_stream_reader(
    spark: SparkSession, files_per_trigger: int
) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", files_per_trigger)


def read_stream(
    warehouse: Warehouse, data_dir: str, name: str, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Read an input table, or selected ``columns``, as a stream with its declared schema.

    A directory of Parquet or JSON Lines files is streamed in place, and later runs pick up newly
    added files. A single-file table is treated as a static snapshot and replayed.
    """
    spark = warehouse.spark
    static_df = scan_table(spark, data_dir, name)
    reader = _build_stream_reader(spark, _get_files_per_trigger(static_df))
    if jsonl_dir := find_jsonl_dir(spark, data_dir, name):
        return read_jsonl_payloads(reader, jsonl_dir, name).select(*columns)
    if Location(spark, table_path(data_dir, name)).is_folder():
        return (
            reader.schema(static_df.schema)
            .parquet(table_path(data_dir, name))
            .select(*columns)
        )
    return _replay_snapshot(warehouse, static_df.select(*columns), name)
