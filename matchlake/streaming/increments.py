"""Helpers for writing a file stream to the warehouse with exactly-once semantics.

Spark may replay a micro-batch (increment) after a failure. Each micro-batch's id is committed in
the same transaction as its rows, so replays are detected and skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchlake.operators.merge import union_all
from matchlake.operators.reuse import scratch_step
from matchlake.warehouse.store import Warehouse

# Number of micro-batches between compactions of a table of partial aggregates.
MERGE_EVERY = 32

Transform = Callable[[DataFrame], DataFrame]


def _start_query(
    writer: DataStreamWriter, spark: SparkSession, partitions: int | None
) -> StreamingQuery:
    """Start a streaming query. Its shuffle partition count is fixed permanently on first start."""
    if partitions is None:
        return writer.start()
    conf_key = "spark.sql.shuffle.partitions"
    original_partitions = spark.conf.get(conf_key)
    spark.conf.set(conf_key, partitions)
    try:
        return writer.start()
    finally:
        spark.conf.set(conf_key, original_partitions)


def run_available_increments(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[DataFrame, int], None],
    state_partitions: int | None = None,
) -> None:
    """Process each micro-batch that ``job`` hasn't committed, until all available data is read."""

    def process_batch_once(batch_df: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id <= warehouse.progress(f"stream:{job}", -1):
            # A stateful query only commits its state if the micro-batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_step(), warehouse.transaction():
            process_batch(batch_df, micro_batch_id)
            warehouse.record_progress(f"stream:{job}", micro_batch_id)

    query = _start_query(
        stream.writeStream.foreachBatch(process_batch_once)
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{job}")
        .trigger(availableNow=True),
        stream.sparkSession,
        state_partitions,
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_summary(
    warehouse: Warehouse,
    table: str,
    summary: DataFrame,
    merge: Transform,
    micro_batch_id: int,
) -> None:
    """Append a micro-batch's summary, compacting the table every ``MERGE_EVERY`` micro-batches."""
    if (micro_batch_id + 1) % MERGE_EVERY:
        warehouse.append(table, summary)
    else:
        warehouse.replace(table, merge(union_all([warehouse.read(table), summary])))


def aggregate_incrementally(
    stream: DataFrame,
    warehouse: Warehouse,
    table: str,
    merge: Transform,
    summarize: Transform = lambda batch_df: batch_df,
    state_partitions: int | None = None,
) -> DataFrame:
    """Store each micro-batch's partial aggregate in ``table`` and return the merged result.

    ``merge`` must be associative and commutative, which allows late data without a watermark.
    The cost of a micro-batch is proportional to its own size, except when the table is
    compacted.
    """
    warehouse.declare({table: dict(summarize(stream).dtypes)})

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        append_summary(warehouse, table, summarize(batch_df), merge, micro_batch_id)

    run_available_increments(stream, warehouse, table, process_batch, state_partitions)
    return merge(warehouse.read(table))
