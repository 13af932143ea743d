"""DataFrame helpers shared across operators: document keys, materialization and row numbering."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.reuse import (
    broadcast_if_small,
    materialize,
    release_materialized,
)

DOC_KEY_TYPE = "struct<unnamed: boolean, id: bigint, text_hash: bigint>"

_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def doc_key() -> Column:
    """Build a non-null composite key from ``doc_id`` and ``text``.

    Keys sort by id with nulls last. Different texts with the same id are distinct documents, ordered
    by hash. Rows with the same id and text (treating null text as empty) are the same document.
    """
    key_fields = "doc_id IS NULL, CAST(doc_id AS bigint), xxhash64(ifnull(text, ''))"
    return F.expr(f"struct({key_fields})").cast(DOC_KEY_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key as ``doc`` and the ``text``, replacing null with an empty string."""
    return docs.select(doc_key().alias("doc"), F.expr("ifnull(text, '') AS text"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def materialize_compact(df: DataFrame) -> DataFrame:
    """Run ``materialize`` with zstd compression and clean up shuffle files after the write.

    Peak disk usage of a multi-step job is then that of its largest step, not the sum of all steps.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _LOW_DISK_CONF}
    try:
        for name, value in _LOW_DISK_CONF.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def number_rows_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return each row as the struct ``row`` with a consecutive 0-based ``number`` per non-null key.

    To avoid sorting a whole key in one task, rows are range-partitioned, numbered locally and offset
    by the key's row count in earlier partitions. Ties in ``order_by`` keep their input order.
    """
    indexed_df = materialize_compact(
        df.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("tie")
        )
    )
    sort_cols = [*(F.col("row")[name] for name in (key, *order_by)), "tie"]
    sorted_df = indexed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    positioned_df = materialize_compact(
        sorted_df.select(
            "row",
            sort_cols[0].alias("key"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    release_materialized(indexed_df)
    partition_stats_df = positioned_df.groupBy("key", "part").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("key").orderBy("part")
    ) - F.col("size")
    offsets_df = broadcast_if_small(
        partition_stats_df.select(
            "key", "part", (preceding_count - F.col("first")).alias("shift")
        )
    )
    return positioned_df.join(offsets_df, ["key", "part"]).selectExpr(
        "row", "place + shift AS number"
    )
