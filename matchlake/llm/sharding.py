"""Sharding with jump consistent hashing (Lamping and Veach, 2014), which needs no hash ring."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.rows import number_rows_per_key

# The multiplier of the published algorithm's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key, in about ln(num_shards) iterations per key."""
    states = keys.copy()
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        states = states * _LCG_MULTIPLIER + 1
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((states >> 33) + 1)
        )
        in_range = next_shards < num_shards
        states = states[in_range]
        active_indices = active_indices[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Map a key of any type to a shard from 0 to ``num_shards - 1``. All null keys share a shard.

    Adding a shard moves one in ``num_shards + 1`` keys to it and leaves the rest in place.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(F.xxhash64(key))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive 0-based position in the shard by key.

    Rows with equal or null keys share a shard and take consecutive slots, nulls first. Existing
    ``shard`` and ``slot`` columns are replaced, and other columns are preserved. Empty input
    produces empty output.
    """
    sharded_df = df.drop("slot").withColumn("shard", shard_for_key(key, num_shards))
    return number_rows_per_key(sharded_df, "shard", [key]).selectExpr(
        "row.*", "number AS slot"
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet to a new directory partitioned by ``shard``. Large shards span several files."""
    sharded_df = df.withColumn("shard", shard_for_key(key, num_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
