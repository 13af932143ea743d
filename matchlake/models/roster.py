"""Helpers for models that represent accounts as vectors with one dimension per hero."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.kernels import Batches, split_batches

# Maximum number of heroes for an in-memory matrix. The real roster is far smaller and doesn't grow
# with the number of matches. If invalid ids exceed the limit, the same model is fitted with joins.
MAX_ROSTER = 1_000

_BLOCK_ROWS = 4_096


def collect_roster(picks: DataFrame) -> np.ndarray | None:
    """Return the sorted distinct hero ids, or None if there are more than ``MAX_ROSTER``."""
    heroes = picks.select("hero_id").distinct().orderBy("hero_id").take(MAX_ROSTER + 1)
    if len(heroes) > MAX_ROSTER:
        return None
    return np.array([hero.hero_id for hero in heroes], dtype=np.int64)


def build_hero_pools(picks: DataFrame, weight: Column) -> DataFrame:
    """Aggregate picks per account into ``games`` and parallel ``heroes`` and ``weights`` arrays."""
    pool = F.collect_list(F.struct("hero_id", weight.cast("double").alias("weight")))
    return (
        picks.groupBy("account_id")
        .agg(F.sum("picks").alias("games"), pool.alias("pool"))
        .selectExpr(
            "account_id", "games", "pool.hero_id AS heroes", "pool.weight AS weights"
        )
    )


def sum_blocks(
    df: DataFrame, block_fn: Callable[[pa.RecordBatch], np.ndarray], length: int
) -> np.ndarray:
    """Sum the vectors ``block_fn`` returns for each block of rows, pre-aggregating by partition."""

    def sum_partition(batches: Batches) -> Batches:
        total = sum(
            map(block_fn, split_batches(batches, _BLOCK_ROWS)), np.zeros(length)
        )
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(
        sums["cell"].to_numpy(), sums["value"].to_numpy(), minlength=length
    )
