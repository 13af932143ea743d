"""Ranking, deduplication and filtering by key.

Filtering on ``row_number`` lets Spark apply the per-group limit in each task before the shuffle,
so the ranking operators tolerate heavily skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.reuse import materialize_with_metrics

Order = Sequence[Column | str]

# Minimum file count at which a table is worth prefiltering before it is joined with a batch.
LARGE_HISTORY_FILES = 64

# Prefilter limits: the number of ranges covering a batch's keys, the number of buckets used to
# find those ranges, and the size of the key bitmap in 64-bit words.
_MAX_KEY_RANGES = 32
_KEY_BUCKETS = 4_096
_BITMAP_WORDS = 2**21


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {n}")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row in ``order``."""
    return first_per_key(df, keys, [F.desc(column) for column in order])


def top_n_rows(df: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading ``place`` rank, computed after the limit."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("place"), "*")


def anti_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is not in ``other``."""
    return df.join(other.selectExpr(*keys), list(keys), "left_anti")


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is in ``other``."""
    return df.join(other.selectExpr(*keys), list(keys), "left_semi")


def _compute_key_ranges(keys_df: DataFrame, key_span: int) -> list[tuple[int, int]]:
    """Return a bounded number of ranges that cover every ``key``, split at the widest gaps."""
    buckets = keys_df.groupBy(
        F.shiftright("key", (key_span // _KEY_BUCKETS).bit_length())
    )
    _, lows, highs = zip(*sorted(buckets.agg(F.min("key"), F.max("key")).collect()))
    indices_by_gap = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])
    splits = [0, *sorted(indices_by_gap[: _MAX_KEY_RANGES - 1]), len(lows)]
    return [(lows[start], highs[end - 1]) for start, end in zip(splits, splits[1:])]


def prefilter_history(history: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Drop most history rows that can't match the batch, without shuffling the history.

    Files are written in load order and are therefore clustered by id, so range predicates on the
    batch's keys enable data skipping. The remaining rows pass through a Bloom-style bitmap filter
    whose size is bounded regardless of batch size. A history with few files is returned unchanged.
    """
    if len(history.inputFiles()) < LARGE_HISTORY_FILES:
        return history
    keys_df, bounds = materialize_with_metrics(
        batch.selectExpr(f"{key} AS key").dropna(), low="min(key)", high="max(key)"
    )
    if bounds["low"] is None:
        return history.limit(0)
    ranges = _compute_key_ranges(keys_df, bounds["high"] - bounds["low"])
    word_index = f"pmod(xxhash64({{}}) >> 6, {_BITMAP_WORDS})".format
    bit_mask = "shiftleft(1L, int(xxhash64({}) & 63))".format
    bitmap = keys_df.groupBy(F.expr(f"{word_index('key')} AS _word")).agg(
        F.expr(f"bit_or({bit_mask('key')}) AS _bits")
    )
    in_bitmap = F.expr(f"{word_index(key)} = _word AND (_bits & {bit_mask(key)}) != 0")
    in_ranges = " OR ".join(
        f"{key} >= {low} AND {key} <= {high}" for low, high in ranges
    )
    return history.filter(in_ranges).join(F.broadcast(bitmap), in_bitmap, "left_semi")


def with_exists_flag(
    df: DataFrame, other: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add boolean ``flag_col`` for whether the key is in ``other``, whose keys must be unique."""
    joined = df.join(other.selectExpr(key, f"true AS {flag_col}"), key, "left")
    return joined.selectExpr(*df.columns, f"{flag_col} IS NOT NULL AS {flag_col}")
