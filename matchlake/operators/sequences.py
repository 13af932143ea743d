"""Skew-tolerant ordered computations that avoid processing a key's whole history in one task.

A window partitioned by team or account would send all of a hot key's rows to a single core.
Instead, rows are range-partitioned into blocks of roughly equal size. Windows run within a block,
and cross-block state comes from a table with one summary row per key and block.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlake.functions.times import period_start
from matchlake.operators.keys import semi_join
from matchlake.operators.reuse import materialize

BLOCK_COLUMN = "block"
MATCH_ORDER = ["start_time", "match_id"]

# Minimum row count that justifies an additional block.
MIN_BLOCK_ROWS = 20_000


class BlockedRows(NamedTuple):
    """All ``rows`` with their block id, and the ``border_rows`` of keys at a block boundary.

    Only boundary keys can span blocks, so only they need summaries: at most two per block.
    """

    rows: DataFrame
    border_rows: DataFrame


def _block_count(df: DataFrame) -> int:
    """Return the number of blocks to use, capped for small inputs.

    Targets at least the shuffle partition count, and enough blocks for a hot key with a third of
    the rows to use every core.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_blocks = max(shuffle_partitions, 3 * spark.sparkContext.defaultParallelism)
    return min(target_blocks, df.count() // MIN_BLOCK_ROWS + 1)


def partition_into_blocks(df: DataFrame, key: str, order: Sequence[str]) -> BlockedRows:
    """Add a ``block`` id that is non-decreasing over each key's rows in ``order``.

    Each block is one range partition, so its size is independent of key or time skew. Range bounds
    are sampled, so the result is materialized to keep them the same for every reader. Blocks are
    then repartitioned by id, one per task; hash partitioning would cause collisions.
    """
    num_blocks = _block_count(df)
    partitioned = df.repartitionByRange(num_blocks, key, *order)
    materialized = materialize(
        partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )
    key_bounds = materialized.groupBy(BLOCK_COLUMN).agg(
        F.array(F.min(key), F.max(key)).alias("ends")
    )
    boundary_keys = F.broadcast(key_bounds.select(F.explode("ends").alias(key)))
    return BlockedRows(
        materialized.repartitionById(num_blocks, BLOCK_COLUMN),
        semi_join(materialized, boundary_keys, key).repartitionById(
            num_blocks, BLOCK_COLUMN
        ),
    )


def within_block_window(key: str, order: Sequence[Column | str]) -> WindowSpec:
    """Return a window over a key's rows within one block."""
    return Window.partitionBy(key, BLOCK_COLUMN).orderBy(*order)


def cross_block_window(key: str) -> WindowSpec:
    """Return a window over a key's block summaries, which has at most one row per block."""
    return Window.partitionBy(key).orderBy(BLOCK_COLUMN)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Restrict the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Restrict the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_carry_over(
    df: DataFrame, key: str, summaries: DataFrame, **carry_exprs: Column
) -> DataFrame:
    """Add the values carried over into each row's block from the key's other blocks.

    ``carry_exprs`` are evaluated over the ``summaries`` of the boundary keys and are null for all
    other keys. The results are broadcast because there are at most two rows per block.
    """
    carry_df = summaries.select(
        key, BLOCK_COLUMN, *[expr.alias(name) for name, expr in carry_exprs.items()]
    )
    return df.join(F.broadcast(carry_df), [key, BLOCK_COLUMN], "left")


def with_running_totals(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    sum_cols: Sequence[str],
    max_cols: Sequence[str],
) -> DataFrame:
    """Replace ``sum_cols`` and ``max_cols`` with their running sums and maxima per key."""
    agg_funcs = dict.fromkeys(sum_cols, F.sum) | dict.fromkeys(max_cols, F.max)
    blocks = partition_into_blocks(df, key, order)
    summaries = blocks.border_rows.groupBy(key, BLOCK_COLUMN).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )
    prior_blocks = preceding_frame(cross_block_window(key))
    block_window = cumulative_frame(within_block_window(key, order))
    carry_exprs = {
        f"{name}_before": agg_func(name).over(prior_blocks)
        for name, agg_func in agg_funcs.items()
    }
    running_exprs = {
        **{
            name: F.sum(name).over(block_window) + F.zeroifnull(f"{name}_before")
            for name in sum_cols
        },
        **{
            name: F.greatest(F.max(name).over(block_window), f"{name}_before")
            for name in max_cols
        },
    }
    joined = with_carry_over(blocks.rows, key, summaries, **carry_exprs)
    return joined.withColumns(running_exprs).select(*df.columns)


def _find_block_streaks(games: DataFrame, key: str, value: str) -> DataFrame:
    """Return the streaks within each block, numbered from 1 in ``piece``."""
    block_window = within_block_window(key, MATCH_ORDER)
    is_streak_start = ~F.col(value).eqNullSafe(F.lag(value).over(block_window))
    return (
        games.withColumn(
            "piece",
            F.sum(is_streak_start.cast("int")).over(cumulative_frame(block_window)),
        )
        .groupBy(key, BLOCK_COLUMN, "piece", value)
        .agg(
            F.count("*").alias("matches"),
            F.min("start_time").alias("first_start_time"),
            F.max("start_time").alias("last_start_time"),
        )
    )


def find_streaks(games: DataFrame, key: str, value: str) -> DataFrame:
    """Return one row per streak of a key's consecutive games with the same non-null ``value``.

    Each streak has a chronological number from 1 (``run``), ``matches``, ``first_start_time`` and
    ``last_start_time``, plus the ``next_value`` and ``next_start_time`` of the following streak.
    """
    blocks = partition_into_blocks(
        games.select(key, value, *MATCH_ORDER), key, MATCH_ORDER
    )
    summary_window = cross_block_window(key)
    block_window = within_block_window(key, ["piece"])
    continues_streak = F.col("first_value").eqNullSafe(
        F.lag("last_value").over(summary_window)
    )
    summaries = (
        _find_block_streaks(blocks.border_rows, key, value)
        .groupBy(key, BLOCK_COLUMN)
        .agg(
            F.count("*").alias("pieces"),
            F.min_by(value, "piece").alias("first_value"),
            F.max_by(value, "piece").alias("last_value"),
            F.min("first_start_time").alias("block_start"),
        )
        .withColumn("new_runs", F.col("pieces") - continues_streak.cast("int"))
    )
    segments = with_carry_over(
        _find_block_streaks(blocks.rows, key, value),
        key,
        summaries,
        runs_before=F.sum("new_runs").over(cumulative_frame(summary_window))
        - F.col("pieces"),
        value_after=F.lead("first_value").over(summary_window),
        start_after=F.lead("block_start").over(summary_window),
    ).withColumns(
        {
            "run": F.col("piece") + F.zeroifnull("runs_before"),
            "next_value": F.coalesce(F.lead(value).over(block_window), "value_after"),
            "next_start_time": F.coalesce(
                F.lead("first_start_time").over(block_window), "start_after"
            ),
        }
    )
    return segments.groupBy(key, "run", value).agg(
        F.sum("matches").alias("matches"),
        F.min("first_start_time").alias("first_start_time"),
        F.max("last_start_time").alias("last_start_time"),
        F.max_by("next_value", BLOCK_COLUMN).alias("next_value"),
        F.max_by("next_start_time", BLOCK_COLUMN).alias("next_start_time"),
    )


def sessionize(
    games: DataFrame, keys: Sequence[str], max_gap: int, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate games into spans (``span_start`` to ``span_end``) with no gap over ``max_gap``.

    Games in the same ``max_gap``-long time bucket always belong to the same session, so this is a
    plain aggregation that yields at most one row per key and bucket, however many games a key has.
    """
    time_bucket = period_start(F.col("start_time"), max_gap + 1).alias("slice")
    bounds = [
        F.min("start_time").alias("span_start"),
        F.max("start_time").alias("span_end"),
    ]
    return games.groupBy(*keys, time_bucket).agg(*bounds, *aggregates).drop("slice")


def merge_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, aggregates: Sequence[Column]
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` seconds apart."""
    window = Window.partitionBy(*keys).orderBy("span_start")
    gap = F.col("span_start") - F.max("span_end").over(preceding_frame(window))
    bounds = [
        F.min("span_start").alias("span_start"),
        F.max("span_end").alias("span_end"),
    ]
    return (
        spans.withColumn("pause", gap)
        .withColumn("breaks", F.count(F.when(F.col("pause") > max_gap, 1)).over(window))
        .groupBy(*keys, "breaks")
        .agg(*bounds, *aggregates)
        .drop("breaks")
    )
