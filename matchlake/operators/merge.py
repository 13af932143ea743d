"""Merge operations that return a table's new contents. Keys must be unique on both sides."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _pack_source_struct(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack each source row into a struct to distinguish null values from unmatched rows."""
    return source.selectExpr(*keys, "struct(*) AS _source")


def _build_merge_expressions(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> list[str]:
    update_cols = set(source.columns).difference(keys)
    return [
        (
            f"if(_source IS NULL, {name}, _source.{name}) AS {name}"
            if name in update_cols
            else name
        )
        for name in target.columns
    ]


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows with new keys and update matched rows, even where the source is null.

    Target columns missing from the source keep their values. The added ``action`` column is
    ``inserted``, ``updated`` or ``kept``.
    """
    existing = target.withColumn("_stored", F.lit(True))
    action = "CASE WHEN _source IS NULL THEN 'kept' WHEN _stored THEN 'updated' ELSE 'inserted' END"
    joined = existing.join(_pack_source_struct(source, keys), list(keys), "full")
    return joined.selectExpr(
        *_build_merge_expressions(target, source, keys), f"{action} AS action"
    )


def update_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matched target rows with the source's columns, without inserting new rows."""
    joined = target.join(_pack_source_struct(source, keys), list(keys), "left")
    return joined.selectExpr(*_build_merge_expressions(target, source, keys))
