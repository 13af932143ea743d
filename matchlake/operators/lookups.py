"""Skew-tolerant lookup joins for row-level data, where hot keys can't be pre-aggregated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.reuse import fits_broadcast

# Each salt bucket holds at most roughly 1 / SALT_SHARE_DIVISOR of all rows.
SALT_SHARE_DIVISOR = 10_000


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that need multiple salt buckets; there are at most ``SALT_SHARE_DIVISOR``."""
    rows_per_bucket = df.count() // SALT_SHARE_DIVISOR + 1
    num_buckets = F.ceil(F.count("*") / rows_per_bucket).alias("lanes")
    return df.groupBy(F.col(key).alias("hot_key")).agg(num_buckets).filter("lanes > 1")


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, key: str, salt_expr: str
) -> DataFrame:
    """Add salt column ``lane`` from ``salt_expr``, which may use the key's bucket count ``lanes``."""
    joined = df.join(F.broadcast(hot_keys), F.equal_null(key, "hot_key"), "left")
    return (
        joined.fillna({"lanes": 1})
        .withColumn("lane", F.expr(salt_expr))
        .drop("hot_key", "lanes")
    )


def join_lookups(
    df: DataFrame, row_key: Sequence[str], lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join ``lookups``, a mapping of join key to materialized table, onto ``df``.

    Small tables are broadcast. Larger ones use a salted join: a hot key's rows are hashed into
    salt buckets by ``row_key``, and its lookup row is replicated to every bucket.
    """
    salt_expr = f"pmod(xxhash64({', '.join(row_key)}), lanes)"
    joined = df
    for key, lookup in lookups.items():
        if fits_broadcast(lookup):
            joined = joined.join(F.broadcast(lookup), key, "left")
        else:
            hot_keys = _find_hot_keys(df, key)
            salted = _with_salt(joined, hot_keys, key, salt_expr)
            replicated = _with_salt(
                lookup, hot_keys, key, "explode(sequence(0, lanes - 1))"
            )
            joined = salted.join(replicated, [key, "lane"], "left").drop("lane")
    return joined
