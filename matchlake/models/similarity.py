"""Approximate nearest-neighbour search for accounts with similar hero pools."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.players import count_hero_picks
from matchlake.functions.kernels import Batches, split_batches, nearest, without_repeats
from matchlake.models.roster import build_hero_pools
from matchlake.operators.keys import semi_join, top_n_per_key
from matchlake.operators.merge import union_all
from matchlake.operators.reuse import (
    materialize,
    materialize_with_count,
    release_materialized,
)
from matchlake.schemas import columns
from matchlake.sources.tables import empty_table

# Pools per comparison block, sort orderings per pass, and heroes per sort key.
BLOCK_SIZE = 1_024
ORDERINGS_PER_PASS = 4
KEY_HEROES = 6
MAX_PASSES = 50

# Number of accounts whose exact neighbours are computed to measure search quality.
RECALL_SAMPLE_SIZE = 256

_NEIGHBOURS_SCHEMA = "account_id bigint, similar_account_id bigint, similarity double"


def _sort_key(ordering: Column) -> Column:
    """Build a sort key from a weighted sample of a pool's heroes, favouring the most played.

    The random values depend on the ordering and the hero but not on the account, so similar
    pools tend to share a key prefix.
    """

    def sampling_key(hero: Column, weight: Column) -> Column:
        hero_hash = F.xxhash64(ordering, hero)
        exp_sample = -F.log((F.shiftrightunsigned(hero_hash, 12) + 1) / 2.0**52)
        return F.struct(
            (exp_sample / F.pow(weight, 3)).alias("turn"), hero_hash.alias("label")
        )

    return F.slice(
        F.sort_array(F.zip_with("heroes", "weights", sampling_key)).label, 1, KEY_HEROES
    )


def _generate_candidates(
    pools: DataFrame, orderings: range, count: int, block_size: int
) -> DataFrame:
    """Sort the pools by each ordering and return each pool's nearest neighbours in its block."""

    def search(batches: Batches) -> Batches:
        for block in map(without_repeats, split_batches(batches, block_size)):
            yield nearest(block, block, count)

    ordering = F.col("ordering")
    sort_cols = ["ordering", "key", "tiebreak"]
    return (
        pools.withColumn("ordering", F.explode(F.lit(list(orderings))))
        .withColumns(
            {"key": _sort_key(ordering), "tiebreak": F.xxhash64(ordering, "account_id")}
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop(*sort_cols)
        .mapInArrow(search, _NEIGHBOURS_SCHEMA)
    )


def _select_top_neighbours(candidates: DataFrame, count: int) -> DataFrame:
    pairs = candidates.groupBy("account_id", "similar_account_id")
    unique_pairs = pairs.agg(F.max("similarity").alias("similarity"))
    sort_cols = [F.desc("similarity"), "similar_account_id"]
    return top_n_per_key(unique_pairs, ["account_id"], sort_cols, count).drop("place")


def _sum_similarity(neighbours: DataFrame) -> float:
    return neighbours.agg(F.sum("similarity")).first()[0] or 0.0


def _find_exact_neighbours(
    sample: DataFrame, pools: DataFrame, count: int
) -> DataFrame:
    """Find the exact neighbours of a small sample with a single scan of all pools."""
    queries = sample.toArrow().combine_chunks().to_batches()[0]

    def search(batches: Batches) -> Batches:
        return (
            nearest(queries, block, count)
            for block in split_batches(batches, 8 * BLOCK_SIZE)
        )

    candidates = pools.mapInArrow(search, _NEIGHBOURS_SCHEMA)
    return top_n_per_key(candidates, ["account_id"], [F.desc("similarity")], count)


def _search_all_blocks(pools: DataFrame, lanes: int, count: int) -> DataFrame:
    """Return each pool's nearest neighbours in each of ``lanes`` hash buckets.

    All pairs of buckets are compared, so the result includes the exact neighbours.
    """

    def group_by_bucket_pair(own_col: str, other_col: str):
        bucket = f"pmod(xxhash64(account_id), {lanes})"
        all_buckets = f"explode(sequence(0L, {lanes - 1}L))"
        return pools.selectExpr(
            "*", f"{bucket} AS {own_col}", f"{all_buckets} AS {other_col}"
        ).groupBy("a", "b")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({})
        batches = (
            table.combine_chunks().to_batches()[0] for table in (queries, candidates)
        )
        return pa.table(nearest(*batches, count))

    return (
        group_by_bucket_pair("a", "b")
        .cogroup(group_by_bucket_pair("b", "a"))
        .applyInArrow(search, _NEIGHBOURS_SCHEMA)
    )


def find_similar_accounts(
    player_facts: DataFrame,
    count: int = 5,
    min_games: int = 20,
    quality: float = 0.98,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find up to ``count`` neighbours per account by cosine similarity of their hero pools.

    Only accounts with at least ``min_games`` games are considered. Pools are sorted so that similar
    ones are adjacent, then compared in fixed-size blocks, which takes linear time even if most
    pools are alike. Orderings are added until the total similarity for a sample of accounts reaches
    the fraction ``quality`` of that of their exact neighbours. After ``MAX_PASSES`` passes, the
    search falls back to comparing all blocks, which is slower but exact.
    """
    pools = build_hero_pools(count_hero_picks(player_facts), F.col("picks"))
    pools, num_accounts = materialize_with_count(
        pools.filter(F.col("games") >= min_games).drop("games")
    )
    neighbours = empty_table(player_facts.sparkSession, columns(_NEIGHBOURS_SCHEMA))
    if not num_accounts:
        return neighbours
    sample = pools.orderBy(F.xxhash64("account_id")).limit(RECALL_SAMPLE_SIZE)
    target = quality * _sum_similarity(_find_exact_neighbours(sample, pools, count))
    for start in range(0, MAX_PASSES * ORDERINGS_PER_PASS, ORDERINGS_PER_PASS):
        candidates = _generate_candidates(
            pools, range(start, start + ORDERINGS_PER_PASS), count, block_size
        )
        previous = neighbours
        neighbours = materialize(
            _select_top_neighbours(union_all([neighbours, candidates]), count)
        )
        release_materialized(previous)
        if _sum_similarity(semi_join(neighbours, sample, "account_id")) >= target:
            return neighbours
    return _select_top_neighbours(
        _search_all_blocks(pools, -(-num_accounts // block_size), count), count
    )
