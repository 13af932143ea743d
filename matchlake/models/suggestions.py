"""Recommend unplayed heroes using item-based collaborative filtering.

The affinity of two heroes is the cosine similarity of their per-account pick vectors. Only pairs
that share an account are stored, so the same model works for any number of hero ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.players import count_hero_picks
from matchlake.analytics.questions import MIN_GAMES
from matchlake.models.roster import build_hero_pools
from matchlake.operators.keys import top_n_per_key, top_n_rows, anti_join
from matchlake.operators.lookups import join_lookups
from matchlake.operators.merge import union_all
from matchlake.operators.pairs import explode_pairs
from matchlake.operators.reuse import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

# L2-normalize a pool. Its squared weights sum to games, so its norm is sqrt(games).
_NORMALIZED_POOL_SQL = "zip_with(heroes, weights, (h, w) -> struct(h AS hero_id, w / sqrt(games) AS weight))"


def _fixed_point_sum(value: str) -> str:
    """Return SQL that sums in integer units of 1e-7, so the result is independent of row order."""
    return f"sum(bigint(ceil(1e7 * {value})))"


def _compute_affinities(pools: DataFrame) -> DataFrame:
    """Return a ``related`` array of co-occurring heroes and their affinities per ``hero_id``."""
    vectors = pools.selectExpr(f"{_NORMALIZED_POOL_SQL} AS one", "one AS other")
    dot_products = materialize(
        explode_pairs(vectors, "one", "other")
        .groupBy(
            F.col("one.hero_id").alias("hero_id"),
            F.col("other.hero_id").alias("other_id"),
        )
        .agg(F.expr(f"{_fixed_point_sum('one.weight * other.weight')} AS product"))
    )
    norms = dot_products.filter("hero_id = other_id").selectExpr(
        "hero_id", "sqrt(product) AS norm"
    )
    related_sql = "collect_list(struct(other_id, product / norm / other_norm AS affinity)) AS related"
    with_norms = dot_products.join(
        norms.toDF("other_id", "other_norm"), "other_id"
    ).join(norms, "hero_id")
    affinities = materialize(with_norms.groupBy("hero_id").agg(F.expr(related_sql)))
    release_materialized(dot_products)
    return affinities


def _recommend_by_affinity(
    pools: DataFrame, affinities: DataFrame, count: int
) -> DataFrame:
    """Return each account's top unplayed heroes by ``score``, their weighted pool affinity."""
    picks = pools.selectExpr("account_id", f"inline({_NORMALIZED_POOL_SQL})")
    scores = (
        join_lookups(picks, ["account_id"], {"hero_id": affinities})
        .selectExpr("account_id", "hero_id AS played", "weight", "inline(related)")
        .groupBy("account_id", "other_id")
        .agg(
            F.expr(f"{_fixed_point_sum('weight * affinity')} AS score"),
            F.expr("any(played = other_id) AS is_played"),
        )
        .filter("NOT is_played")
        .selectExpr("account_id", "other_id AS hero_id", "score")
    )
    return materialize(
        top_n_per_key(scores, ["account_id"], [F.desc("score"), "hero_id"], count)
    )


def _recommend_by_popularity(
    pools: DataFrame, underfilled: DataFrame, count: int
) -> DataFrame:
    """Return unplayed heroes, with their popularity ``rank``, to fill ``underfilled`` lists.

    For an account that has played n heroes, only the n + ``count`` most popular need checking.
    """
    underfilled, metrics = materialize_with_metrics(
        underfilled, played="ifnull(max(size(heroes)), 0)"
    )
    player_counts = (
        pools.select(F.explode("heroes").alias("hero_id")).groupBy("hero_id").count()
    )
    popular = top_n_rows(
        player_counts, [F.desc("count"), "hero_id"], metrics["played"] + count
    )
    ranks = underfilled.selectExpr(
        "account_id", f"explode(sequence(1, size(heroes) + {count})) AS rank"
    )
    heroes_by_rank = materialize(popular.selectExpr("place AS rank", "hero_id"))
    played = underfilled.selectExpr("account_id", "explode(heroes) AS hero_id")
    candidates = join_lookups(ranks, ["account_id"], {"rank": heroes_by_rank}).dropna()
    return anti_join(candidates, played, "account_id", "hero_id")


def suggested_heroes(
    player_facts: DataFrame, cutoff: int, count: int = 5, min_games: int = MIN_GAMES
) -> DataFrame:
    """Recommend to each account the ``count`` unplayed heroes with the highest pool affinity.

    If too few heroes co-occur with the pool, the most popular unplayed heroes fill the list. Only
    games before ``cutoff`` (epoch seconds) are used. Ties are broken by the lower hero id.
    """
    picks = count_hero_picks(player_facts.filter(F.col("start_time") < cutoff))
    pools = materialize(build_hero_pools(picks, F.sqrt("picks")))
    eligible = pools.filter(F.col("games") >= min_games)
    affinities = _compute_affinities(pools)
    primary = _recommend_by_affinity(eligible, affinities, count)
    underfilled = anti_join(
        eligible, primary.filter(F.col("place") == count), "account_id"
    )
    fallback = anti_join(
        _recommend_by_popularity(pools, underfilled, count),
        primary,
        "account_id",
        "hero_id",
    )
    release_materialized(pools, affinities)
    candidates = union_all([primary.withColumnRenamed("place", "rank"), fallback])
    ranked = top_n_per_key(
        candidates, ["account_id"], [F.isnull("score"), "rank"], count
    )
    return ranked.select("account_id", "place", "hero_id")
