"""Exact top-k inner product search using a Voronoi kNN join (Lu et al., 2012).

An extra coordinate projects all candidates onto a sphere, and queries are scaled onto it, so that a
higher inner product means a shorter distance (Bachrach et al., 2014). Queries and candidates are
then partitioned by nearest pivot. Per-cell summaries bound the search radius of each query group,
and a candidate is replicated only to the groups whose bound it meets. Floating-point distances are
used only for this pruning, with a tolerance; scores are exact integers.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from matchlake.functions.kernels import Batches, split_batches
from matchlake.llm.batches import concat_ranges, to_list_array
from matchlake.llm.rows import materialize_compact
from matchlake.operators.keys import first_per_key, top_n_per_key
from matchlake.operators.reuse import materialize_with_metrics, release_materialized

# Target number of queries per pivot. The pivot count is clamped to keep the cell summaries small.
QUERIES_PER_PIVOT = 512
MIN_PIVOTS, MAX_PIVOTS = 8, 1024

# Approximate number of queries and candidates that one task compares at a time.
BLOCK_QUERIES, BLOCK_CANDIDATES = 2048, 8192

_QUERIES_PER_PRODUCT = 128
_DISTANCE_TOLERANCE = 1e-6


class _SphereProjection(NamedTuple):
    """A projection onto the unit sphere in ``dimension`` + 1 coordinates, used for distances."""

    dimension: int
    radius: float

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Stack the vectors as matrix rows, zero-padding shorter ones."""
        rows = np.zeros((len(vectors), self.dimension), np.int64)
        flat_indices = concat_ranges(
            np.arange(len(vectors)) * self.dimension, vectors.value_lengths().to_numpy()
        )
        rows.ravel()[flat_indices] = vectors.flatten().to_numpy()
        return rows

    def points(self, vectors: pa.ListArray, as_queries: bool) -> np.ndarray:
        """Project the vectors. A zero query maps to the origin, equidistant from all candidates."""
        rows = self.matrix(vectors).astype(float)
        norms = np.linalg.norm(rows, axis=1, keepdims=True)
        if as_queries:
            return np.hstack([rows / np.maximum(norms, 1), np.zeros_like(norms)])
        return (
            np.hstack([rows, np.sqrt(np.maximum(self.radius**2 - norms**2, 0))])
            / self.radius
        )


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if that isn't a finite 64-bit integer."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm_expr = (
        "aggregate(vector, 0D, (sum, x) -> sum + CAST(x AS double) * x) AS square"
    )
    typed_vectors = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed_vectors.selectExpr("*", squared_norm_expr).where(
        f"id IS NOT NULL AND square < {2**62}"
    )


def _assign_cells(
    vectors: DataFrame, sphere: _SphereProjection, pivots: np.ndarray, as_queries: bool
) -> DataFrame:
    """Add each vector's Voronoi ``cell``, its ``distance`` to that cell's pivot and a ``row`` id."""

    def assign_nearest_pivot(batches: Batches) -> Batches:
        for batch in split_batches(batches, 1024):
            distances = _compute_pivot_distances(
                sphere.points(batch["vector"], as_queries), pivots
            )
            yield batch.append_column("cell", distances.argmin(1)).append_column(
                "distance", distances.min(1)
            )

    schema = "id bigint, vector array<bigint>, cell bigint, distance double"
    assigned = vectors.select("id", "vector").mapInArrow(assign_nearest_pivot, schema)
    return materialize_compact(
        assigned.withColumn("row", F.monotonically_increasing_id())
    )


def _compute_distance_lower_bounds(
    queries: DataFrame, candidates: DataFrame, pivots: np.ndarray, k: int
) -> np.ndarray:
    """Return, per cell and query group, the minimum pivot distance of a relevant candidate.

    Every query in a group has ``k`` other ids within ``search_radius``: the group's radius plus the
    distance, via the pivots, to the ``k + 1`` nearest ids in the cell summaries.
    """
    distances_by_id = candidates.groupBy("cell", "id").agg(
        F.min("distance").alias("distance")
    )
    summaries = top_n_per_key(distances_by_id, ["cell"], ["distance", "id"], k + 1)
    nearest = summaries.dropDuplicates(["id"]).toArrow()
    pivot_distances = _compute_pivot_distances(pivots, pivots)
    lower_bounds = np.full(pivot_distances.shape, np.inf)
    for group, radius in queries.groupBy("cell").agg(F.max("distance")).collect():
        upper_bounds = (
            pivot_distances[group, nearest["cell"].to_numpy()]
            + nearest["distance"].to_numpy()
        )
        search_radius = (
            radius + np.partition(upper_bounds, k)[k]
            if len(upper_bounds) > k
            else np.inf
        )
        lower_bounds[:, group] = (
            pivot_distances[:, group] - radius - search_radius - _DISTANCE_TOLERANCE
        )
    return lower_bounds


def _needed_by(candidates: DataFrame, least: np.ndarray) -> DataFrame:
    """Replicate each candidate to every query ``group`` whose lower bound in ``least`` it meets."""

    @F.arrow_udf("array<bigint>")
    def find_query_groups(cells: pa.Array, distances: pa.Array) -> pa.Array:
        pairs = zip(cells.to_pylist(), distances.to_pylist())
        return to_list_array(
            [np.flatnonzero(least[cell] <= distance) for cell, distance in pairs]
        )

    return candidates.select(
        "id",
        "vector",
        "row",
        F.explode(find_query_groups("cell", "distance")).alias("group"),
    )


def _cogroup_blocks(queries: DataFrame, candidates: DataFrame) -> PandasCogroupedOps:
    """Hash both sides of each ``group`` into buckets (lanes) and cogroup every pair of buckets."""

    def count_buckets(
        df: DataFrame, rows_per_bucket: int, output_col: str
    ) -> DataFrame:
        return df.groupBy("group").agg(
            F.ceil(F.count("*") / rows_per_bucket).alias(output_col)
        )

    def group_by_bucket_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        bucket_expr = f"pmod(xxhash64(row), {side}_lanes) AS {side}_lane"
        other_buckets_expr = (
            f"explode(sequence(0, {other_side}_lanes - 1)) AS {other_side}_lane"
        )
        replicated = df.join(bucket_counts, "group").selectExpr(
            "id", "vector", "group", bucket_expr, other_buckets_expr
        )
        return replicated.groupBy("group", "query_lane", "data_lane")

    query_bucket_counts = count_buckets(queries, BLOCK_QUERIES, "query_lanes")
    candidate_bucket_counts = count_buckets(candidates, BLOCK_CANDIDATES, "data_lanes")
    # Safe to broadcast: there is at most one row per pivot.
    bucket_counts = F.broadcast(
        materialize_compact(query_bucket_counts.join(candidate_bucket_counts, "group"))
    )
    return group_by_bucket_pair(queries, "query", "data").cogroup(
        group_by_bucket_pair(candidates, "data", "query")
    )


def _find_block_top_k(
    queries: pa.Table, candidates: pa.Table, sphere: _SphereProjection, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates within one block, breaking ties by smaller id."""
    candidates = candidates.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_matrix, candidate_matrix = (
        sphere.matrix(table["vector"].combine_chunks())
        for table in (queries, candidates)
    )
    if np.linalg.norm(query_matrix, axis=1).max(initial=0) * sphere.radius < 2**52:
        # In this range doubles represent every partial sum exactly, and multiply much faster.
        query_matrix = query_matrix.astype(float)
        candidate_matrix = candidate_matrix.astype(float)
    results = [np.zeros((3, 0), np.int64)]
    effective_k = min(k, len(candidate_ids))
    for start in range(
        0, len(query_matrix) if effective_k else 0, _QUERIES_PER_PRODUCT
    ):
        batch_ids = query_ids[start : start + _QUERIES_PER_PRODUCT]
        scores = query_matrix[start : start + len(batch_ids)] @ candidate_matrix.T
        is_self_match = batch_ids[:, None] == candidate_ids
        scores[is_self_match] = np.iinfo(np.int64).min
        kth_score = np.partition(scores, -effective_k, axis=1)[:, [-effective_k]]
        is_higher = scores > kth_score
        is_tied = scores == kth_score
        is_tied &= is_tied.cumsum(1, dtype=np.int32) <= effective_k - is_higher.sum(
            1, keepdims=True
        )
        rows, columns = np.nonzero((is_higher | is_tied) & ~is_self_match)
        results.append(
            [
                batch_ids[rows],
                candidate_ids[columns],
                scores[rows, columns].astype(np.int64),
            ]
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def find_top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs have a ``vec_id`` and an integer ``vector``. Returns ``query_id``, ``rank``
    (1-based, ties broken by smaller id), ``vec_id`` and ``score``. Candidates with the same id as
    the query are excluded.

    Rows are dropped if the id, the vector or any component is null, or if the norm is at least
    2^31, since scores could overflow. Shorter vectors are zero-padded. Duplicate candidates are
    ranked separately; queries are deduplicated by id, keeping the smallest vector. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    metric_exprs = {
        "total": "count(*)",
        "dimension": "max(size(vector))",
        "radius": "sqrt(max(square))",
    }
    valid_queries, query_metrics = materialize_with_metrics(
        first_per_key(_filter_valid_vectors(queries), ["id"], ["vector"]),
        **metric_exprs,
    )
    valid_candidates, candidate_metrics = materialize_with_metrics(
        _filter_valid_vectors(candidates), **metric_exprs
    )
    if not query_metrics["total"] or not candidate_metrics["total"]:
        return valid_queries.limit(0).selectExpr(
            "id AS query_id", "0 AS rank", "id AS vec_id", "id AS score"
        )
    sphere = _SphereProjection(
        max(query_metrics["dimension"], candidate_metrics["dimension"], 1),
        max(candidate_metrics["radius"], 1),
    )
    num_pivots = min(
        max(query_metrics["total"] // QUERIES_PER_PIVOT, MIN_PIVOTS), MAX_PIVOTS
    )
    pivot_vectors = (
        valid_candidates.orderBy(F.xxhash64("id"))
        .limit(num_pivots)
        .toArrow()["vector"]
        .combine_chunks()
    )
    pivots = sphere.points(pivot_vectors, as_queries=False)
    queries = _assign_cells(valid_queries, sphere, pivots, as_queries=True)
    candidates = _assign_cells(valid_candidates, sphere, pivots, as_queries=False)
    release_materialized(valid_queries, valid_candidates)

    replicated_candidates = _needed_by(
        candidates, _compute_distance_lower_bounds(queries, candidates, pivots, k)
    )
    grouped_queries = queries.selectExpr("id", "vector", "row", "cell AS group")
    block_top_k = _cogroup_blocks(grouped_queries, replicated_candidates).applyInArrow(
        lambda left, right: _find_block_top_k(left, right, sphere, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    ranked = top_n_per_key(
        block_top_k, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
