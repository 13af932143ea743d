"""Graph algorithms implemented as iterative joins, with each iteration's result materialized."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.kernels import (
    UNREACHABLE_COST,
    Batches,
    coalesce_batches,
    relax_edges,
    label_components,
)
from matchlake.operators.merge import union_all
from matchlake.operators.reuse import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release_materialized,
)

# Number of edges a task processes in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges regardless of direction."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hashed node connected to it within any chunk of edges."""

    def find_local_leaders(batches: Batches) -> Batches:
        for chunk in coalesce_batches(batches, EDGES_PER_CHUNK):
            endpoints = np.hstack(chunk.columns[:2])
            hashes = np.hstack(chunk.columns[2:])
            _, first_indices, ranks = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            leaders = label_components(*np.split(ranks, 2), len(nodes))
            yield pa.record_batch({"node": nodes, "offer": nodes[leaders]})

    # xxhash64 is collision-free on a single 64-bit id, so no two nodes get the same rank.
    hashed = edges.selectExpr("a", "b", f"xxhash64({seed}, a)", f"xxhash64({seed}, b)")
    min_hash_leader = F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS label")
    return (
        hashed.mapInArrow(find_local_leaders, "node bigint, offer bigint")
        .groupBy("node")
        .agg(min_hash_leader)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of the undirected edges ``a``-``b``.

    Each iteration merges every node into a random nearby leader and continues on the contracted
    graph, so even a long chain takes a logarithmic number of iterations (randomised contraction:
    Bögeholz, Brand and Todor, 2020). Nodes that only have a self-loop are omitted.
    """
    edges, num_edges = materialize_with_count(_normalize_edges(edges))
    labels = edges.limit(0).toDF("node", "label")
    levels = []
    while num_edges:
        leaders = materialize(_assign_leaders(edges, seed=len(levels)))
        levels.append(leaders)
        contracted = (
            edges.join(leaders.toDF("a", "leader_a"), "a")
            .join(leaders.toDF("b", "leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
        )
        next_edges, num_edges = materialize_with_count(_normalize_edges(contracted))
        release_materialized(edges)
        edges = next_edges
    for leaders in reversed(levels):
        merged = leaders.join(labels.toDF("label", "merged_into"), "label", "left")
        labels = merged.select(
            "node", F.coalesce("merged_into", "label").alias("label")
        )
    return labels


def _local_search(members: DataFrame) -> DataFrame:
    """Propagate each group's path to every ``node`` reachable within a chunk of ``members``."""

    def propagate_paths(batches: Batches) -> Batches:
        for chunk in coalesce_batches(batches, EDGES_PER_CHUNK):
            nodes, node_indices = np.unique(chunk["node"], return_inverse=True)
            group_indices = (
                len(nodes) + np.unique(chunk["group"], return_inverse=True)[1]
            )
            is_source = chunk["distance"].is_valid().to_numpy()
            origins, ranks = np.unique(chunk["origin"].drop_null(), return_inverse=True)
            # Encode each path as one integer that sorts by node-group hops, then by origin.
            costs = np.full(group_indices.max() + 1, UNREACHABLE_COST)
            hop_cost = max(len(origins), 1)
            distances = chunk["distance"].drop_null().to_numpy().astype(np.int64)
            costs[group_indices[is_source]] = (2 * distances + 1) * hop_cost + ranks
            costs = relax_edges(node_indices, group_indices, costs, hop_cost)[
                : len(nodes)
            ]
            distances, ranks = np.divmod(costs[costs < UNREACHABLE_COST], 2 * hop_cost)
            reached = (
                nodes[costs < UNREACHABLE_COST],
                distances.astype(np.int32),
                origins[ranks],
            )
            yield pa.record_batch(list(reached), ["node", "distance", "origin"])

    projected = members.select("group", "node", "distance", "origin")
    return projected.mapInArrow(
        propagate_paths, "node bigint, distance int, origin bigint"
    )


def group_distances(
    members: DataFrame, group_cols: list[str], origins: DataFrame
) -> DataFrame:
    """Compute multi-source shortest paths, where ``members`` sharing ``group_cols`` are adjacent.

    Returns each reachable ``node`` with its ``distance`` from the ``origins`` and the smallest
    ``origin`` at that distance. The search runs on the bipartite graph of nodes and groups, so
    pairs of members are never generated.

    Groups are range-partitioned by ``group_cols``. Each iteration extends paths as far as possible
    within a partition, and by at least one edge across partitions; later iterations correct
    suboptimal paths. Groups are pruned once they have propagated their shortest path.
    """
    group_ids = members.select(group_cols).distinct().orderBy(group_cols)
    group_ids = materialize(
        group_ids.withColumn("group", F.monotonically_increasing_id())
    )
    members = materialize(
        members.join(group_ids, group_cols).selectExpr(
            "group", "node", "int(NULL) AS nearest"
        )
    )
    release_materialized(group_ids)
    paths = materialize(
        origins.selectExpr("node", "0 AS distance", "node AS origin", "true AS is_new")
    )
    for iteration in count():
        frontier = members.select("group", "node").join(paths.filter("is_new"), "node")
        frontier = frontier.groupBy("group").agg(
            F.min(F.struct("distance", "origin")).alias("path")
        )
        # Paths shorter than the iteration number are final and have already been propagated.
        active = members.filter(f"nearest IS NULL OR nearest >= {iteration}").drop(
            "distance", "origin"
        )
        # Adaptive query execution only splits a skewed group if both sides of the join are shuffled.
        seeded = active.join(
            frontier.select("group", "path.*").hint("rebalance"), "group", "left"
        )
        previous = members, paths
        members = materialize(
            seeded.withColumn("nearest", F.least("nearest", "distance"))
        )
        candidates = _local_search(members.orderBy("group")).withColumn(
            "is_new", F.lit(True)
        )
        existing = paths.withColumn("is_new", F.lit(False))
        shortest = F.min(F.struct("distance", "origin", "is_new")).alias("path")
        paths, metrics = materialize_with_metrics(
            union_all([existing, candidates])
            .groupBy("node")
            .agg(shortest)
            .select("node", "path.*"),
            shortened="count_if(is_new)",
        )
        release_materialized(*previous)
        if not metrics["shortened"]:
            release_materialized(members)
            return paths.drop("is_new")
