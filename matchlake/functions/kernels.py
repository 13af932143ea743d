"""NumPy kernels over Arrow batches, for use inside ``mapInArrow`` tasks.

A hero pool is a sparse vector, stored as a row with the parallel arrays ``heroes`` and ``weights``.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Number of hero columns per panel in the blocked matrix multiplication.
_HEROES_PER_PANEL = 256

# Sentinel cost for a vertex that no path has reached.
UNREACHABLE_COST = 2**62


def split_batches(batches: Batches, max_rows: int) -> Batches:
    """Split each batch into evenly sized, contiguous slices of at most ``max_rows`` rows."""
    for batch in batches:
        bounds = np.linspace(0, len(batch), -(-len(batch) // max_rows) + 1).astype(int)
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows.

    The last table may be smaller.
    """
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the lowest node id in its connected component.

    Node ids start at 0, and ``src`` and ``dst`` hold the endpoints of the undirected edges.
    """
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def relax_edges(
    src: np.ndarray, dst: np.ndarray, costs: np.ndarray, edge_cost: int
) -> np.ndarray:
    """Return the vertex costs after relaxing the undirected ``src``-``dst`` edges to convergence.

    Every edge has the weight ``edge_cost``.
    """
    sources = np.concatenate([src, dst])
    costs = costs.copy()
    neighbours = np.concatenate([dst, src])[np.argsort(sources)]
    degrees = np.bincount(sources, minlength=len(costs))
    ends = np.cumsum(degrees)
    frontier = np.flatnonzero(costs < UNREACHABLE_COST)
    while len(frontier):
        counts = degrees[frontier]
        edge_idx = np.arange(counts.sum()) + np.repeat(
            ends[frontier] - np.cumsum(counts), counts
        )
        targets = neighbours[edge_idx]
        new_costs = np.repeat(costs[frontier] + edge_cost, counts)
        frontier = np.unique(targets[new_costs < costs[targets]])
        np.minimum.at(costs, targets, new_costs)
    return costs


def without_repeats(pools: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate a batch by ``account_id``, keeping the first row for each account."""
    return pools.take(np.unique(pools["account_id"].to_numpy(), return_index=True)[1])


def to_dense_matrix(pools: pa.RecordBatch, hero_ids: np.ndarray) -> np.ndarray:
    """Convert pools to a dense matrix with one column per hero. ``hero_ids`` must be sorted."""
    matrix = np.zeros((len(pools), len(hero_ids)))
    rows = np.repeat(np.arange(len(pools)), pools["heroes"].value_lengths().to_numpy())
    columns = np.searchsorted(hero_ids, pools["heroes"].flatten().to_numpy())
    matrix[rows, columns] = pools["weights"].flatten().to_numpy()
    return matrix


class _NormalizedPools:
    """L2-normalized pools, stored as sparse (COO) entries sorted by hero."""

    def __init__(self, pools: pa.RecordBatch):
        rows = np.repeat(
            np.arange(len(pools)), pools["heroes"].value_lengths().to_numpy()
        )
        heroes, weights = (
            pools[name].flatten().to_numpy() for name in ("heroes", "weights")
        )
        weights = weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        order = np.argsort(heroes)
        self.count = len(pools)
        self.rows = rows[order]
        self.heroes = heroes[order]
        self.weights = weights[order]

    def panel(self, heroes: np.ndarray) -> np.ndarray:
        """Return the columns for ``heroes``, which must be sorted, as a dense matrix."""
        start = self.heroes.searchsorted(heroes[0])
        end = self.heroes.searchsorted(heroes[-1], "right")
        idx = start + np.flatnonzero(np.isin(self.heroes[start:end], heroes))
        matrix = np.zeros((self.count, len(heroes)))
        matrix[self.rows[idx], heroes.searchsorted(self.heroes[idx])] = self.weights[
            idx
        ]
        return matrix


def _compute_cosine_similarities(
    queries: pa.RecordBatch, candidates: pa.RecordBatch
) -> np.ndarray:
    """Compute pairwise cosine similarities over shared heroes, one panel at a time.

    Only the similarities between different accounts are valid.
    """
    left = _NormalizedPools(queries)
    right = _NormalizedPools(candidates)
    if queries is candidates:
        shared_heroes = np.unique(left.heroes[1:][left.heroes[1:] == left.heroes[:-1]])
    else:
        shared_heroes = np.intersect1d(left.heroes, right.heroes)
    similarities = np.zeros((left.count, right.count))
    for start in range(0, len(shared_heroes), _HEROES_PER_PANEL):
        heroes = shared_heroes[start : start + _HEROES_PER_PANEL]
        similarities += left.panel(heroes) @ right.panel(heroes).T
    return similarities


def nearest(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return up to ``k`` nearest neighbours for each query account, by cosine similarity.

    Self-matches and pairs without a positive similarity are excluded.
    """
    query_ids = queries["account_id"].to_numpy()
    candidate_ids = candidates["account_id"].to_numpy()
    similarities = _compute_cosine_similarities(queries, candidates)
    similarities[query_ids[:, None] == candidate_ids] = 0
    k = min(k, len(candidates))
    top_k = np.argpartition(similarities, -k, axis=1)[:, -k:]
    rows = np.repeat(np.arange(len(queries)), k)
    columns = top_k.ravel()
    neighbours = pa.record_batch(
        {
            "account_id": query_ids[rows],
            "similar_account_id": candidate_ids[columns],
            "similarity": np.minimum(similarities[rows, columns], 1),
        }
    )
    return neighbours.filter(pa.array(similarities[rows, columns] > 0))
