"""Exact top-k sparse dot-product search with a block-max inverted index (Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from matchlake.llm.batches import lengths_to_offsets, concat_ranges

POSTINGS_BLOCK_SIZE = 64


class SparseVectors(NamedTuple):
    """``count`` vectors as COO entries (row, term, positive weight), sorted by row and term."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index that splits postings into row blocks and stores each block's max weight."""

    def __init__(self, vectors: SparseVectors, num_terms: int):
        self._blocks = max(-(-vectors.count // POSTINGS_BLOCK_SIZE), 1)
        list_ids = vectors.terms * self._blocks + vectors.rows // POSTINGS_BLOCK_SIZE
        order = np.argsort(list_ids, kind="stable")
        self._members = vectors.rows[order] % POSTINGS_BLOCK_SIZE
        self._weights = vectors.weights[order]
        self._starts = lengths_to_offsets(
            np.bincount(list_ids, minlength=num_terms * self._blocks)
        )
        self._maxima = np.zeros((num_terms, self._blocks))
        np.maximum.at(self._maxima.ravel(), list_ids, vectors.weights)

    def _products(
        self, queries: SparseVectors, active: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Compute each active query's dot products with the vectors in its current block."""
        rows, terms, weights = (field[active[queries.rows]] for field in queries[1:])
        list_ids = terms * self._blocks + blocks[rows]
        lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        postings = concat_ranges(self._starts[list_ids], lengths)
        flat_idx = (
            np.repeat((np.cumsum(active) - 1)[rows] * POSTINGS_BLOCK_SIZE, lengths)
            + self._members[postings]
        )
        term_scores = np.repeat(weights, lengths) * self._weights[postings]
        return np.bincount(
            flat_idx, term_scores, active.sum() * POSTINGS_BLOCK_SIZE
        ).reshape(-1, POSTINGS_BLOCK_SIZE)

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows by positive dot product, and their scores.

        Ties go to the lower row index, and missing results are padded with row -1. Each query scans
        blocks in descending order of upper bound and stops once a bound is below its k-th best score.
        """
        term_bounds = (
            queries.weights * maxima[queries.terms] for maxima in self._maxima.T
        )
        bounds = np.column_stack(
            [np.bincount(queries.rows, x, queries.count) for x in term_bounds]
        )
        top_rows = np.full((queries.count, k), -1)
        top_scores = np.zeros((queries.count, k))
        for blocks in np.argsort(-bounds, axis=1).T:
            upper_bound = bounds[np.arange(queries.count), blocks]
            active = (upper_bound > 0) & (upper_bound >= top_scores[:, -1])
            if not active.any():
                break
            rows = np.hstack(
                [
                    top_rows[active],
                    blocks[active, None] * POSTINGS_BLOCK_SIZE
                    + np.arange(POSTINGS_BLOCK_SIZE),
                ]
            )
            scores = np.hstack(
                [top_scores[active], self._products(queries, active, blocks)]
            )
            top_idx = np.lexsort((rows, -scores))[:, :k]
            top_rows[active] = np.take_along_axis(rows, top_idx, 1)
            top_scores[active] = np.take_along_axis(scores, top_idx, 1)
        return top_rows, top_scores
