"""Word shingling into 63-bit keys, and set overlap counts via incidence matrix multiplication."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matchlake.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)

# Batch sizes for the matrix product: columns per dense panel, and cell updates per scatter-add.
_PANEL_COLUMNS = 1024
_MAX_SCATTER_CELLS = 2**20

# Scatter-add is cheaper than dense multiplication for columns that update under 1/N of the cells.
_SPARSE_SHARE = 500


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted keys.

    A key packs the negated shingle length above a 56-bit hash. Long shingles are rarely shared by
    chance, so this global order puts rare shingles first without needing a frequency table.
    """
    text_indices, word_codes, vocab = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocab.cast(pa.binary()).to_pylist()
    # Pad each text with empty words to separate texts and complete a short text's only shingle.
    positions = np.arange(len(word_codes)) + text_indices * width
    padded_size = len(word_codes) + len(texts) * width
    word_hashes = np.zeros(padded_size + width, np.uint64)
    word_lengths = np.zeros(padded_size + width, np.int64)
    word_hashes[positions] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
    )[word_codes]
    word_lengths[positions] = pc.binary_length(vocab).to_numpy()[word_codes]

    shingle_hashes = np.zeros(padded_size, np.uint64)
    shingle_lengths = np.zeros(padded_size, np.int64)
    for offset in range(width):
        shingle_hashes = splitmix64(
            shingle_hashes + word_hashes[offset : offset + padded_size]
        )
        shingle_lengths += word_lengths[offset : offset + padded_size]
    keys = np.maximum(127 - shingle_lengths, 0) << 56 | (shingle_hashes >> 8).view(
        np.int64
    )

    word_counts = np.bincount(text_indices, minlength=len(texts))
    shingle_sets = []
    for start, count in zip(
        lengths_to_offsets(word_counts + width).tolist(), word_counts.tolist()
    ):
        text_keys = np.sort(keys[start : start + max(count - width + 1, min(count, 1))])
        shingle_sets.append(
            np.concatenate(
                [text_keys[:1], text_keys[1:][text_keys[1:] != text_keys[:-1]]]
            )
        )
    return shingle_sets


class _CscBlock:
    """A block of the incidence matrix in compressed sparse column (CSC) format."""

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        keys = np.concatenate(shingle_sets)
        order = np.argsort(keys)
        self.height = len(shingle_sets)
        self.rows = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )[order]
        self.starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        self.keys, self.counts = keys[order[self.starts]], np.diff(
            self.starts, append=len(keys)
        )

    def entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the columns' nonzero entries as row indices and indices into ``columns``."""
        counts = self.counts[columns]
        return self.rows[concat_ranges(self.starts[columns], counts)], np.repeat(
            np.arange(len(columns)), counts
        )

    def panel(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense matrix."""
        dense = np.zeros((self.height, len(columns)), np.float32)
        dense[self.entries(columns)] = 1
        return dense


def count_overlaps(
    left_sets: Sequence[np.ndarray], right_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of every left/right set pair, summed over shared columns."""
    left = _CscBlock(left_sets)
    right = left if right_sets is left_sets else _CscBlock(right_sets)
    _, left_cols, right_cols = np.intersect1d(
        left.keys, right.keys, assume_unique=True, return_indices=True
    )
    overlaps = np.zeros((left.height, right.height), np.int64)
    cell_counts = left.counts[left_cols] * right.counts[right_cols]
    is_sparse = cell_counts * _SPARSE_SHARE < overlaps.size

    sparse_cols = np.flatnonzero(is_sparse)
    dense_cols = np.flatnonzero(~is_sparse)
    batch_ids = np.cumsum(cell_counts[sparse_cols]) // _MAX_SCATTER_CELLS
    for columns in np.split(sparse_cols, np.flatnonzero(np.diff(batch_ids)) + 1):
        left_rows, col_indices = left.entries(left_cols[columns])
        right_rows, left_entry_indices = right.entries(right_cols[columns][col_indices])
        np.add.at(
            overlaps.ravel(),
            left_rows[left_entry_indices] * right.height + right_rows,
            1,
        )
    for start in range(0, len(dense_cols), _PANEL_COLUMNS):
        columns = dense_cols[start : start + _PANEL_COLUMNS]
        overlaps += (
            left.panel(left_cols[columns]) @ right.panel(right_cols[columns]).T
        ).astype(np.int16)
    return overlaps
