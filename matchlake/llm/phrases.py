"""Prefix-free parsing (Boucher et al., 2019) and suffix ranking for byte strings.

A *trigger* is a fixed-length string whose minimum 8-byte rolling hash is at its first or last
position (a closed syncmer; Edgar, 2021). This depends only on the string itself, so phrases that
run from one trigger through the next have prefix-free suffixes. Unlike "hash mod p", it also bounds
the gap between triggers, so every window contains the trigger that ends the phrase it starts in::

    |-- lead --|------ trigger ------|-- continuation --|     lead + trigger = phrase
         |------------------ window -------------|            all three     = context
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.llm.batches import concat_ranges, splitmix64, find_true_runs

_HASHED_BYTES = 8
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def _to_uint64_windows(text: bytes) -> np.ndarray:
    """View each overlapping 8-byte window as a little-endian uint64."""
    return np.ndarray(len(text) - _HASHED_BYTES + 1, "<u8", text, strides=1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class _SortedStrings:
    """The sort order of a byte matrix's rows, with their longest common prefix (LCP) array."""

    def __init__(self, strings: np.ndarray):
        strings = np.ascontiguousarray(strings)
        order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel())
        mismatches = strings[order[1:]] != strings[order[:-1]]
        self.common = np.append(
            0, np.where(mismatches.any(1), mismatches.argmax(1), strings.shape[1])
        )
        self.place = np.argsort(order)

    def ranks(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        """Rank ``rows`` by their first ``prefix_length`` bytes; only equal prefixes share a rank."""
        return np.cumsum(self.common < prefix_length)[self.place[rows]]


@dataclass(frozen=True)
class PhraseParser:
    """A prefix-free parser for finding repeated substrings of ``window`` bytes."""

    window: int

    @property
    def max_lead(self) -> int:
        """The maximum distance between consecutive triggers."""
        return (self.window - _HASHED_BYTES) // 2

    @property
    def trigger_bytes(self) -> int:
        """The length of a trigger in bytes."""
        return self.max_lead + _HASHED_BYTES

    def cuts(self, text: bytes) -> np.ndarray:
        """Return 0 and each later trigger's offset. Phrase ``i`` ends with the one at ``i + 1``."""
        if len(text) < self.window:
            return np.zeros(1, np.int64)
        hashes = ((_to_uint64_windows(text) * _ODD_MULTIPLIER) >> 32).astype(np.uint32)
        min_hashes = _sliding_minimum(hashes, self.max_lead + 1)
        is_trigger = (hashes[: len(min_hashes)] == min_hashes) | (
            hashes[self.max_lead :] == min_hashes
        )
        is_trigger[0] = True
        return np.flatnonzero(is_trigger)

    def fingerprints(self, text: bytes, trigger_offsets: np.ndarray) -> np.ndarray:
        """Hash each trigger. Hashes only partition phrases, so collisions don't affect results."""
        if not len(trigger_offsets):
            return np.zeros(0, np.int64)
        chunk_offsets = np.append(
            np.arange(0, self.max_lead, _HASHED_BYTES), self.max_lead
        )
        salts = chunk_offsets.astype(np.uint64) * _ODD_MULTIPLIER
        return (
            splitmix64(
                _to_uint64_windows(text)[trigger_offsets[:, None] + chunk_offsets]
                + salts
            )
            .sum(1)
            .view(np.int64)
        )

    def first_windows(
        self, contexts: pa.Array, lead_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (context, start, end) runs of offsets whose window occurs in no earlier context.

        A corpus suffix is a phrase suffix followed by a parse suffix, so equal windows have the
        same pair of ranks. The dictionary is sorted by reversed phrase, which ranks suffixes of
        every length at once. Both sorts compare at most one window's worth of bytes.
        """
        context_lengths = pc.binary_length(contexts).to_numpy()
        num_contexts = len(contexts)
        byte_matrix = np.zeros(
            (num_contexts, self.max_lead + self.window - 1), np.uint8
        )
        flat_indices = concat_ranges(
            np.arange(num_contexts) * byte_matrix.shape[1]
            + self.max_lead
            - lead_lengths,
            context_lengths,
        )
        byte_matrix.ravel()[flat_indices] = np.frombuffer(
            b"".join(contexts.to_pylist()), np.uint8
        )
        phrase_end = self.max_lead + self.trigger_bytes
        dictionary = _SortedStrings(byte_matrix[:, phrase_end - 1 :: -1])
        parse = _SortedStrings(byte_matrix[:, phrase_end:])

        is_first = np.zeros((num_contexts, self.max_lead + 1), bool)
        for lead in range(1, self.max_lead + 1):
            rows = np.flatnonzero(
                (lead_lengths >= lead)
                & (lead_lengths - lead + self.window <= context_lengths)
            )
            suffix_length = lead + self.trigger_bytes
            corpus_rank = dictionary.ranks(rows, suffix_length) << 32 | parse.ranks(
                rows, self.window - suffix_length
            )
            first_rows = rows[np.unique(corpus_rank, return_index=True)[1]]
            is_first[first_rows, lead_lengths[first_rows] - lead] = True
        starts, ends = find_true_runs(is_first.ravel())
        return *np.divmod(starts, is_first.shape[1]), ends % is_first.shape[1]
