"""Shared NumPy and Arrow helpers for processing batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.kernels import Batches

# Target amount of text per chunk. Texts are never split, so a chunk's last text may exceed it.
CHUNK_BYTES = 2**21
_MIN_ROW_BYTES = 1024

# Spark and the Python worker each buffer several copies of a batch, outside the executor's heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _release_unused_memory() -> None:
    """Release unused Arrow memory, as reused Python workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _get_chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Return contiguous slices of ``texts``, each about ``chunk_bytes`` with a bounded row count."""
    row_bytes = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_ROW_BYTES)
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(row_bytes)[:-1] // chunk_bytes)) + 1
    )
    return [slice(start, end) for start, end in pairwise([0, *boundaries, len(texts)])]


def map_text_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` on batches chunked by the size of ``text``, which must not be null."""

    def map_chunks(batches: Batches) -> Batches:
        chunks = (
            batch[s]
            for batch in batches
            for s in _get_chunk_slices(batch["text"], chunk_bytes)
        )
        yield from func(chunks)
        _release_unused_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_chunks, schema)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``text`` in an Arrow UDF, treating nulls as empty strings."""

    @F.arrow_udf(return_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[s]) for s in _get_chunk_slices(texts, chunk_bytes)]
            )
        _release_unused_memory()

    _limit_arrow_batch_size(SparkSession.active())
    return map_chunks(F.coalesce(F.col("text"), F.lit("")))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts on ASCII whitespace and dictionary-encode the words.

    Returns each word's text index, each word's code, and the dictionary mapping codes to words.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    text_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().to_numpy()
    )
    codes = encoded.indices.to_numpy()
    non_empty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
    return text_indices[non_empty], codes[non_empty], encoded.dictionary


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of ``True`` in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of NumPy arrays to a list array with one list per array."""
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate(arrays)
    )


def group_into_lists(
    group_ids: np.ndarray, values: pa.Array | np.ndarray, num_groups: int
) -> pa.ListArray:
    """Build a list array of ``num_groups`` lists. ``values`` must be sorted by group id."""
    offsets = lengths_to_offsets(np.bincount(group_ids, minlength=num_groups))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> list[np.ndarray]:
    """Convert a list array to one NumPy array per list; null lists become empty arrays."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(list_array.value_lengths().fill_null(0).to_numpy())
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
