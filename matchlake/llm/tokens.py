"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlake.functions.kernels import Batches
from matchlake.llm.batches import (
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

# Size limit of each worker's word-part token cache. When exceeded, the newer half is evicted.
MEMO_BYTES = 40 * 2**20

_CHUNK_BYTES = 2**22
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# A plain word is a run of Latin-1 letters, optionally followed by these punctuation characters.
_LETTERS_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PUNCTUATION = "!#$%&*,.:;?"
_ALPHABET = "".join(filter(_LETTERS_PATTERN.fullmatch, map(chr, range(256))))

# Synthetic text that detects tokenizer sensitivity to whitespace, case or trailing punctuation.
_PROBE_TEXT = f" It's 12 o'clock ,\tisn't It?\n\n  Über - ALL...\r\nthe\x0bway,\x0c{_ALPHABET}{_PUNCTUATION} "


def _split_word_parts(words: pa.Array) -> pa.Array:
    """Split plain words into (ASCII-lowercased letters, punctuation) and others into (word, "")."""
    is_plain = pc.match_substring_regex(
        words, f"^{_LETTERS_PATTERN.pattern}[{_PUNCTUATION}]*$"
    )
    prefix_lengths = pc.binary_length(
        pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), words)
    ).to_numpy()
    part_lengths = np.column_stack(
        [prefix_lengths, pc.binary_length(words).to_numpy() - prefix_lengths]
    ).ravel()
    normalized_words = pc.if_else(is_plain, pc.ascii_lower(words), words)
    offsets = pa.py_buffer(lengths_to_offsets(part_lengths).astype(np.int32))
    return pa.StringArray.from_buffers(
        len(part_lengths), offsets, normalized_words.buffers()[2]
    )


class TextEncoder:
    """Encodes texts, caching token ids per word part if the tokenizer encodes parts independently."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spellings = {ord(letter): self._spelling(letter) for letter in _ALPHABET}
        self._parts = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        probe_ids, _ = self._by_parts(pa.array([_PROBE_TEXT]))
        self._separates_parts = probe_ids.tolist() == self._whole(_PROBE_TEXT)

    def _spelling(self, letter: str) -> str:
        """Return a letter after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer is not None else letter
        pieces = (
            pre_tokenizer.pre_tokenize_str(text)
            if pre_tokenizer is not None
            else [(text, None)]
        )
        return "".join(piece for piece, _ in pieces)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _part(self, part: str) -> list[int]:
        """Encode a word part. Letter-only parts need no splitting and go directly to the model."""
        if _LETTERS_PATTERN.fullmatch(part):
            return [
                token.id
                for token in self._model.tokenize(part.translate(self._spellings))
            ]
        return self._whole(part)

    def _look_up(self, parts: pa.Array) -> pa.ListArray:
        if self._parts.nbytes + self._ids.nbytes > MEMO_BYTES:
            num_retained = len(self._parts) // 2
            self._parts, self._ids = (
                self._parts[:num_retained],
                self._ids[:num_retained],
            )
        # Use the cache as the probe side so that the hash table is built on the smaller side.
        part_indices = pc.index_in(self._parts, parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(parts), -1)
        cache_hits = np.flatnonzero(part_indices >= 0)
        cache_indices[part_indices[cache_hits]] = cache_hits
        new_parts = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._parts) + np.arange(len(new_parts))
        new_ids = pa.array(map(self._part, new_parts.to_pylist()), _TOKEN_IDS_TYPE)
        self._parts = pa.concat_arrays([self._parts, new_parts])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _by_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_indices, word_codes, vocab = split_words(texts)
        parts = _split_word_parts(vocab).dictionary_encode()
        ids_by_part = self._look_up(parts.dictionary).take(parts.indices)
        ids_by_word = pa.ListArray.from_arrays(
            ids_by_part.offsets[::2], ids_by_part.values
        ).take(word_codes)
        token_counts = np.bincount(
            text_indices, ids_by_word.value_lengths().to_numpy(), len(texts)
        )
        return ids_by_word.flatten().to_numpy(), token_counts.astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._separates_parts:
            return self._by_parts(texts)
        ids_by_text = pa.array(map(self._whole, texts.to_pylist()), _TOKEN_IDS_TYPE)
        return ids_by_text.flatten().to_numpy(), ids_by_text.value_lengths().to_numpy()


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of up to ``max_tokens`` ids.

    Returns one row per piece with ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``
    (little-endian uint32 bytes). Null or empty text yields one piece containing only ``eos_id``.
    Each row is a separate document regardless of its id, and other columns are ignored. The
    tokenizer file only needs to exist on the driver.
    """
    # Workers reuse broadcast values across tasks, so the encoder and its cache are reused too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Batches) -> Batches:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in batches:
            ids, token_counts = tokenizer_broadcast.value["encoder"].encode(
                batch["text"]
            )
            ids = np.insert(ids, np.cumsum(token_counts), eos_id).astype("<u4")
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // max_tokens)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * max_tokens, max_tokens
            )
            buffers = map(
                pa.py_buffer, (lengths_to_offsets(4 * lengths).astype(np.int32), ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(row_indices), [None, *buffers]
                    ),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.expr("ifnull(text, '') AS text")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_text_batches(texts, tokenize_batches, schema, _CHUNK_BYTES)
