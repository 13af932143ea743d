"""Tests for tokenization and packing, compared with the tokenizer and best-fit decreasing."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchlake.llm import queries, tokens
from matchlake.llm.packing import assemble_sequences, pack_pieces, plan_slots
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support.checks import table

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85.,!'sAÉßÿ×Σİ\u0301",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "LL",
]


def reference_token_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces[doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()] += 1
    return pieces


def reference_best_fit_lengths(lengths, capacity):
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def contiguous_sequence_lengths(placements):
    """Return sorted sequence lengths, asserting (sequence, offset, length) has no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokens.TextEncoder(tokenizer.to_str())


@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_slots_matches_best_fit_decreasing(lengths):
    placements = [
        (
            s.first_sequence + i // s.per_sequence,
            s.first_offset + i % s.per_sequence * s.length,
            s.length,
        )
        for s in plan_slots(Counter(lengths), 30)
        for i in range(s.count)
    ]
    assert contiguous_sequence_lengths(placements) == reference_best_fit_lengths(
        lengths, 30
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(max_size=3) | st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, fragments):
    text = "".join(fragments)
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_default_tokenizer_supports_per_word_caching(encoder):
    assert encoder._separates_parts


def test_encoding_matches_tokenizer_when_cache_is_full(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 500)
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_preserves_tokens_of_edge_case_rows(spark, name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = edge_case_rows()
    rows += [
        (1, "a " * 511),
        (2, "a " * 512),
        *((i, generate_text(i, i)) for i in range(3, 150)),
    ]
    pieces_df = with_clashing_columns(
        tokens.tokenize_into_pieces(documents(spark, rows), tokenizer_path, 512, 0)
    )
    packed_rows = pack_pieces(pieces_df, 512).collect()
    actual = Counter((*row[:4], bytes(row.ids)) for row in packed_rows)
    assert actual == reference_token_chunks(rows, tokenizer_path, 512)
    sequence_lengths = contiguous_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert sequence_lengths == reference_best_fit_lengths(
        [row.length for row in packed_rows], 512
    )


def test_handles_empty_input(spark):
    pieces_df = tokens.tokenize_into_pieces(
        documents(spark, []), queries.get_default_tokenizer_path(), 8, 0
    )
    assert pack_pieces(pieces_df, 8).isEmpty()


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(9,), (0,), (None,), (8,)], "length int"),
            8,
            order=[],
        )


def test_packed_sequences_on_sample_data(spark, samples):
    rows = table(f"{samples}/sf0.001", "documents")[["doc_id", "text"]].values.tolist()
    pieces = reference_token_chunks(rows, queries.get_default_tokenizer_path(), 2048)
    packed_df = queries.packed_sequences(spark, f"{samples}/sf0.001")
    assert row_multiset(packed_df, *packed_df.columns[:5]) == Counter(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    sequence_lengths = contiguous_sequence_lengths(
        row_multiset(packed_df, "sequence_id", "offset", "length").elements()
    )
    assert sequence_lengths == reference_best_fit_lengths(
        [piece[3] for piece in pieces], 2048
    )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**10, 2048).tolist()
    plan = plan_slots(dict(enumerate(counts, 1)), 2048)
    assert sum(slots.count for slots in plan) == sum(counts)
    assert len(plan) <= 2 * 2048 * 11


def test_assemble_sequences_round_trips_all_pieces(spark):
    rows = [(i, generate_text(i, i)) for i in range(60)] + edge_case_rows()
    tokenizer_path = queries.get_default_tokenizer_path()
    pieces_df = tokens.tokenize_into_pieces(
        documents(spark, rows), tokenizer_path, 64, 0
    )
    packed_df = with_clashing_columns(pack_pieces(pieces_df, 64))
    actual = Counter()
    for _, ids, pieces in assemble_sequences(packed_df).collect():
        assert len(ids) == 4 * sum(piece.length for piece in pieces) <= 4 * 64
        for offset, length, doc_id, piece_index in pieces:
            piece_bytes = bytes(ids[4 * offset : 4 * (offset + length)])
            actual[doc_id, piece_index, 64 * piece_index, length, piece_bytes] += 1
    assert actual == reference_token_chunks(rows, tokenizer_path, 64)
    assert assemble_sequences(packed_df.limit(0)).isEmpty()
