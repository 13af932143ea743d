"""Tests for substring deduplication, compared with a brute-force sliding window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import queries, repeats
from matchlake.llm.phrases import PhraseParser
from tests.llm.corpus import (
    row_multiset,
    documents,
    mutate_text,
    edge_case_rows,
    generate_text,
)
from tests.support.checks import table


def brute_force_repeat_removal(rows, window):
    """Return a multiset of (doc_id, byte count, removed spans, retained bytes), one per row."""
    seen_windows, results = set(), {}
    keys = [(doc_id is None, doc_id, (text or "").encode()) for doc_id, text in rows]
    for key in sorted(set(keys)):
        _, doc_id, text = key
        removed_mask = np.zeros(len(text) + 2, bool)
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen_windows:
                removed_mask[start + 1 : start + window + 1] = True
            seen_windows.add(text[start : start + window])
        boundaries = np.flatnonzero(removed_mask[1:] != removed_mask[:-1]).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~removed_mask[1:-1]].tobytes()
        results[key] = (
            doc_id,
            len(text),
            tuple(zip(boundaries[::2], boundaries[1::2])),
            retained_bytes,
        )
    return Counter(results[key] for key in keys)


def run_repeat_removal(spark, rows, window=100):
    result_rows = repeats.remove_repeats(documents(spark, rows), window).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in result_rows
    )


@pytest.mark.parametrize("hot_trigger", [repeats.HOT_TRIGGER, 3])
def test_handles_duplicates_shared_passages_and_edge_case_rows(
    spark, monkeypatch, hot_trigger
):
    monkeypatch.setattr(repeats, "HOT_TRIGGER", hot_trigger)
    passage = generate_text(1, 60)
    ascii_only = generate_text(2, 60, "ab cd ef gh ij")
    rows = [
        (i, f"{generate_text(100 + i, i)} {passage} {generate_text(200 + i, 30 - i)}")
        for i in range(30)
    ]
    rows += [(40 + i, mutate_text(generate_text(3, 300), i, i)) for i in range(12)]
    rows += [
        (60, ascii_only),
        (61, f"#{ascii_only[:99]}#"),
        (62, f"%{ascii_only[5:105]}%"),
    ]
    rows += [
        (63, ascii_only[:100]),
        (64, ascii_only[-100:]),
        (65, "ab" * 50),
        (66, "abc" * 70),
    ]
    rows += edge_case_rows()
    assert run_repeat_removal(spark, rows) == brute_force_repeat_removal(rows, 100)


@pytest.mark.parametrize("window", [16, 21, 40])
def test_matches_brute_force_across_window_sizes_on_binary_alphabet(
    spark, configure, window
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "2000"})
    rng = random.Random(window)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(1, window))) for _ in range(12)
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 9)))) for i in range(300)
    ]
    assert run_repeat_removal(spark, rows, window) == brute_force_repeat_removal(
        rows, window
    )


def test_deduplicates_passage_across_rows_with_same_doc_id(spark):
    passage = generate_text(4, 50)
    retained_texts = [
        row[3]
        for row in run_repeat_removal(spark, [(1, f"<{passage}>"), (1, f"({passage})")])
    ]
    assert sorted(map(len, retained_texts)) == [2, len(passage.encode()) + 2]


def test_handles_empty_input(spark):
    assert not run_repeat_removal(spark, [])


@settings(deadline=None)
@given(
    st.binary(min_size=1, max_size=60), st.binary(max_size=200), st.integers(16, 120)
)
def test_every_window_contains_a_trigger_and_phrase_suffixes_are_prefix_free(
    pattern, tail, window
):
    text = (pattern * window)[:window] + tail
    parser = PhraseParser(window)
    cuts = parser.cuts(text)
    assert np.diff(cuts).max() <= parser.max_lead and cuts[-1] > len(text) - window
    ends = (
        cuts[np.searchsorted(cuts, np.arange(cuts[-1]), "right")] + parser.trigger_bytes
    )
    suffixes = sorted({text[start:end] for start, end in enumerate(ends)})
    assert not any(
        next_suffix.startswith(suffix)
        for suffix, next_suffix in zip(suffixes, suffixes[1:])
    )


def test_repeated_passages_on_sample_data(spark, samples):
    rows = table(f"{samples}/sf0.001", "documents")[["doc_id", "text"]].values.tolist()
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeat_removal(
            rows, 100
        )
    )
    assert (
        row_multiset(queries.repeated_passages(spark, f"{samples}/sf0.001"), "*")
        == expected
    )
