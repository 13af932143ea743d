"""Tests for benchmark overlap, checked against a brute-force sliding-window search."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from matchlake.llm import queries
from matchlake.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    index_corpus,
    compute_overlap_from_index,
)
from matchlake.llm.postings import build_index, find_phrases, read_index
from matchlake.operators import reuse
from tests.llm.corpus import (
    row_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support.checks import table


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlap(rows, items):
    items_by_ngram = defaultdict(set)
    results = Counter()
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            items_by_ngram[words[start : start + 13]].add(item_id)
    lengths = set(map(len, items_by_ngram))
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[words[start : start + length]]
        sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
        results[
            doc_id,
            len(words),
            len(hit_positions),
            sorted_ids,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        ] += 1
    return results


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def collect_overlap_results(report):
    rows = report.collect()
    return Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in rows
    )


def run_overlap(spark, rows, items):
    return collect_overlap_results(
        compute_benchmark_overlap(
            documents(spark, rows), make_benchmark_df(spark, items)
        )
    )


@pytest.mark.parametrize("broadcast_bytes", [reuse.BROADCAST_BYTES, -1])
def test_overlap_handles_ngrams_short_items_and_edge_cases(
    spark, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr(reuse, "BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    question = generate_text(1, 30).split()
    items = [
        (2, " ".join(question)),
        (10, " ".join(question[10:25])),
        (10, " ".join(question[10:25])),
    ]
    items += [
        (3, "Short, ITEM!"),
        (4, None),
        (5, "?!"),
        (None, "nameless one"),
        (6, "go " * 13),
    ]
    items += [(7, "ÄRGER İst"), (8, "ärger"), (9, "absent words")]
    rows = [
        (i, f"{generate_text(i, 5)} {'-'.join(question[i : 2 * i])} tail")
        for i in range(10, 16)
    ]
    rows += [
        (20, "a short item; short_item"),
        (21, "go " * 12),
        (22, "go " * 20),
        (23, "Nameless one"),
    ]
    rows += [
        (24, f"short item {generate_text(5, 38)}"),
        (25, f"short item {generate_text(5, 39)}"),
        *edge_case_rows(),
    ]
    assert run_overlap(spark, rows, items) == brute_force_overlap(rows, items)


def test_handles_empty_input(spark):
    assert not run_overlap(spark, [], [(1, "some words")])
    assert run_overlap(spark, [(1, "some words")], []) == Counter(
        [(1, 2, 0, (), False)]
    )


@pytest.mark.parametrize(
    ("slop", "found"), [(0, {1}), (1, {1, 2, 3}), (3, {1, 2, 3, 4})]
)
def test_proximity_search_on_full_index(spark, slop, found):
    texts = [
        "a b c",
        "rare a b c",
        "rare a x b c",
        "rare a c b",
        "rare a b x x x c",
        "b c a",
    ]
    index = build_index(documents(spark, list(enumerate(texts))))
    phrases = spark.createDataFrame(
        [(0, ["rare", "a", "b", "c"])], "phrase int, terms array<string>"
    )
    matches = find_phrases(index, phrases, slop).join(index.documents, "doc").collect()
    positions = {1: [0, 1, 2, 3], 2: [0, 1, 3, 4], 3: [0, 1, 2, 3], 4: [0, 1, 2, 6]}
    assert {row.doc_id: row.positions for row in matches} == {
        doc_id: positions[doc_id] for doc_id in found
    }


def test_persisted_index_supports_new_benchmarks(spark, tmp_path):
    rows = [(i, generate_text(i, 60)) for i in range(20)] + edge_case_rows()
    index_corpus(documents(spark, rows)).write(str(tmp_path))
    index = read_index(spark, str(tmp_path))
    for items in (
        [(1, generate_text(3, 20)), (2, "ärger")],
        [(3, generate_text(9005, 15)), (4, generate_text(7, 4))],
    ):
        assert collect_overlap_results(
            compute_overlap_from_index(index, make_benchmark_df(spark, items))
        ) == brute_force_overlap(rows, items)


def test_drops_only_contaminated_rows(spark):
    docs = documents(
        spark, [(1, "the leaked answer"), (1, "another text"), *edge_case_rows()]
    )
    filtered = drop_contaminated(docs, make_benchmark_df(spark, [(1, "leaked answer")]))
    assert filtered.columns == docs.columns
    assert row_multiset(filtered, "doc_id", "text") == Counter(
        [(1, "another text"), *edge_case_rows()]
    )


def test_contamination_report_on_sample_data(spark, samples):
    data_dir = f"{samples}/sf0.01"
    rows = table(data_dir, "documents")[["doc_id", "text"]].values.tolist()
    expected = Counter(
        (
            *id_and_counts,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            contaminated,
        )
        for *id_and_counts, items, contaminated in brute_force_overlap(
            rows, table(data_dir, "benchmark").values.tolist()
        )
    )
    assert row_multiset(queries.contamination_report(spark, data_dir), "*") == expected
