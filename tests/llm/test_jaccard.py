"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from matchlake.llm import jaccard, queries
from matchlake.llm.shingles import count_overlaps
from tests.llm.corpus import (
    row_multiset,
    documents,
    mutate_text,
    edge_case_rows,
    generate_text,
)
from tests.support.checks import table

COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"


def brute_force_components(rows, width, percent):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    starts = [range(max(len(words) - width + 1, bool(words))) for words in tokenized]
    shingles = [
        {tuple(words[i : i + width]) for i in offsets}
        for words, offsets in zip(tokenized, starts)
    ]
    components = [{row} for row in range(len(rows))]
    link_counts = Counter()
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update((a, b))
            for row in (merged := components[a] | components[b]):
                components[row] = merged
    member_ids = [
        {rows[member][0] for member in component} - {None} for component in components
    ]
    return Counter(
        (
            doc_id,
            len(shingles[row]),
            min(member_ids[row], default=None),
            link_counts[row],
        )
        for row, (doc_id, _) in enumerate(rows)
    )


@pytest.mark.parametrize("strip_weight", [jaccard.STRIP_WEIGHT, 4000])
def test_clusters_near_duplicates_transitive_chains_and_edge_cases(
    spark, monkeypatch, strip_weight
):
    monkeypatch.setattr(jaccard, "STRIP_WEIGHT", strip_weight)
    long_doc_words = generate_text(2, 900).split()
    unique_words = [f"w{i}" for i in range(103)]
    rows = [(i, mutate_text(generate_text(1, 200), i, i % 5)) for i in range(80)]
    rows += [
        (100 + i, " ".join(long_doc_words[: int(100 * 1.12**i)])) for i in range(19)
    ]
    rows += [
        (200 + i, f"{generate_text(3, 70)} {generate_text(300 + i, i)}")
        for i in range(40)
    ]
    # Threshold boundary: sharing 85 of 100 shingles links two texts; 84 can only link transitively.
    rows += [
        (300, " ".join(unique_words)),
        (301, " ".join(unique_words[:88])),
        (302, " ".join(unique_words[16:])),
    ]
    rows += [
        (310, "Two  WORDS"),
        (311, "two\nwords "),
        (312, "two"),
        (313, "É a"),
        (314, "é a"),
    ]
    rows += [
        (320, generate_text(9006, 80)),
        (320, generate_text(4, 40)),
        *edge_case_rows(),
    ]
    clusters = jaccard.cluster_by_jaccard(
        documents(spark, rows), 4, 85, count_links=True
    )
    assert row_multiset(clusters, *COLUMNS) == brute_force_components(rows, 4, 85)


@pytest.mark.parametrize(("width", "percent"), [(1, 80), (2, 50), (3, 100)])
def test_varying_width_and_threshold_on_small_vocabulary(spark, width, percent):
    rng = random.Random(width)
    letters = "abcdefghijklmnopqrstuvwx"[: 24 // width**2]
    rows = [
        (i, " ".join(rng.choices(letters, k=rng.randint(0, 25)))) for i in range(300)
    ]
    clusters = jaccard.cluster_by_jaccard(
        documents(spark, rows), width, percent, count_links=True
    )
    assert row_multiset(clusters, *COLUMNS) == brute_force_components(
        rows, width, percent
    )


@pytest.fixture
def shipped(monkeypatch):
    """Force tiny strips and record how many rows each ``_tile_links`` call shuffles to tiles."""
    row_counts = []
    original_tile_links = jaccard._tile_links

    def spy_tile_links(texts, tiled, *args):
        row_counts.append(tiled.selectExpr("explode(partners)").count())
        return original_tile_links(texts, tiled, *args)

    monkeypatch.setattr(jaccard, "_tile_links", spy_tile_links)
    monkeypatch.setattr(jaccard, "STRIP_WEIGHT", 4000)
    monkeypatch.setattr(jaccard, "FIRST_LANES", 1)
    return row_counts


def assert_exact_classes(spark, rows, width, percent):
    clusters = jaccard.cluster_by_jaccard(documents(spark, rows), width, percent)
    expected = Counter(
        row[:3] for row in brute_force_components(rows, width, percent).elements()
    )
    assert row_multiset(clusters, *COLUMNS[:3]) == expected


def test_large_cluster_stays_connected_with_bounded_shuffle(spark, shipped):
    # The last texts form a chain: each links only to the one or two before it.
    texts = [mutate_text(generate_text(1, 200), seed, 1) for seed in range(1000)]
    for seed in range(8):
        texts.append(mutate_text(texts[-1], 2000 + seed, 3))
    rows = list(enumerate(texts))
    clusters = jaccard.cluster_by_jaccard(documents(spark, rows), 4, 85)
    assert row_multiset(clusters, "component_id") == {(0,): len(rows)}
    assert len(shipped) == 2 and sum(shipped) < 10 * len(rows)


def test_shuffle_is_bounded_for_boilerplate_and_copies_matching_only_the_original(
    spark, shipped
):
    boilerplate = generate_text(1, 150)
    original = generate_text(2, 60)
    texts = [f"{boilerplate} {generate_text(100 + seed, 60)}" for seed in range(600)]
    texts += [
        f"{boilerplate} {mutate_text(generate_text(3, 60), seed, 1)}"
        for seed in range(300)
    ]
    texts += [mutate_text(f"{boilerplate} {original}", seed, 4) for seed in range(400)]
    texts += [
        f"{boilerplate} {original}",
        mutate_text(texts[0], 0, 1),
        mutate_text(texts[1], 1, 3),
    ]
    assert_exact_classes(spark, list(enumerate(texts)), 4, 85)
    assert sum(shipped) < 10 * len(texts)


def test_resplitting_blocks_preserves_links_across_set_sizes(
    spark, shipped, monkeypatch
):
    monkeypatch.setattr(jaccard, "CROWDED_STRIPS", 0)
    rng = random.Random(0)
    words = [f"w{i}" for i in range(60)]
    zipf_weights = [1 / (rank + 1) for rank in range(len(words))]
    rows = [
        (i, " ".join(rng.choices(words, zipf_weights, k=rng.randint(3, 30))))
        for i in range(900)
    ]
    assert_exact_classes(spark, rows + edge_case_rows(), 1, 60)
    assert len(shipped) == 3


def test_count_overlaps_sums_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    left, right = (
        [np.unique(rng.zipf(1.2, 80)) for _ in range(size)] for size in (90, 70)
    )
    expected = [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert count_overlaps(left, right).tolist() == expected


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(5, 300)
    docs = documents(
        spark,
        [(3, text), (2, mutate_text(text, 1, 1)), (None, text), *edge_case_rows()],
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert row_multiset(deduplicated, "doc_id", "text") == Counter(
        {(2, mutate_text(text, 1, 1)), *edge_case_rows()}
    )


def test_handles_empty_input(spark):
    assert jaccard.cluster_by_jaccard(documents(spark, [])).isEmpty()


def test_near_duplicate_classes_on_sample_data(spark, samples):
    rows = table(f"{samples}/sf0.01", "documents")[["doc_id", "text"]].values.tolist()
    clusters = queries.near_duplicate_classes(spark, f"{samples}/sf0.01")
    assert row_multiset(clusters, "*") == Counter(
        row[:3] for row in brute_force_components(rows, 4, 85)
    )
