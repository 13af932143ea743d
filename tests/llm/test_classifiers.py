"""Quality and toxicity classifier tests on held-out labels and edge cases. Texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import queries
from matchlake.llm.block_max import BlockMaxIndex, SparseVectors
from matchlake.llm.labelled import fit_calibration, sample_labelled_docs
from matchlake.llm.quality import fit_quality
from matchlake.llm.toxicity import fit_toxicity
from tests.llm.corpus import row_multiset, documents, edge_case_rows, generate_text
from tests.support.checks import table

JOBS = [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def generate_toxic_text(seed):
    """Generate synthetic text that ends with made-up insults."""
    insults = random.Random(seed).choices(
        ["Grobnik!", "«zwurf»", "blarg,", "FNÖRD"], k=3
    )
    return " ".join([generate_text(seed, 100), *insults])


def to_sparse_vectors(matrix):
    return SparseVectors(len(matrix), *np.nonzero(matrix), matrix[matrix > 0])


@pytest.mark.parametrize(("job", "label"), JOBS)
def test_held_out_accuracy_and_calibration(spark, samples, job, label):
    scored = job(spark, f"{samples}/sf0.1").select(
        "doc_id", "held_out", "score", "predicted"
    )
    holdout = (
        scored.toPandas().merge(table(f"{samples}/sf0.1", "labels")).query("held_out")
    )
    assert (holdout.predicted == holdout[label]).mean() > 0.97
    assert all(
        (group.predicted == value).mean() > 0.85
        for value, group in holdout.groupby(label)
    )
    assert ((holdout.score - holdout[label]) ** 2).mean() < 0.02


@pytest.mark.parametrize(("job", "label"), JOBS)
def test_held_out_labels_do_not_leak_into_scores(spark, samples, tmp_path, job, label):
    scored = job(spark, f"{samples}/sf0.001").select("doc_id", "held_out", "score")
    flipped = table(f"{samples}/sf0.001", "labels").merge(scored.toPandas())
    flipped[label] = flipped[label] ^ flipped.held_out
    flipped[["doc_id", label]].to_parquet(tmp_path / "labels.parquet")
    table(f"{samples}/sf0.001", "documents").to_parquet(tmp_path / "documents.parquet")
    assert row_multiset(job(spark, str(tmp_path)), "doc_id", "score") == row_multiset(
        scored, "doc_id", "score"
    )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_edge_case_scores_depend_only_on_text(spark, fit):
    rows = [
        (i, generate_toxic_text(i) if i % 2 else generate_text(i, 100))
        for i in range(200)
    ] + edge_case_rows()
    labels = [(doc_id, (doc_id or 0) % 2) for doc_id, _ in rows] + [
        (1, 0),
        (2, None),
        (777, 1),
    ]
    docs = documents(spark, rows)
    scored = row_multiset(
        fit(docs, make_labels_df(spark, labels)).score(docs),
        "doc_id",
        "text",
        "row",
        "score",
    )
    assert Counter(row[:3] for row in scored.elements()) == Counter(
        (*row, "mine") for row in rows
    )
    scores = {(text or "", score) for _, text, _, score in scored}
    assert len(scores) == len(dict(scores)) and all(
        0 <= score <= 1 for _, score in scores
    )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_handles_empty_input_and_single_class(spark, fit):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "one"), (2, "two"), (3, None)])
    untrained = fit(empty_docs, make_labels_df(spark, []))
    assert untrained.score(empty_docs).isEmpty() and row_multiset(
        untrained.score(docs), "score"
    ) == {(0.5,): 3}
    scored = fit(docs, make_labels_df(spark, [(1, 0), (2, 0)])).score(docs)
    assert row_multiset(scored, F.round("score", 9)) == {(0.25,): 3}


def test_drops_toxic_texts_and_reports_evidence(spark):
    rows = [
        (i, generate_toxic_text(i) if i % 4 == 0 else generate_text(i, 100))
        for i in range(400)
    ]
    labels = make_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(400)])
    model = fit_toxicity(documents(spark, rows), labels)
    new_docs = documents(
        spark, [(1, f"{generate_text(500, 90)} fnörd-ZWURF"), *edge_case_rows()]
    )
    filtered = model.drop_toxic(new_docs)
    toxic_row = model.score(new_docs).where("doc_id = 1").first()
    assert filtered.columns == new_docs.columns and row_multiset(
        filtered, "doc_id", "text"
    ) == Counter(edge_case_rows())
    assert {"fnörd", "zwurf"} <= set(toxic_row.markers) and len(
        toxic_row.neighbours
    ) == 9
    assert all(
        neighbour.doc_id % 4 == 0 and 0 < neighbour.cosine <= 1
        for neighbour in toxic_row.neighbours
    )


def test_detects_unseen_inflection_of_known_insult(spark):
    def generate_inflected_text(seed):
        return f"{generate_text(seed, 100)} grobnik{seed}a grobnik{seed}o"

    rows = [
        (i, generate_inflected_text(i) if i % 4 == 0 else generate_text(i, 100))
        for i in range(200)
    ]
    labels = make_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(200)])
    new_rows = [
        (1, f"{generate_text(500, 90)} Grobnikessa grobnikul"),
        (2, f"{generate_text(501, 90)} grob grobe"),
    ]
    filtered = fit_toxicity(documents(spark, rows), labels).drop_toxic(
        documents(spark, new_rows)
    )
    assert row_multiset(filtered, "doc_id") == {(2,): 1}


def test_block_max_index_matches_brute_force():
    rng = np.random.default_rng(0)
    # Multiples of 0.25 multiply and add exactly in floating point, which produces exact ties.
    doc_vectors, query_vectors = (
        rng.integers(1, 5, (n, 60)) / 4 * (rng.random((n, 60)) < 0.04)
        for n in (900, 200)
    )
    indices, dot_products = BlockMaxIndex(to_sparse_vectors(doc_vectors), 60).nearest(
        to_sparse_vectors(query_vectors), 6
    )
    top_k = np.argsort(-query_vectors @ doc_vectors.T, kind="stable")[:, :6]
    expected = np.take_along_axis(query_vectors @ doc_vectors.T, top_k, 1)
    assert (dot_products == expected).all() and (
        indices == np.where(expected > 0, top_k, -1)
    ).all()


def test_sample_is_bounded_and_excludes_conflicting_labels(spark):
    rows = [(i, f"text {i:03}") for i in range(100)] + [
        (100, "same"),
        (101, "same"),
        (102, "both"),
    ]
    labels = [(i, int(i >= 97 and i != 101)) for i in range(103)] + [(102, 0)]
    docs = documents(spark, rows)
    labels = make_labels_df(spark, labels)
    assert row_multiset(
        sample_labelled_docs(docs, labels, 10, 1000).texts, "label"
    ) == {(0,): 10, (1,): 3}
    assert row_multiset(sample_labelled_docs(docs, labels, 10, 20).texts, "label") == {
        (0,): 2,
        (1,): 2,
    }


def test_calibration_recovers_true_curve_from_balanced_sample():
    rng = np.random.default_rng(0)
    labels = np.arange(20_000) % 2
    curve = fit_calibration(
        rng.normal(labels - 0.5)[:, None], labels, share_of_ones=0.1
    )
    assert (curve.weights[0], curve.bias) == pytest.approx((1, np.log(1 / 9)), abs=0.06)
