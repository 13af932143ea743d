"""Toxicity classification by k-nearest neighbours using exact TF-IDF cosine similarity.

With the full vocabulary, nearest neighbours match on topic rather than tone. The features are
therefore limited to *markers* (words and stems that are far more frequent in the toxic examples)
and two pooled terms: total marker count and total word count. Stems also match inflections not
seen in training. The pooled terms make texts with similar marker density close to each other,
even if they use different markers.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.kernels import Batches
from matchlake.llm.batches import (
    group_into_lists,
    map_text_batches,
    map_texts,
    split_words,
)
from matchlake.llm.block_max import BlockMaxIndex, SparseVectors
from matchlake.llm.labelled import Calibration, fit_calibration, sample_labelled_docs
from matchlake.operators.reuse import release_materialized
from matchlake.schemas import to_ddl

# Each word maps to its shortest stem that is a marker, falling back to the whole word.
_STEM_LENGTHS = (5, 6, 7)

# A stem's evidence in one example is its count per _PASSAGE_WORDS words, capped at _MAX_EVIDENCE.
_PASSAGE_WORDS = 200
_MAX_EVIDENCE = 2.5

# A marker needs more toxic evidence than one example can give, and a minimum toxic-to-clean lift.
MIN_MARKER_EVIDENCE = 3
MIN_MARKER_LIFT = 20

# Fixed weights used instead of IDF for the pooled terms: total markers and total words.
_POOLED_WEIGHTS = [6.0, 1.0]

# Every Nth example is held out of marker selection and the index, and used for calibration.
_CALIBRATION_STRIDE = 5

# A neighbour's vote is weighted by 1 / (cosine distance + _MIN_DISTANCE).
_MIN_DISTANCE = 1e-3

_PREDICTION_FIELDS = {
    "score": "double",
    "neighbours": "array<struct<doc_id: bigint, cosine: double, toxic: double>>",
    "markers": "array<string>",
}

_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "¡¿«»‹›„“”‘’…–—、。！？"


def _split_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize with ``split_words``, stripping punctuation and lowercasing."""
    cleaned = [
        text.translate(_PUNCTUATION_AS_SPACE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    row_ids, word_ids, words = split_words(
        pa.array(cleaned, pa.binary()).view(pa.string())
    )
    return row_ids, word_ids, pc.utf8_trim(pc.utf8_lower(words), _OTHER_PUNCTUATION)


def _stem_words(words: pa.Array) -> list[pa.Array]:
    """Return the words truncated to each stem length, shortest first, then the whole words."""
    return [
        *(pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS),
        words,
    ]


def _count_terms(texts: pa.Array, markers: pa.Array) -> SparseVectors:
    """Count the occurrences of each marker, total markers and total words in each text."""
    row_ids, word_ids, words = _split_normalized_words(texts)
    marker_ids = pc.coalesce(
        *(pc.index_in(stems, markers) for stems in _stem_words(words))
    )
    terms = marker_ids.fill_null(-1).to_numpy()[word_ids]
    num_terms = len(markers) + 2
    offsets = row_ids[terms >= 0] * num_terms
    keys = [
        offsets + terms[terms >= 0],
        offsets + num_terms - 2,
        row_ids * num_terms + num_terms - 1,
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return SparseVectors(len(texts), *np.divmod(keys, num_terms), counts)


class _FeatureSpace(NamedTuple):
    """The marker vocabulary and the weights of all terms, including the pooled ones."""

    markers: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return L2-normalized TF-IDF vectors, using the square root of the term frequency."""
        counts = _count_terms(texts, self.markers)
        weights = np.sqrt(counts.weights) * self.idf[counts.terms]
        norms = np.sqrt(np.bincount(counts.rows, weights**2))
        return counts._replace(weights=weights / norms[counts.rows])


def _compute_stem_evidence(texts: pa.Array) -> pa.Array:
    """Return each text's distinct ``stem`` values with their ``evidence`` (capped frequency)."""
    row_ids, word_ids, words = _split_normalized_words(texts)
    stems = pa.concat_arrays(_stem_words(words)).dictionary_encode()
    stem_ids = stems.indices.to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)[:, word_ids]
    # A short word yields the same stem at several lengths, so count it only once.
    is_distinct = np.diff(stem_ids, axis=0, prepend=-1) != 0
    keys, counts = np.unique(
        (row_ids << 32 | stem_ids)[is_distinct], return_counts=True
    )
    rows, terms = np.divmod(keys, 2**32)
    num_passages = np.maximum(np.bincount(row_ids) / _PASSAGE_WORDS, 1)
    fields = stems.dictionary.take(terms), np.minimum(
        counts / num_passages[rows], _MAX_EVIDENCE
    )
    entries = pa.StructArray.from_arrays(fields, ["stem", "evidence"])
    return group_into_lists(rows, entries, len(texts))


def _select_markers(examples: DataFrame, limit: int) -> pa.Array:
    """Select up to ``limit`` stems that distinguish toxic examples, ranked by toxic evidence."""
    class_counts = {0: 0, 1: 0} | dict(examples.groupBy("label").count().collect())
    repartitioned = examples.repartition(
        examples.sparkSession.sparkContext.defaultParallelism
    )
    entries = F.inline(
        map_texts(
            _compute_stem_evidence, "array<struct<stem: string, evidence: double>>"
        )
    )
    # Cast to decimal so that the sums do not depend on row order.
    evidence = F.col("evidence").cast("decimal(4, 3)")
    toxic, clean = (
        F.sum(F.when(F.col("label") == label, evidence)) for label in (1, 0)
    )
    by_stem = repartitioned.select("label", entries).groupBy("stem")
    totals = by_stem.agg(toxic.alias("toxic"), clean.alias("clean"))
    lift_filter = f"toxic * {class_counts[0]} >= {MIN_MARKER_LIFT} * (ifnull(clean, 0) + 0.5) * {class_counts[1]}"
    candidates = totals.filter(
        f"stem != '' AND toxic >= {MIN_MARKER_EVIDENCE} AND {lift_filter}"
    )
    return (
        candidates.orderBy(F.desc("toxic"), "stem")
        .limit(limit)
        .toArrow()["stem"]
        .combine_chunks()
    )


def _build_feature_space(docs: DataFrame, markers: pa.Array) -> _FeatureSpace:
    """Weight the markers by their inverse document frequency over the whole corpus."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        # The last slot (the index of the first pooled term) holds the total document count.
        totals = np.zeros(len(markers) + 1, np.int64)
        for batch in batches:
            terms = _count_terms(batch["text"], markers).terms
            totals += np.bincount(terms[terms < len(markers)], minlength=len(totals))
            totals[-1] += len(batch)
        yield pa.record_batch({"term": np.arange(len(totals)), "texts": totals}).filter(
            totals > 0
        )

    texts = docs.selectExpr("ifnull(text, '') AS text")
    partial_counts = map_text_batches(
        texts, count_doc_frequencies, "term bigint, texts bigint"
    )
    totals = [0] * (len(markers) + 1)
    for term, count in partial_counts.groupBy("term").sum("texts").collect():
        totals[term] = count
    idf = 1 + np.log((totals[-1] + 1) / (np.array(totals[:-1]) + 1))
    return _FeatureSpace(markers, np.append(idf, _POOLED_WEIGHTS))


class _ExampleIndex:
    """A k-NN index of examples. Identical vectors merge into one neighbour with their combined votes."""

    def __init__(self, examples: DataFrame, feature_space: _FeatureSpace, k: int):
        def vectorize(texts: pa.Array) -> pa.Array:
            num_rows, rows, *fields = feature_space.vectors(texts)
            lists = [group_into_lists(rows, field, num_rows) for field in fields]
            return pa.StructArray.from_arrays(lists, ["terms", "weights"])

        vector = map_texts(
            vectorize, "terms array<bigint>, weights array<double>"
        ).alias("vector")
        by_vector = examples.select("doc_id", "label", vector).groupBy("vector")
        deduplicated = by_vector.agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("texts"),
            F.avg("label").alias("toxic"),
        )
        # The last weight decreases with marker density, so sorting by it gives tight block bounds.
        with_sort_key = deduplicated.selectExpr(
            "vector.*",
            "id",
            "texts",
            "toxic",
            "try_element_at(vector.weights, -1) AS plain",
        )
        table = with_sort_key.toArrow().sort_by(
            [("plain", "ascending"), ("id", "ascending")]
        )
        terms = table["terms"].combine_chunks()
        weights = table["weights"].combine_chunks()
        fields = pc.list_parent_indices(terms), terms.flatten(), weights.flatten()
        vectors = SparseVectors(len(table), *(field.to_numpy() for field in fields))
        self.index = BlockMaxIndex(vectors, len(feature_space.idf))
        self.ids = table["id"].to_numpy().astype(np.int64)
        self.texts = table["texts"].to_numpy()
        self.toxic = table["toxic"].to_numpy()
        self.space, self.k = feature_space, k

    def consult(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's weighted fraction of toxic votes, nearest neighbours and markers."""
        vectors = self.space.vectors(texts)
        nearest, cosines = self.index.nearest(vectors, self.k)
        rows, ranks = np.nonzero(nearest >= 0)
        nearest = nearest[rows, ranks]
        cosines = np.minimum(cosines[rows, ranks], 1)
        weights = self.texts[nearest] / (1 - cosines + _MIN_DISTANCE)
        normalized_weights = weights / np.bincount(rows, weights)[rows]
        votes = np.bincount(
            rows, normalized_weights * self.toxic[nearest], len(texts)
        ).astype(float)

        fields = [self.ids[nearest], cosines, self.toxic[nearest]]
        neighbours = pa.StructArray.from_arrays(fields, ["doc_id", "cosine", "toxic"])
        is_marker = vectors.terms < len(self.space.markers)
        markers = self.space.markers.take(vectors.terms[is_marker])
        return (
            votes,
            group_into_lists(rows, neighbours, len(texts)),
            group_into_lists(vectors.rows[is_marker], markers, len(texts)),
        )


class ToxicityModel(NamedTuple):
    """A k-NN example index and the calibration that maps its votes to a probability."""

    examples: _ExampleIndex
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that ``text`` is toxic, and its explanation.

        The explanation columns are ``neighbours`` (``doc_id``, ``cosine`` and ``toxic`` fraction,
        nearest first) and the ``markers`` found in the text. A null or empty text has neither, so
        it gets no toxic votes. All rows and all other columns are preserved.
        """

        def predict(texts: pa.Array) -> pa.Array:
            votes, *explanation = self.examples.consult(texts)
            scores = self.calibration.probability(votes[:, None])
            return pa.StructArray.from_arrays(
                [scores, *explanation], list(_PREDICTION_FIELDS)
            )

        prediction = map_texts(predict, to_ddl(_PREDICTION_FIELDS))
        scored = docs.drop(*_PREDICTION_FIELDS).select(
            F.struct("*").alias("row"), prediction.alias("verdict")
        )
        return scored.select("row.*", "verdict.*")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the input rows that score at most ``threshold``.

        A model fitted without labels keeps every row at the default threshold.
        """
        scored = self.score(docs.select(F.struct("*").alias("whole"), "text"))
        return scored.filter(F.col("score") <= threshold).select("whole.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 9,
    max_examples: int = 8000,
    max_bytes: int = 32 * 2**20,
    max_markers: int = 4096,
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``; ``label`` 1 is toxic), sampled by ``sample_labelled_docs``.

    Each class is limited to ``max_examples`` texts and ``max_bytes``, which bounds the size of the
    index held by every task. Document frequencies are computed over all ``docs``. If a class has
    too few texts for calibration, every text is scored with the smoothed fraction of toxic labels.
    """
    sample = sample_labelled_docs(docs, labels, max_examples, max_bytes)
    is_holdout = F.col("place") % _CALIBRATION_STRIDE == 0
    train = sample.texts.filter(~is_holdout)
    index = _ExampleIndex(
        train, _build_feature_space(docs, _select_markers(train, max_markers)), k
    )
    vote = map_texts(lambda texts: pa.array(index.consult(texts)[0]), "double").alias(
        "vote"
    )
    holdout = sample.texts.filter(is_holdout).select(vote, "label").toArrow()
    holdout = holdout.sort_by([("vote", "ascending"), ("label", "ascending")])
    release_materialized(sample.texts)
    votes = holdout["vote"].to_numpy()[:, None]
    holdout_labels = holdout["label"].to_numpy()
    return ToxicityModel(
        index, fit_calibration(votes, holdout_labels, sample.share_of_ones)
    )
