"""Shared text classifier utilities: bounded sampling of labelled texts, and calibration."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.keys import top_n_rows
from matchlake.operators.merge import union_all
from matchlake.operators.reuse import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

_RIDGE_PENALTY = 1e-3
_MAX_NEWTON_STEPS = 100


class LabelledSample(NamedTuple):
    """Sampled ``texts`` and the smoothed positive-class rate before sampling (``share_of_ones``).

    Each text has its ``doc_id``, its ``label`` and its rank within the class (``place``).
    """

    texts: DataFrame
    share_of_ones: float


def _sample_class(
    keys: DataFrame, label: int, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample one class in hash order, up to ``max_examples`` rows and ``max_bytes`` in total."""
    sampled = top_n_rows(
        keys.filter(f"label = {label} AND size <= {max_bytes}"), ["hash"], max_examples
    )
    with_running_total = sampled.withColumn(
        "filled", F.sum("size").over(Window.orderBy("place"))
    )
    return with_running_total.filter(F.col("filled") <= max_bytes)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> LabelledSample:
    """Sample distinct, untruncated texts by hash, up to ``max_examples`` and ``max_bytes`` per class.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, labels with no matching
    document, and ids or texts with conflicting labels are ignored. Null text is treated as empty.
    """
    label_range_aggs = [F.min("label").alias("label"), F.max("label").alias("other")]
    valid_labels = labels.selectExpr("doc_id", "CAST(label AS int) AS label").filter(
        "label IN (0, 1)"
    )
    labels_by_id = (
        valid_labels.groupBy("doc_id")
        .agg(*label_range_aggs)
        .filter("label = other")
        .drop("other")
    )
    texts = docs.selectExpr("doc_id", "ifnull(text, '') AS text")
    texts = texts.withColumn("hash", F.xxhash64("text"))
    keys = texts.selectExpr("doc_id", "hash", "octet_length(text) AS size").join(
        labels_by_id, "doc_id"
    )
    distinct_keys = keys.groupBy("hash", "size").agg(
        F.min("doc_id").alias("doc_id"), *label_range_aggs
    )
    labels_by_text, metrics = materialize_with_metrics(
        distinct_keys.filter("label = other"),
        share="(ifnull(sum(label), 0) + 1) / (count(*) + 2)",
    )
    sampled_keys = union_all(
        _sample_class(labels_by_text, label, max_examples, max_bytes)
        for label in (0, 1)
    )
    sampled_texts = texts.join(F.broadcast(sampled_keys), ["doc_id", "hash"])
    sample = materialize(
        sampled_texts.select("doc_id", "label", "place", "text").distinct()
    )
    release_materialized(labels_by_text)
    return LabelledSample(sample, metrics["share"])


class Calibration(NamedTuple):
    """A logistic model that maps raw scores to the probability of label 1."""

    weights: np.ndarray
    bias: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``scores``."""
        return 0.5 + 0.5 * np.tanh(((scores * self.weights).sum(1) + self.bias) / 2)


def fit_calibration(
    scores: np.ndarray, labels: np.ndarray, share_of_ones: float
) -> Calibration:
    """Fit Platt scaling (Platt, 1999) to the ``scores`` of held-out examples.

    Classes are reweighted to match the prior ``share_of_ones``. If either class has no examples,
    the model predicts that prior for every text.
    """
    class_counts = np.bincount(labels, minlength=2)
    coefs = np.append(
        np.zeros(scores.shape[1]), np.log(share_of_ones / (1 - share_of_ones))
    )
    if not class_counts.all():
        return Calibration(coefs[:-1], coefs[-1])
    mean, std = scores.mean(0), scores.std(0) + 1e-9
    design = np.column_stack([(scores - mean) / std, np.ones(len(labels))])
    sample_weights = (
        np.array([1 - share_of_ones, share_of_ones]) * len(labels) / class_counts
    )[labels]
    targets = np.array(
        [1 / (class_counts[0] + 2), (class_counts[1] + 1) / (class_counts[1] + 2)]
    )[labels]

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + _RIDGE_PENALTY * candidate @ candidate / 2
        )

    for _ in range(_MAX_NEWTON_STEPS):
        probs = Calibration(coefs, 0).probability(design)
        hessian = (
            design.T * sample_weights * probs * (1 - probs)
        ) @ design + _RIDGE_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian,
            design.T @ (sample_weights * (probs - targets)) + _RIDGE_PENALTY * coefs,
        )
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
        if np.abs(step).max() < 1e-6:
            break
    return Calibration(coefs[:-1] / std, coefs[-1] - coefs[:-1] @ (mean / std))
