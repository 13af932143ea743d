"""Text quality classifier that compares compression under high- and low-quality dictionaries."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from matchlake.llm.batches import map_texts
from matchlake.llm.labelled import Calibration, fit_calibration, sample_labelled_docs
from matchlake.operators.reuse import release_materialized

_COMPRESSION_LEVEL = 3

# Every Nth example is held out of dictionary training and used for calibration.
_CALIBRATION_STRIDE = 4

# Split training texts into chunks of this size so that a few long texts yield enough samples.
_PART_BYTES = 4096


def _train_dictionary(texts: Sequence[bytes], dictionary_bytes: int) -> bytes:
    """Train a zstandard dictionary, or concatenate the texts if they fit in the size limit."""
    if sum(map(len, texts)) <= dictionary_bytes:
        return b"".join(texts)
    chunks = [
        text[pos : pos + _PART_BYTES]
        for text in texts
        for pos in range(0, len(text), _PART_BYTES)
    ]
    dictionary = zstandard.train_dictionary(
        dictionary_bytes, chunks, k=256, d=8, split_point=1.0, level=_COMPRESSION_LEVEL
    )
    return dictionary.as_bytes()


def _compute_compression_features(
    texts: Sequence[bytes], dictionaries: Sequence[bytes]
) -> np.ndarray:
    """Return each text's relative saving (good vs. bad dictionary) and compression ratio.

    The ratio identifies highly repetitive text, which benefits from neither dictionary.
    """
    compressed_sizes = []
    for dictionary in dictionaries:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
        )
        compressed_sizes.append(
            np.array([len(compressor.compress(text)) for text in texts])
        )
    bad_sizes, good_sizes = compressed_sizes
    raw_sizes = np.array([len(text) for text in texts]) + 1
    return np.column_stack(
        [
            (bad_sizes - good_sizes) / (bad_sizes + good_sizes),
            np.minimum(good_sizes / raw_sizes, 1),
        ]
    )


class QualityModel(NamedTuple):
    """The (bad, good) zstandard dictionaries and the calibration that maps features to a score."""

    dictionaries: tuple[bytes, bytes]
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the full ``text`` is high quality.

        Null text is scored as an empty string. All rows and other columns are preserved.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features = _compute_compression_features(
                texts.cast(pa.binary()).to_pylist(), self.dictionaries
            )
            return pa.array(self.calibration.probability(features))

        return docs.withColumn("score", map_texts(score_batch, "double"))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 12 * 2**20,
    dictionary_bytes: int = 2**18,
) -> QualityModel:
    """Fit a quality model from ``labels`` (``doc_id``, ``label``), where label 1 means good.

    ``sample_labelled_docs`` samples at most ``max_examples`` texts and ``max_bytes`` per class. If
    a class has too few texts for calibration, every text scores the smoothed positive label rate.
    """
    sample = sample_labelled_docs(docs, labels, max_examples, max_bytes)
    examples = sample.texts.toArrow().sort_by(
        [("label", "ascending"), ("place", "ascending")]
    )
    release_materialized(sample.texts)
    texts = examples["text"].cast(pa.binary())
    classes = examples["label"].to_numpy()
    is_holdout = examples["place"].to_numpy() % _CALIBRATION_STRIDE == 0
    train_texts = [
        texts.filter(~is_holdout & (classes == label)).to_pylist() for label in (0, 1)
    ]
    dictionaries = tuple(
        _train_dictionary(class_texts, dictionary_bytes) for class_texts in train_texts
    )
    features = _compute_compression_features(
        texts.filter(is_holdout).to_pylist(), dictionaries
    )
    return QualityModel(
        dictionaries,
        fit_calibration(features, classes[is_holdout], sample.share_of_ones),
    )
