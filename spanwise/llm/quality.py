"""Score the probability that a document is well-formed prose, using full-text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from spanwise.functions.columns import col
from spanwise.llm.bloom import BloomFilter
from spanwise.llm.frames import clean_binary_labels, text_or_empty
from spanwise.llm.kernel_ridge import KernelClassifier, fit_kernel_classifier
from spanwise.llm.tasks import Columns, add_computed_columns, matrix_to_list_array
from spanwise.llm.text_statistics import STATISTIC_NAMES, text_statistics
from spanwise.plans.scratch import materialize, scratch_scope


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    n_features: int = 256,
) -> KernelClassifier:
    """Fit a quality classifier on the documents that ``labels`` marks as good (1) or bad (0).

    Null text is treated as empty. Null ids, null labels and ids with conflicting labels are
    dropped. Duplicate labels count once; duplicate documents count once per row. With no training
    examples every score is 0.5, and with a single class every score equals that class. Only the
    features are shuffled, never the text.
    """

    def extract_features(texts: pa.Array) -> Columns:
        return [matrix_to_list_array(_compute_text_features(texts))]

    with scratch_scope():
        valid_labels = materialize(clean_binary_labels(labels, id_col, label_col))
        texts = docs.select(
            col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        id_hash = xxhash64(F.col("id").cast("string"))
        candidates, _ = BloomFilter.of_all(valid_labels, id_hash).split(texts, id_hash)
        features = add_computed_columns(
            candidates, F.col("text"), extract_features, "inputs array<double>"
        )
        examples = materialize(
            features.join(valid_labels, "id").select("inputs", "label")
        )
        return fit_kernel_classifier(examples, len(STATISTIC_NAMES), n_features)


def score_quality(
    docs: DataFrame,
    model: KernelClassifier,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add ``score_col``, the calibrated probability that a document is of good quality.

    The calibration has constant segments, so different texts often tie. Null, empty or blank text
    scores 0. Long texts are not truncated and use about 20 bytes of memory per character. Duplicate
    rows get the same score, and empty input gives empty output. An existing ``score_col`` is
    replaced.
    """

    def score_batch(texts: pa.Array) -> Columns:
        features = _compute_text_features(texts)
        return [np.where(features.any(axis=1), model.predict(features).round(6), 0.0)]

    return add_computed_columns(
        docs, text_or_empty(text_col), score_batch, "score double", names=[score_col]
    )


def _compute_text_features(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(text) for text in texts.to_pylist()])
