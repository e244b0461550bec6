"""A calibrated classifier: ridge regression on random Fourier features, then isotonic regression.

The features approximate a Gaussian kernel (Rahimi and Recht, 2007). Each partition computes partial
normal equations, Spark sums them, and the driver solves one small system. Calibration is fitted on
leave-one-out scores, which have a closed form for ridge regression, so every example is used for
both training and calibration without label leakage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, greatest, lit, stddev_pop

from spanwise.llm.tasks import Columns, list_array_to_matrix, map_partitions

MAX_FEATURES = 2048

_EXAMPLES_PER_TASK = 20_000
_SCORE_STEPS = 500
_OUTLIER_THRESHOLD = 4.0


@dataclass(frozen=True)
class FourierFeatures:
    """Standardizes inputs and maps them to features whose dot product approximates the kernel."""

    means: np.ndarray
    scales: np.ndarray
    frequencies: np.ndarray

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        standardized = ((inputs - self.means) / self.scales).clip(
            -_OUTLIER_THRESHOLD, _OUTLIER_THRESHOLD
        )
        phases = standardized @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(phases.shape[1])


@dataclass(frozen=True)
class KernelClassifier:
    """Ridge ``weights`` and an isotonic calibration curve from ``scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return np.interp(
            self.features(inputs) @ self.weights, self.scores, self.probabilities
        )


def fit_kernel_classifier(
    examples: DataFrame,
    dimensions: int,
    n_features: int = 256,
    ridge: float = 0.01,
    seed: int = 0,
) -> KernelClassifier:
    """Fit on all rows of a materialized DataFrame of finite ``inputs`` and a 0/1 ``label``.

    The kernel bandwidth is the square root of ``dimensions``, in standard deviations. With no
    training examples, every predicted probability is 0.5.
    """
    if not 2 <= n_features <= MAX_FEATURES or n_features % 2 or ridge <= 0:
        raise ValueError(
            f"use a positive ridge and an even number of features to {MAX_FEATURES}"
        )
    input_cols = [col("inputs")[i] for i in range(dimensions)]
    n_examples, means, scales = examples.agg(
        F.count("*"),
        array([coalesce(avg(column), lit(0.0)) for column in input_cols]),
        array([greatest(stddev_pop(column), lit(0.01)) for column in input_cols]),
    ).first()
    frequencies = np.random.default_rng(seed).normal(size=(dimensions, n_features // 2))
    features = FourierFeatures(
        np.array(means), np.array(scales), frequencies / dimensions**0.5
    )

    n_partitions = max(1, math.ceil(n_examples / _EXAMPLES_PER_TASK))
    examples = examples.select("inputs", "label").coalesce(n_partitions)
    partial_sums = map_partitions(
        examples, partial(_compute_normal_equations, features), "cell int, value double"
    )
    flat_indices, totals = (
        partial_sums.groupBy("cell").agg(F.sum("value")).toArrow().columns
    )
    system = np.zeros((n_features, n_features + 1))
    system.flat[flat_indices.to_numpy()] = totals.to_numpy()
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock in a process that has forked.
    inverse = np.linalg.pinv(
        system[:, :-1] + ridge * np.eye(n_features), hermitian=True
    )
    weights = inverse @ system[:, -1]

    compute_loo_scores = partial(_leave_one_out_scores, features, inverse, weights)
    score_bins = (
        map_partitions(examples, compute_loo_scores, "score double, label int")
        .groupBy("score")
        .agg(F.count("*"), F.sum("label"))
    )
    return KernelClassifier(
        features, weights, *fit_isotonic_curve(sorted(score_bins.collect()))
    )


def fit_isotonic_curve(
    score_bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to ascending (score, count, positives) bins and return its knots.

    Uses the pool adjacent violators algorithm: neighbouring bins are merged until their positive
    rates are strictly increasing.
    """
    pools: list[tuple[float, float, int, int]] = []
    for score, count, positives in score_bins or [(0.0, 2, 1)]:
        min_score = score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            min_score, _, prev_count, prev_positives = pools.pop()
            count, positives = count + prev_count, positives + prev_positives
        pools.append((min_score, score, count, positives))
    knots = {
        score: positives / count
        for *bounds, count, positives in pools
        for score in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _iter_feature_batches(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in filter(len, batches):
        yield features(list_array_to_matrix(batch["inputs"])), batch["label"].to_numpy()


def _compute_normal_equations(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the entries of a partition's Gram matrix, with the right-hand side as a last column."""
    system = sum(
        z.T @ np.column_stack([z, labels])
        for z, labels in _iter_feature_batches(features, batches)
    )
    yield np.arange(np.size(system)), np.ravel(system)


def _leave_one_out_scores(
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield leave-one-out scores and labels, rounding the scores to limit their cardinality."""
    for z, labels in _iter_feature_batches(features, batches):
        leverage = ((z @ inverse) * z).sum(axis=1)
        scores = (z @ weights - leverage * labels) / (1 - leverage)
        yield np.round(scores.clip(-1, 2) * _SCORE_STEPS) / _SCORE_STEPS, labels
