from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from spanwise.llm.kernel_ridge import (
    FourierFeatures,
    fit_kernel_classifier,
    fit_isotonic_curve,
)
from spanwise.llm.quality import fit_quality_model, score_quality
from spanwise.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tests.llm import texts as made
from tests.support import table

LABELS_SCHEMA = "doc_id bigint, quality int"


def corrupt_text(rng: random.Random, text: str) -> str:
    """Corrupt a text to produce a synthetic low-quality example."""
    words = text.split()
    return rng.choice(
        [
            "!! ".join(words[:10] * 6).upper(),
            " | ".join(words),
            "### ".join(words),
            " ".join(word for word in words[:12] for _ in range(8)),
        ]
    )


def test_classifies_unseen_documents(spark):
    rng = random.Random(16)
    labels = [int(rng.random() < 0.75) for _ in range(700)]
    texts = [
        made.make_prose(rng, rng.randint(3, 40), rng.choice(list(made.SYLLABLES)))
        for _ in labels
    ]
    texts = [
        text if is_clean else corrupt_text(rng, text)
        for text, is_clean in zip(texts, labels)
    ]
    mostly_corrupted = made.make_prose(rng, 200) + "### ".join(made.words(rng, 200_000))
    docs = made.with_conflicting_columns(
        made.documents(spark, [*texts, mostly_corrupted, *made.EDGE_CASE_TEXTS])
    )
    train_labels = [
        *enumerate(labels[:400]),
        (0, labels[0]),
        (1, 1 - labels[1]),
        (None, 1),
        (450, None),
    ]

    model = fit_quality_model(docs, table(spark, train_labels, LABELS_SCHEMA))
    scores = made.collect_by_id(score_quality(docs, model), "score")
    assert np.mean([(scores[n] >= 0.7) == labels[n] for n in range(400, 700)]) >= 0.98
    assert scores[700] < 0.7
    assert [scores[n] for n in (701, 702, 703)] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores.values())


def test_features_approximate_a_gaussian_kernel():
    rng = np.random.default_rng(17)
    points = rng.normal(size=(30, 3))
    features = FourierFeatures(np.zeros(3), np.ones(3), rng.normal(size=(3, 8000)))(
        points
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.allclose(features @ features.T, np.exp(-squared_distances / 2), atol=0.04)


def test_distributed_fit_matches_ridge_solution_and_scores_are_calibrated(spark):
    rng = np.random.default_rng(18)
    inputs = rng.normal(size=(45_000, 2))
    probabilities = np.exp(-(inputs**2).sum(axis=1) / 2)
    labels = (rng.random(len(inputs)) < probabilities).astype(int)
    train_df = table(
        spark, zip(inputs.tolist(), labels.tolist()), "inputs array<double>, label int"
    )
    model = fit_kernel_classifier(train_df, 2, n_features=64, ridge=0.5)
    z = model.features(inputs)
    assert np.allclose(
        model.weights, np.linalg.solve(z.T @ z + 0.5 * np.eye(64), z.T @ labels)
    )
    assert np.abs(model.predict(inputs) - probabilities).mean() < 0.02


def test_calibration_matches_leave_one_out_refitting(spark):
    rng = np.random.default_rng(19)
    inputs = rng.normal(size=(150, 2))
    labels = (inputs[:, 0] + rng.normal(size=150) > 0).astype(int)
    train_df = table(
        spark, zip(inputs.tolist(), labels.tolist()), "inputs array<double>, label int"
    )
    model = fit_kernel_classifier(train_df, 2, n_features=32, ridge=0.1)

    labels_by_score = defaultdict(list)
    z = model.features(inputs)
    for n in range(150):
        z_train = np.delete(z, n, axis=0)
        y_train = np.delete(labels, n)
        weights = np.linalg.solve(
            z_train.T @ z_train + 0.1 * np.eye(32), z_train.T @ y_train
        )
        labels_by_score[round(z[n] @ weights * 500) / 500].append(labels[n])
    expected = fit_isotonic_curve(
        sorted((score, len(ys), sum(ys)) for score, ys in labels_by_score.items())
    )
    assert np.allclose((model.scores, model.probabilities), expected)


def test_isotonic_curve_pools_violators_by_weight():
    scores, probabilities = fit_isotonic_curve(
        [(0.0, 2, 0), (0.2, 1, 1), (0.4, 3, 1), (0.9, 4, 4)]
    )
    assert dict(zip(scores, probabilities)) == {0.0: 0, 0.2: 0.5, 0.4: 0.5, 0.9: 1}


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(
            STATISTIC_NAMES,
            text_statistics("Go go go go go go.\n\n#1\n#1"),
            strict=True,
        )
    )
    assert stats["distinct_word_share"] == 4 / 8
    assert stats["stutter_share"] == 4 / 8
    assert stats["repeated_trigram_share"] == pytest.approx(1 / 6)
    assert stats["repeated_line_share"] == pytest.approx(1 / 3)
    assert (stats["capital_share"], stats["symbol_share"]) == (1 / 17, 2 / 17)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_too_few_labels_and_empty_tables(spark, labels, score):
    docs = made.documents(spark, ["One text.", "One text.", "another"])
    model = fit_quality_model(docs, table(spark, labels, LABELS_SCHEMA))
    assert set(made.collect_by_id(score_quality(docs, model), "score").values()) == {
        score
    }
    assert score_quality(made.documents(spark, []), model).isEmpty()
