from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from spanwise.llm.language import NgramHasher, fit_language_model, identify_language
from tests.llm import texts as made
from tests.support import table

EXAMPLES_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    rows = [
        (made.make_prose(rng, 4, language), language)
        for language in list(made.SYLLABLES) * 20
    ]
    return fit_language_model(
        table(spark, [*rows, (None, "ee"), ("kato", None)], EXAMPLES_SCHEMA)
    )


def count_ngrams(text: str) -> Counter:
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[n : n + size]
        for size in (1, 2)
        for n in range(len(normalized) - size + 1)
    )


def test_posteriors_match_naive_bayes(spark):
    examples = [("Ab ab, ba", "x"), ("Éb 12 bb", "y"), ("éé", "y")]
    texts = ["ab", "B!", "é a", "q"]
    counts = {
        lang: sum(
            (count_ngrams(t) for t, label in examples if label == lang), Counter()
        )
        for lang in "xy"
    }
    vocabulary = set(counts["x"] + counts["y"])

    def joint_likelihood(text: str, lang: str) -> float:
        total = counts[lang].total() + 0.5 * len(vocabulary)
        known_ngrams = (
            gram for gram in count_ngrams(text).elements() if gram in vocabulary
        )
        return {"x": 1, "y": 2}[lang] * math.prod(
            (counts[lang][g] + 0.5) / total for g in known_ngrams
        )

    train_df = table(spark, examples, EXAMPLES_SCHEMA)
    docs = made.documents(spark, texts)
    fitted_model = fit_language_model(train_df, hasher=NgramHasher(2), smoothing=0.5)
    result = made.collect_by_id(
        identify_language(docs, fitted_model), "lang_pred", "score"
    )
    for n, text in enumerate(texts):
        likelihood, lang = max((joint_likelihood(text, lang), lang) for lang in "xy")
        posterior = likelihood / (
            joint_likelihood(text, "x") + joint_likelihood(text, "y")
        )
        assert result[n] == (lang, pytest.approx(posterior, abs=1e-5))


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(14)
    languages = list(made.SYLLABLES) * 50
    docs = made.documents(
        spark, (made.make_prose(rng, 1, lang).upper() for lang in languages)
    )
    assert model.languages == list(made.SYLLABLES)
    assert made.collect_by_id(identify_language(docs, model), "lang_pred") == dict(
        enumerate(languages)
    )


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(15)
    text = made.make_prose(rng, 6000, "aa") + made.make_prose(rng, 30_000, "cc")
    assert (
        identify_language(made.documents(spark, [text]), model).first().lang_pred
        == "cc"
    )


@pytest.mark.parametrize("hasher", [NgramHasher(), NgramHasher(1)])
def test_ngram_counts_are_independent_of_window_size(hasher):
    rng = random.Random(21)
    texts = [
        "".join(rng.choices("aÉİß   1.\U00010400", k=size))
        for size in (0, 1, 5, 90, 400)
    ]

    def count_buckets(window: int) -> list[Counter]:
        counters = [Counter() for _ in texts]
        for length, buckets, starts in hasher.sparse_rows(texts, window):
            for counter, row in zip(
                counters, np.split(buckets, starts[1:]), strict=True
            ):
                counter.update(
                    (length, bucket) for bucket in row if bucket != hasher.unused
                )
        return counters

    assert all(
        count_buckets(window) == count_buckets(1000) for window in (1, 2, 3, 7, 64)
    )


def test_unknown_languages_have_low_fit_scores(spark, model):
    rng = random.Random(22)
    known = [
        made.make_prose(rng, rng.randint(1, 9), lang)
        for lang in list(made.SYLLABLES) * 25
    ]
    alphabets = [
        string.ascii_lowercase,
        string.ascii_letters + string.digits,
        "αβγδεζηθικλμνξοπ",
    ]
    alphabets.append("".join(map(chr, range(0x4E00, 0x5000))))
    unknown = [
        "".join(rng.choices(chars + "   ", k=size))
        for chars in alphabets
        for size in (60, 3000)
    ]
    fit_scores = made.collect_by_id(
        identify_language(made.documents(spark, known + unknown), model), "fit"
    )
    assert min(fit_scores[n] for n in range(len(known))) > 0.8
    assert max(fit_scores[n] for n in range(len(known), len(fit_scores))) < 0.4


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 34", "\U0001f642́", "я", "я"]
    docs = made.with_conflicting_columns(made.documents(spark, texts))
    predictions = identify_language(docs, model)
    result = made.collect_by_id(predictions, "lang_pred", "score")
    assert [result[n] for n in range(5)] == [("und", 0.0)] * 5
    assert result[5] == result[6] and result[5][0] == "dd"
    assert predictions.columns == [
        *docs.drop("score").columns,
        "lang_pred",
        "score",
        "fit",
    ]
    assert (
        made.plan(predictions.filter(col("score") > 0.5)).count("ArrowEvalPython") == 1
    )


def test_ties_and_empty_tables(spark, model):
    docs = made.documents(spark, ["same"])
    tied_model = fit_language_model(
        table(spark, [("same", "y"), ("same", "x")], EXAMPLES_SCHEMA)
    )
    assert identify_language(docs, tied_model).first()[2:] == ("x", 0.5, 1.0)
    empty_model = fit_language_model(table(spark, [], EXAMPLES_SCHEMA))
    assert identify_language(docs, empty_model).first()[2:] == ("und", 0.0, 0.0)
    assert identify_language(made.documents(spark, []), model).isEmpty()
