from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spanwise import materialize
from tests.llm import texts as made
from tests.support import bag, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_affects_only_expected_documents(spark):
    rng = random.Random(20)
    clean_docs = [
        (made.make_prose(rng, 12, language), language)
        for language in list(made.SYLLABLES) * 8
    ]
    long_text = made.make_prose(rng, 20_000)
    # This is a fake password used only for testing.
    text_with_secret = "Kato password=0123456789abcdef01 nari."
    texts = {
        **dict(enumerate(clean_docs)),
        40: (None, "aa"),
        41: ("12 + 34", None),
        42: (clean_docs[0][0].replace(" ", "\t "), None),
        43: (long_text, "aa"),
        44: (long_text + " kato", "aa"),
        45: (text_with_secret, "aa"),
        46: (
            "Αυτό το κείμενο δεν είναι γραμμένο σε καμία από τις γνωστές γλώσσες.",
            None,
        ),
        47: ("".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=400)), None),
        48: (made.make_prose(rng, 2, "cc"), None),
        None: (made.make_prose(rng, 3), "aa"),
    }
    rows = [(n, text, lang, None, len(text or "")) for n, (text, lang) in texts.items()]
    docs = input_docs = made.with_conflicting_columns(
        table(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA)
    )

    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41, 46, 47}, {42}, {44}, set()]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, "")),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == input_docs.dtypes
        assert {doc_id for (doc_id,) in bag(docs.select("doc_id"))} == remaining_ids

    assert made.collect_by_id(docs, "lang") == {
        n: texts[n][1] or "cc" for n in remaining_ids
    }
    result = made.collect_by_id(docs, "text", "n_chars", "SCORE")
    assert result.pop(45) == ("Kato password=[REDACTED] nari.", 30, "mine")
    assert result == {
        n: (texts[n][0], len(texts[n][0]), "mine") for n in remaining_ids - {45}
    }
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    token_counts = made.collect_by_id(
        packed.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")), "n"
    )
    assert token_counts == {n: len(texts[n][0].split()) for n in remaining_ids}


@pytest.mark.parametrize(
    ("rows", "packed"),
    [
        ([], set()),
        ([(1, "No label", None, None, None), (2, "", None, None, None)], {(1, 2)}),
    ],
)
def test_runs_without_training_data(spark, tmp_path, rows, packed):
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert set(bag(pieces.select("doc_id", "n_tokens"))) == packed
