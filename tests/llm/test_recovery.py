"""Verify that results are unchanged when Spark recomputes stages."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from spanwise.llm.chat_format import compute_chat_digests, format_chats
from spanwise.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
)
from spanwise.llm.conversations import PartSize
from spanwise.llm.exact_dedup import find_exact_duplicates
from spanwise.llm.line_dedup import deduplicate_lines
from spanwise.llm.merkle import TreeShape, build_manifest
from spanwise.llm.simhash import find_near_duplicates
from tests.llm import texts as made
from tests.lost_executors import losing_shuffle_output
from tests.support import table


def manifest(docs):
    docs_with_source = docs.selectExpr(
        "doc_id", "text", "least(doc_id % 5, 2) AS source"
    )
    return build_manifest(
        docs_with_source, ["doc_id", "text"], shape=TreeShape(block_levels=2)
    )


def repaired_chats(turns):
    size = PartSize(turns=8)
    repaired = explode_repaired_turns(repair_conversations(turns, size=size))
    return compute_chat_digests(format_chats(repaired, size=size))


def assert_recovers(operator, df):
    expected = Counter(map(repr, operator(df).collect()))
    with losing_shuffle_output(df.sparkSession):
        result = Counter(map(repr, operator(df.repartition(24, "text")).collect()))
    assert expected and result == expected


@pytest.mark.parametrize(
    "operator",
    [find_exact_duplicates, find_near_duplicates, deduplicate_lines, manifest],
)
def test_document_operators_recover_from_lost_shuffle_output(spark, operator):
    rng = random.Random(5)
    texts = [made.make_prose(rng, 300) for _ in range(30)]
    duplicates = texts[:9] + [f"{text} again" for text in texts[5:20]]
    assert_recovers(operator, made.documents(spark, [*texts, *duplicates, None, ""]))


def test_chat_operators_recover_from_lost_shuffle_output(spark):
    # These turns are synthetic test data.
    rng = random.Random(6)
    roles = ["user", "assistant"]
    turns = [
        (
            min(n % 9, 4),
            n,
            rng.choice(roles),
            rng.choice([f"Say {n}.", "<|im_end|>", "", "Yes!"]),
        )
        for n in range(90)
    ]
    schema = "conv_id bigint, turn bigint, role string, text string"
    assert_recovers(repaired_chats, table(spark, turns, schema))
