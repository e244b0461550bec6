from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from spanwise.llm.bloom import BloomFilter
from spanwise.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    plan,
    make_prose,
    with_conflicting_columns,
)
from tests.support import bag, table


@pytest.mark.parametrize("filter_words", [1 << 20, 1], ids=["roomy", "saturated"])
def test_groups_duplicates_by_normalized_text(spark, filter_words):
    rng = random.Random(2)
    texts = (
        [make_prose(rng, 1) for _ in range(300)]
        + ["a hot text"] * 200
        + EDGE_CASE_TEXTS * 2
    )
    texts += ["a b", "a\tb", "a \n\x0b\x0c\r b", "a b ", " a b", "A b", "a b", "a\x1cb"]
    texts += ["long " * 400_000 + suffix for suffix in "xyx"]
    rng.shuffle(texts)
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        normalized = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[hashlib.sha256(normalized.encode()).hexdigest()].append(doc_id)

    result = find_exact_duplicates(
        documents(spark, texts), max_filter_words=filter_words
    )
    assert bag(result) == Counter(
        (doc_id, ids[0], len(ids), doc_id == ids[0], digest)
        for digest, ids in groups.items()
        for doc_id in ids
    )
    assert not re.search("Python|Arrow|Pandas", plan(result))


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(30_000).union(spark.range(1000))
    id_hash = xxhash64("id")
    candidates_df, unique_df = BloomFilter.of_repeated(df, id_hash).split(df, id_hash)
    assert candidates_df.filter("id < 1000").count() == 2000
    assert candidates_df.count() < 2000 + 0.02 * 29_000
    assert candidates_df.count() + unique_df.count() == 31_000
    assert "SortMergeJoin" not in plan(unique_df)


def test_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA))
    assert bag(find_exact_duplicates(docs).drop("text_sha256")) == Counter(
        [(1, 1, 3, True)] * 2
        + [
            (2, 1, 3, False),
            (2, 2, 2, True),
            (None, 2, 2, False),
            (None, None, 1, True),
        ]
        + [(3, 3, 2, True), (4, 3, 2, False)]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert bag(deduplicated.select("doc_id", "text", "member")) == Counter(
        (*row, "mine") for row in [(1, "a"), (2, "b"), (None, "c"), (3, None)]
    )


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
