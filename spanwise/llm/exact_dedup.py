"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

The first pass builds a filter of the digests that may be duplicated. The second probes it without
a shuffle: a row that is not in the filter is unique and passes through. Only the remaining
candidates are shuffled and grouped by their full SHA-256 digest, which eliminates false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from spanwise.functions.columns import join_null_safe
from spanwise.llm.bloom import MAX_WORDS, BloomFilter
from spanwise.llm.frames import text_or_empty
from spanwise.llm.survivors import deduplicate_by_group, row_key_columns
from spanwise.plans.scratch import materialize

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: its id, ``keep_id`` (the smallest id in its group),
    ``group_size``, ``kept`` and ``text_sha256``, the digest of the normalized text.

    Null text is treated as empty. A null id is kept only if its group has no non-null id. Duplicate
    rows each count towards ``group_size`` and get the same result. Even very long texts are hashed
    in full on the map side and never shuffled. Other columns are ignored, and empty input produces
    empty output.
    """
    return _find_duplicate_groups(docs, id_col, text_col, max_filter_words).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("group")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Return one unchanged copy of each row that ``find_exact_duplicates`` marks as kept."""
    duplicates = _find_duplicate_groups(
        docs, id_col, text_col, max_filter_words
    ).filter("group_size > 1")
    return deduplicate_by_group(docs, duplicates, id_col, text_col)


def _find_duplicate_groups(
    docs: DataFrame, id_col: str, text_col: str, max_filter_words: int
) -> DataFrame:
    digest = unhex(
        sha2(
            regexp_replace(text_or_empty(text_col), _IRREGULAR_WHITESPACE_PATTERN, " "),
            256,
        )
    )
    digests = materialize(
        docs.select(*row_key_columns(id_col, text_col), digest.alias("group"))
    )

    digest_hash = xxhash64("group")
    bloom_filter = BloomFilter.of_repeated(digests, digest_hash, max_filter_words)
    candidates, unique_rows = bloom_filter.split(digests, digest_hash)

    groups = candidates.groupBy("group").agg(
        F.min("id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique_rows.withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("long")}
    )
    return singletons.unionByName(join_null_safe(candidates, groups, ["group"]))
