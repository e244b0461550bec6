"""Apply deduplication results to the full rows of a corpus without shuffling unique rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when, xxhash64

from spanwise.functions.columns import col
from spanwise.llm.bloom import BloomFilter
from spanwise.llm.frames import text_or_empty, unique_column_name
from spanwise.plans.scratch import materialize


def row_key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return ``id`` and ``text_hash``, a composite key that tolerates null or duplicate ids."""
    return [
        col(id_col).alias("id"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
    ]


def deduplicate_by_group(
    docs: DataFrame, members: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per duplicate group whose id is the ``keep_id``.

    ``members`` holds the ``row_key_columns``, ``group`` and ``keep_id`` of each document in a
    duplicate group. A Bloom filter on their keys lets nearly all other documents bypass the join.
    """
    members = materialize(
        members.select("id", "text_hash", "group", "keep_id").distinct()
    )
    bloom_filter = BloomFilter.of_all(members, xxhash64("id", "text_hash"))
    doc_id = col(id_col)
    text_hash = xxhash64(text_or_empty(text_col))
    candidates, unique_docs = bloom_filter.split(docs, xxhash64(doc_id, text_hash))

    member_col = unique_column_name(docs, "member")
    member = F.col(member_col)
    join_condition = doc_id.eqNullSafe(member["id"]) & (
        text_hash == member["text_hash"]
    )
    deduplicated = (
        candidates.join(
            members.select(struct("*").alias(member_col)), join_condition, "left"
        )
        .filter(member.isNull() | doc_id.eqNullSafe(member["keep_id"]))
        .withColumn(
            member_col, struct(member["group"], when(member.isNull(), text_hash))
        )
        .dropDuplicates([id_col, member_col])
        .drop(member_col)
    )
    return unique_docs.union(deduplicated)
