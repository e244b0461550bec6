"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Each distinct fingerprint is searched once. Two fingerprints within the Hamming radius agree on a
whole block of bits, which defines a *bucket*. Buckets are only used for partitioning: each is
hashed to a *group*. Groups are split into *shards* of bounded size, one per group unless a bucket
is skewed. Each shard builds a BK-tree, which the shards in its group probe to find links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from spanwise.functions.columns import join_null_safe
from spanwise.llm.arrays import DisjointSets, mix_hash64
from spanwise.llm.bk_tree import BKTree
from spanwise.llm.components import LINK_SCHEMA, connected_components, with_component
from spanwise.llm.frames import text_or_empty
from spanwise.llm.survivors import deduplicate_by_group, row_key_columns
from spanwise.llm.tasks import Columns, add_computed_columns, map_groups, map_partitions
from spanwise.plans.scratch import materialize

SHARD_SIZE = 4096
MAX_BROADCAST_NODES = 500_000

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_SHARD_SCHEMA = "group long, shard long, fingerprints array<long>, edges array<long>"


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: its id, its ``fingerprint`` as 16 hex digits, ``component_id``
    (the smallest id in its group) and ``component_size``.

    Null, empty and blank texts have fingerprint zero and are linked like any other.
    ``component_id`` is null only if every id in the group is null. Duplicate rows are each counted
    and get the same result. Long texts use about 9 bytes of memory per character. Other columns are
    ignored, and empty input gives empty output.
    """
    return _find_duplicate_groups(
        docs, id_col, text_col, shingle_words, max_distance
    ).select(
        col("id").alias(id_col),
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        col("keep_id").alias("component_id"),
        col("group_size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep one unmodified row, with the smallest id, per ``find_near_duplicates`` group."""
    members = _find_duplicate_groups(
        docs, id_col, text_col, shingle_words, max_distance
    ).filter("group_size > 1")
    return deduplicate_by_group(docs, members, id_col, text_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. Text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, _HASH_BATCH_SIZE):
        hash_bytes = np.fromiter(islice(hashes, _HASH_BATCH_SIZE), np.uint64).view(
            np.uint8
        )
        bit_counts += (
            np.unpackbits(hash_bytes).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return enough links to connect all distinct ``node`` values within ``radius`` bits.

    The result has schema ``LINK_SCHEMA``. The trees are broadcast if they total at most
    ``max_broadcast_nodes`` nodes (16 bytes each). Otherwise, a shuffle join sends each shard's tree
    only to the shards that probe it.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    entries = materialize(_find_shared_bucket_entries(fingerprints, radius))
    n_nodes = entries.count()

    n_groups = lit(max(1, math.ceil(2 * n_nodes / shard_size)))
    entries = entries.withColumn("group", pmod("bucket", n_groups))
    shard_counts = entries.groupBy("group").agg(
        ceil(count("*") / shard_size).alias("shards")
    )
    entries = join_null_safe(entries, shard_counts, ["group"])
    entries = entries.withColumn("shard", pmod(xxhash64("node"), col("shards")))
    shards = materialize(
        map_groups(entries, ["group", "shard"], _build_shard, _SHARD_SCHEMA)
    )

    trees = shards.select("group", col("shard").alias("target"), *BKTree._fields)
    targets = explode(sequence(lit(0), col("shard"))).alias("target")
    probes = shards.select("group", targets, col("fingerprints").alias("probes"))
    if n_nodes <= max_broadcast_nodes:
        trees = broadcast(trees)
    shard_pairs = probes.join(trees, ["group", "target"])
    return map_partitions(
        shard_pairs, partial(_probe_trees, radius=radius), LINK_SCHEMA
    )


def _find_duplicate_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast("binary").to_pylist()
            ]
        ]

    texts = docs.select(
        *row_key_columns(id_col, text_col), text_or_empty(text_col).alias("text")
    )
    doc_fingerprints = materialize(
        add_computed_columns(
            texts, col("text"), compute_fingerprints, "node long"
        ).drop("text")
    )
    distinct_nodes = materialize(
        doc_fingerprints.groupBy("node").agg(
            F.min("id").alias("first_id"), count("*").alias("copies")
        )
    )
    nodes = with_component(
        distinct_nodes, connected_components(link_fingerprints(distinct_nodes, radius))
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("first_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    node_groups = join_null_safe(
        nodes.select("node", "component"), component_stats, ["component"]
    )
    return join_null_safe(doc_fingerprints, node_groups, ["node"]).withColumnRenamed(
        "component", "group"
    )


def _find_shared_bucket_entries(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return the ``bucket`` and ``node`` pairs for buckets with more than one fingerprint."""
    masks = _bucket_masks(radius, fingerprints.count())
    bucket_keys = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    entries = fingerprints.select(explode(array(bucket_keys)).alias("bucket"), "node")
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    return join_null_safe(entries, shared_buckets, ["bucket"], "left_semi")


def _bucket_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that two fingerprints within ``radius`` agree on at least one.

    With ``radius + n`` blocks, at least ``n`` must match exactly. Each mask covers one block as
    long as that keeps buckets small for ``n_fingerprints`` random fingerprints, and two otherwise.
    """
    blocks_per_mask = 1 if n_fingerprints <= 16 << (64 // (radius + 1)) else 2
    n_blocks = radius + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, blocks_per_mask)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard(entries: pa.Table) -> Columns:
    nodes = np.unique(entries["node"].to_numpy())
    # Insert in hash order so that near duplicates do not form a long, unbalanced branch.
    tree = BKTree.build(nodes[mix_hash64(nodes.view(np.uint64)).argsort()])
    return [
        [value]
        for value in (entries["group"][0].as_py(), entries["shard"][0].as_py(), *tree)
    ]


def _probe_trees(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Columns]:
    """Search each row's tree for its probes and reduce the matches to a spanning forest."""
    for batch in batches:
        for row in zip(*batch.select(["probes", *BKTree._fields]).columns):
            probes, *tree_arrays = (cell.values.to_numpy() for cell in row)
            tree = BKTree(*tree_arrays)
            nodes = np.union1d(probes, tree.fingerprints)
            disjoint_sets = DisjointSets(len(nodes))
            for queries, matches in tree.search(probes, radius):
                disjoint_sets.unite(
                    np.searchsorted(nodes, queries), np.searchsorted(nodes, matches)
                )
            yield [nodes[indices] for indices in disjoint_sets.spanning_links()]
