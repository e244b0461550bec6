"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence of each.

Identical lines are collapsed into one *node*. Nodes that share a MinHash bucket are candidates, and
are linked if their exact Jaccard similarity meets the threshold. One line is kept per connected
component.

The pairs in a bucket are never enumerated. First, each member is compared only with the bucket's
*pivot*, which connects most near duplicates in linear time. Then only the *unmatched* nodes, those
outside their bucket's largest component, are compared with the other members, in *panels*
(comparison groups of bounded size). Any skipped pair is already connected, so the components are
the same as if all candidate pairs had been compared.

A bucket is *large* if its unmatched nodes exceed one panel, as happens with templated lines.
Comparing those would be quadratic, so ``prefix_filter`` first splits them into much finer buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from spanwise.functions.columns import col, add_pushdown_barrier, join_null_safe
from spanwise.llm.arrays import DisjointSets, lengths_to_offsets
from spanwise.llm.bloom import BloomFilter
from spanwise.llm.bloom_arrays import find_possible_matches, collect_filter_words
from spanwise.llm.components import LINK_SCHEMA, connected_components, with_component
from spanwise.llm.frames import materialize_and_clean_shuffle
from spanwise.llm.minhash import MinHasher, jaccard, jaccard_matrix
from spanwise.llm.prefix_filter import build_prefix_buckets
from spanwise.llm.survivors import row_key_columns
from spanwise.llm.tasks import (
    Columns,
    add_computed_columns,
    map_groups,
    map_partitions,
    iter_slices,
)
from spanwise.plans.scratch import materialize, new_scratch_dir, scratch_scope, store

MIN_RECALL = 0.99
BLOCK_LINES = 256

# When sizing panels, a long line counts as one line per this many characters.
_CHARS_PER_LINE = 1024
_BUCKETS_PER_SHARD = 1 << 20
_TRIM_CHARS = " \t\r\x0b\x0c"


def deduplicate_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    hasher: MinHasher = MinHasher(),
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Cluster lines linked by a Jaccard similarity of at least ``threshold``, and keep the line
    with the smallest document id and line number in each cluster.

    Returns one row per input row: the id, the deduplicated text, the original ``n_lines``,
    ``n_removed``, and the zero-based line numbers in ``removed_lines``.

    Lines are split on line feeds and trimmed before comparison. Blank lines are always kept, and a
    line shorter than a shingle matches only exact duplicates. Null text stays null and has no
    lines. Null ids sort last. Duplicate rows are treated as one document and get the same result.
    Very long lines are compared in full, using about 20 bytes of memory per character. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or hasher.recall(threshold) < MIN_RECALL:
        raise ValueError(
            f"these bands would miss pairs at {threshold}; use more or shorter ones"
        )
    texts = docs.select(
        *row_key_columns(id_col, text_col), col(text_col).cast("string").alias("text")
    )
    lines = _explode_lines(texts)

    result_dir = new_scratch_dir(docs.sparkSession)
    with scratch_scope():
        nodes = materialize_and_clean_shuffle(_build_line_nodes(lines, hasher))
        shared_buckets = materialize_and_clean_shuffle(
            _find_shared_buckets(nodes, hasher.bands)
        )
        members = materialize_and_clean_shuffle(
            _get_bucket_members(nodes, shared_buckets, hasher.bands)
        )
        candidates = _get_candidate_texts(members, nodes, lines)
        components = _link_candidates(
            members, candidates, hasher, threshold, block_lines
        )
        removed = materialize_and_clean_shuffle(
            _find_duplicate_lines(lines, nodes, components)
        )
        removed = store(removed, f"{result_dir}/rows")

    return _remove_lines(texts, removed).withColumnsRenamed(
        {"id": id_col, "text": text_col}
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its ``digest`` and corpus position (``place``)."""
    exploded = posexplode(split("text", "\n")).alias("number", "line")
    lines = texts.select("id", "text_hash", exploded)
    # Trimming scans every character, so check the first and last bytes before doing it.
    line_bytes = F.col("line").cast("binary")
    is_padded = least(line_bytes.substr(1, 1), line_bytes.substr(-1, 1)) <= lit(b" ")
    line = when(is_padded, btrim("line", lit(_TRIM_CHARS))).otherwise(F.col("line"))
    position = struct(isnull("id").alias("is_nameless"), "id", "number", "text_hash")
    digest = struct(
        *(xxhash64(lit(half), "line").alias(half) for half in ("high", "low"))
    )
    lines = lines.select(line.alias("line"), position.alias("place")).filter(
        F.col("line") != ""
    )
    return lines.withColumn("digest", digest)


def _build_line_nodes(lines: DataFrame, hasher: MinHasher) -> DataFrame:
    """Build one ``node`` per digest, with ``copies``, ``length`` and ``buckets`` (8 bytes each)."""

    def compute_buckets(texts: pa.Array) -> Columns:
        lengths = pc.utf8_length(texts).to_numpy()
        has_shingle = lengths >= hasher.shingle_chars
        buckets = hasher.buckets(texts.filter(has_shingle).to_pylist())
        return lengths, _pack_buckets(
            buckets.ravel(), lengths_to_offsets(has_shingle * hasher.bands)
        )

    bucketed = add_computed_columns(
        lines, F.col("line"), compute_buckets, "length int, buckets binary"
    )
    distinct = bucketed.groupBy("digest", "length", "buckets").agg(
        count("*").alias("copies")
    )
    return distinct.withColumn("node", monotonically_increasing_id())


def _pack_buckets(buckets: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the buckets between offsets into binary values, which Spark copies in bulk."""
    buffers = [None, pa.py_buffer(offsets * buckets.itemsize), pa.py_buffer(buckets)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _unpack_buckets(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), np.int64)


def _find_shared_buckets(nodes: DataFrame, bands: int) -> DataFrame:
    """Return each ``bucket`` that contains more than one node.

    Nearly all buckets have a single node, so they are shuffled as packed binary values rather than
    as individual rows. Each batch emits a bucket at most twice, however many nodes it has.
    """
    num_shards = max(1, math.ceil(nodes.count() * bands / _BUCKETS_PER_SHARD))
    lower_bounds = np.arange(num_shards, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // num_shards
    )

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            buckets = np.sort(_unpack_buckets(batch["buckets"]).view(np.uint64))
            buckets = np.concatenate(
                [buckets[:2], buckets[2:][buckets[2:] != buckets[:-2]]]
            )
            shard_ids = np.searchsorted(lower_bounds, buckets, "right")
            starts = np.flatnonzero(np.diff(shard_ids, prepend=0))
            yield shard_ids[starts], _pack_buckets(
                buckets, np.append(starts, len(buckets))
            )

    def find_duplicates(shard: pa.Table) -> Columns:
        buckets = np.sort(_unpack_buckets(shard["parcel"]))
        return [np.unique(buckets[1:][buckets[1:] == buckets[:-1]])]

    packed = map_partitions(
        nodes.select("buckets"), pack_by_shard, "shard long, parcel binary"
    )
    return map_groups(packed, ["shard"], find_duplicates, "bucket long")


def _get_bucket_members(
    nodes: DataFrame, shared_buckets: DataFrame, bands: int
) -> DataFrame:
    """Return the nodes in each shared bucket, with the bucket's ``pivot`` (smallest node id)."""
    bloom = BloomFilter.of_all(shared_buckets, F.col("bucket"))
    bloom_words = nodes.sparkSession.sparkContext.broadcast(collect_filter_words(bloom))

    def probe_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[part] for batch in batches for part in iter_slices(batch["buckets"])
        ):
            buckets = _unpack_buckets(chunk["buckets"])
            hits = find_possible_matches(bloom_words.value, buckets)
            yield buckets[hits], *(
                chunk[name].take(hits // bands) for name in ("node", "length")
            )

    bucketed = nodes.filter(length("buckets") > 0).select("buckets", "node", "length")
    candidates = materialize(
        map_partitions(bucketed, probe_buckets, "bucket long, node long, length int")
    )
    pivots = candidates.groupBy("bucket").agg(
        when(count("*") > 1, F.min("node")).alias("pivot")
    )
    return join_null_safe(candidates, pivots.dropna(), ["bucket"])


def _get_candidate_texts(
    members: DataFrame, nodes: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the ``line`` of each candidate ``node`` without shuffling the text of other lines."""
    candidates = members.select("node").distinct()
    digests = materialize_and_clean_shuffle(
        nodes.select("node", "digest").join(candidates, "node", "left_semi")
    )
    digest_hash = xxhash64("digest")
    bloom_matches, _ = BloomFilter.of_all(digests, digest_hash).split(
        lines.drop("place"), digest_hash
    )
    return materialize_and_clean_shuffle(
        bloom_matches.distinct().join(digests, "digest").drop("digest")
    )


def _link_candidates(
    members: DataFrame,
    texts: DataFrame,
    hasher: MinHasher,
    threshold: float,
    block_lines: int,
) -> DataFrame:
    """Return the connected components of lines that share a bucket and meet the threshold."""
    verify = partial(_verified_links, texts, hasher, threshold)
    components = connected_components(verify(_build_pivot_pairs(members)))
    non_pivots = members.filter("node != pivot").withColumn("is_guest", lit(False))
    non_pivots = with_component(non_pivots, components)
    block_plan = materialize(_plan_bucket_blocks(non_pivots, block_lines))
    panels = _build_unmatched_panels(non_pivots, block_plan.filter(~_is_large_bucket()))

    if not (large_buckets := block_plan.filter(_is_large_bucket())).isEmpty():
        large_bucket_nodes = (
            members.join(large_buckets, "bucket", "left_semi").select("node").distinct()
        )
        large_bucket_nodes = materialize_and_clean_shuffle(
            texts.join(large_bucket_nodes, "node", "left_semi")
        )
        prefix_buckets = materialize_and_clean_shuffle(
            build_prefix_buckets(large_bucket_nodes, hasher, threshold)
        )
        components, extra_panels = _build_large_bucket_panels(
            prefix_buckets, components, verify, block_lines
        )
        panels = panels.union(extra_panels)
    return connected_components(verify(panels).union(components))


def _build_large_bucket_panels(
    members: DataFrame,
    components: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    block_lines: int,
) -> tuple[DataFrame, DataFrame]:
    """Verify pivot pairs in buckets that are still large; return the components and all panels."""
    block_plan = materialize(
        _plan_bucket_blocks(with_component(members, components), block_lines)
    )
    if not (large_buckets := block_plan.filter(_is_large_bucket())).isEmpty():
        pairs = _build_pivot_pairs(members.join(large_buckets, "bucket", "left_semi"))
        components = connected_components(verify(pairs).union(components))
        block_plan = _plan_bucket_blocks(
            with_component(members, components), block_lines
        )
    return components, _build_unmatched_panels(
        with_component(members, components), block_plan
    )


def _build_pivot_pairs(members: DataFrame) -> DataFrame:
    return members.filter("node != pivot").select(array("pivot", "node").alias("panel"))


def _is_large_bucket() -> Column:
    return F.col("stray_blocks") > 1


def _plan_bucket_blocks(members: DataFrame, block_lines: int) -> DataFrame:
    """Return the ``main`` component and block counts for each bucket with unmatched nodes.

    Members flagged ``is_guest`` need no comparison with each other either, so if they outnumber
    the largest component they become the main side, represented by a null ``main``.
    """
    guest_sides = when(F.col("is_guest"), array("component", lit(None)))
    side = explode(guest_sides.otherwise(array("component"))).alias("side")
    size = F.col("size")
    largest = F.max(struct("size", "side"))
    unmatched_size = F.sum(when(isnotnull("side"), size)) - largest["size"]
    return (
        members.select("bucket", "length", side)
        .groupBy("bucket", "side")
        .agg(F.sum(ceil(F.col("length") / _CHARS_PER_LINE)).alias("size"))
        .groupBy("bucket")
        .agg(
            largest["side"].alias("main"),
            ceil(largest["size"] / block_lines).alias("main_blocks"),
            ceil(unmatched_size / block_lines).alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )


def _build_unmatched_panels(members: DataFrame, block_plan: DataFrame) -> DataFrame:
    """Build panels that compare each unmatched node with every other member of its bucket.

    Unmatched nodes are hash-partitioned into a bucket's first blocks, and the other members into
    the rest. Each panel pairs a block of unmatched nodes with one other block.
    """
    is_unmatched = coalesce(F.col("component") != F.col("main"), ~F.col("is_guest"))
    node_hash = F.hash("node")
    unmatched_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    block = when(is_unmatched, pmod(node_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + pmod(node_hash, main_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_unmatched, unmatched_blocks + main_blocks).otherwise(unmatched_blocks)
        - 1,
    )
    return (
        join_null_safe(members, block_plan, ["bucket"])
        .select(
            "bucket",
            "node",
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .filter("block != partner")
        .groupBy("bucket", least("block", "partner"), greatest("block", "partner"))
        .agg(sort_array(collect_list("node")).alias("panel"))
        .select("panel")
    )


def _verified_links(
    texts: DataFrame, hasher: MinHasher, threshold: float, panels: DataFrame
) -> DataFrame:
    """Return ``LINK_SCHEMA`` edges spanning the similar lines in each ``panel`` (a node array)."""
    keyed_panels = panels.distinct().select(
        xxhash64("panel").alias("panel_id"), "panel"
    )
    panel_lines = keyed_panels.select("panel_id", explode("panel").alias("node")).join(
        texts, "node"
    )
    grouped = panel_lines.groupBy("panel_id").agg(
        collect_list(struct("node", "line")).alias("seats")
    )
    compare = partial(_compare_panels, hasher=hasher, threshold=threshold)
    links = map_partitions(
        grouped.select("seats.node", "seats.line"), compare, LINK_SCHEMA
    )
    return materialize_and_clean_shuffle(links.distinct())


def _compare_panels(
    batches: Iterator[pa.RecordBatch], hasher: MinHasher, threshold: float
) -> Iterator[Columns]:
    chunks = (
        batch[part]
        for batch in batches
        for part in iter_slices(pc.binary_join(batch["line"], ""))
    )
    for panels in chunks:
        nodes = panels["node"].flatten().to_numpy()
        shingles = hasher.shingles(panels["line"].flatten().to_pylist())
        similar_pairs = [np.zeros((0, 2), np.int64)]
        for start, end in pairwise(
            lengths_to_offsets(panels["node"].value_lengths()).tolist()
        ):
            if end - start > 2:
                is_similar = jaccard_matrix(shingles[start:end]) >= threshold
                similar_pairs.append(start + np.argwhere(is_similar))
            elif jaccard(shingles[start], shingles[end - 1]) >= threshold:
                similar_pairs.append([[start, end - 1]])
        disjoint_sets = DisjointSets(len(nodes))
        disjoint_sets.unite(*np.concatenate(similar_pairs).T)
        yield [nodes[indices] for indices in disjoint_sets.spanning_links()]


def _find_duplicate_lines(
    lines: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return duplicate line numbers per affected document, excluding first occurrences."""
    duplicates = materialize_and_clean_shuffle(
        nodes.join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select("digest", coalesce("component", "node").alias("component"))
    )
    digest_hash = xxhash64("digest")
    bloom_matches, _ = BloomFilter.of_all(duplicates, digest_hash).split(
        lines.drop("line"), digest_hash
    )
    occurrences = materialize_and_clean_shuffle(
        bloom_matches.join(duplicates, "digest").drop("digest")
    )
    first_occurrences = occurrences.groupBy("component").agg(
        F.min("place").alias("kept_place")
    )
    return (
        join_null_safe(occurrences, first_occurrences, ["component"])
        .filter("place != kept_place")
        .groupBy("place.id", "place.text_hash")
        .agg(sort_array(collect_set("place.number")).alias("removed_lines"))
    )


def _remove_lines(texts: DataFrame, removed: DataFrame) -> DataFrame:
    texts = join_null_safe(texts, removed, ["id", "text_hash"], "left").select(
        "id",
        split("text", "\n").alias("lines"),
        coalesce("removed_lines", array().cast("array<int>")).alias("removed_lines"),
    )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed_lines"
    )
    return add_pushdown_barrier(texts, ["lines"]).select(
        "id",
        array_join(
            transform(retained_indices, lambda n: F.col("lines")[n]), "\n"
        ).alias("text"),
        zeroifnull(array_size("lines")).alias("n_lines"),
        array_size("removed_lines").alias("n_removed"),
        "removed_lines",
    )
