"""Exact prefix filtering to generate candidate pairs among lines too similar for MinHash to split.

Shingles are globally ordered by ascending frequency. The overlap of two lines is bounded by the
number of shingles each has from their first common shingle onward (Xiao, Wang, Lin and Yu, 2008).
That shingle must therefore be in the prefix of both lines, and in an even shorter prefix of the
smaller line, the *host*. Lines from the same template thus become candidates only where their
variable parts match, and no pair that meets the threshold is missed.

Frequencies are estimated with a fixed number of hashed counters. The estimates only affect the
ordering: any ordering yields the same matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from spanwise.functions.columns import join_null_safe
from spanwise.llm.arrays import lengths_to_offsets, mix_hash64
from spanwise.llm.minhash import MinHasher
from spanwise.llm.tasks import Columns, map_partitions, iter_slices
from spanwise.plans.scratch import materialize

COUNTER_BITS = 21

_ROUNDING_TOLERANCE = 1e-6
_ENTRY_SCHEMA = "bucket long, node long, length int, size long, reach long"


def build_prefix_buckets(
    lines: DataFrame, hasher: MinHasher, threshold: float
) -> DataFrame:
    """Assign lines to candidate buckets keyed by their prefix shingles.

    Any two lines that meet ``threshold`` share a bucket in which at least one is a host.
    ``lines`` must be materialized, with columns ``node`` and ``line`` and at least one shingle per
    line. Returns each member's ``bucket``, ``node``, ``length`` and ``is_guest`` (not a host), plus
    the bucket's ``pivot``: the host most likely to match other members.
    """
    broadcast_counts = lines.sparkSession.sparkContext.broadcast(
        _count_shingles(lines, hasher)
    )

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, shingles in _iter_shingle_batches(batches, hasher):
            row_indices, *prefix_cols = select_prefix_shingles(
                shingles, broadcast_counts.value, threshold
            )
            member_cols = batch["node"].take(row_indices), pc.utf8_length(
                batch["line"]
            ).take(row_indices)
            yield prefix_cols[0].view(np.int64), *member_cols, *prefix_cols[1:]

    entries = materialize(
        map_partitions(lines.select("node", "line"), generate_entries, _ENTRY_SCHEMA)
    )
    size = col("size")
    max_match_size = col("reach")
    bucket_stats = entries.groupBy("bucket").agg(
        F.min(when(max_match_size >= size, size)).alias("least_size"),
        F.max(when(max_match_size >= size, max_match_size)).alias("most_reach"),
        F.max(struct(max_match_size - size, "node"))["node"].alias("pivot"),
        count("*").alias("members"),
    )
    return (
        join_null_safe(
            entries,
            bucket_stats.filter("members > 1 AND least_size IS NOT NULL"),
            ["bucket"],
        )
        .filter((max_match_size >= col("least_size")) & (size <= col("most_reach")))
        .select(
            "bucket",
            "node",
            "length",
            (max_match_size < size).alias("is_guest"),
            "pivot",
        )
    )


def select_prefix_shingles(
    shingle_sets: list[np.ndarray], counts: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Select the shingles that could be the first one a set shares with a similar set.

    Returns arrays of set index, shingle, set size and ``reach``: the size of the largest set that
    could still meet the threshold if the overlap starts at that shingle.
    """
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
    frequencies = counts[_counter_index(shingles)]
    # Each set is already sorted, so a stable sort breaks frequency ties consistently across sets.
    order = np.argsort(set_indices << 32 | frequencies, kind="stable")
    remaining = lengths_to_offsets(sizes)[set_indices + 1] - np.arange(len(set_indices))
    size = sizes[set_indices]
    max_match_size = np.floor(
        remaining / threshold + remaining - size + _ROUNDING_TOLERANCE
    ).astype(np.int64)
    mask = (remaining + _ROUNDING_TOLERANCE >= threshold * size) & (
        frequencies[order] > 1
    )
    return set_indices[mask], shingles[order][mask], size[mask], max_match_size[mask]


def _count_shingles(lines: DataFrame, hasher: MinHasher) -> np.ndarray:
    """Estimate how many lines contain each shingle, using hashed counters that never undercount."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for _, shingles in _iter_shingle_batches(batches, hasher):
            np.add.at(local_counts, _counter_index(np.concatenate(shingles)), 1)
        nonzero_indices = np.flatnonzero(local_counts)
        yield nonzero_indices, local_counts[nonzero_indices]

    partial_counts = map_partitions(
        lines.select("line"), count_partition, "counter int, n long"
    )
    counters, totals = (
        partial_counts.groupBy("counter").agg(F.sum("n")).toArrow().columns
    )
    counts = np.zeros(1 << COUNTER_BITS, np.uint32)
    counts[counters.to_numpy()] = totals.to_numpy().clip(max=np.iinfo(np.uint32).max)
    return counts


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], hasher: MinHasher
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["line"])
    ):
        yield chunk, hasher.shingles(chunk["line"].to_pylist())


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (mix_hash64(shingles) >> (64 - COUNTER_BITS)).astype(np.int64)
