"""Handle data skew by splitting groups that are too large for one task into contiguous slices.

A window sends all rows of a group to one task, and adaptive query execution (AQE) cannot split it.
Before windowing by a key, we therefore sample the input and split each oversized group at quantiles
of its sort key. Unlike fixed time buckets, quantiles adapt to bursts. Sampling only affects how the
work is partitioned: every row is processed, and results do not depend on the split points.

The same sample provides a row count estimate, which determines the number of window tasks. Spark
sizes tasks by compressed shuffle bytes, but a chain of sorts needs about 40 times that in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    create_map,
    explode,
    floor,
    get,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from spanwise.functions.columns import cols, add_pushdown_barrier, join_null_safe, total
from spanwise.plans.scratch import materialize
from spanwise.sources.files import Location

SLICE_ROWS_SETTING = "spark.spanwise.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
TASK_ROWS_SETTING = "spark.spanwise.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Slice size grows with the oversized groups to keep the split point count within this limit. That
# bounds a group's sample, the split point table and any per-slice table, so they can be broadcast.
MAX_SLICES = 32_768
# Slicing takes extra passes, which pay off once a group would fill this many slices.
OVERSIZED_SLICES = 4
SAMPLES_PER_SLICE = 16
_BYTES_PER_ROW = 16
_SMALL_TABLE_MAX_FILES = 64
_SMALL_TASK_BYTES = 100_000
_LARGE_TASK_BYTES = 8_000_000

SLICE = "__slice"
SPLIT_POINTS = "__cuts"


@dataclass(frozen=True)
class GroupSizes:
    """Estimated row counts of a table and its largest group, plus the target slice size."""

    largest: int
    rows_per_slice: int
    total: int = 0

    @property
    def most_slices(self) -> int:
        return self.largest // self.rows_per_slice

    @property
    def skewed(self) -> bool:
        return self.most_slices >= OVERSIZED_SLICES

    def scaled(self, factor: float) -> GroupSizes:
        """Return the sizes for a table with ``factor`` times as many rows in every group."""
        largest = round(self.largest * factor)
        total_rows = round(self.total * factor)
        return GroupSizes(
            largest, max(1, round(self.rows_per_slice * factor)), total_rows
        )


@dataclass(frozen=True)
class Slices:
    """Split points for the oversized groups of a table.

    ``table`` holds the ``by`` columns and the sorted ``SPLIT_POINTS`` array; ``cuts`` is the total
    number of split points. Slice ``i`` of a group holds the sort keys with ``i`` split points at or
    before them. ``tied`` means that more rows share one sort key than a slice should hold.
    """

    by: Sequence[str]
    sizes: GroupSizes
    table: DataFrame
    cuts: int
    tied: bool

    @property
    def total(self) -> int:
        """The estimated row count across all slices."""
        return (self.cuts + 1) * self.sizes.rows_per_slice

    def with_cuts(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join each row to its group's ``SPLIT_POINTS``. Non-skewed groups have none."""
        return join_null_safe(rows, broadcast(self.table), self.by, how)

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into non-skewed groups and groups that have split points."""
        return self.with_cuts(rows, "left_anti"), self.with_cuts(rows, "left_semi")

    def locate(self, rows: DataFrame, **sort_keys: Column) -> DataFrame:
        """Add each sort key's slice index by binary search in ``SPLIT_POINTS``; null if absent."""
        rows = rows.withColumns(
            dict.fromkeys(sort_keys, when(col(SPLIT_POINTS).isNotNull(), 0))
        )
        for bit in reversed(range(self.cuts.bit_length())):
            updates = {}
            for name, sort_key in sort_keys.items():
                candidate = col(name) + 2**bit
                can_advance = get(SPLIT_POINTS, candidate - 1) <= sort_key
                updates[name] = when(can_advance, candidate).otherwise(col(name))
            rows = rows.withColumns(updates)
        return add_pushdown_barrier(rows, sort_keys)

    def assign(self, rows: DataFrame, sort_key: Column) -> DataFrame:
        """Add the ``SLICE`` column, which is null for non-skewed groups."""
        return self.locate(self.with_cuts(rows), **{SLICE: sort_key}).drop(SPLIT_POINTS)

    def most_copies(self, rows: DataFrame, first: Column, last: Column) -> int:
        """Return the largest slice size if rows were replicated to slices ``first`` to ``last``."""
        deltas = explode(create_map(first, lit(1), last + 1, lit(-1)))
        window = Window.partitionBy(*cols(self.by)).orderBy(SLICE)
        slice_counts = (
            rows.where(first <= last)
            .select(*cols(self.by), deltas.alias(SLICE, "__step"))
            .groupBy(*cols(self.by), SLICE)
            .agg(F.sum(F.sum("__step")).over(window).alias("__copies"))
        )
        return slice_counts.agg(F.max("__copies")).first()[0] or 0


@dataclass(frozen=True)
class Sample:
    """A sample of about one in ``step`` rows, to size and split a table without rereading it."""

    rows: DataFrame
    step: int = 1

    def measure(
        self, by: Sequence[str], cost_factor: float = 1, down_to: int | None = None
    ) -> GroupSizes:
        """Estimate the full table's group sizes. See ``estimate_group_sizes``."""
        # Count a materialized sample in full so that all callers get the same total.
        down_to = SAMPLES_PER_SLICE if self.step > 1 else down_to
        return estimate_group_sizes(
            self.rows, by, cost_factor * self.step, down_to
        ).scaled(self.step)

    def cut(
        self, by: Sequence[str], sort_key: Column, sizes: GroupSizes
    ) -> Slices | None:
        """Return the full table's split points if its ``sizes`` are skewed."""
        _, slices = slice_if_skewed(
            self.rows, by, sort_key, sizes.scaled(1 / self.step)
        )
        return slices and replace(slices, sizes=slices.sizes.scaled(self.step))


@dataclass(frozen=True)
class SkewSplit:
    """A table split into non-skewed (``ordinary``) keys and any skewed (``oversized``) keys."""

    ordinary: DataFrame
    oversized: DataFrame | None = None

    @property
    def columns(self) -> list[str]:
        return self.ordinary.columns

    @property
    def schema(self) -> StructType:
        return self.ordinary.schema

    def together(self) -> DataFrame:
        """Return the union of both parts."""
        if self.oversized is None:
            return self.ordinary
        return self.ordinary.unionByName(self.oversized)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SkewSplit:
        """Apply a transformation that handles each key independently."""
        return SkewSplit(func(self.ordinary), self.oversized and func(self.oversized))


def take_sample(
    rows: DataFrame, cost_factor: float = 1, down_to: int | None = None
) -> Sample:
    """Materialize the sample ``estimate_group_sizes`` would draw. Small tables are used as is."""
    min_slice_rows = int(_get_min_slice_rows(rows) / cost_factor)
    step = min(min_slice_rows, down_to or min_slice_rows) // SAMPLES_PER_SLICE
    if step <= 1 or is_small(rows, cost_factor):
        return Sample(rows)
    return Sample(materialize(rows.sample(fraction=1 / step, seed=0)), step)


def find_slices(
    rows: DataFrame,
    by: Sequence[str],
    sort_key: Column,
    source: DataFrame | None = None,
    cost_factor: float = 1,
) -> tuple[DataFrame, Slices | None]:
    """Return the rows and the ``sort_key`` split points of any oversized ``by`` groups.

    If ``rows`` are expensive to compute, pass the ``source`` they derive from. Group sizes are then
    estimated from the source, and ``rows`` are only materialized and sampled if it has an oversized
    group. See ``estimate_group_sizes`` for ``cost_factor``.
    """
    sizes = estimate_group_sizes(rows if source is None else source, by, cost_factor)
    return slice_if_skewed(rows, by, sort_key, sizes, source)


def slice_if_skewed(
    rows: DataFrame,
    by: Sequence[str],
    sort_key: Column,
    sizes: GroupSizes,
    source: DataFrame | Sample | None = None,
) -> tuple[DataFrame, Slices | None]:
    """Like ``find_slices``, but with precomputed group sizes."""
    if not sizes.skewed:
        return rows, None
    rows = rows if source is None else materialize(rows)
    return rows, compute_split_points(rows, by, sort_key, sizes)


def estimate_group_sizes(
    rows: DataFrame,
    by: Sequence[str],
    cost_factor: float = 1,
    down_to: int | None = None,
) -> GroupSizes:
    """Estimate the sizes of the ``by`` groups, reading only those columns.

    ``cost_factor`` is the per-row cost relative to one window; slices shrink by that factor.
    Estimates are reliable for groups as small as one slice, or ``down_to`` rows if that is smaller.
    An input with only a few times that many rows is not read at all.
    """
    min_slice_rows = max(1, int(_get_min_slice_rows(rows) / cost_factor))
    min_group_rows = min(min_slice_rows, down_to or min_slice_rows)
    if is_small(rows, cost_factor * min_slice_rows / min_group_rows):
        return GroupSizes(0, min_slice_rows)
    fraction = min(1.0, SAMPLES_PER_SLICE / min_group_rows)
    size = col("__rows")
    rows_to_split, largest, total_rows = (
        rows.select(*cols(by))
        .sample(fraction=fraction, seed=0)
        .groupBy(*cols(by))
        .agg((count("*") / fraction).alias("__rows"))
        .agg(F.sum(when(size > min_slice_rows, size)), F.max(size), F.sum(size))
        .first()
    )
    # Target half of MAX_SLICES to leave headroom for sampling error.
    rows_per_slice = max(min_slice_rows, int(2 * (rows_to_split or 0) / MAX_SLICES))
    return GroupSizes(int(largest or 0), rows_per_slice, int(total_rows or 0))


def compute_split_points(
    rows: DataFrame, by: Sequence[str], sort_key: Column, sizes: GroupSizes
) -> Slices | None:
    """Compute split points at sampled ``sort_key`` quantiles for groups larger than one slice."""
    group_cols = cols(by)
    fraction = min(1.0, SAMPLES_PER_SLICE / sizes.rows_per_slice)
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("__position")
    )
    split_points = materialize(
        rows.sample(fraction=fraction, seed=1)
        .select(*group_cols, sort_key.alias("__position"))
        .withColumn(SLICE, floor((row_number - 1) / (sizes.rows_per_slice * fraction)))
        .where(col(SLICE) > 0)
        .groupBy(*group_cols, SLICE)
        .agg(F.min("__position").alias("__position"))
        .groupBy(*group_cols)
        .agg(
            sort_array(collect_set("__position")).alias(SPLIT_POINTS),
            count("*").alias("__wanted"),
        )
    )
    num_splits, target_splits = split_points.agg(
        total(F.size(SPLIT_POINTS)), total(col("__wanted"))
    ).first()
    if num_splits > MAX_SLICES:
        coarser_sizes = replace(sizes, rows_per_slice=2 * sizes.rows_per_slice)
        return compute_split_points(rows, by, sort_key, coarser_sizes)
    return (
        Slices(
            by,
            sizes,
            split_points.drop("__wanted"),
            num_splits,
            tied=num_splits < target_splits,
        )
        if num_splits
        else None
    )


def is_small(rows: DataFrame, cost_factor: float = 1) -> bool:
    """Return whether the sources of ``rows`` are known to be smaller than an oversized group.

    Runs no Spark job. Row counts come from the Parquet footers, because a small compressed file can
    hold any number of rows.
    """
    row_threshold = OVERSIZED_SLICES * _get_min_slice_rows(rows) / cost_factor
    if estimate_source_bytes(rows) > row_threshold * _BYTES_PER_ROW:
        return False
    files = rows.inputFiles()
    if len(files) > _SMALL_TABLE_MAX_FILES or not all(
        file.endswith(".parquet") for file in files
    ):
        return False
    row_counts = (
        Location(rows.sparkSession, unquote(file)).parquet_rows() for file in files
    )
    return sum(row_counts) <= row_threshold


def repartition_if_large(
    rows: DataFrame, by: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition on ``by`` to keep window tasks small, given an estimated ``row_count``.

    If one task per core is enough, partitioning is left to the window's own shuffle.
    """
    num_tasks = _required_task_count(rows, row_count)
    return rows.repartition(num_tasks, *cols(by)) if num_tasks else rows


def colocate(rows: DataFrame, by: Sequence[str], row_count: int = 0) -> DataFrame:
    """Shuffle once for all downstream aggregations and windows whose keys include ``by``.

    See ``repartition_if_large`` for ``row_count``.
    """
    if num_tasks := _required_task_count(rows, row_count):
        return rows.repartition(num_tasks, *cols(by))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    source_bytes = estimate_source_bytes(rows)
    if source_bytes > cores * _LARGE_TASK_BYTES:
        return rows.repartition(*cols(by))
    # Set the partition count, or AQE would coalesce a few compressed megabytes onto too few cores.
    return rows.repartition(
        min(cores, 2 + source_bytes // _SMALL_TASK_BYTES), *cols(by)
    )


def join_per_group(
    rows: DataFrame, per_group: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Null-safe join ``rows`` to a table with at most one row per ``by`` group, in small tasks.

    Oversized groups are not shuffled; their few matching ``per_group`` rows are broadcast instead.
    """
    if is_small(rows):
        return join_null_safe(rows, per_group, by)
    if is_small(per_group):
        return join_null_safe(rows, broadcast(per_group), by)
    sample = take_sample(rows.select(*cols(by)))
    sizes = sample.measure(by)
    # A struct join key also matches nulls and, unlike a null-safe join, preserves partitioning.
    key_type = rows.select(*cols(by)).union(per_group.select(*cols(by))).schema
    join_key = struct(*cols(by)).cast(key_type)

    def join_on_struct_key(df: DataFrame) -> DataFrame:
        left, right = (
            repartition_if_large(
                side.withColumn("__group", join_key), ["__group"], sizes.total
            )
            for side in (df, per_group)
        )
        return left.join(right.drop(*by), "__group").drop("__group")

    slices = sample.cut(by, lit(0), sizes)
    if slices is None:
        return join_on_struct_key(rows)
    non_skewed, oversized = slices.separate(rows)
    lookup = broadcast(slices.with_cuts(per_group, "left_semi"))
    return join_on_struct_key(non_skewed).unionByName(
        join_null_safe(oversized, lookup, by)
    )


def estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the optimizer's size estimates for all sources. Missing statistics give a huge value."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def _required_task_count(rows: DataFrame, row_count: int) -> int | None:
    """Return the task count for ``row_count`` rows, or None if one task per core is enough."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = row_count / (
        cores * int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    # Round up to a power of two so that separate estimates of the same table usually agree, which
    # lets their steps share a shuffle.
    return (
        cores * 2 ** math.ceil(math.log2(tasks_per_core))
        if tasks_per_core > 1
        else None
    )


def _get_min_slice_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
