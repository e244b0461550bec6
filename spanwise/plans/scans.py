"""Skew-tolerant window functions for groups of any size.

``build_timelines(rows, by, order).scan(max_end=max_before(end))`` is equivalent to the matching
window function over ``partitionBy(by).orderBy(order)``, and runs as one for non-skewed groups.
Oversized groups are materialized separately and windowed per slice. Each slice is also aggregated
to one summary row; the same scan runs over the summaries, and its materialized result is joined
back to the slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    rand,
    struct,
    when,
)
from pyspark.sql.types import DateType

from spanwise.functions.columns import cols, join_null_safe
from spanwise.plans.scratch import materialize
from spanwise.plans.slices import (
    SLICE,
    SkewSplit,
    Sample,
    Slices,
    colocate,
    compute_split_points,
    slice_if_skewed,
    estimate_group_sizes,
    repartition_if_large,
)

_SALT = "__salt"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can run on one slice at a time.

    ``within`` evaluates it within a slice. ``summary`` aggregates a slice, given the sort key.
    ``across`` uses the summaries to compute the carry-over each slice receives from the others, and
    ``combine`` merges the within-slice result with that carry-over.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def previous(value: Column) -> Scan:
    """Return a scan for ``value`` in the previous row (``lag``)."""
    return _make_offset_scan(value, lag, max_by)


def following(value: Column) -> Scan:
    """Return a scan for ``value`` in the next row (``lead``)."""
    return _make_offset_scan(value, lead, min_by)


def max_before(value: Column) -> Scan:
    """Return a scan for the maximum ``value`` over all preceding rows."""
    return _make_extremum_scan(value, F.max, greatest)


def min_before(value: Column) -> Scan:
    """Return a scan for the minimum ``value`` over all preceding rows."""
    return _make_extremum_scan(value, F.min, least)


def min_after(value: Column, order: Sequence[Column]) -> Scan:
    """Return a scan for the minimum ``value`` over all following rows.

    Requires a second sort, in descending ``order``.
    """
    descending = [column.desc() for column in order]
    return Scan(
        within=lambda window: F.min(value).over(
            preceding_frame(window.orderBy(*descending))
        ),
        summary=lambda _: F.min(value),
        across=lambda summary, window: F.min(summary).over(
            preceding_frame(window.orderBy(desc(SLICE)))
        ),
        combine=least,
    )


def running_sum(value: Column) -> Scan:
    """Return a scan for the inclusive cumulative sum of ``value``, which must not be null."""
    return Scan(
        within=lambda window: F.sum(value).over(cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(preceding_frame(window)),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def last_non_null(value: Column) -> Scan:
    """Return a scan for the last non-null ``value`` up to and including the current row."""
    return Scan(
        within=lambda window: last(value, ignorenulls=True).over(
            cumulative_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            preceding_frame(window)
        ),
        combine=coalesce,
    )


def last_non_null_before(value: Column) -> Scan:
    """Return a scan for the last non-null ``value`` before the current row."""
    last_value = last(value, ignorenulls=True)
    return replace(
        last_non_null(value),
        within=lambda window: last_value.over(preceding_frame(window)),
    )


def next_non_null(value: Column) -> Scan:
    """Return a scan for the first non-null ``value`` after the current row."""

    def lead_non_null(column: Column, window: WindowSpec) -> Column:
        offset = lit(1)
        default = lit(None)
        ignore_nulls = lit(True)
        return call_function("lead", column, offset, default, ignore_nulls).over(window)

    return Scan(
        within=lambda window: lead_non_null(value, window),
        summary=lambda sort_key: min_by(value, when(value.isNotNull(), sort_key)),
        across=lead_non_null,
        combine=coalesce,
    )


def _make_extremum_scan(
    value: Column, agg_fn: Callable[..., Column], combine_fn: Callable[..., Column]
) -> Scan:
    return Scan(
        within=lambda window: agg_fn(value).over(preceding_frame(window)),
        summary=lambda _: agg_fn(value),
        across=lambda summary, window: agg_fn(summary).over(preceding_frame(window)),
        combine=combine_fn,
    )


def _make_offset_scan(
    value: Column, offset_fn: Callable[..., Column], boundary_fn: Callable[..., Column]
) -> Scan:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this slice.
    wrapped = struct(value.alias("value"))
    return Scan(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_fn(wrapped, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


@dataclass(frozen=True)
class Timelines:
    """Grouped rows, in ascending order within each group. Create with the ``build_*`` functions.

    Each group is either in ``whole`` or, with a ``SLICE`` column, in ``sliced``. ``few_slices``
    means the slice count is bounded, so a table with one row per slice can be broadcast.
    ``whole_count`` and ``sliced_count`` are the row count estimates that the first scan passes to
    ``repartition_if_large``.
    """

    by: Sequence[str]
    order: Sequence[Column]
    whole: DataFrame | None
    sliced: DataFrame | None = None
    few_slices: bool = True
    whole_count: int = 0
    sliced_count: int = 0

    @property
    def table(self) -> DataFrame:
        """All rows, including the ``SLICE`` column if any group is sliced."""
        if self.whole is None or self.sliced is None:
            return self.whole or self.sliced
        return self.whole.unionByName(self.sliced, allowMissingColumns=True)

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added by scans but not ``SLICE``."""
        return self.table.drop(SLICE)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timelines:
        """Apply a transformation that handles each group independently, such as a projection."""
        whole, sliced = (df and func(df) for df in (self.whole, self.sliced))
        return replace(self, whole=whole, sliced=sliced)

    def where(self, condition: Column) -> Timelines:
        """Filter rows between scans."""
        return self.transform(lambda df: df.where(condition))

    def scan(self, **scans: Scan) -> Timelines:
        """Add one column per keyword argument. Chained scans share one shuffle and one sort.

        If any group is sliced, each scan also runs a job to summarize just the sliced rows.
        """
        whole, sliced = self.whole, self.sliced
        if whole is not None:
            whole = repartition_if_large(whole, self.by, self.whole_count)
            whole = self._windowed(whole, self.by, scans, lambda _: lit(None))
        if sliced is not None:
            partition_cols = [*self.by, SLICE]
            carries = materialize(self._carries(scans))
            carries = broadcast(carries) if self.few_slices else carries
            sliced = join_null_safe(sliced, carries, partition_cols, "left")
            sliced = repartition_if_large(sliced, partition_cols, self.sliced_count)
            sliced = self._windowed(
                sliced, partition_cols, scans, col("__carried").getField
            )
        return replace(self, whole=whole, sliced=sliced, whole_count=0, sliced_count=0)

    def _windowed(
        self,
        rows: DataFrame,
        partition_cols: Sequence[str],
        scans: dict[str, Scan],
        get_carry: Callable[[str], Column],
    ) -> DataFrame:
        window = Window.partitionBy(*cols(partition_cols)).orderBy(*self.order)
        results = {
            name: scan.combine(scan.within(window), get_carry(name))
            for name, scan in scans.items()
        }
        return rows.withColumns(results).drop("__carried")

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Return one row per slice with each scan's carry-over from the group's other slices."""
        group_cols = cols(self.by)
        sort_key = _make_sort_key(self.order)
        summaries = struct(
            *(scan.summary(sort_key).alias(name) for name, scan in scans.items())
        )
        window = Window.partitionBy(*group_cols).orderBy(SLICE)
        carry_cols = [
            scan.across(col("__summary")[name], window).alias(name)
            for name, scan in scans.items()
        ]
        # Repartition first: aggregating structs requires a sort, which would otherwise buffer a
        # task's entire input.
        return (
            repartition_if_large(self.sliced, [*self.by, SLICE], self.sliced_count)
            .groupBy(*group_cols, SLICE)
            .agg(summaries.alias("__summary"))
            .select(*group_cols, SLICE, struct(*carry_cols).alias("__carried"))
        )


def build_timelines(
    rows: DataFrame | SkewSplit,
    by: Sequence[str],
    order: Sequence[Column],
    *,
    source: DataFrame | Sample | None = None,
    unique: bool = False,
) -> Timelines:
    """Group and order ``rows``. Rows that tie on ``order`` must have the same scanned values.

    Set ``unique`` only if there are no ties. See ``find_slices`` for ``source``, which may also be
    a ``Sample``. A ``SkewSplit`` input requires a source, and its keys must be included in ``by``.
    Only its oversized keys are then materialized and sampled.
    """
    if isinstance(rows, SkewSplit):
        if rows.oversized is None:
            return build_timelines(
                rows.ordinary, by, order, source=source, unique=unique
            )
        skewed_timelines = build_timelines(
            rows.oversized, by, order, source=source, unique=unique
        )
        return replace(
            skewed_timelines, whole=rows.ordinary.unionByName(skewed_timelines.whole)
        )
    if unique and _is_single_date_order(rows, order):
        return Timelines(by, order, rows)
    if isinstance(source, Sample):
        sizes = source.measure(by)
    else:
        sizes = estimate_group_sizes(rows if source is None else source, by)
    rows, slices = slice_if_skewed(rows, by, _make_sort_key(order), sizes, source)
    if slices is None:
        return Timelines(by, order, rows, whole_count=sizes.total)
    whole, oversized = slices.separate(rows)
    if slices.tied:
        sliced = _assign_salted_slices(oversized, order, slices)
    else:
        sliced = materialize(slices.assign(oversized, _make_sort_key(order)))
    return Timelines(
        by, order, whole, sliced, whole_count=sizes.total, sliced_count=slices.total
    )


def build_grouped_timelines(
    rows: DataFrame,
    by: Sequence[str],
    position_cols: Sequence[str],
    *aggregates: Column,
    order: Sequence[Column] | None = None,
    source: DataFrame | None = None,
) -> Timelines:
    """Build timelines aggregated to one row per ``by`` and ``position_cols``.

    Rows are ordered by ``position_cols``, or by an ``order`` derived from them. The aggregation
    shares the scans' shuffle unless that would overload a task, in which case it runs first so that
    rows are partially aggregated before the shuffle.
    """
    order = order or cols(position_cols)

    def aggregate(
        df: DataFrame,
        partition_cols: Sequence[str],
        row_count: int,
        skewed: bool = False,
    ) -> DataFrame:
        df = df if skewed else colocate(df, partition_cols, row_count)
        df = df.groupBy(*cols([*partition_cols, *position_cols])).agg(*aggregates)
        return repartition_if_large(df, partition_cols, row_count) if skewed else df

    sizes = estimate_group_sizes(rows if source is None else source, by)
    if _is_single_date_order(rows, order):
        return Timelines(by, order, aggregate(rows, by, sizes.total, sizes.skewed))
    rows, slices = slice_if_skewed(rows, by, _make_sort_key(order), sizes, source)
    if slices is None:
        return Timelines(by, order, aggregate(rows, by, sizes.total))
    whole, oversized = slices.separate(rows)
    sliced = materialize(slices.assign(oversized, _make_sort_key(order)))
    sliced = aggregate(sliced, [*by, SLICE], slices.total, slices.tied)
    return Timelines(by, order, aggregate(whole, by, sizes.total), sliced)


def build_presliced_timelines(
    rows: DataFrame, by: Sequence[str], slice_id: Column, order: Sequence[Column]
) -> Timelines:
    """Build timelines from stored rows whose slice is already known, such as file blocks."""
    return Timelines(
        by, order, None, rows.withColumn(SLICE, slice_id), few_slices=False
    )


def _assign_salted_slices(
    oversized: DataFrame, order: Sequence[Column], slices: Slices
) -> DataFrame:
    """Assign slices using a random salt to distribute rows that share a sort key.

    The salt is materialized so that later reads and task retries all see the same value.
    """
    salted = materialize(oversized.withColumn(_SALT, rand(2)))
    sort_key = _make_sort_key([*order, col(_SALT)])
    if salted_slices := compute_split_points(salted, slices.by, sort_key, slices.sizes):
        return salted_slices.assign(salted, sort_key).drop(_SALT)
    return slices.assign(salted, _make_sort_key(order)).drop(_SALT)


def _make_sort_key(order: Sequence[Column]) -> Column:
    return struct(*(column.alias(f"by_{i}") for i, column in enumerate(order)))


def _is_single_date_order(rows: DataFrame, order: Sequence[Column]) -> bool:
    """Return whether ``order`` is a single date column.

    A group with one row per day is bounded by the date range and never needs slicing.
    """
    return [field.dataType for field in rows.select(*order).schema] == [DateType()]
