"""Repair histories that contain nested intervals, and count the fixes.

When a record changes from A to B and back to A, grouping its snapshots yields one A row that spans
the B row. A row is *nested* in another row with the same key if its interval lies within the
other's. If the intervals are equal, the row with the greater payload is the nested one. Results do
not depend on row order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from spanwise.functions.columns import cols, fields, total
from spanwise.operators.in_force import precedence_order
from spanwise.plans.nesting import subtract_nested, subtract_nested_by_key
from spanwise.plans.overlay import make_masking_rule, overlay
from spanwise.plans.scans import (
    preceding_frame,
    following,
    build_grouped_timelines,
    max_before,
    previous,
)
from spanwise.plans.scratch import materialize
from spanwise.plans.slices import SkewSplit, Sample, Slices
from spanwise.spec import HistorySpec


def resolve_conflicts(
    history: DataFrame,
    spec: HistorySpec,
    source: DataFrame | Sample | None = None,
    then: Callable[[SkewSplit], DataFrame] = SkewSplit.together,
) -> DataFrame:
    """Split each row around the rows nested in it, at any depth.

    Each segment is separated from the nested row by ``spec.offset``. Partial overlaps are left
    unchanged, identical rows are deduplicated, and rows with empty or invalid intervals are
    dropped. If ``history`` is expensive to compute, pass its upstream ``source`` to use for skew
    detection instead. See ``overlay`` for ``then`` and for using a ``Sample`` as the source.
    """
    inner_first_order = precedence_order(history, spec)

    def encloses_another(cell_window: WindowSpec, is_eligible: Column) -> Column:
        later_starts_frame = preceding_frame(cell_window.orderBy(*inner_first_order))
        return F.min(when(is_eligible, spec.end)).over(later_starts_frame) <= spec.end

    return _cut_rows(
        history, spec, encloses_another, source, from_same_start=True, then=then
    )


def split_containing(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Split each row around the rows that start strictly later and end no later.

    Unlike in ``resolve_conflicts``, rows with the same start do not split each other.
    """
    end_then_length = struct(
        spec.end.alias("end"), (spec.end - spec.start).alias("length")
    )

    def contains_another(cell_window: WindowSpec, is_eligible: Column) -> Column:
        later_starts_frame = preceding_frame(
            cell_window.orderBy(spec.start.desc(), spec.end.desc())
        )
        return (
            F.min(when(is_eligible, end_then_length)).over(later_starts_frame)
            < end_then_length
        )

    return _cut_rows(history, spec, contains_another, None, from_same_start=False)


def defer_same_start(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """For rows with the same key and start, move each start past the end of the next shorter row.

    For equal intervals, only the greatest payload is kept. The new starts are not checked for
    further conflicts.
    """
    payload_cols = spec.payload(history)
    deferred_start = coalesce(spec.after(history, col("__shorter_end")), spec.start)
    same_start_timelines = build_grouped_timelines(
        history.where(spec.holds_time),
        [*spec.keys, spec.valid_from],
        [spec.valid_to],
        F.max(struct(*cols(payload_cols))).alias("__payload"),
    )
    return (
        same_start_timelines.scan(__shorter_end=previous(spec.end))
        .rows.select("*", *fields("__payload", payload_cols))
        .withColumn(spec.valid_from, deferred_start)
        .where(spec.holds_time)
        .select(*cols(history.columns))
    )


def count_records_per_range(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count the records per key and interval, including empty and invalid intervals.

    ``records`` is the row count and ``payloads`` the distinct payload count. With each key's
    intervals sorted by ``outer_first_order``, ``reach`` is the maximum preceding end and
    ``next_from`` is the next start. ``enclosed`` indicates whether a wider interval contains this
    one, and is null for empty or invalid intervals.
    """
    spec.time_type(history)
    timelines = build_grouped_timelines(
        history,
        spec.keys,
        spec.bounds,
        count("*").alias("records"),
        count_distinct(struct(*cols(spec.payload(history)))).alias("payloads"),
        order=outer_first_order(spec),
    )
    is_enclosed = when(spec.holds_time, (col("reach") >= spec.end).eqNullSafe(True))
    return timelines.scan(
        reach=max_before(when(spec.holds_time, spec.end)),
        next_from=following(spec.start),
    ).rows.withColumn("enclosed", is_enclosed)


def fix_counts(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count the ``fixes`` (distinct nested rows) and input ``records`` for each key."""
    # If an interval is not enclosed by a wider one, all but one of the rows sharing it are nested.
    nested_count = col("payloads") - (~col("enclosed")).cast("int")
    return (
        count_records_per_range(history, spec)
        .groupBy(*cols(spec.keys))
        .agg(total(nested_count).alias("fixes"), total(col("records")).alias("records"))
    )


def conflict_report(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return ``fix_counts`` for the keys that need at least one fix."""
    return fix_counts(history, spec).where(col("fixes") > 0)


def repair_summary(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return a one-row summary with ``total_fixes``, ``total_records`` and ``keys_fixed``."""
    return fix_counts(history, spec).agg(
        total(col("fixes")).alias("total_fixes"),
        total(col("records")).alias("total_records"),
        count_if(col("fixes") > 0).alias("keys_fixed"),
    )


def outer_first_order(spec: HistorySpec) -> list[Column]:
    """Return an ascending sort order that puts each interval after all intervals enclosing it."""
    return [spec.start, spec.start - spec.end]


def _cut_rows(
    history: DataFrame,
    spec: HistorySpec,
    is_masked: Callable[[WindowSpec, Column], Column],
    source: DataFrame | Sample | None,
    from_same_start: bool,
    then: Callable[[SkewSplit], DataFrame] = SkewSplit.together,
) -> DataFrame:
    # Keep the original bounds so that segments from different rows are not merged.
    original_bounds = {"__row_from": spec.start, "__row_to": spec.end}
    payload_cols = spec.payload(history)
    keep_cols = [*original_bounds, *payload_cols]

    def dense_overlap_fallback(
        located_df: DataFrame, slices: Slices | None
    ) -> DataFrame:
        deduped_df = located_df.distinct()
        if from_same_start and payload_cols:
            # For equal intervals, the row with the greatest payload fully masks the others.
            group_cols = cols(located_df.drop(*payload_cols).columns)
            deduped_df = located_df.groupBy(*group_cols).agg(
                F.max(struct(*cols(payload_cols))).alias("__payload")
            )
            deduped_df = deduped_df.select(
                *group_cols, *fields("__payload", payload_cols)
            )
        if slices is None:
            return subtract_nested_by_key(
                deduped_df, spec.keys, keep_cols, from_same_start
            )
        return subtract_nested(
            materialize(deduped_df), slices, keep_cols, from_same_start
        )

    def finalize_segments(segments: SkewSplit) -> DataFrame:
        return then(segments.transform(lambda df: df.select(*cols(history.columns))))

    rule = make_masking_rule(is_masked)
    return overlay(
        history.withColumns(original_bounds),
        spec,
        rule,
        keep_cols,
        source,
        dense_overlap_fallback,
        finalize_segments,
    )
