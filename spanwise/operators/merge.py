"""Merge adjacent or overlapping rows that have the same state (key and payload).

Within a state, ordered by start and then end, a row begins a new *run* unless it starts at most
``spec.offset`` after the running maximum end. Null payloads compare as equal. A row with a null
bound forms its own run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lit, struct, when

from spanwise.functions.columns import any_null, cols, join_null_safe, total
from spanwise.functions.instants import shift
from spanwise.plans.scans import (
    Timelines,
    last_non_null,
    max_before,
    running_sum,
    build_timelines,
)
from spanwise.plans.slices import SkewSplit, Sample
from spanwise.spec import HistorySpec

# Temporary columns: the maximum end of the preceding rows, and the run ID (its first row's bounds).
_REACH, _RUN = "__reach", "__run"


def merge_adjacent(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Merge each run into one row spanning its earliest start to its latest end."""
    return merge_runs(history, spec, spec.state(history)).select(*cols(history.columns))


def merge_runs(
    history: DataFrame | SkewSplit,
    spec: HistorySpec,
    state_cols: Sequence[str],
    *aggregates: Column,
    source: DataFrame | Sample | None = None,
) -> DataFrame:
    """Merge each run of rows with equal ``state_cols`` into one row, adding any ``aggregates``."""
    bounds = F.min(spec.start).alias(spec.valid_from), F.max(spec.end).alias(
        spec.valid_to
    )
    return (
        _assign_run_ids(history, spec, state_cols, source)
        .transform(
            lambda df: df.groupBy(*cols(state_cols), _RUN).agg(*bounds, *aggregates)
        )
        .rows.drop(_RUN)
    )


def add_run_start(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the rows with non-empty intervals, adding the start of their run as ``run_from``."""
    labelled_df = _assign_run_ids(
        history.where(spec.holds_time), spec, spec.state(history)
    ).rows
    return labelled_df.select(
        *cols(history.columns), col(_RUN)["start"].alias("run_from")
    )


def find_multi_row_runs(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the rows a merge would create: runs of two or more distinct rows (``row_count``).

    ``run_no`` numbers the runs from 1 within each state.
    """
    state_cols = spec.state(history)
    runs_df = project_and_merge(history, spec, spec.payload(history)).where(
        col("row_count") > 1
    )
    return (
        build_timelines(runs_df, state_cols, [spec.start], source=history, unique=True)
        .scan(run_no=running_sum(lit(1)))
        .rows.select(*cols([*state_cols, "run_no", *spec.bounds, "row_count"]))
    )


def project_and_merge(
    history: DataFrame, spec: HistorySpec, payload_cols: Sequence[str]
) -> DataFrame:
    """Project the payload to ``payload_cols`` and merge the resulting runs.

    ``row_count`` is the number of distinct original rows in each run.
    """
    state_cols = [*spec.keys, *payload_cols]
    other_values = struct(
        *cols(name for name in history.columns if name not in state_cols)
    )
    valid_df = history.where(spec.holds_time)
    return merge_runs(
        valid_df, spec, state_cols, count_distinct(other_values).alias("row_count")
    )


def find_gaps(
    history: DataFrame, spec: HistorySpec, group_cols: Sequence[str]
) -> DataFrame:
    """Return the uncovered intervals between the rows of each ``group_cols`` group."""
    gaps_df = _with_running_max_end(
        history.where(spec.holds_time), spec, group_cols
    ).rows.withColumns(
        {
            spec.valid_from: spec.after(history, col(_REACH)),
            spec.valid_to: spec.before(history, spec.start),
        }
    )
    return gaps_df.where(spec.holds_time).select(*cols([*group_cols, *spec.bounds]))


def merge_across_short_gaps(
    history: DataFrame, spec: HistorySpec, max_gap: timedelta
) -> DataFrame:
    """Merge runs, also bridging gaps of at most ``max_gap`` in which the key had no other state.

    ``bridged_days`` is the total length of the gaps bridged in each output row.
    """
    state_cols = spec.state(history)
    exclusive_end = spec.after(history, spec.end)
    is_short = exclusive_end <= shift(spec.start, spec.time_type(history), max_gap)
    # A state's gap contains no other state if and only if it is also a gap for the whole key.
    gap_fills_df = join_null_safe(
        find_gaps(history, spec, state_cols).where(is_short),
        find_gaps(history, spec, spec.keys).where(is_short),
        spec.roles,
        "left_semi",
    ).withColumn("__days", datediff(exclusive_end, spec.start))
    filled_df = history.where(spec.holds_time).unionByName(
        gap_fills_df, allowMissingColumns=True
    )
    bridged_days = total(col("__days")).alias("bridged_days")
    return merge_runs(filled_df, spec, state_cols, bridged_days, source=history)


def _with_running_max_end(
    history: DataFrame | SkewSplit,
    spec: HistorySpec,
    group_cols: Sequence[str],
    source: DataFrame | Sample | None = None,
) -> Timelines:
    timelines = build_timelines(
        history, group_cols, [spec.start, spec.end], source=source
    )
    return timelines.scan(
        **{_REACH: max_before(when(spec.start.isNotNull(), spec.end))}
    )


def _assign_run_ids(
    history: DataFrame | SkewSplit,
    spec: HistorySpec,
    state_cols: Sequence[str],
    source: DataFrame | Sample | None = None,
) -> Timelines:
    # Use the bounds as the ID rather than a counter, so duplicates of an inverted row share a run.
    row_bounds = struct(spec.start.alias("start"), spec.end.alias("end"))
    has_null_bound = any_null(cols(spec.bounds))
    continues_run = (spec.start <= spec.after(history, col(_REACH))).eqNullSafe(True)
    run_id = when(has_null_bound, row_bounds).otherwise(col(_RUN))
    return (
        _with_running_max_end(history, spec, state_cols, source)
        .scan(
            **{_RUN: last_non_null(when(~continues_run & ~has_null_bound, row_bounds))}
        )
        .transform(lambda df: df.withColumn(_RUN, run_id))
    )
