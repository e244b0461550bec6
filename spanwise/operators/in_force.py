"""Resolve a history with possible overlaps to one state per key at any point in time.

Among a key's rows that cover an instant, the *effective* row is the one with the latest start, with
ties broken by the earliest end and then the greatest payload.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    greatest,
    last_day,
    least,
    lit,
    month,
    sequence,
    struct,
    year,
)

from spanwise.functions.columns import cols, fields
from spanwise.functions.instants import day, time_literal
from spanwise.plans.overlay import make_priority_rule, overlay
from spanwise.plans.slices import SkewSplit, Sample
from spanwise.spec import HistorySpec


def precedence_order(history: DataFrame, spec: HistorySpec) -> list[Column]:
    """Return the sort order that ranks the effective row first."""
    return [
        spec.start.desc(),
        spec.end,
        *(column.desc() for column in cols(spec.payload(history))),
    ]


def flatten_history(
    history: DataFrame,
    spec: HistorySpec,
    keep: Sequence[str] | None = None,
    source: DataFrame | Sample | None = None,
    then: Callable[[SkewSplit], DataFrame] = SkewSplit.together,
) -> DataFrame:
    """Remove overlaps, returning one row per key and maximal interval of equal effective payload.

    ``keep`` selects the payload columns to return; the effective row is still chosen using the full
    payload. See ``overlay`` for ``source`` and ``then``.
    """
    keep = spec.payload(history) if keep is None else keep
    return overlay(
        history,
        spec,
        make_priority_rule(*precedence_order(history, spec)),
        keep,
        source,
        then=then,
    )


def history_as_of(history: DataFrame, spec: HistorySpec, as_of: date) -> DataFrame:
    """Return each key's effective row, unchanged, as of the given date or datetime."""
    candidates_df = history.where(
        spec.holds(time_literal(as_of, spec.time_type(history)))
    )
    return _select_effective_rows(
        candidates_df, spec, spec.keys, spec.payload(history)
    ).select(*cols(history.columns))


def build_month_end_snapshots(
    history: DataFrame, spec: HistorySpec, start_date: date, end_date: date
) -> DataFrame:
    """Return each key's effective payload at each month end from ``start_date`` to ``end_date``."""
    payload_cols = spec.payload(history)
    start = greatest(spec.start.cast("date"), day(start_date))
    end = least(spec.end.cast("date"), day(end_date))
    month_diff = (year(end) - year(start)) * 12 + month(end) - month(start)
    month_end = col("snapshot_date")
    candidates_df = (
        history.where(spec.holds_time & (last_day(start) <= end))
        .withColumn("__month", explode(sequence(lit(0), month_diff)))
        .withColumn("snapshot_date", last_day(add_months(start, col("__month"))))
        .where(
            spec.holds(month_end.cast(spec.time_type(history)))
            & (month_end <= day(end_date))
        )
    )
    group_cols = [*spec.keys, "snapshot_date"]
    return _select_effective_rows(candidates_df, spec, group_cols, payload_cols).select(
        *cols([*group_cols, *payload_cols])
    )


def _select_effective_rows(
    candidates_df: DataFrame,
    spec: HistorySpec,
    group_cols: Sequence[str],
    payload_cols: Sequence[str],
) -> DataFrame:
    """Select the effective row per group using a map-side aggregate.

    All rows in a group must cover the same instant.
    """
    negated_duration = (spec.start - spec.end).alias("__shortness")
    effective_row = F.max(
        struct(spec.start, negated_duration, *cols(payload_cols), spec.end)
    ).alias("__best")
    return (
        candidates_df.groupBy(*cols(group_cols))
        .agg(effective_row)
        .select(*cols(group_cols), *fields("__best", [*payload_cols, *spec.bounds]))
    )
