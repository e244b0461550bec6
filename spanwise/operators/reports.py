"""Aggregate reports over effective states, without exploding any key's history into daily rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)
from pyspark.sql.types import DateType

from spanwise.functions.columns import col, cols, total
from spanwise.functions.instants import day, millis_between
from spanwise.operators.in_force import flatten_history
from spanwise.operators.merge import find_gaps
from spanwise.plans.scans import cumulative_frame
from spanwise.spec import HistorySpec


def compute_time_in_state(
    history: DataFrame, spec: HistorySpec, group_col: str
) -> DataFrame:
    """Compute the time in effect (``total_ms``, ``time_share``) per key and ``group_col`` value."""
    duration_ms = millis_between(spec.start, spec.after(history, spec.end))
    key_total_ms = F.sum("total_ms").over(Window.partitionBy(*cols(spec.keys)))
    return (
        flatten_history(history, spec, [group_col])
        .groupBy(*cols([*spec.keys, group_col]))
        .agg(F.sum(duration_ms).alias("total_ms"))
        .withColumn("time_share", try_divide("total_ms", key_total_ms))
    )


def count_daily_states(
    history: DataFrame,
    spec: HistorySpec,
    group_col: str,
    amount_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Compute ``key_count`` and ``total_amount`` per ``report_date`` and ``group_col`` value.

    The total ignores nulls, and is null if all amounts are null.
    """
    measures = {
        "__amounts": col(amount_col).isNotNull().cast("int"),
        "total_amount": coalesce(col(amount_col), lit(0)),
    }
    flat_history = flatten_history(
        _filter_to_date_range(history, spec, start_date, end_date),
        spec,
        [group_col, amount_col],
    )
    return _compute_daily_totals(
        flat_history, spec, group_col, start_date, end_date, measures
    ).select(
        "report_date",
        col(group_col),
        "key_count",
        when(F.col("__amounts") > 0, F.col("total_amount")).alias("total_amount"),
    )


def compute_prorated_fees(
    history: DataFrame,
    prices: DataFrame,
    spec: HistorySpec,
    item_col: str,
    daily_fee_col: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Bill each key per day at the lowest daily fee available for its effective item.

    ``prices`` is a history keyed by ``item_col``. Returns one row per ``month_start`` and item,
    with the ``key_days`` billed, the ``unpriced_days`` among them and the ``total_fee``.
    """
    flat_history = flatten_history(
        _filter_to_date_range(history, spec, start_date, end_date), spec, [item_col]
    )
    daily_counts_df = _compute_daily_totals(
        flat_history, spec, item_col, start_date, end_date, {}
    )
    start, exclusive_end = _clip_bounds(spec, start_date, end_date)
    daily_fees_df = (
        _filter_to_date_range(prices, spec, start_date, end_date)
        .withColumn("report_date", explode(sequence(start, date_sub(exclusive_end, 1))))
        .groupBy(col(item_col), "report_date")
        .agg(F.min(col(daily_fee_col)).alias("__fee"))
    )
    key_count = F.col("key_count")
    fee = F.col("__fee")
    return (
        daily_counts_df.join(daily_fees_df, [item_col, "report_date"], "left")
        .groupBy(trunc("report_date", "month").alias("month_start"), col(item_col))
        .agg(
            F.sum(key_count).alias("key_days"),
            total(when(fee.isNull(), key_count)).alias("unpriced_days"),
            total(key_count * fee).alias("total_fee"),
        )
    )


def find_unmatched_periods(
    history: DataFrame, parent: DataFrame, spec: HistorySpec, foreign_key: str
) -> DataFrame:
    """Return the periods in which the effective ``foreign_key`` has no valid row in ``parent``.

    Each interval is joined only to the few gaps in its parent's coverage, not to the parent's rows.
    """
    child_df = flatten_history(history, spec, [foreign_key]).where(
        col(foreign_key).isNotNull()
    )
    parent_spec = replace(spec, keys=[foreign_key])
    valid_parent_df = parent.select(*cols(parent_spec.roles)).where(spec.holds_time)
    unbounded_gaps = array(
        struct(
            lit(None).alias("from"), spec.before(history, F.min(spec.start)).alias("to")
        ),
        struct(
            spec.after(history, F.max(spec.end)).alias("from"), lit(None).alias("to")
        ),
    )
    gaps_df = (
        valid_parent_df.groupBy(col(foreign_key))
        .agg(inline(unbounded_gaps))
        .union(find_gaps(valid_parent_df, parent_spec, [foreign_key]))
        .toDF("__parent", "__hole_from", "__hole_to")
    )
    # A null bound makes a gap unbounded on that side, so a key with no parent is fully unmatched.
    clipped_bounds = {
        spec.valid_from: greatest(spec.start, "__hole_from"),
        spec.valid_to: least(spec.end, "__hole_to"),
    }
    return (
        child_df.join(gaps_df, col(foreign_key) == F.col("__parent"), "left")
        .withColumns(clipped_bounds)
        .where(spec.holds_time)
        .select(*cols(child_df.columns))
    )


def _clip_bounds(
    spec: HistorySpec, start_date: date, end_date: date
) -> tuple[Column, Column]:
    """Return a row's half-open bounds, clipped to ``start_date`` through ``end_date`` inclusive."""
    exclusive_end = date_add(spec.end, 1 if spec.offset else 0)
    return greatest(spec.start, day(start_date)), least(
        exclusive_end, date_add(day(end_date), 1)
    )


def _filter_to_date_range(
    history: DataFrame, spec: HistorySpec, start_date: date, end_date: date
) -> DataFrame:
    if history.schema[spec.valid_from].dataType != DateType():
        raise TypeError("daily reports need a history whose bounds are dates")
    start, exclusive_end = _clip_bounds(spec, start_date, end_date)
    return history.where(
        (spec.start <= day(end_date))
        & (spec.end >= day(start_date))
        & (start < exclusive_end)
    )


def _compute_daily_totals(
    flat_history: DataFrame,
    spec: HistorySpec,
    group_col: str,
    start_date: date,
    end_date: date,
    measures: dict[str, Column],
) -> DataFrame:
    """Compute ``key_count`` and the sum of each measure per ``group_col`` and ``report_date``.

    Each row emits a positive delta on its first day and a negative delta after its last. Deltas are
    pre-aggregated by day, so the running total processes at most one row per day of the period.
    """
    measures = {"key_count": lit(1), **measures}
    start, exclusive_end = _clip_bounds(spec, start_date, end_date)
    deltas = array(
        struct(start.alias("__day"), lit(1).alias("__sign")),
        struct(exclusive_end.alias("__day"), lit(-1).alias("__sign")),
    )
    day_window = Window.partitionBy(col(group_col)).orderBy("__day")
    return (
        flat_history.select("*", inline(deltas))
        .groupBy(col(group_col), "__day")
        .agg(
            *(
                F.sum(F.col("__sign") * value).alias(name)
                for name, value in measures.items()
            )
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_frame(day_window)) for name in measures}
        )
        .withColumn("__last_day", date_sub(lead("__day").over(day_window), 1))
        .where(F.col("key_count") > 0)
        .withColumn("report_date", explode(sequence("__day", "__last_day")))
    )
