"""Row-level parsing, validation, shifting and splitting of validity bounds. No shuffles required."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    raise_error,
    struct,
    when,
)

from spanwise.functions.columns import (
    any_null,
    col,
    cols,
    require_absent_columns,
    require_columns,
)
from spanwise.functions.formats import ISO_DATE, TimeFormat
from spanwise.functions.instants import OPEN_END, day, time_literal, shift
from spanwise.spec import HistorySpec

LOADED = "loaded"


def parse_validity(
    history: DataFrame,
    spec: HistorySpec,
    fmt: TimeFormat = ISO_DATE,
    strict: bool = True,
) -> DataFrame:
    """Parse string bounds into dates or timestamps.

    Unparseable values fail the job if ``strict`` is set, and otherwise become null.
    """
    require_columns(history.columns, spec.roles)

    def parse_bound(name: str) -> Column:
        error_message = concat(
            lit(f"{name} is not a time written as {fmt.pattern}: "), col(name)
        )
        parse_error = when(
            lit(strict) & col(name).isNotNull(), raise_error(error_message)
        )
        return coalesce(fmt.parse(col(name)), parse_error)

    return history.withColumns({name: parse_bound(name) for name in spec.bounds})


def format_validity(
    history: DataFrame, spec: HistorySpec, fmt: TimeFormat = ISO_DATE
) -> DataFrame:
    """Format date or timestamp bounds as strings."""
    dtype = spec.time_type(history)
    return history.withColumns(
        {name: fmt.render(col(name), dtype) for name in spec.bounds}
    )


def conform_history(
    raw_df: DataFrame,
    spec: HistorySpec,
    fmt: TimeFormat = ISO_DATE,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast an all-string history to its target types without failing on malformed rows.

    Bounds are parsed with ``fmt``; other columns remain strings unless listed in ``types``. Empty
    and unparseable values become null. ``outcome`` is the first match among ``missing_key``,
    ``missing_bound``, ``bad_bound``, ``bad_value`` and ``loaded``; ``original`` preserves the raw
    input values.
    """
    types = types or {}
    require_columns(raw_df.columns, [*spec.roles, *types])
    require_absent_columns(raw_df.columns, ["original", "outcome"])
    string_cols = {
        name: nullif(F.col("original")[name], lit("")) for name in raw_df.columns
    }
    typed_cols = {
        name: string_cols[name].try_cast(dtype) for name, dtype in types.items()
    }
    parsed_bounds = {name: fmt.parse(string_cols[name]) for name in spec.bounds}
    outcome = (
        when(any_null(string_cols[name] for name in spec.keys), "missing_key")
        .when(any_null(string_cols[name] for name in spec.bounds), "missing_bound")
        .when(any_null(cols(spec.bounds)), "bad_bound")
    )
    for name in types:
        outcome = outcome.when(
            string_cols[name].isNotNull() & col(name).isNull(), "bad_value"
        )
    return (
        raw_df.withColumn("original", struct(*cols(raw_df.columns)))
        .withColumns({**string_cols, **typed_cols, **parsed_bounds})
        .withColumn("outcome", outcome.otherwise(LOADED))
    )


def assert_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy check that fails the job when a null is read from any of ``columns``."""
    require_columns(df.columns, columns)
    return df.withColumns(
        {
            name: coalesce(col(name), raise_error(f"{name} must not be null"))
            for name in columns
        }
    )


def drop_inverted(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Drop rows with null or inverted bounds. Rows whose start equals their end are kept."""
    require_columns(history.columns, spec.roles)
    return history.where(spec.start <= spec.end)


def shift_validity(
    history: DataFrame, spec: HistorySpec, start_delta: timedelta, end_delta: timedelta
) -> DataFrame:
    """Shift the start and end bounds by exact durations. Null bounds remain null."""
    dtype = spec.time_type(history)
    return history.withColumns(
        {
            spec.valid_from: shift(spec.start, dtype, start_delta),
            spec.valid_to: shift(spec.end, dtype, end_delta),
        }
    )


def to_half_open(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Convert closed ranges to half-open ``[start, end)`` ranges. Open-ended ranges are unchanged."""
    is_open = spec.end.cast("date") == day(OPEN_END)
    end = when(is_open, spec.end).otherwise(spec.after(history, spec.end))
    return drop_inverted(history, spec).withColumn(spec.valid_to, end)


def split_at(
    history: DataFrame, spec: HistorySpec, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split a history into the part before ``cutoff`` and the part from ``cutoff`` onward.

    Rows that span the cutoff are split in two. Other rows are assigned by their start, with null
    starts going to the later part.
    """
    cutoff_time = time_literal(cutoff, spec.time_type(history))
    starts_before = (spec.start < cutoff_time).eqNullSafe(True)
    spans_cutoff = starts_before & spec.holds(cutoff_time)
    clipped_end = when(spans_cutoff, spec.before(history, cutoff_time)).otherwise(
        spec.end
    )
    clipped_start = when(spans_cutoff, cutoff_time).otherwise(spec.start)
    return (
        history.where(starts_before).withColumn(spec.valid_to, clipped_end),
        history.where(~starts_before | spans_cutoff).withColumn(
            spec.valid_from, clipped_start
        ),
    )


def union_histories(
    histories: Mapping[str, DataFrame], source_col: str = "origin"
) -> DataFrame:
    """Union histories by column name, keeping duplicates. ``source_col`` records each row's source."""
    labelled = (
        df.select(lit(name).alias(source_col), "*") for name, df in histories.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), labelled)
