"""Compare each history row with the other rows of the same state, without merging them.

A row's *neighbours* are the previous and next rows when ordered by start and end, whether or not
they are contiguous with it. Its *links* are the rows with non-empty intervals that end immediately
before it or start immediately after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from spanwise.functions.columns import cols, join_null_safe, require_absent_columns
from spanwise.plans.scans import following, previous, running_sum, build_timelines
from spanwise.spec import HistorySpec


def find_single_version_states(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the rows whose state occurs only once and therefore needs no merging."""
    return (
        history.groupBy(*cols(spec.state(history)))
        .agg(
            F.min(spec.start).alias(spec.valid_from),
            F.min(spec.end).alias(spec.valid_to),
            count("*").alias("__rows"),
        )
        .where(col("__rows") == 1)
        .select(*cols(history.columns))
    )


def find_repeated_states(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the states that have two or more rows, with their ``row_count``."""
    counts_df = history.groupBy(*cols(spec.state(history))).agg(
        count("*").alias("row_count")
    )
    return counts_df.where(col("row_count") > 1)


def repeated_state_rows(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return all rows whose state occurs more than once."""
    return join_null_safe(
        history, find_repeated_states(history, spec), spec.state(history), "left_semi"
    )


def keep_longest_per_start(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Deduplicate by state and start, keeping the row with the latest end."""
    return (
        history.groupBy(*cols(spec.state(history)), spec.start)
        .agg(F.max(spec.end).alias(spec.valid_to))
        .select(*cols(history.columns))
    )


def add_neighbor_bounds(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add the previous neighbour's end as ``prev_to`` and the next one's start as ``next_from``."""
    require_absent_columns(history.columns, ["prev_to", "next_from"])
    timelines = build_timelines(history, spec.state(history), [spec.start, spec.end])
    return timelines.scan(
        prev_to=previous(spec.end), next_from=following(spec.start)
    ).rows


def filter_run_endpoints(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Drop the rows that are contiguous with both of their neighbours."""
    adjoins_previous = spec.after(history, col("prev_to")) == spec.start
    adjoins_next = spec.after(history, spec.end) == col("next_from")
    is_interior = (adjoins_previous & adjoins_next).eqNullSafe(True)
    return (
        add_neighbor_bounds(history, spec)
        .where(~is_interior)
        .select(*cols(history.columns))
    )


def drop_overlapped(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Drop the rows that start before their previous neighbour has ended."""
    overlaps_previous = (spec.start < spec.after(history, col("prev_to"))).eqNullSafe(
        True
    )
    return (
        add_neighbor_bounds(history, spec)
        .where(~overlaps_previous)
        .select(*cols(history.columns))
    )


def link_previous(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add ``prev_from``, the earliest start among each row's contiguous predecessors."""
    return _with_previous(history, history, spec)


def link_next(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add ``next_to``, the latest end among each row's contiguous successors."""
    return _with_next(history, history, spec)


def extend_to_successor(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Extend each row to its ``next_to`` (one link only); ``was_extended`` flags extended rows."""
    successor_end = col("next_to")
    updates = {
        spec.valid_to: coalesce(successor_end, spec.end),
        "was_extended": successor_end.isNotNull(),
    }
    return link_next(history, spec).withColumns(updates).drop("next_to")


def find_isolated_versions(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the rows that have no contiguous predecessor or successor."""
    no_predecessor_df = link_previous(history, spec).where(col("prev_from").isNull())
    isolated_df = _with_next(no_predecessor_df, history, spec).where(
        col("next_to").isNull()
    )
    return isolated_df.select(*cols(history.columns))


def number_runs(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the distinct rows that start or end a chain of linked rows.

    ``edge`` is ``start`` or ``end``, so an isolated row appears twice. ``run_no`` numbers starts
    and ends separately, from 1 within each state.
    """
    distinct_df = history.where(spec.holds_time).distinct()
    linked_df = _with_next(_with_previous(distinct_df, history, spec), history, spec)
    edge_conditions = {
        "start": col("prev_from").isNull(),
        "end": col("next_to").isNull(),
    }
    timelines = build_timelines(
        linked_df.where(edge_conditions["start"] | edge_conditions["end"]),
        spec.state(history),
        [spec.start, spec.end],
        source=history,
        unique=True,
    )
    running_counts = {
        f"__{edge}s": running_sum(is_edge.cast("int"))
        for edge, is_edge in edge_conditions.items()
    }
    edges = [
        when(
            is_edge, struct(lit(edge).alias("edge"), col(f"__{edge}s").alias("run_no"))
        )
        for edge, is_edge in edge_conditions.items()
    ]
    return (
        timelines.scan(**running_counts)
        .rows.withColumn("__edge", explode(array(*edges)))
        .where(isnotnull("__edge"))
        .select(*cols(history.columns), "__edge.*")
    )


def _with_previous(df: DataFrame, history: DataFrame, spec: HistorySpec) -> DataFrame:
    prev_from = F.min(spec.start).alias("prev_from")
    return _join_adjacent(
        df, history, spec, spec.valid_from, spec.after(history, spec.end), prev_from
    )


def _with_next(df: DataFrame, history: DataFrame, spec: HistorySpec) -> DataFrame:
    next_to = F.max(spec.end).alias("next_to")
    return _join_adjacent(
        df, history, spec, spec.valid_to, spec.before(history, spec.start), next_to
    )


def _join_adjacent(
    df: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    bound_col: str,
    lookup_key: Column,
    aggregate: Column,
) -> DataFrame:
    """Left join ``aggregate``, computed over rows whose ``lookup_key`` matches ``bound_col``.

    The lookup side has one row per state and instant, so the join cannot fan out. Including the
    instant in the join key spreads a skewed state across many tasks.
    """
    state_cols = spec.state(history)
    lookup_df = (
        history.where(spec.holds_time)
        .groupBy(*cols(state_cols), lookup_key.alias(bound_col))
        .agg(aggregate)
    )
    return join_null_safe(df, lookup_df, [*state_cols, bound_col], "left")
