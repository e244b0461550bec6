"""Temporal joins. Both sides are unioned into one timeline per key, which avoids join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, isnull, lit, struct, when

from spanwise.functions.columns import (
    any_null,
    col,
    cols,
    fields,
    require_absent_columns,
    require_columns,
)
from spanwise.operators.extents import compute_extents, filter_touching_extents
from spanwise.operators.in_force import flatten_history
from spanwise.plans.scans import (
    following,
    build_grouped_timelines,
    last_non_null,
    build_timelines,
)
from spanwise.plans.scratch import materialize
from spanwise.plans.slices import join_per_group
from spanwise.spec import HistorySpec


def point_in_time_join(
    facts: DataFrame,
    time_col: str,
    history: DataFrame,
    spec: HistorySpec,
    source: DataFrame | None = None,
) -> DataFrame:
    """Enrich each fact with the effective payload for its key as of ``time_col``.

    ``state_from`` is the start of the effective row. Each fact is returned exactly once, with nulls
    if no row covers its time. If the facts are expensive to compute, pass a ``source`` containing
    all of their keys and times so that they are read only once.
    """
    source = facts if source is None else source
    pruned_df = _prune_to_fact_extents(history, source, time_col, spec).withColumn(
        "state_from", spec.start
    )
    flat_history = flatten_history(pruned_df, spec.seamless(history), source=history)
    return asof_join(
        facts, time_col, flat_history, spec, source=_union_keys(spec, source, history)
    )


def join_flat_history(
    facts: DataFrame, time_col: str, flat_history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Run a cheaper ``point_in_time_join`` against a stored history known to have no overlaps."""
    # These rows feed both skew detection and the lookup. Materialize them to avoid joining the full
    # history each time.
    pruned_df = materialize(_prune_to_fact_extents(flat_history, facts, time_col, spec))
    return asof_join(
        facts, time_col, pruned_df, spec, source=_union_keys(spec, facts, pruned_df)
    )


def asof_join(
    facts: DataFrame,
    time_col: str,
    flat_history: DataFrame,
    spec: HistorySpec,
    source: DataFrame,
) -> DataFrame:
    """Join facts to non-overlapping versions by sorting them together and forward-filling.

    See ``find_slices`` for ``source``.
    """
    payload_cols = spec.payload(flat_history)
    require_absent_columns(facts.columns, payload_cols)
    version = struct(*cols(payload_cols), spec.end).alias("__version")
    versions_df = flat_history.select(
        *cols(spec.keys), spec.start.alias("__at"), version
    )
    fact_events_df = facts.withColumn(
        "__at", col(time_col).cast(spec.time_type(flat_history))
    )
    events_df = fact_events_df.unionByName(versions_df, allowMissingColumns=True)

    event_time = F.col("__at")
    is_fact = isnull("__version")
    latest_version = F.col("__latest")
    end = latest_version[spec.valid_to]
    is_effective = event_time <= end if spec.offset else event_time < end
    return (
        build_timelines(events_df, spec.keys, [event_time, is_fact], source=source)
        .scan(__latest=last_non_null(F.col("__version")))
        .rows.where(is_fact)
        .withColumn("__latest", when(is_effective, latest_version))
        .select(*cols(facts.columns), *fields("__latest", payload_cols))
    )


def align_histories(left: DataFrame, right: DataFrame, spec: HistorySpec) -> DataFrame:
    """Compute a temporal full outer join, splitting intervals wherever either side's state changes.

    The result has both payloads. ``in_left`` and ``in_right`` distinguish a null payload from a
    missing row.
    """
    sides = {"left": left, "right": right}
    require_absent_columns(spec.payload(left), spec.payload(right))
    left_events_df, right_events_df = (
        _to_state_events(history, spec, f"__{side}") for side, history in sides.items()
    )
    timelines = build_grouped_timelines(
        left_events_df.unionByName(right_events_df, allowMissingColumns=True),
        spec.keys,
        [spec.valid_from],
        *(F.max(f"__{side}").alias(f"__{side}") for side in sides),
        source=_union_keys(spec, left, right),
    )
    aligned_df = timelines.scan(
        __next_edge=following(spec.start),
        **{f"__{side}": last_non_null(F.col(f"__{side}")) for side in sides},
    ).rows
    for side, history in sides.items():
        version = F.col(f"__{side}")
        is_present = (spec.start < version["__stop"]).eqNullSafe(True)
        payload = {
            name: when(is_present, version[name]) for name in spec.payload(history)
        }
        aligned_df = aligned_df.withColumns({**payload, f"in_{side}": is_present})
    return aligned_df.where(F.col("in_left") | F.col("in_right")).select(
        *cols(
            [
                *spec.state(left),
                *spec.payload(right),
                "in_left",
                "in_right",
                spec.valid_from,
            ]
        ),
        spec.before(left, F.col("__next_edge")).alias(spec.valid_to),
    )


def _prune_to_fact_extents(
    history: DataFrame, facts: DataFrame, time_col: str, spec: HistorySpec
) -> DataFrame:
    """Keep history rows that touch the time range of their key's facts. Null keys never match."""
    require_columns(facts.columns, [*spec.keys, time_col])
    event_time = col(time_col).cast(spec.time_type(history))
    keyed_facts_df = facts.where(~any_null(cols(spec.keys)))
    # Materialize the extents: every pass over the history reads them, both for their earliest start
    # and for the join.
    extents_df = materialize(
        compute_extents(keyed_facts_df, spec.keys, event_time, event_time)
    )
    return filter_touching_extents(history, extents_df, spec, join_per_group)


def _to_state_events(
    history: DataFrame, spec: HistorySpec, state_col: str
) -> DataFrame:
    """Emit start and end events per effective state. Start events carry it in ``state_col``."""
    exclusive_end = spec.after(history, spec.end)
    version = struct(*cols(spec.payload(history)), exclusive_end.alias("__stop"))
    events = array(
        struct(spec.start.alias(spec.valid_from), version.alias(state_col)),
        struct(exclusive_end.alias(spec.valid_from), lit(None).alias(state_col)),
    )
    return flatten_history(history, spec).select(*cols(spec.keys), inline(events))


def _union_keys(spec: HistorySpec, left: DataFrame, right: DataFrame) -> DataFrame:
    return left.select(*cols(spec.keys)).unionByName(right.select(*cols(spec.keys)))
