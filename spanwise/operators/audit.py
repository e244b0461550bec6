"""Data quality checks to run before and after building, repairing or merging a history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from spanwise.functions.columns import any_null, col, cols, total
from spanwise.functions.instants import millis_between, get_time_resolution, shift
from spanwise.operators.bounds import drop_inverted
from spanwise.operators.joins import asof_join
from spanwise.operators.merge import find_gaps, merge_runs
from spanwise.operators.repair import count_records_per_range, resolve_conflicts
from spanwise.operators.snapshots import snapshot_envelopes, deduplicate_snapshots
from spanwise.plans.overlay import make_priority_rule, overlay
from spanwise.plans.scans import (
    following,
    build_grouped_timelines,
    running_sum,
    build_timelines,
)
from spanwise.plans.scratch import materialize
from spanwise.spec import HistorySpec, SnapshotSpec


def audit_history_quality(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return a single row counting each type of data quality issue in a history.

    The null-bound, inverted, repeated and usable counts sum to ``total_rows``. Among usable rows,
    a repair resolves ``same_range_rows`` and ``enclosed_rows``. It does not resolve partial overlaps
    (``crossing_rows``), which start inside another row and end after it.
    """
    records = F.col("records")
    payloads = F.col("payloads")
    is_valid = spec.holds_time
    metrics = {
        "total_rows": records,
        "null_bound_rows": when(any_null(cols(spec.bounds)), records),
        "inverted_rows": when(~is_valid, records),
        "repeated_rows": when(is_valid, records - payloads),
        "usable_rows": when(is_valid, payloads),
        "same_range_rows": when(is_valid & (payloads > 1), payloads),
        "enclosed_rows": when(F.col("enclosed"), payloads),
    }
    ranges = materialize(count_records_per_range(history, spec))
    counts = ranges.select(*(count.alias(name) for name, count in metrics.items()))
    overlaps = _find_partial_overlaps(ranges.where(is_valid), spec).select(
        payloads.alias("crossing_rows")
    )
    combined = counts.unionByName(overlaps, allowMissingColumns=True)
    return combined.agg(*(total(F.col(name)).alias(name) for name in combined.columns))


def find_coverage_gaps(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the gaps in each key's timeline as ``gap_from``, ``gap_to`` and ``gap_ms``."""
    return find_gaps(history, spec, spec.keys).select(
        *cols(spec.keys),
        spec.start.alias("gap_from"),
        spec.end.alias("gap_to"),
        millis_between(spec.start, spec.after(history, spec.end)).alias("gap_ms"),
    )


def find_residual_overlaps(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return periods where a key still has multiple states (``payload_count``) after a repair."""
    repaired = resolve_conflicts(history, spec)
    states = merge_runs(repaired, spec, spec.state(history), source=history)
    event_time = F.col("__at")
    delta = F.col("__change")
    deltas = build_grouped_timelines(
        _to_boundary_events(states, spec, spec.keys),
        spec.keys,
        ["__at"],
        F.sum(delta).alias("__change"),
        source=history,
    )
    return (
        deltas.where(delta != 0)
        .scan(payload_count=running_sum(delta), __until=following(event_time))
        .rows.where(F.col("payload_count") > 1)
        .select(
            *cols(spec.keys),
            event_time.alias("overlap_from"),
            spec.before(history, F.col("__until")).alias("overlap_to"),
            "payload_count",
        )
    )


def reconcile_repair_with_snapshots(
    snapshots: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Return the deduplicated snapshots that their repaired envelopes do not reproduce.

    ``history_states`` counts the repaired rows covering the snapshot time. ``verdict`` is ``lost``
    if none of them matches the snapshot's payload, and ``ambiguous`` if the match is one of several.
    """
    state_cols = spec.state(snapshots)
    history_spec = HistorySpec(
        spec.keys, offset=get_time_resolution(snapshots.schema[spec.taken_at].dataType)
    )
    deduped = deduplicate_snapshots(snapshots, spec).rows
    envelopes = snapshot_envelopes(deduped, replace(spec, revision=None))
    events = _to_boundary_events(
        resolve_conflicts(envelopes, history_spec, snapshots), history_spec, state_cols
    )
    probes = deduped.select(
        *cols(state_cols), spec.time.alias("__at"), lit(0).alias("__change")
    )

    delta = F.col("__change")
    state_count = F.col("history_states")
    match_count = F.col("__own_rows")
    df = events.unionByName(probes)
    order = [F.col("__at"), delta == 0]
    for name, group_cols in (("history_states", spec.keys), ("__own_rows", state_cols)):
        df = (
            build_timelines(df, group_cols, order, source=snapshots)
            .scan(**{name: running_sum(delta)})
            .rows
        )
    verdict = when(match_count == 0, "lost").when(state_count > 1, "ambiguous")
    return df.where((delta == 0) & verdict.isNotNull()).select(
        *cols(spec.keys),
        F.col("__at").alias(spec.taken_at),
        verdict.alias("verdict"),
        state_count,
    )


def audit_snapshot_loads(
    snapshots: DataFrame, spec: SnapshotSpec, loaded_at: str
) -> DataFrame:
    """Return load quality metrics per calendar day, from the first daily snapshot to the last.

    ``conflicting_keys`` have multiple payloads that day, ``late_rows`` were loaded after the next
    day, and ``null_payload_rows`` have a null payload column. Days with no snapshot have zero counts.
    """
    payload_cols = cols(spec.payload(snapshots))
    payload = struct(*payload_cols)
    metrics = {
        "row_count": F.count("*"),
        "key_count": lit(1),
        "conflicting_keys": (F.min(payload) != F.max(payload)).cast("int"),
        "late_rows": count_if(datediff(col(loaded_at).cast("date"), spec.time) > 1),
        "null_payload_rows": count_if(any_null(payload_cols)),
    }
    date_range = snapshots.agg(
        F.min(spec.time).alias("first"), F.max(spec.time).alias("last")
    )
    calendar = date_range.select(
        explode(sequence("first", "last")).alias(spec.taken_at)
    )
    return (
        snapshots.groupBy(spec.time, *cols(spec.keys))
        .agg(*(count.alias(name) for name, count in metrics.items()))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy(spec.time)
        .agg(*(total(F.col(name)).alias(name) for name in metrics))
    )


def compute_compaction_savings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with ``rows_before``, ``rows_after`` and the fraction removed, ``saved_share``."""
    tagged = before.select(lit(True).alias("old")).union(
        after.select(lit(False).alias("old"))
    )
    return tagged.agg(
        count_if("old").alias("rows_before"),
        count_if(~F.col("old")).alias("rows_after"),
    ).withColumn("saved_share", 1 - try_divide("rows_after", "rows_before"))


def infer_offset(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return a single row with the most common offset from one range's end to the next one's start.

    ``offset_ms`` is the offset, ``offset_pairs`` is its frequency, and ``all_pairs`` counts all
    pairs of consecutive non-overlapping ranges. The offset in ``spec`` is ignored.
    """
    row_count = F.count("*").alias("__copies")
    ranges = build_grouped_timelines(
        drop_inverted(history, spec), spec.keys, spec.bounds, row_count
    )
    offset_ms = F.col("offset_ms")
    pair_count = F.col("count")
    return (
        ranges.scan(__next_from=following(spec.start))
        .rows.where(F.col("__next_from") >= spec.end)
        .groupBy(millis_between(spec.end, F.col("__next_from")).alias("offset_ms"))
        .count()
        .agg(
            min_by(offset_ms, struct(-pair_count, offset_ms)).alias("offset_ms"),
            coalesce(F.max(pair_count), lit(0)).alias("offset_pairs"),
            total(pair_count).alias("all_pairs"),
        )
    )


def _find_partial_overlaps(ranges: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the ranges that start inside an earlier range and end after it."""
    dtype = spec.time_type(ranges)
    spec = spec.seamless(ranges)
    # Shift each start by one tick so that a range only matches ranges that start strictly later.
    candidates = ranges.where(F.col("next_from") <= spec.end).select(
        *cols(spec.keys),
        shift(spec.start, dtype, get_time_resolution(dtype)).alias(spec.valid_from),
        spec.end,
        spec.end.alias("__first_end"),
    )
    earliest_ends = overlay(
        candidates, spec, make_priority_rule(spec.end, spec.start), ["__first_end"]
    )
    overlapping = ranges.where(spec.start <= F.col("reach"))
    joined = asof_join(overlapping, spec.valid_from, earliest_ends, spec, source=ranges)
    return joined.where(F.col("__first_end") < spec.end)


def _to_boundary_events(
    history: DataFrame, spec: HistorySpec, group_cols: Sequence[str]
) -> DataFrame:
    """Emit two ``(__at, __change)`` events per row: +1 at its start and -1 at its exclusive end."""
    events = array(
        struct(spec.start.alias("__at"), lit(1).alias("__change")),
        struct(spec.after(history, spec.end).alias("__at"), lit(-1).alias("__change")),
    )
    return history.select(*cols(group_cols), inline(events))
