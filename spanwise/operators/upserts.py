"""Compute incremental updates to a history that is already built, repaired or merged.

Only the keys and time ranges affected by the incoming rows are recomputed, so the cost does not
grow with the length of a hot key's history.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from spanwise.functions.columns import col, cols, fields, join_null_safe
from spanwise.functions.instants import OPEN_END, time_literal
from spanwise.operators.bounds import union_histories
from spanwise.operators.extents import (
    StoredSource,
    compute_extents,
    filter_within_extents,
    since,
    filter_touching_extents,
)
from spanwise.operators.merge import merge_runs
from spanwise.operators.repair import resolve_conflicts
from spanwise.operators.snapshots import (
    FIRST_AT,
    NEXT_AT,
    snapshots_to_history,
    find_snapshot_runs,
    deduplicate_snapshots,
)
from spanwise.plans.scans import previous
from spanwise.plans.scratch import materialize
from spanwise.spec import HistorySpec, SnapshotSpec

INSERT, DELETE = "insert", "delete"


class ChangeSet(NamedTuple):
    """The stored rows that incoming rows may have changed, and their replacements."""

    old: DataFrame
    new: DataFrame


def merge_incrementally(
    merged: DataFrame, incoming: DataFrame, spec: HistorySpec
) -> ChangeSet:
    """Merge the ``incoming`` rows into the runs in ``merged``.

    The new rows have an ``outcome``: ``kept`` for an unchanged existing row, ``extended`` for one
    that extends existing rows, and otherwise ``inserted``.
    """
    state_cols = spec.state(merged)
    incoming = incoming.where(spec.holds_time)
    old = filter_touching_extents(
        merged, compute_extents(incoming, state_cols, spec.start, spec.end), spec
    )
    stored = old.withColumn("__stored_length", spec.end - spec.start)
    combined = stored.unionByName(incoming, allowMissingColumns=True)
    outcome = (
        when(count("__stored_length") == 0, "inserted")
        .when(F.max("__stored_length") == F.max(spec.end) - F.min(spec.start), "kept")
        .otherwise("extended")
    )
    source = merged.unionByName(incoming)
    return ChangeSet(
        old,
        merge_runs(combined, spec, state_cols, outcome.alias("outcome"), source=source),
    )


def repair_incrementally(
    repaired: StoredSource,
    received: StoredSource,
    incoming: DataFrame,
    spec: HistorySpec,
) -> ChangeSet:
    """Compute the changes to ``repaired`` caused by ``incoming``, the latest ``received`` rows.

    Incoming rows can only split or trim the pieces that they touch. Those pieces are recomputed
    from all received rows touching them. Pieces of the same rows outside the affected extents
    lack the context to be recomputed and are left unchanged.
    """
    incoming = incoming.where(spec.holds_time)
    touched = filter_touching_extents(
        repaired, compute_extents(incoming, spec.keys, spec.start, spec.end), spec
    )
    extents = materialize(
        compute_extents(incoming.unionByName(touched), spec.keys, spec.start, spec.end)
    )
    pieces = resolve_conflicts(
        materialize(filter_touching_extents(received, extents, spec)), spec
    )
    return ChangeSet(
        filter_within_extents(repaired, extents, spec),
        filter_within_extents(pieces, extents, spec),
    )


def upsert_scd2(
    history: DataFrame,
    snapshots: DataFrame,
    spec: HistorySpec,
    snapshot_spec: SnapshotSpec,
) -> DataFrame:
    """Apply an SCD Type 2 upsert of ``snapshots`` and return all rows of the changed keys.

    In time order, each snapshot closes its key's open rows that have a different payload, and
    opens a new row unless one with the same payload is already open. Any number of snapshot
    dates is applied in one pass.
    """
    keys = list(spec.keys)
    payload = struct(*cols(spec.payload(history)))
    open_end = time_literal(OPEN_END, spec.time_type(history))
    is_open = spec.end >= open_end

    runs = materialize(
        find_snapshot_runs(snapshots, snapshot_spec).scan(__later=previous(lit(1))).rows
    )
    first_runs = runs.where(isnull("__later"))
    later_runs = runs.where(isnotnull("__later"))

    # A key is unchanged if it has exactly one run and has open rows that all match it.
    first_payloads = first_runs.select(
        *cols(keys), payload.alias("__seen"), FIRST_AT, NEXT_AT
    )
    open_rows = history.where(is_open).select(*cols(keys), payload.alias("__open"))
    is_match = F.col("__open") == F.col("__seen")
    changed_keys = materialize(
        join_null_safe(open_rows, first_payloads, keys)
        .unionByName(first_payloads, allowMissingColumns=True)
        .groupBy(*cols(first_payloads.columns))
        .agg(
            count_if(is_match).alias("__agreeing"),
            count_if(~is_match).alias("__differing"),
        )
        .where(expr("__agreeing = 0 OR __differing > 0") | isnotnull(NEXT_AT))
    )
    unmatched_runs = changed_keys.where("__agreeing = 0").select("*", "__seen.*")
    runs_to_insert = unmatched_runs.unionByName(later_runs, allowMissingColumns=True)

    # Close an open row at the first snapshot, or at the next run if it matches the first run.
    replaced_at = when(payload == F.col("__seen"), F.col(NEXT_AT)).otherwise(
        F.col(FIRST_AT)
    )
    updated_end = coalesce(when(is_open, spec.before(history, replaced_at)), spec.end)
    old_rows = join_null_safe(history, changed_keys, keys).withColumn(
        spec.valid_to, updated_end
    )
    new_rows = runs_to_insert.withColumns(
        {
            spec.valid_from: F.col(FIRST_AT),
            spec.valid_to: coalesce(spec.before(history, F.col(NEXT_AT)), open_end),
        }
    )
    return old_rows.select(*cols(history.columns)).union(
        new_rows.select(*cols(history.columns))
    )


def backfill_history(
    history: DataFrame,
    snapshots: StoredSource,
    incoming: DataFrame,
    spec: SnapshotSpec,
    last_rows_only: bool = False,
) -> ChangeSet:
    """Extend, split or merge the runs in ``history`` to reflect the ``incoming`` snapshots.

    ``history`` is the output of ``snapshots_to_history``, or only each key's last row if
    ``last_rows_only`` is set. ``snapshots`` contains all snapshots, including the incoming ones.

    Each key is rebuilt from the last run that starts before its earliest incoming snapshot. If
    that run also ends before it, the run's two bounds replace its snapshots, so in-order data
    never requires reading old snapshots. With ``last_rows_only``, only the last new row of each
    key is guaranteed to be complete.
    """
    keys = list(spec.keys)
    payload = spec.payload(incoming)
    anchors = materialize(
        _find_rebuild_anchors(history, incoming, spec, last_rows_only)
    )
    anchor = F.col("__anchor")
    read_from = F.col("__read_from")
    if last_rows_only and not anchors.where(read_from.isNull()).isEmpty():
        anchors = materialize(_resolve_late_anchors(anchors, snapshots, spec))

    min_read_from = anchors.select(F.min(read_from)).scalar()
    recent = since(snapshots, min_read_from).where(spec.time >= min_read_from)
    required_snapshots = join_null_safe(recent, anchors, keys).where(
        spec.time >= read_from
    )
    synthetic_snapshots = anchors.where(anchor["valid_to"] < read_from).select(
        *cols(keys),
        *fields("__anchor", payload),
        explode(array(anchor["valid_from"], anchor["valid_to"])).alias(spec.taken_at),
    )
    combined = required_snapshots.select(*cols(incoming.columns)).unionByName(
        synthetic_snapshots, allowMissingColumns=True
    )

    is_rebuilt = anchor.isNull() | (F.col("valid_from") >= anchor["valid_from"])
    old = (
        join_null_safe(history, anchors, keys)
        .where(is_rebuilt)
        .select(*cols(history.columns))
    )
    return ChangeSet(old, snapshots_to_history(combined, spec, recent))


def diff_histories(
    old: DataFrame, new: DataFrame, kind_col: str = "change_kind"
) -> DataFrame:
    """Return the ``delete`` and ``insert`` rows that turn old into new, tagged in ``kind_col``."""
    combined = union_histories({DELETE: old, INSERT: new}, kind_col)
    net_count = F.sum(when(col(kind_col) == INSERT, 1).otherwise(-1))
    return (
        combined.groupBy(*cols(old.columns))
        .agg(when(net_count > 0, INSERT).when(net_count < 0, DELETE).alias(kind_col))
        .where(col(kind_col).isNotNull())
        .select(*cols(combined.columns))
    )


def _find_rebuild_anchors(
    history: DataFrame, incoming: DataFrame, spec: SnapshotSpec, last_rows_only: bool
) -> DataFrame:
    """For each incoming key, find the run to rebuild from and the time to read from, if known."""
    keys = cols(spec.keys)
    earliest = F.col("__earliest")
    timestamped = incoming.where(spec.time.isNotNull())
    affected_keys = timestamped.groupBy(*keys).agg(F.min(spec.time).alias("__earliest"))
    run = struct("valid_from", "valid_to", *cols(spec.payload(incoming)))
    anchor = F.max(when(F.col("valid_from") < earliest, run))

    is_in_order = (count("valid_from") == 0) | (anchor["valid_to"] < earliest)
    # In a complete history, no existing snapshot precedes a key's first run.
    fallback_start = lit(None) if last_rows_only else earliest
    read_from = when(is_in_order, earliest).otherwise(
        coalesce(anchor["valid_from"], fallback_start)
    )
    return (
        join_null_safe(history, affected_keys, spec.keys)
        .unionByName(affected_keys, allowMissingColumns=True)
        .groupBy(*keys, earliest)
        .agg(anchor.alias("__anchor"), read_from.alias("__read_from"))
    )


def _resolve_late_anchors(
    anchors: DataFrame, snapshots: StoredSource, spec: SnapshotSpec
) -> DataFrame:
    """Find the time to read from for keys with a late-arriving snapshot before their last run.

    If a key's payload changed since the start of that snapshot's year, earlier data can be skipped.
    """
    keys = list(spec.keys)
    dtype = anchors.schema["__earliest"].dataType
    year_start = (
        trunc(F.col("__earliest").cast("date"), "year").cast(dtype).alias("__new_year")
    )
    late_keys = anchors.where(isnull("__read_from")).select(*cols(keys), year_start)
    recent = since(snapshots, late_keys.select(F.min("__new_year")).scalar())
    candidates = join_null_safe(recent, late_keys, keys).where(
        spec.time >= F.col("__new_year")
    )

    payload = struct(*cols(spec.payload(recent)))
    safe_start = when(F.min(payload) != F.max(payload), F.min(spec.time)).alias(
        "__enough"
    )
    deduplicated = deduplicate_snapshots(
        candidates.drop("__new_year"), spec, source=recent
    ).rows
    start_per_key = deduplicated.groupBy(*cols(keys)).agg(safe_start)
    read_from = coalesce("__read_from", "__enough", time_literal(date.min, dtype))
    return join_null_safe(anchors, start_per_key, keys, "left").withColumn(
        "__read_from", read_from
    )
