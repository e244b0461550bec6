"""Streaming writers that incrementally build, repair or merge a history table.

Each batch rewrites only the affected rows. Where late data can invalidate earlier results, the
input is also stored in a table under ``_received`` in the target's directory, because a hot key's
history can be too large for a single state store entry. Set the target's ``dated_by`` to its
interval end column, so that a batch of recent rows does not scan old partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, year
from pyspark.sql.streaming import DataStreamWriter

from spanwise.functions.columns import any_null, cols, fields, join_null_safe
from spanwise.jobs.maintain import read_candidate_rows
from spanwise.operators.merge import merge_adjacent
from spanwise.operators.repair import resolve_conflicts
from spanwise.operators.snapshots import snapshot_envelopes, snapshots_to_history
from spanwise.operators.upserts import (
    merge_incrementally,
    backfill_history,
    repair_incrementally,
)
from spanwise.plans.scratch import materialize
from spanwise.sources.table import Table
from spanwise.spec import HistorySpec, SnapshotSpec
from spanwise.streaming.batches import append_batch_idempotent, foreach_new_batch


def build_envelope_writer(
    snapshots: DataFrame, spec: SnapshotSpec, table: Table
) -> DataStreamWriter:
    """Maintain a stream's ``snapshot_envelopes`` in ``table``, upserting each batch's states."""
    state_columns = spec.state(snapshots)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df, state_columns, mark=batch_id)

    return foreach_new_batch(
        snapshot_envelopes(snapshots, spec), table, process_batch, mode="update"
    )


def keep_history(
    snapshots: DataFrame, spec: SnapshotSpec, table: Table
) -> DataStreamWriter:
    """Maintain ``snapshots_to_history`` in ``table``, rebuilding intervals around late rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        received = _store_batch_input(table, batch_df, batch_id, spec.taken_at)
        if table.exists():
            history = _read_affected_history(table, batch_df, batch_id, spec)
            old_df, new_df = backfill_history(history, received.read, batch_df, spec)
            table.upsert(
                new_df, [*spec.keys, "valid_from"], removed=old_df, mark=batch_id
            )
        else:
            table.replace(snapshots_to_history(received.read(), spec), mark=batch_id)

    return foreach_new_batch(snapshots, table, process_batch)


def keep_current_state(
    snapshots: DataFrame, spec: SnapshotSpec, table: Table
) -> DataStreamWriter:
    """Maintain each key's latest interval in ``table``: its payload, start and last-seen time."""
    value_columns = [*spec.payload(snapshots), "valid_from", "valid_to"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        received = _store_batch_input(table, batch_df, batch_id, spec.taken_at)
        if table.exists():
            existing = table.read()
            rebuilt = backfill_history(
                existing, received.read, batch_df, spec, last_rows_only=True
            ).new
        else:
            rebuilt = snapshots_to_history(received.read(), spec)
        latest = max_by(struct(*cols(value_columns)), "valid_from").alias("__last")
        current = rebuilt.groupBy(*cols(spec.keys)).agg(latest)
        current = current.select(*cols(spec.keys), *fields("__last", value_columns))
        table.upsert(current, spec.keys, mark=batch_id)

    return foreach_new_batch(snapshots, table, process_batch)


def build_history_repair_writer(
    history: DataFrame, spec: HistorySpec, table: Table, quarantine: Table
) -> DataStreamWriter:
    """Maintain the result of ``resolve_conflicts`` in ``table``; quarantine rows with null bounds."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotent(
            quarantine, batch_df.where(any_null(cols(spec.bounds))), batch_id
        )
        received = _store_batch_input(
            table, batch_df.where(spec.holds_time), batch_id, spec.valid_to
        )
        if table.exists():
            repaired = (
                table.read if table.head.dated_by == spec.valid_to else table.read()
            )
            old_df, new_df = repair_incrementally(
                repaired, received.read, batch_df, spec
            )
            table.upsert(new_df, spec.roles, removed=old_df, mark=batch_id)
        else:
            table.replace(resolve_conflicts(received.read(), spec), mark=batch_id)

    return foreach_new_batch(history, table, process_batch)


def build_period_merge_writer(
    periods: DataFrame, spec: HistorySpec, table: Table
) -> DataStreamWriter:
    """Maintain a stream's merged periods in ``table``, which is the only state required."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.exists():
            old_df, new_df = merge_incrementally(
                read_candidate_rows(table, batch_df, spec), batch_df, spec
            )
            table.upsert(
                new_df.drop("outcome"), periods.columns, removed=old_df, mark=batch_id
            )
        else:
            table.replace(merge_adjacent(batch_df, spec), mark=batch_id)

    return foreach_new_batch(periods.where(spec.holds_time), table, process_batch)


def _store_batch_input(
    table: Table, batch_df: DataFrame, batch_id: int, dated_by: str
) -> Table:
    """Append a batch to the table of all input received so far, and return that table."""
    received = Table(table.spark, f"{table.path}/_received", dated_by)
    append_batch_idempotent(received, batch_df, batch_id)
    return received


def _read_affected_history(
    table: Table, batch_df: DataFrame, batch_id: int, spec: SnapshotSpec
) -> DataFrame:
    """Read the history from the year of the batch's earliest snapshot onward.

    Fall back to a full scan if a key's preceding interval is in an older partition. A key with no
    preceding interval in the recent partitions may be new or long inactive, so an auxiliary table
    of first-seen times is maintained to distinguish the two.
    """
    if table.head.dated_by != "valid_to":
        return table.read()
    keys, start = cols(spec.keys), col("valid_from")
    first_seen = Table(table.spark, f"{table.path}/_first_seen")
    if not first_seen.exists():
        first_seen.replace(
            table.read().groupBy(*keys).agg(F.min(start).alias("valid_from"))
        )
    valid_df = batch_df.where(spec.time.isNotNull())
    batch_keys = materialize(
        valid_df.groupBy(*keys).agg(F.min(spec.time).alias("__earliest"))
    )

    def find_keys_with_prior_rows(df: DataFrame) -> DataFrame:
        prior_rows = join_null_safe(df, batch_keys, spec.keys).where(
            start < col("__earliest")
        )
        return prior_rows.select(*cols(batch_keys.columns))

    known_keys = find_keys_with_prior_rows(first_seen.read())
    append_batch_idempotent(
        first_seen,
        batch_keys.subtract(known_keys).toDF(*spec.keys, "valid_from"),
        batch_id,
    )
    earliest = batch_keys.select(F.min("__earliest")).scalar()
    recent = table.read(earliest).where(year("valid_to") >= year(earliest))
    return (
        recent
        if known_keys.subtract(find_keys_with_prior_rows(recent)).isEmpty()
        else table.read()
    )
