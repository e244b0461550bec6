"""Jobs that update a stored history table. Each is safe to interrupt at any point and rerun."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from spanwise.functions.columns import cols, join_null_safe
from spanwise.functions.instants import shift
from spanwise.operators.bounds import split_at
from spanwise.operators.compaction import compact_history
from spanwise.operators.corrections import (
    STANDARD_EDITS,
    EditColumns,
    apply_corrections,
)
from spanwise.operators.merge import merge_adjacent
from spanwise.operators.upserts import (
    DELETE,
    INSERT,
    upsert_scd2,
    diff_histories,
    merge_incrementally,
    backfill_history,
)
from spanwise.plans.scratch import materialize
from spanwise.sources.catalog_tables import CatalogTable
from spanwise.sources.table import Table
from spanwise.spec import HistorySpec, SnapshotSpec


def compact_table(table: Table, spec: HistorySpec) -> None:
    """Merge adjacent rows with equal state and overwrite the table with the result."""
    table.replace(merge_adjacent(table.read(), spec))


def compact_catalog_table(
    spark: SparkSession, name: str, spec: HistorySpec
) -> DataFrame:
    """Compact the catalog table ``name`` in place and return the skipped keys.

    A key is skipped if merging would change its effective payload; see ``compact_history``.
    """
    table = CatalogTable(spark, name)
    table.recover()
    compacted_df, skipped_keys = compact_history(table.read(), spec)
    table.replace(compacted_df)
    return skipped_keys


def read_candidate_rows(
    table: Table, incoming_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Read a table, pruning years before the incoming rows if it is partitioned by end date."""
    if table.head.dated_by != spec.valid_to:
        return table.read()
    return table.read(
        since=incoming_df.select(spec.before(incoming_df, F.min(spec.start))).scalar()
    )


def upsert_periods(
    table: Table, incoming_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Upsert new periods into a compacted table and return the written rows with an ``outcome``."""
    replaced_df, merged_df = merge_incrementally(
        read_candidate_rows(table, incoming_df, spec), incoming_df, spec
    )
    upserts_df = materialize(merged_df)
    table.upsert(upserts_df.drop("outcome"), incoming_df.columns, removed=replaced_df)
    return upserts_df


def upsert_snapshots(
    table: Table, snapshots: DataFrame, spec: HistorySpec, snapshot_spec: SnapshotSpec
) -> int:
    """Upsert a batch of snapshots into an SCD Type 2 table, pruning rows closed before the batch.

    The latest snapshot time is committed with the rows as a high-water mark, and snapshots at or
    before it are skipped. Batches must therefore arrive in time order, and replaying one is a
    no-op. Returns the number of skipped rows: replayed, late-arriving or with a null snapshot time.
    """
    snapshot_time = snapshot_spec.time
    head = table.head
    is_new = snapshot_time > lit(head.mark) if head.mark else snapshot_time.isNotNull()
    time_bounds = (
        agg_func(when(is_new, snapshot_time)).cast("string")
        for agg_func in (F.min, F.max)
    )
    min_time, max_time, skipped_count = snapshots.agg(
        *time_bounds, count_if(~is_new.eqNullSafe(True))
    ).first()
    if max_time is None:
        return skipped_count
    dtype = snapshots.schema[snapshot_spec.taken_at].dataType
    earliest_end = shift(lit(min_time).cast(dtype), dtype, -spec.offset)
    history = table.read(since=earliest_end if head.dated_by == spec.valid_to else None)
    recent_df = history.where(spec.end >= earliest_end)
    snapshots = snapshots.where(is_new)
    changed_df = upsert_scd2(recent_df, snapshots, spec, snapshot_spec)
    # Every changed key gets a new open-ended row, so the upsert replaces its previous open rows.
    table.upsert(changed_df, [*spec.keys, spec.valid_to], mark=max_time)
    return skipped_count


def backfill_snapshots(
    table: Table, snapshots: DataFrame, late_snapshots: DataFrame, spec: SnapshotSpec
) -> DataFrame:
    """Backfill late-arriving rows into a history built from ``snapshots``; return the changes."""
    changes = materialize(
        diff_histories(*backfill_history(table.read(), snapshots, late_snapshots, spec))
    )
    inserts, deletes = (
        changes.where(col("change_kind") == kind) for kind in (INSERT, DELETE)
    )
    table.upsert(
        inserts.drop("change_kind"), [*spec.keys, "valid_from"], removed=deletes
    )
    return changes


def correct_table(
    table: Table,
    edits: DataFrame,
    spec: HistorySpec,
    quarantine: Table,
    columns: EditColumns = STANDARD_EDITS,
    flatten_all: bool = False,
) -> None:
    """Apply backdated edits to a table and write invalid edits to ``quarantine``.

    Only the edited keys are flattened and rewritten, unless ``flatten_all`` is set.
    """
    history = table.read()
    is_valid = columns.is_valid(spec)
    quarantine.replace(edits.where(~is_valid))
    if flatten_all:
        table.replace(apply_corrections(history, edits, spec, columns))
        return
    edited_keys = edits.where(is_valid).select(*cols(spec.keys)).distinct()
    affected_df = materialize(
        join_null_safe(history, edited_keys, spec.keys, "left_semi")
    )
    table.upsert(
        apply_corrections(affected_df, edits, spec, columns),
        spec.keys,
        removed=edited_keys,
    )


def archive_before(
    live: Table, archive: Table, spec: HistorySpec, cutoff: date
) -> None:
    """Move the history before ``cutoff`` from ``live`` to ``archive``.

    The archive is written first and records the source version of the live table. If a later run
    finds the live table still at that version, it completes the interrupted move before starting
    its own. After an interruption, nothing else may write to either table until the job is rerun.
    """

    def purge_archived_rows(checkpoint: dict) -> None:
        live.replace(
            split_at(live.read(), spec, date.fromisoformat(checkpoint["cutoff"]))[1]
        )

    if archive.exists() and archive.head.mark["version"] == live.head.version:
        purge_archived_rows(archive.head.mark)
    checkpoint = {"cutoff": cutoff.isoformat(), "version": live.head.version}
    archive.append(split_at(live.read(), spec, cutoff)[0], mark=checkpoint)
    purge_archived_rows(checkpoint)
