"""Idempotent jobs that build a history table from raw input, overwriting their output."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spanwise.functions.columns import any_null, cols
from spanwise.functions.formats import TimeFormat
from spanwise.jobs.run_log import RunLog
from spanwise.operators.bounds import LOADED, conform_history
from spanwise.operators.merge import merge_runs
from spanwise.operators.repair import repair_summary, resolve_conflicts
from spanwise.operators.snapshots import snapshot_envelopes
from spanwise.plans.overlay import sample_history
from spanwise.plans.scratch import materialize
from spanwise.plans.slices import SkewSplit
from spanwise.sources.table import Table
from spanwise.spec import HistorySpec, SnapshotSpec


def load_history(
    raw_df: DataFrame,
    spec: HistorySpec,
    fmt: TimeFormat,
    target: Table,
    quarantine: Table,
    types: Mapping[str, str] | None = None,
) -> None:
    """Cast string columns and load ``target``, quarantining invalid rows with their raw text."""
    conformed_df = conform_history(raw_df, spec, fmt, types)
    is_loaded = col("outcome") == LOADED
    quarantine.replace(conformed_df.where(~is_loaded))
    target.replace(conformed_df.where(is_loaded).select(*cols(raw_df.columns)))


def repair_history(
    history: DataFrame, spec: HistorySpec, target: Table, quarantine: Table
) -> None:
    """Write the repaired history to ``target`` and rows with a null bound to ``quarantine``."""
    repaired_df = resolve_conflicts(history, spec)
    quarantine.replace(history.where(any_null(cols(spec.bounds))))
    target.replace(repaired_df)


def normalize_history(history: DataFrame, spec: HistorySpec, target: Table) -> None:
    """Repair a history, merge adjacent intervals with equal state, and write it to ``target``."""
    state = spec.state(history)
    sample = sample_history(history)

    def merge_segments(segments: SkewSplit) -> DataFrame:
        return merge_runs(segments, spec, state, source=sample).select(
            *cols(history.columns)
        )

    target.replace(resolve_conflicts(history, spec, source=sample, then=merge_segments))


def build_and_repair(
    snapshots: DataFrame,
    snapshot_spec: SnapshotSpec,
    spec: HistorySpec,
    target: Table,
    log: RunLog,
) -> None:
    """Aggregate snapshots into envelopes, repair them into ``target``, and log a repair summary."""
    bound_renames = {"valid_from": spec.valid_from, "valid_to": spec.valid_to}
    envelopes = materialize(
        snapshot_envelopes(snapshots, snapshot_spec).withColumnsRenamed(bound_renames)
    )
    target.replace(resolve_conflicts(envelopes, spec))
    log.write(repair_summary(envelopes, spec))
