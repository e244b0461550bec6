"""SCD Type 2 dimensions: compacted, non-overlapping histories with numbered versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from spanwise.functions.columns import cols, join_null_safe, require_absent_columns
from spanwise.functions.instants import OPEN_END, time_literal
from spanwise.operators.merge import merge_runs
from spanwise.operators.snapshots import FIRST_AT, NEXT_AT, find_snapshot_runs
from spanwise.plans.scans import running_sum, build_timelines
from spanwise.spec import HistorySpec, SnapshotSpec


def splice_snapshots(
    history: DataFrame,
    snapshots: DataFrame,
    spec: HistorySpec,
    snapshot_spec: SnapshotSpec,
) -> DataFrame:
    """Extend a non-overlapping history with snapshots, merging equal rows across the cutover.

    Snapshots replace a key's history from its first snapshot onward, and each is valid until the
    key's next one. A key's last snapshot is open-ended if it was taken at the latest snapshot time
    across all keys; otherwise it is valid only at its own snapshot time.
    """
    keys = cols(spec.keys)
    state_cols = spec.state(history)
    taken_at = snapshot_spec.time
    is_latest = taken_at == snapshots.select(F.max(taken_at)).scalar()
    last_end = when(
        is_latest, time_literal(OPEN_END, spec.time_type(history))
    ).otherwise(taken_at)
    snapshot_ranges = find_snapshot_runs(snapshots, snapshot_spec).rows.select(
        *cols(state_cols),
        col(FIRST_AT).alias(spec.valid_from),
        coalesce(spec.before(history, col(NEXT_AT)), last_end).alias(spec.valid_to),
    )
    cutovers = snapshots.groupBy(*keys).agg(F.min(taken_at).alias("__seam"))
    clipped_history = join_null_safe(history, cutovers, spec.keys, "left").withColumn(
        spec.valid_to, least(spec.end, spec.before(history, col("__seam")))
    )
    combined = (
        clipped_history.drop("__seam")
        .unionByName(snapshot_ranges)
        .where(spec.holds_time)
    )
    source = history.select(cols(state_cols)).union(snapshots.select(cols(state_cols)))
    return merge_runs(combined, spec, state_cols, source=source)


def number_versions(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add a 1-based ``version_no`` per key and an ``is_current`` flag.

    The rows must not overlap.
    """
    require_absent_columns(history.columns, ["version_no", "is_current"])
    columns = [*spec.keys, "version_no", *spec.payload(history), *spec.bounds]
    is_current = (spec.end >= time_literal(OPEN_END, spec.time_type(history))).alias(
        "is_current"
    )
    return (
        build_timelines(history, spec.keys, [spec.start], unique=True)
        .scan(version_no=running_sum(lit(1)))
        .rows.select(*cols(columns), is_current)
    )
