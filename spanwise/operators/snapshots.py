"""Build histories from snapshots: repeated observations of each key's payload.

A *run* is a maximal sequence of a key's consecutive snapshots with the same payload. Results
contain the keys, the payload and the bounds ``valid_from`` and ``valid_to``. Snapshots with a null
timestamp are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_list,
    count,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DateType

from spanwise.functions.columns import col, cols, fields
from spanwise.functions.instants import OPEN_END, day
from spanwise.plans.scans import (
    Timelines,
    following,
    build_grouped_timelines,
    last_non_null,
    previous,
    running_sum,
    build_timelines,
)
from spanwise.spec import SnapshotSpec

# Columns added by ``find_snapshot_runs``: the time of the run's first snapshot, the start of the
# key's next run and the run's snapshot count.
FIRST_AT = "__first_at"
NEXT_AT = "__next_at"
SIZE = "__size"

_DUMP_NO, _NEXT_DUMP = "__dump_no", "__next_dump"


def snapshot_envelopes(snapshots: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return one row per state, from its first to its last snapshot. Supports streaming input.

    This needs only one aggregation, but a recurring state overlaps the states between its
    occurrences. Use ``resolve_conflicts`` to repair those overlaps.
    """
    return (
        snapshots.where(spec.time.isNotNull())
        .groupBy(*cols(spec.state(snapshots)))
        .agg(F.min(spec.time).alias("valid_from"), F.max(spec.time).alias("valid_to"))
    )


def deduplicate_snapshots(
    snapshots: DataFrame, spec: SnapshotSpec, source: DataFrame | None = None
) -> Timelines:
    """Keep one snapshot per key and timestamp, in time order.

    Among duplicates, the snapshot with the greatest tie-breakers, then payload, is kept.
    """
    payload = spec.payload(snapshots)
    top_ranked = F.max(struct(*cols([*spec.tie_breakers, *payload]))).alias("__best")
    timestamped = snapshots.where(spec.time.isNotNull())
    return build_grouped_timelines(
        timestamped, spec.keys, [spec.taken_at], top_ranked, source=source
    ).transform(lambda df: df.select("*", *fields("__best", payload)).drop("__best"))


def find_snapshot_runs(
    snapshots: DataFrame, spec: SnapshotSpec, source: DataFrame | None = None
) -> Timelines:
    """Return each run's last deduplicated snapshot, with ``FIRST_AT``, ``NEXT_AT`` and ``SIZE``."""
    payload = struct(*cols(spec.payload(snapshots)))
    return _find_value_runs(
        payload, deduplicate_snapshots(snapshots, spec, source), spec
    )


def snapshots_to_history(
    snapshots: DataFrame, spec: SnapshotSpec, source: DataFrame | None = None
) -> DataFrame:
    """Return one row per run, from its first to its last snapshot, without loss or overlaps."""
    return find_snapshot_runs(snapshots, spec, source).rows.select(
        *cols(spec.state(snapshots)),
        F.col(FIRST_AT).alias("valid_from"),
        spec.time.alias("valid_to"),
    )


def polls_to_history(polls: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return one half-open interval per run, ending at the next run's start (null for the last)."""
    return find_snapshot_runs(polls, spec).rows.select(
        *cols(spec.state(polls)),
        F.col(FIRST_AT).alias("valid_from"),
        F.col(NEXT_AT).alias("valid_to"),
        F.col(SIZE).alias("poll_count"),
    )


def build_history_with_deletions(dumps: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Build a half-open history from full dumps, treating keys missing from a dump as deleted.

    A row ends at the first dump that no longer contains it, and is otherwise open-ended.
    """
    numbered = _deduplicate_dumps(dumps, spec).scan(__seen=running_sum(lit(1)))
    missed_dumps = (F.col(_DUMP_NO) - F.col("__seen")).alias("__dumps_missed")
    return _find_value_runs(
        struct(*cols(spec.payload(dumps)), missed_dumps), numbered, spec
    ).rows.select(
        *cols(spec.state(dumps)),
        F.col(FIRST_AT).alias("valid_from"),
        coalesce(_NEXT_DUMP, day(OPEN_END)).alias("valid_to"),
    )


def build_change_feed(dumps: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return the ``insert``, ``update`` and ``delete`` changes between consecutive full dumps.

    A delete carries the last payload of its key.
    """
    payload = cols(spec.payload(dumps))
    scanned = _deduplicate_dumps(dumps, spec).scan(
        __expected_at=previous(F.col(_NEXT_DUMP)),
        __before=previous(struct(*payload)),
        __seen_next=following(spec.time),
    )
    upsert_kind = when(~F.col("__expected_at").eqNullSafe(spec.time), "insert").when(
        F.col("__before") != struct(*payload), "update"
    )
    delete_kind = when(~F.col("__seen_next").eqNullSafe(F.col(_NEXT_DUMP)), "delete")
    changes = array(
        struct(spec.time.alias(spec.taken_at), upsert_kind.alias("change_kind")),
        struct(
            F.col(_NEXT_DUMP).alias(spec.taken_at), delete_kind.alias("change_kind")
        ),
    )
    feed = scanned.rows.select(*cols(spec.keys), inline(changes), *payload)
    return feed.where(F.col("change_kind").isNotNull())


def build_column_histories(snapshots: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return each payload column's runs separately, as ``column_name`` and ``column_value``."""
    payload_cols = spec.payload(snapshots)
    payload = struct(*cols(payload_cols))

    def differs_from(neighbor: str, name: str) -> Column:
        return F.col(neighbor).isNull() | ~F.col(neighbor)[name].eqNullSafe(col(name))

    run_starts = {
        f"__since_{index}": last_non_null(
            when(differs_from("__before", name), spec.time)
        )
        for index, name in enumerate(payload_cols)
    }
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("column_value"),
            F.col(start_col).alias("valid_from"),
            when(differs_from("__after", name), spec.time).alias("valid_to"),
        )
        for name, start_col in zip(payload_cols, run_starts, strict=True)
    ]
    return (
        _filter_change_points(payload, deduplicate_snapshots(snapshots, spec), spec)
        .scan(**run_starts)
        .rows.select(*cols(spec.keys), inline(array(*column_structs)))
        .where(F.col("valid_to").isNotNull())
    )


def find_runs_with_recurrences(snapshots: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Extend ``find_snapshot_runs`` with the previous and next occurrence of each state.

    ``last_held_at`` is the end of the state's previous run and ``back_at`` the start of its next.
    """
    runs = find_snapshot_runs(snapshots, spec).rows
    by_state = build_timelines(
        runs, spec.state(snapshots), [spec.time], source=snapshots, unique=True
    )
    return by_state.scan(
        last_held_at=previous(spec.time), back_at=following(F.col(FIRST_AT))
    ).rows


def find_reverted_states(snapshots: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Return the states a key reverted to, with their run count and first exit and return times."""
    return (
        find_runs_with_recurrences(snapshots, spec)
        .groupBy(*cols(spec.state(snapshots)))
        .agg(
            count("*").alias("stretch_count"),
            F.min(NEXT_AT).alias("first_left_on"),
            F.min("back_at").alias("first_back_on"),
        )
        .where(F.col("stretch_count") > 1)
    )


def _filter_change_points(
    value: Column, timelines: Timelines, spec: SnapshotSpec
) -> Timelines:
    """Keep snapshots whose ``value`` differs from its lag (``__before``) or lead (``__after``)."""
    return timelines.scan(
        __before=previous(value),
        __after=following(value),
        __place=running_sum(lit(1)),
        **{NEXT_AT: following(spec.time)},
    ).where(~(value.eqNullSafe(F.col("__before")) & value.eqNullSafe(F.col("__after"))))


def _find_value_runs(
    value: Column, timelines: Timelines, spec: SnapshotSpec
) -> Timelines:
    is_run_start = ~value.eqNullSafe(F.col("__before"))
    run_length = F.col("__place") - F.col("__first_place") + 1
    return (
        _filter_change_points(value, timelines, spec)
        .scan(
            __first_place=last_non_null(when(is_run_start, F.col("__place"))),
            **{FIRST_AT: last_non_null(when(is_run_start, spec.time))},
        )
        .where(~value.eqNullSafe(F.col("__after")))
        .transform(lambda df: df.withColumn(SIZE, run_length))
        .transform(
            lambda df: df.drop("__before", "__after", "__place", "__first_place")
        )
    )


def _deduplicate_dumps(dumps: DataFrame, spec: SnapshotSpec) -> Timelines:
    """Apply ``deduplicate_snapshots`` and add the dump index and the table's next dump date."""
    deduplicated = deduplicate_snapshots(dumps, spec)
    if dumps.schema[spec.taken_at].dataType != DateType():
        raise TypeError(
            f"full dumps must be identified by a date, which {spec.taken_at} is not"
        )
    # Safe to broadcast: at most one row per calendar day, regardless of table size.
    calendar = (
        dumps.select(spec.time)
        .distinct()
        .agg(sort_array(collect_list(spec.time)).alias("__dates"))
        .select("__dates", posexplode("__dates").alias(_DUMP_NO, spec.taken_at))
        .select(
            spec.time, _DUMP_NO, get("__dates", F.col(_DUMP_NO) + 1).alias(_NEXT_DUMP)
        )
    )
    return deduplicated.transform(
        lambda df: df.join(broadcast(calendar), [spec.taken_at])
    )
