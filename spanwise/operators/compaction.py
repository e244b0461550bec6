"""Lossless history compaction, and lossy compaction that reports how much it changed."""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from spanwise.functions.columns import (
    cols,
    fields,
    join_null_safe,
    require_absent_columns,
    total,
)
from spanwise.functions.instants import millis_between, get_time_resolution, to_ticks
from spanwise.operators.in_force import flatten_history
from spanwise.operators.merge import merge_adjacent
from spanwise.operators.upserts import diff_histories
from spanwise.plans.overlay import sample_history
from spanwise.plans.scans import (
    last_non_null_before,
    last_non_null,
    previous,
    build_timelines,
)
from spanwise.plans.scratch import materialize
from spanwise.plans.slices import SkewSplit
from spanwise.spec import HistorySpec


class CompactionResult(NamedTuple):
    """All ``rows`` of the compacted history, and the keys that were ``skipped``."""

    rows: DataFrame
    skipped: DataFrame


def compact_history(history: DataFrame, spec: HistorySpec) -> CompactionResult:
    """Merge each key's rows unless that would change its effective payload at any point in time.

    Among overlapping rows the latest start takes precedence, so merging a row with an earlier one
    can make a third row effective. Such keys are skipped and keep all their rows. Rows with empty
    or invalid ranges also pass through unchanged, including duplicates.
    """
    keys = spec.keys
    valid_df = history.where(spec.holds_time)
    merged = materialize(merge_adjacent(valid_df, spec))

    # Only keys with overlaps need a diff, and any overlap implies one between consecutive rows.
    timelines = build_timelines(
        merged.select(*cols(spec.roles)), keys, cols(spec.bounds)
    )
    with_previous = timelines.scan(
        __stop_before=previous(spec.after(merged, spec.end))
    ).rows
    overlaps = with_previous.where(spec.start < col("__stop_before"))
    overlapping_keys = materialize(overlaps.select(*cols(keys)).distinct())
    before, after = (
        flatten_history(
            join_null_safe(df, overlapping_keys, keys, "left_semi"), spec, source=df
        )
        for df in (valid_df, merged)
    )
    skipped_keys = materialize(
        diff_histories(before, after, "__change").select(*cols(keys)).distinct()
    )

    compacted = (
        join_null_safe(merged, skipped_keys, keys, "left_anti")
        .union(join_null_safe(valid_df, skipped_keys, keys, "left_semi"))
        .union(history.where(~spec.holds_time.eqNullSafe(True)))
    )
    return CompactionResult(compacted, skipped_keys)


def absorb_short_versions(
    history: DataFrame, spec: HistorySpec, min_duration: timedelta
) -> DataFrame:
    """Debounce a history by merging short versions into the preceding stable version.

    A version is a row of ``flatten_history``, and is stable if it lasts at least ``min_duration``.
    A short version keeps its payload if no stable version precedes it without a gap. The result has
    the same time coverage and no overlaps. ``spells`` counts the versions merged into each row, and
    ``changed_ms`` is how long a different payload was originally effective.
    """
    require_absent_columns(history.columns, ["spells", "changed_ms"])
    payload_cols = spec.payload(history)
    dtype = spec.time_type(history)
    payload = struct(*cols(payload_cols))
    stop = spec.after(history, spec.end)
    min_ticks = -(-min_duration // get_time_resolution(dtype))
    duration_ticks = to_ticks(stop, dtype) - to_ticks(spec.start, dtype)
    is_stable = col("__is_lasting")
    follows_gap = ~col("__stop_before").eqNullSafe(spec.start)

    # A marker with a null payload stops the last stable payload from forward-filling across a gap.
    marker = when(
        is_stable | follows_gap, struct(when(is_stable, payload).alias("payload"))
    )
    last_stable_payload = when(~follows_gap, col("__mark_before")["payload"])
    output_payload = coalesce(when(~is_stable, last_stable_payload), payload)
    # Adjacent versions always differ, so only a stable version's payload can continue a run.
    starts_run = ~last_stable_payload.eqNullSafe(output_payload)
    aggregates = (
        F.max(spec.end).alias(spec.valid_to),
        count("*").alias("spells"),
        total(when(output_payload != payload, millis_between(spec.start, stop))).alias(
            "changed_ms"
        ),
    )
    sample = sample_history(history.select(*cols(spec.roles)))

    def merge_versions(versions: SkewSplit) -> DataFrame:
        return (
            build_timelines(
                versions, spec.keys, [spec.start], source=sample, unique=True
            )
            .scan(__stop_before=previous(stop))
            .transform(
                lambda df: df.withColumn("__is_lasting", duration_ticks >= min_ticks)
            )
            .scan(__mark_before=last_non_null_before(marker))
            .scan(
                __row=last_non_null(
                    when(starts_run, struct(spec.start, *cols(payload_cols)))
                )
            )
            .transform(
                lambda df: df.groupBy(*cols(spec.keys), "__row").agg(*aggregates)
            )
            .rows.select("*", *fields("__row", [spec.valid_from, *payload_cols]))
            .select(*cols(history.columns), "spells", "changed_ms")
        )

    return flatten_history(history, spec, source=sample, then=merge_versions)
