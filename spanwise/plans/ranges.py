"""Map the half-open time ranges of skewed keys to their slices.

A range ``[START, STOP)`` overlaps the slices from ``HEAD`` to ``TAIL`` and fully covers those from
``FIRST`` to ``LAST``, if any. It covers the rest only *partially*. The number of partial overlaps
per slice is bounded, because a timestamp shared by very many rows becomes a split point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    create_map,
    explode,
    get,
    greatest,
    least,
    lit,
    when,
)

from spanwise.functions.columns import cols
from spanwise.plans.scratch import materialize
from spanwise.plans.slices import SPLIT_POINTS, SAMPLES_PER_SLICE, SLICE, Slices

START, STOP = "__start", "__stop"
HEAD = "__head"
TAIL = "__tail"
FIRST = "__first"
LAST = "__last"


def locate_ranges(rows: DataFrame, slices: Slices) -> DataFrame:
    """Add the ``HEAD``, ``TAIL``, ``FIRST`` and ``LAST`` slice indexes of each range."""
    head, tail = col(HEAD), col(TAIL)
    located = slices.locate(
        slices.with_cuts(rows), **{HEAD: col(START), TAIL: col(STOP)}
    )
    slice_indexes = {
        TAIL: tail - _starts_at_slice_boundary(tail, STOP).cast("int"),
        FIRST: head + (~_starts_at_slice_boundary(head, START)).cast("int"),
        LAST: tail - 1,
    }
    return located.withColumns(slice_indexes).drop(SPLIT_POINTS)


def explode_partial_slices(located: DataFrame) -> DataFrame:
    """Emit each row once per ``SLICE`` that it only partially covers."""
    exploded = located.withColumn(SLICE, explode(array_distinct(array(HEAD, TAIL))))
    is_fully_covered = col(SLICE).between(col(FIRST), col(LAST))
    return exploded.where(~is_fully_covered).drop(HEAD, TAIL, FIRST, LAST)


def clip_to_slice(parts: DataFrame, slices: Slices) -> DataFrame:
    """Clip each range to the bounds of its ``SLICE``."""
    clipped_bounds = {
        START: greatest(START, get(SPLIT_POINTS, col(SLICE) - 1)),
        STOP: least(STOP, get(SPLIT_POINTS, col(SLICE))),
    }
    return slices.with_cuts(parts).withColumns(clipped_bounds).drop(SPLIT_POINTS)


def detach_boundary_pieces(pieces: DataFrame, slices: Slices) -> DataFrame:
    """Set ``SLICE`` to null for pieces that reach a slice boundary and may continue past it."""
    slice_index = col(SLICE)
    at_boundary = _starts_at_slice_boundary(
        slice_index, START
    ) | _starts_at_slice_boundary(slice_index + 1, STOP)
    return (
        slices.with_cuts(pieces)
        .withColumn(SLICE, when(~at_boundary, slice_index))
        .drop(SPLIT_POINTS)
    )


def find_high_overlap_keys(
    rows: DataFrame, keys: Sequence[str], min_overlap: int
) -> DataFrame | None:
    """Return the keys with about ``min_overlap`` or more concurrent ranges, or ``None`` if none.

    Overlap is estimated from a sample, and the input must not contain skewed keys. The result is
    materialized so that all consumers see the same keys.
    """
    fraction = min(1.0, SAMPLES_PER_SLICE / min_overlap)
    sweep_events = explode(create_map(col(START), lit(1), col(STOP), lit(-1)))
    key_window = Window.partitionBy(*cols(keys)).orderBy("__at")
    dense_keys = (
        rows.select(*cols(keys), START, STOP)
        .sample(fraction=fraction, seed=2)
        .select(*cols(keys), sweep_events.alias("__at", "__step"))
        .withColumn("__depth", F.sum("__step").over(key_window))
        .where(col("__depth") >= min_overlap * fraction)
        .select(*cols(keys))
        .distinct()
    )
    return None if dense_keys.isEmpty() else materialize(dense_keys)


def _starts_at_slice_boundary(slice_index: Column, bound_col: str) -> Column:
    return get(SPLIT_POINTS, slice_index - 1).eqNullSafe(col(bound_col))
