"""Resolve overlapping intervals by applying a rule to the rows valid at each point in time.

Repairing, flattening and applying corrections share this plan and differ only in the rule. An
overlap self-join would be quadratic on a dense timeline, so we refine from coarse to fine instead:

1. Rank each key's distinct bounds. The time between two adjacent bounds is a *segment*, and each
   row spans a range of segments.
2. Group segments into wide *cells* and split each row into one *fragment* per cell. A window over
   the cell applies the rule, in which only fragments that cover the whole cell take effect.
3. Split unresolved fragments into narrower cells, down to single segments. Resolved fragments are
   not split again, so a long row is only refined where another row may affect it.
4. Merge adjacent fragments into *pieces* and convert segment indexes back to times.

All of this takes one shuffle. A skewed key is first split into time slices that are overlaid
independently, and a second shuffle then merges the pieces that meet at a split point.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dense_rank,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from spanwise.functions.columns import cols, join_null_safe
from spanwise.plans.ranges import (
    FIRST,
    HEAD,
    LAST,
    START,
    STOP,
    TAIL,
    clip_to_slice,
    find_high_overlap_keys,
    detach_boundary_pieces,
    explode_partial_slices,
    locate_ranges,
)
from spanwise.plans.scans import preceding_frame, cumulative_frame
from spanwise.plans.scratch import materialize
from spanwise.plans.slices import (
    SLICE,
    SkewSplit,
    Sample,
    Slices,
    colocate,
    repartition_if_large,
    take_sample,
)
from spanwise.spec import HistorySpec

FILLS_CELL = "__fills_cell"
CONTESTED = "__contested"

OverlayRule = Callable[[DataFrame, WindowSpec], DataFrame]
"""Takes fragments and their cell window. Applies the effects of the ``FILLS_CELL`` fragments to the
others, and flags as ``CONTESTED`` those that partially covering fragments may still affect."""

DenseOverlapPlan = Callable[[DataFrame, Slices | None], DataFrame]
"""Takes the materialized ``locate_ranges`` output for skewed keys and returns the same pieces as
the rule followed by ``detach_boundary_pieces``. Without slices, it takes the ranges of keys that
each fit in one task and returns their final pieces. A rule needs such a plan if many long,
overlapping rows can remain unresolved at once."""

# Ratio between successive cell widths. Smaller ratios need more sorts, but produce fewer fragments
# where many rows overlap, which is common for skewed keys.
_ZOOM, _CROWDED_ZOOM = 16, 7
# Approximate per-row cost of an overlay relative to a plain window.
_COST_FACTOR = 4
# A sliced key is high-overlap if more rows than this are valid at one of its split points.
_DENSE_OVERLAP_THRESHOLD = 128
# An unsliced key is high-overlap at about this many concurrent rows, detectable in a small sample.
_UNCUT_CROWD = 1024

# Index of a row's end bound. In a fragment, FIRST and LAST are segment indexes.
_STOP_NO = "__stop_no"
_CELL, _FINISHED = "__cell", "__finished"


def make_masking_rule(is_masked: Callable[[WindowSpec, Column], Column]) -> OverlayRule:
    """Build a rule that suppresses a row wherever a row that masks it is valid.

    ``is_masked(cell_window, is_eligible)`` returns whether the current fragment is masked by
    another fragment in the cell that satisfies ``is_eligible``. Masking must be transitive.
    """

    def rule(fragments: DataFrame, cell_window: WindowSpec) -> DataFrame:
        flagged = fragments.withColumns(
            {
                "__hidden": is_masked(cell_window, col(FILLS_CELL)).eqNullSafe(True),
                CONTESTED: is_masked(cell_window, lit(True)).eqNullSafe(True),
            }
        )
        return flagged.where(~col("__hidden")).drop("__hidden")

    return rule


def make_priority_rule(*priority: Column) -> OverlayRule:
    """Build a rule that keeps only the first row in ``priority`` order at each point in time."""
    return make_masking_rule(
        lambda window, is_eligible: F.max(is_eligible).over(
            preceding_frame(window.orderBy(*priority))
        )
    )


def sample_history(history: DataFrame) -> Sample:
    """Sample a materialized history once, for reuse by an overlay and its downstream scans."""
    return take_sample(history, _COST_FACTOR, down_to=_UNCUT_CROWD)


def overlay(
    history: DataFrame,
    spec: HistorySpec,
    rule: OverlayRule,
    keep: Sequence[str],
    source: DataFrame | Sample | None = None,
    dense_plan: DenseOverlapPlan | None = None,
    then: Callable[[SkewSplit], DataFrame] = SkewSplit.together,
) -> DataFrame:
    """Apply ``rule`` at every point in time and return the remaining intervals.

    The result contains the keys, the ``keep`` columns and the bounds, with one row per maximal
    interval over which the same ``keep`` values remain. Duplicate rows count once and empty
    intervals are ignored. For ``source`` see ``find_slices``; it may also be the output of
    ``sample_history`` for this history. ``dense_plan`` handles keys with very many concurrently
    valid rows. The ``then`` callback receives the result with the skewed keys still separate.
    """
    range_cols = {START: spec.start, STOP: spec.after(history, spec.end)}
    rows = history.where(spec.holds_time).withColumns(range_cols)
    keys = spec.keys
    overlap_threshold = _UNCUT_CROWD if dense_plan else None
    is_sampled = isinstance(source, Sample)
    sizing_sample = (
        source if is_sampled else Sample(history if source is None else source)
    )
    sizes = sizing_sample.measure(keys, _COST_FACTOR, down_to=overlap_threshold)
    may_be_dense = overlap_threshold and sizes.largest >= overlap_threshold
    if is_sampled:
        sample = Sample(
            source.rows.where(spec.holds_time).withColumns(range_cols), source.step
        )
    else:
        if source is not None and (sizes.skewed or may_be_dense):
            rows = materialize(rows)
        sample = Sample(rows)

    skewed_results, max_key_rows = [], sizes.largest
    if slices := sample.cut(keys, explode(array(START, STOP)), sizes):
        rows, skewed_rows = slices.separate(rows)
        skewed_results.append(
            _overlay_sliced(skewed_rows, slices, rule, keep, dense_plan)
        )
        sample = Sample(slices.separate(sample.rows)[0], sample.step)
        max_key_rows = sizes.rows_per_slice
    dense_keys = (
        find_high_overlap_keys(sample.rows, keys, overlap_threshold // sample.step)
        if may_be_dense
        else None
    )
    if dense_keys is not None:
        skewed_results.append(
            dense_plan(join_null_safe(rows, dense_keys, keys, "left_semi"), None)
        )
        rows = join_null_safe(rows, dense_keys, keys, "left_anti")

    def restore_bounds(pieces: DataFrame) -> DataFrame:
        return pieces.select(
            *cols([*spec.keys, *keep]),
            col(START).alias(spec.valid_from),
            spec.before(history, col(STOP)).alias(spec.valid_to),
        ).where(spec.holds_time)

    regular_pieces = _overlay_unsliced(
        colocate(rows, keys, sizes.total), keys, rule, keep, max_key_rows
    )
    skewed_pieces = (
        reduce(DataFrame.unionByName, skewed_results) if skewed_results else None
    )
    return then(SkewSplit(regular_pieces, skewed_pieces).transform(restore_bounds))


def _overlay_unsliced(
    rows: DataFrame,
    keys: Sequence[str],
    rule: OverlayRule,
    keep: Sequence[str],
    max_key_rows: int,
) -> DataFrame:
    # Each extra level adds cost for every key, so add one only if the largest key clearly needs it.
    widths = _compute_cell_widths(max(max_key_rows // 4, _ZOOM**3), _ZOOM)
    return _zoom(rows, keys, rule, keep, widths)


def _overlay_sliced(
    rows: DataFrame,
    slices: Slices,
    rule: OverlayRule,
    keep: Sequence[str],
    dense_plan: DenseOverlapPlan | None,
) -> DataFrame:
    group = [SLICE, *slices.by]
    located = materialize(locate_ranges(rows, slices))
    if (
        dense_plan
        and slices.most_copies(located, col(FIRST), col(TAIL))
        > _DENSE_OVERLAP_THRESHOLD
    ):
        return _merge_across_slices(dense_plan(located, slices), slices, keep)

    partial_rows = explode_partial_slices(located)
    spanning_rows = _prune_spanning_rows(
        _filter_spanning_rows(located, slices), slices, rule
    )
    spanning_rows = spanning_rows.withColumn(SLICE, col(_CELL).cast("int")).select(
        *cols(partial_rows.columns)
    )
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, slices.cuts // _COST_FACTOR
    )
    clipped = clip_to_slice(partial_rows.union(spanning_rows), slices).repartition(
        num_partitions, *cols(group)
    )
    pieces = _zoom(
        clipped,
        group,
        rule,
        keep,
        _compute_cell_widths(slices.sizes.rows_per_slice, _CROWDED_ZOOM),
    )
    return _merge_across_slices(detach_boundary_pieces(pieces, slices), slices, keep)


def _zoom(
    rows: DataFrame,
    group: Sequence[str],
    rule: OverlayRule,
    keep: Sequence[str],
    widths: Sequence[int],
) -> DataFrame:
    """Overlay each group, refining through the given cell ``widths`` in order."""
    cell_window = Window.partitionBy(*cols(group), _CELL)
    fragments = _index_bounds(rows, group)
    for width in widths:
        fragments = rule(_split_into_cells(fragments, width), cell_window)
        fragments = fragments.withColumn(_FINISHED, col(FILLS_CELL) & ~col(CONTESTED))

    merge_window = Window.partitionBy(*cols([*group, *keep])).orderBy(_CELL)
    pieces = _merge_adjacent_parts(
        _with_segment_times(fragments, group), merge_window, col(FIRST), col(LAST) + 1
    )
    return pieces.select(*cols([*group, *keep]), START, STOP)


def _compute_cell_widths(length: int, fanout: int) -> list[int]:
    """Return cell widths down to 1, the first covering ``length`` in at most ``fanout`` cells."""
    widths = [1]
    while widths[0] * fanout < length:
        widths.insert(0, widths[0] * fanout)
    return widths


def _index_bounds(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rank the bounds and return one fragment per distinct row, spanning all of its segments."""
    bound_rank = dense_rank().over(Window.partitionBy(*cols(group)).orderBy("__bound"))
    return (
        rows.withColumn("__bound", explode(array(START, STOP)))
        .withColumn("__number", bound_rank)
        .groupBy(*cols(rows.columns))
        .agg(F.min("__number").alias(FIRST), F.max("__number").alias(_STOP_NO))
        .withColumns({LAST: col(_STOP_NO) - 1, _FINISHED: lit(False)})
    )


def _split_into_cells(fragments: DataFrame, width: int) -> DataFrame:
    """Split unresolved fragments into cells of ``width`` segments.

    A resolved fragment is assigned, unsplit, to its first cell. At width 1 it is also copied to
    its last cell, where its end time is determined.
    """
    first = col(FIRST)
    last = col(LAST)
    is_resolved = col(_FINISHED)
    first_cell = floor(first / width)
    last_cell = floor(last / width)
    resolved_cells = array(first_cell, last_cell) if width == 1 else array(first_cell)
    cells = when(is_resolved, resolved_cells).otherwise(sequence(first_cell, last_cell))
    cell_first = col(_CELL) * width
    cell_last = cell_first + (width - 1)
    return fragments.withColumn(_CELL, explode(cells)).withColumns(
        {
            FILLS_CELL: (first <= cell_first) & (last >= cell_last),
            FIRST: when(is_resolved, first).otherwise(greatest(first, cell_first)),
            LAST: when(is_resolved, last).otherwise(least(last, cell_last)),
        }
    )


def _with_segment_times(fragments: DataFrame, group: Sequence[str]) -> DataFrame:
    """Set each fragment's bounds to its segment's times, wherever a piece can start or end.

    Pieces only start or end at the bounds of remaining rows, so those supply all required times.
    """
    group_window = Window.partitionBy(*cols(group)).orderBy(_CELL)
    stop_time = when(col(_STOP_NO) == col(_CELL) + 1, col(STOP))

    def bound_at(offset: int) -> Column:
        return greatest(
            F.max(START).over(
                group_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.max(stop_time).over(
                group_window.rangeBetween(Window.unboundedPreceding, offset - 1)
            ),
        )

    return fragments.withColumns({START: bound_at(0), STOP: bound_at(1)})


def _merge_adjacent_parts(
    parts: DataFrame, window: WindowSpec, start: Column, end: Column
) -> DataFrame:
    """Merge parts whose half-open ranges ``[start, end)`` meet within each ``window`` partition."""
    meets_previous = (lag(end).over(window) >= start).eqNullSafe(True)
    meets_next = (lead(start).over(window) <= end).eqNullSafe(True)
    return (
        parts.withColumns(
            {START: when(~meets_previous, col(START)), "__goes_on": meets_next}
        )
        .withColumn(START, F.max(START).over(cumulative_frame(window)))
        .where(~col("__goes_on"))
    )


def _filter_spanning_rows(located: DataFrame, slices: Slices) -> DataFrame:
    """Return the distinct rows that fully cover at least one slice."""
    # Slicing limits how many rows span the same slices, except for rows with both bounds on split
    # points, so salt those.
    is_slice_aligned = (col(HEAD) == col(FIRST)) & (col(TAIL) == col(LAST))
    salt = pmod(F.hash(*cols(located.columns)), slices.sizes.most_slices)
    salted = located.withColumn(_CELL, when(is_slice_aligned, salt)).drop(HEAD, TAIL)
    return salted.where(col(FIRST) <= col(LAST)).distinct()


def _prune_spanning_rows(
    spanning_rows: DataFrame, slices: Slices, rule: OverlayRule
) -> DataFrame:
    """Replicate rows to the slices they fully cover, storing the slice index in ``_CELL``.

    Rows are split in steps, and before each step the rule is applied to rows spanning the same
    slices. This prunes a high-overlap key's masked rows early, before they reach every slice.
    """
    span_window = Window.partitionBy(*cols(slices.by), FIRST, LAST, _CELL)
    for width in _compute_cell_widths(slices.cuts, _ZOOM):
        fragments = spanning_rows.withColumns(
            {FILLS_CELL: lit(True), _FINISHED: lit(False)}
        )
        spanning_rows = _split_into_cells(rule(fragments, span_window), width)
    return spanning_rows


def _merge_across_slices(
    pieces: DataFrame, slices: Slices, keep: Sequence[str]
) -> DataFrame:
    """Merge pieces that meet at a split point. Only boundary pieces have a null ``SLICE``."""
    start = col(START)
    stop = col(STOP)
    group = [*slices.by, SLICE, *keep]
    merge_window = Window.partitionBy(*cols(group)).orderBy(stop)
    merged = _merge_adjacent_parts(
        repartition_if_large(pieces, group, slices.total), merge_window, start, stop
    )
    return merged.select(*cols([*slices.by, *keep]), start, stop)
