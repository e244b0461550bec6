"""Resolve chains of any length: nested ranges, rows linked end to start, and key merges.

The optimal chain to a row depends on those to earlier rows, so each key is processed sequentially.
Skewed keys are instead split into slices that are processed iteratively, in parallel. Each slice
computes its optimal chains from the other slices' previous results and records where each chain
exits the slice. Pointer doubling then accumulates totals across slices. Every value corresponds to
a real chain and never gets worse, so the result is exact once an iteration improves nothing.
Convergence usually takes two to four iterations, and never more than a few per slice.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    when,
    zeroifnull,
)

from spanwise.functions.columns import col, cols, fields, join_null_safe
from spanwise.functions.instants import from_ticks, to_ticks
from spanwise.operators.merge import merge_runs
from spanwise.plans.pointers import NEXT, NODE, WEIGHT, resolve_pointer_chains
from spanwise.plans.scans import (
    preceding_frame,
    last_non_null,
    previous,
    cumulative_frame,
    build_timelines,
)
from spanwise.plans.scratch import materialize
from spanwise.plans.slices import (
    SPLIT_POINTS,
    SLICE,
    Slices,
    colocate,
    compute_split_points,
    slice_if_skewed,
    find_slices,
    estimate_group_sizes,
    repartition_if_large,
)
from spanwise.plans.sweeps import SWEEP_RESULT, Step, sweep
from spanwise.spec import HistorySpec

# Range bounds as integer ticks.
_FROM, _TO = "__from", "__to"
# Bands are like slices, but partition a key's ranges by end time, descending.
_BAND, _LAST_BAND = "__band", "__last_band"
_NO_NODE = -1


def nesting_depth(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each key's distinct ranges with ``depth``, the length of the longest enclosing chain.

    An enclosing range contains the inner range's start, so each slice of a hot key also needs the
    ranges that extend into it. These are replicated if they do not exceed the slice size; otherwise
    depths are computed iteratively.
    """
    dtype = spec.time_type(history)
    ticks = {_FROM: to_ticks(spec.start, dtype), _TO: to_ticks(spec.end, dtype)}
    ranges = history.where(spec.holds_time).select(*cols(spec.roles)).withColumns(ticks)
    sizes = estimate_group_sizes(ranges, spec.keys)
    ranges, slices = slice_if_skewed(
        ranges, spec.keys, _make_pair(F.col(_FROM), -F.col(_TO)), sizes
    )
    unskewed, skewed = slices.separate(ranges) if slices else (ranges, None)

    output_cols = [*cols(spec.roles), F.col("depth").cast("int")]
    depths = _compute_depths(
        colocate(unskewed, spec.keys, sizes.total).distinct(), spec.keys
    ).select(output_cols)
    return (
        depths.union(_compute_depths_sliced(skewed, slices).select(output_cols))
        if slices
        else depths
    )


def merge_linked_ranges(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Merge ranges that link exactly end to start. Ranges that only overlap are not merged.

    Returns one row per state and start with no incoming link. The row extends to the latest
    reachable end, and ``hops`` is the length of the shortest path to it. Linear chains of any length
    are first collapsed by scans, so only branch and merge points are traversed sequentially.
    """
    state_cols = spec.state(history)
    dtype = spec.time_type(history)
    links = collapse_linear_chains(history, spec).select(
        *cols([*state_cols, "__rows", "__is_head", "__is_tail"]),
        to_ticks(spec.start, dtype).alias(_FROM),
        to_ticks(spec.after(history, spec.end), dtype).alias(_TO),
    )
    sort_key = _make_pair(F.col(_FROM), F.col(_TO))
    links, slices = find_slices(links, state_cols, sort_key, source=history)
    unskewed, skewed = slices.separate(links) if slices else (links, None)

    nodes = _find_best_links(unskewed, state_cols, state_cols, F.col(_TO), lit(0))
    if slices:
        sliced = materialize(slices.assign(skewed, sort_key))
        nodes = nodes.union(_find_best_links_iteratively(sliced, state_cols))
    return nodes.where("__is_head").select(
        *cols(state_cols),
        from_ticks(F.col(NODE), dtype).alias(spec.valid_from),
        spec.before(history, from_ticks(F.col("__farthest"), dtype)).alias(
            spec.valid_to
        ),
        (F.col("__rows") - 1).cast("int").alias("hops"),
    )


def collapse_linear_chains(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Merge adjacent rows of the same state wherever exactly one row ends and exactly one starts.

    Each chain has a row count (``__rows``) and flags for having no incoming link (``__is_head``)
    and no outgoing link (``__is_tail``).
    """
    state_cols = spec.state(history)
    stop = spec.after(history, spec.end)
    valid_df = history.where(spec.holds_time).distinct()
    degrees = materialize(
        valid_df.select(
            *cols(state_cols),
            posexplode(array(spec.start, stop)).alias("__stops", "__at"),
        )
        .groupBy(*cols(state_cols), "__at")
        .agg(F.sum("__stops").alias("__in"), F.sum(1 - F.col("__stops")).alias("__out"))
    )
    with_degrees = join_null_safe(
        valid_df.withColumn("__at", spec.start), degrees, [*state_cols, "__at"]
    )
    continues_chain = expr("__in = 1 AND __out = 1") & F.col(
        "__stop_before"
    ).eqNullSafe(spec.start)
    first_row = struct(spec.start, spec.end, (F.col("__in") == 0).alias("__is_head"))
    chains = (
        build_timelines(
            with_degrees, state_cols, cols(spec.bounds), source=history, unique=True
        )
        .scan(__stop_before=previous(stop))
        .scan(__first=last_non_null(when(~continues_chain, first_row)))
        .rows.groupBy(*cols(state_cols), "__first")
        .agg(F.max(spec.end).alias(spec.valid_to), count("*").alias("__rows"))
    )
    return join_null_safe(
        chains.withColumn("__at", stop), degrees, [*state_cols, "__at"]
    ).select(
        *cols([*state_cols, spec.valid_to, "__rows"]),
        *fields("__first", [spec.valid_from, "__is_head"]),
        (F.col("__out") == 0).alias("__is_tail"),
    )


def resolve_survivors(merges: DataFrame, old_key: str, new_key: str) -> DataFrame:
    """Map each merged key to the ``survivor`` at the end of its merge chain.

    Values of ``old_key`` must be unique. The survivor is null if the chain enters a cycle. Uses
    pointer doubling, so a chain of n links takes about log2(n) iterations.
    """
    pointers = merges.where(col(old_key) != col(new_key)).select(
        col(old_key).alias("key"),
        col(new_key).alias("survivor"),
        lit(False).alias("arrived"),
    )
    unresolved_count = None
    while unresolved_count != 0:
        successors = pointers.toDF("survivor", "further", "arrives")
        advanced = (
            pointers.where(~F.col("arrived"))
            .join(successors, "survivor", "left")
            .select(
                "key",
                coalesce("further", "survivor").alias("survivor"),
                coalesce("arrives", lit(True)).alias("arrived"),
            )
        )
        pointers = materialize(advanced.unionByName(pointers.where("arrived")))
        previous_count = unresolved_count
        unresolved_count = pointers.where(~F.col("arrived")).count()
        # Each acyclic chain resolves at least one key per iteration, so no progress means only cycles remain.
        if unresolved_count == previous_count:
            break
    return pointers.select(
        "key", when(F.col("arrived"), F.col("survivor")).alias("survivor")
    )


def rekey_history(
    history: DataFrame, survivors: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Remap a single-key history to its surviving keys and merge the resulting runs.

    ``source_keys`` counts the original keys in each run. Keys in a cycle are not remapped.
    """
    (key,) = spec.keys
    key_mapping = survivors.toDF(key, "__survivor")
    rekeyed = (
        history.where(spec.holds_time)
        .join(key_mapping, [key], "left")
        .withColumns({"__source": col(key), key: coalesce("__survivor", col(key))})
    )
    source_key_count = count_distinct("__source").alias("source_keys")
    return merge_runs(rekeyed, spec, spec.state(history), source_key_count)


def _make_pair(first: Column, second: Column) -> Column:
    return struct(first.alias("first"), second.alias("second"))


def _compute_depths(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the ``depth`` of each distinct range within its group."""
    start, end = F.col(_FROM), F.col(_TO)
    window = Window.partitionBy(*cols(group_cols)).orderBy(start, -end)
    is_enclosed = F.max(end).over(preceding_frame(window)) >= end
    may_enclose = lead(start).over(window) <= end
    isolated_depth = when(~(is_enclosed | may_enclose).eqNullSafe(True), lit([0]))
    inputs = [end, lit(0), lit(_NO_NODE)]
    swept = sweep(
        ranges,
        group_cols,
        [start, -end],
        inputs,
        _make_depth_step(builds_on=True),
        settled=isolated_depth,
    )
    return swept.withColumn("depth", F.col(SWEEP_RESULT)[0])


def _make_depth_step(builds_on: bool) -> Callable[[], Step]:
    """Return a factory for the sweep step that computes nesting depth.

    The step takes each range's end, depth and node ID, outer ranges first. It returns the depth and
    node ID from the deepest enclosing chain seen so far. If ``builds_on`` is set, the deeper of that
    result and the input is both returned and stored for later ranges.
    """

    def create_step() -> Step:
        # Negated ends of the candidate enclosing ranges and the depth inside each, both ascending.
        neg_ends = [-(2**63)]
        inner_depths = [0]
        node_ids = [_NO_NODE]

        def process_range(end: int, depth: int, node_id: int) -> tuple[int, int]:
            index = bisect_right(neg_ends, -end)
            deepest = inner_depths[index - 1], node_ids[index - 1]
            if builds_on:
                deepest = depth, node_id = (
                    deepest if deepest[0] >= depth else (depth, node_id)
                )
            # On a depth tie, keep the innermost range because its depth can increase the most.
            if depth + 1 >= deepest[0]:
                dominated = slice(index, bisect_right(inner_depths, depth + 1))
                neg_ends[dominated], inner_depths[dominated], node_ids[dominated] = (
                    [-end],
                    [depth + 1],
                    [node_id],
                )
            return deepest

        return process_range

    return create_step


def _compute_depths_sliced(ranges: DataFrame, slices: Slices) -> DataFrame:
    start, end, first_slice, last_slice = map(F.col, [_FROM, _TO, "__home", "__last"])
    sort_keys = {"__home": _make_pair(start, -end), "__last": _make_pair(end, -end)}
    located = slices.locate(slices.with_cuts(ranges), **sort_keys)
    located = materialize(located.drop(SPLIT_POINTS).distinct())
    if (
        slices.most_copies(located, first_slice + 1, last_slice)
        > slices.sizes.rows_per_slice
    ):
        return _compute_depths_iteratively(
            located.drop("__last").withColumnRenamed("__home", SLICE), slices
        )
    replicated = located.withColumn(SLICE, explode(sequence(first_slice, last_slice)))
    group_cols = [*slices.by, SLICE]
    return _compute_depths(
        repartition_if_large(replicated, group_cols, slices.total), group_cols
    ).where(F.col(SLICE) == first_slice)


def _compute_depths_iteratively(sliced: DataFrame, slices: Slices) -> DataFrame:
    """Update depths until they converge.

    Each iteration finds every range's deepest known enclosing range by band, then sweeps each slice.
    """
    keys = list(slices.by)
    end = F.col(_TO)
    depth = F.col("depth")
    sweep_result = F.col(SWEEP_RESULT)
    order = [F.col(_FROM), -end]
    initial_cols = {NODE: monotonically_increasing_id(), "depth": lit(0).cast("bigint")}
    ranges = materialize(_assign_bands(sliced, slices).withColumns(initial_cols))
    while True:
        candidates = ranges.unionByName(
            _find_deepest_before_band(ranges, keys), allowMissingColumns=True
        )
        band_inputs = [end, depth, F.col(NODE)]
        with_parents = sweep(
            candidates,
            [*keys, _BAND],
            order,
            band_inputs,
            _make_depth_step(builds_on=False),
        )
        with_parents = with_parents.where(isnotnull(SLICE)).withColumnRenamed(
            SWEEP_RESULT, "__host"
        )
        slice_inputs = [end, F.col("__host")[0], F.col("__host")[1]]
        swept = sweep(
            with_parents,
            [*keys, SLICE],
            order,
            slice_inputs,
            _make_depth_step(builds_on=True),
        )

        # A range's depth increases by its own delta plus the deltas of its ancestors in the chain.
        pointer_cols = {NEXT: sweep_result[1], WEIGHT: sweep_result[0] - depth}
        pointers = materialize(
            swept.withColumns(pointer_cols).drop("__host", SWEEP_RESULT)
        )
        if pointers.where(F.col(WEIGHT) > 0).isEmpty():
            return ranges
        updated = resolve_pointer_chains(pointers).withColumn(
            "depth", depth + F.col(WEIGHT)
        )
        ranges = materialize(updated.drop(NEXT, WEIGHT))


def _assign_bands(ranges: DataFrame, slices: Slices) -> DataFrame:
    sort_key = _make_pair(-F.col(_TO), F.col(_FROM))
    if not (bands := compute_split_points(ranges, slices.by, sort_key, slices.sizes)):
        return ranges.withColumns(dict.fromkeys([_BAND, _LAST_BAND], lit(0)))
    band_cols = {
        _BAND: zeroifnull(_BAND),
        _LAST_BAND: zeroifnull(array_size(SPLIT_POINTS)),
    }
    banded = bands.locate(bands.with_cuts(ranges), **{_BAND: sort_key})
    return banded.withColumns(band_cols).drop(SPLIT_POINTS)


def _find_deepest_before_band(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each band, return each slice's deepest range across all preceding bands.

    A range in a preceding band encloses all of this band's ranges from later slices, so only the
    deepest one per slice is needed.
    """
    band = F.col(_BAND)
    window = Window.partitionBy(*cols(keys), SLICE).orderBy(_BAND)
    deepest = F.max(struct("depth", _FROM, _TO, NODE))
    end_band = coalesce(lead(band).over(window), _LAST_BAND).alias("__until")
    return (
        ranges.groupBy(*cols(keys), SLICE, band, _LAST_BAND)
        .agg(F.max(deepest).over(cumulative_frame(window)).alias("__deepest"), end_band)
        .where(band < F.col("__until"))
        .withColumn(_BAND, explode(sequence(band + 1, "__until")))
        .select(*cols(keys), band, "__deepest.*")
    )


def _find_best_links(
    links: DataFrame,
    state_cols: Sequence[str],
    group_cols: Sequence[str],
    farthest: Column,
    extra_rows: Column,
) -> DataFrame:
    """Find the best path from each start by sweeping each group in reverse order.

    Each link is already known to reach ``farthest`` in ``extra_rows`` more rows. Returns each start
    as a ``NODE`` with its ``__farthest`` reachable stop and the minimum ``__rows`` to reach it. The
    path exits the group at ``NEXT``, after ``WEIGHT`` rows.
    """

    def create_step() -> Step:
        # Negate row counts so that max() picks the farthest stop, then the fewest rows.
        best_paths: dict[int, tuple[int, int, int, int]] = {}

        def process_link(
            start: int, stop: int, length: int, farthest: int, extra_rows: int
        ) -> Sequence[int]:
            path = best_paths.get(stop)
            if not path or path[:2] < (farthest, -extra_rows):
                path = (farthest, -extra_rows, 0, stop)
            path = (path[0], path[1] - length, path[2] - length, path[3])
            best_paths[start] = max(path, best_paths.get(start, path))
            return path

        return process_link

    start = F.col(_FROM)
    stop = F.col(_TO)
    length = F.col("__rows")
    best_path = F.max(SWEEP_RESULT)
    isolated_path = when(
        expr("__is_head AND __is_tail"), array(stop, -length, -length, stop)
    )
    inputs = [start, stop, length, farthest, extra_rows]
    return (
        sweep(
            links,
            group_cols,
            [start.desc()],
            inputs,
            create_step,
            settled=isolated_path,
        )
        .groupBy(*cols(state_cols), start.alias(NODE), "__is_head")
        .agg(
            best_path[0].alias("__farthest"),
            (-best_path[1]).alias("__rows"),
            (-best_path[2]).alias(WEIGHT),
            best_path[3].alias(NEXT),
        )
    )


def _find_best_links_iteratively(
    links: DataFrame, state_cols: Sequence[str]
) -> DataFrame:
    group_cols = [*state_cols, SLICE]
    nodes = materialize(
        _find_best_links(links, state_cols, group_cols, F.col(_TO), lit(0))
    )
    while True:
        paths = resolve_pointer_chains(nodes, state_cols).select(
            *cols(state_cols), NODE, NEXT, WEIGHT
        )
        paths = materialize(paths.toDF(*state_cols, NODE, "__farthest", "__rows"))
        successor_paths = paths.withColumnsRenamed(
            {NODE: _TO, "__rows": "__further_rows"}
        )
        joined = join_null_safe(links, successor_paths, [*state_cols, _TO], "left")
        known_path = coalesce("__farthest", _TO), zeroifnull("__further_rows")
        nodes = materialize(
            _find_best_links(joined, state_cols, group_cols, *known_path)
        )
        if join_null_safe(nodes, paths, paths.columns, "left_anti").isEmpty():
            return nodes
