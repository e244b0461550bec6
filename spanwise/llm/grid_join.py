"""The epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001) for unit vectors.

Unit vectors with a cosine similarity of at least ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of
each other, and projecting onto orthonormal axes never increases their distance. Each group's
vectors are sorted by cell in a grid of width epsilon on the leading principal axes. An interval of
this sequence then has a small bounding box, and two intervals whose boxes are more than epsilon
apart contain no matching pair.

The join starts as a self-join of the whole sequence and recursively splits the intervals it cannot
prune. Spark does this using only the bounding boxes, down to *segments* of bounded size. Each
remaining segment pair goes to a task, which keeps splitting until the intervals are small enough to
compare with a matrix product. The sequence is stored as *blocks*, many per segment, which keeps the
shuffled rows small.

A segment is replicated once per candidate pair, so it is as large as comfortably fits in task
memory, and its vectors are shuffled in their original precision. They are upcast and normalized
only inside the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import pairwise
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from spanwise.llm.arrays import DisjointSets
from spanwise.llm.components import LINK_SCHEMA
from spanwise.llm.tasks import (
    Columns,
    add_computed_columns,
    matrix_to_list_array,
    list_array_to_matrix,
    map_groups,
    map_partitions,
    iter_slices,
)
from spanwise.plans.scans import running_sum, build_timelines
from spanwise.plans.scratch import materialize

NUM_AXES = 16
BLOCK_VALUES = 1 << 17
SAMPLE_SIZE = 2048

_FAN_OUT = 64
_BLOCKS_PER_SEGMENT = 32
_LEAF_SIZE = 256
_ROUNDING_SLACK, _SINGLE_SLACK = 1e-12, 1e-4
_BLOCK_SCHEMA = (
    "group string, low array<double>, high array<double>, "
    "n_values long, nodes binary, copies binary, vectors binary"
)


class VectorSegment(NamedTuple):
    """Consecutive vectors in grid order, with their projections onto the principal axes."""

    nodes: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    places: np.ndarray

    @classmethod
    def load(cls, blocks: pa.Table, axes: np.ndarray) -> VectorSegment:
        def decode_column(name: str, dtype: str) -> np.ndarray:
            return np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)

        nodes = decode_column("nodes", "i8")
        copies = decode_column("copies", "i8")
        item_size = (
            blocks["vectors"][0].as_buffer().size // blocks["n_values"][0].as_py()
        )
        unit_vectors = _l2_normalize(
            decode_column("vectors", f"f{item_size}").reshape(len(nodes), -1)
        )
        return cls(nodes, copies, unit_vectors, _project(unit_vectors, axes))


def grid_join(
    vectors: DataFrame,
    threshold: float,
    block_values: int = BLOCK_VALUES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Find all ``vector`` pairs in each ``group`` with cosine similarity of at least ``threshold``.

    ``vectors`` must be materialized, with a unique ``node``, its number of ``copies``, and finite,
    non-zero float or double vectors of the same dimension within each group. Instead of listing
    every pair, the result has enough ``LINK_SCHEMA`` edges to connect them, plus a ``partners``
    column that sums to the number of copies each node matches.

    The axes are fitted on ``sample_size`` vectors, and a block holds ``block_values`` values.
    Neither affects which pairs are found. A task holds two segments, 32 MB each by default.
    """
    epsilon = math.sqrt(2 - 2 * threshold + _ROUNDING_SLACK)
    axes = _fit_principal_axes(vectors, sample_size)
    blocks = _build_sorted_blocks(vectors, axes, epsilon, block_values)
    block_metadata = blocks.select("group", "number", "n_values", "low", "high")
    timelines = build_timelines(block_metadata, ["group"], [col("number")], unique=True)
    segment_index = expr(
        f"(filled - n_values) div {block_values * _BLOCKS_PER_SEGMENT}"
    )
    block_metadata = timelines.scan(filled=running_sum(col("n_values"))).rows
    block_metadata = materialize(block_metadata.withColumn("position", segment_index))
    max_segments = (block_metadata.agg(F.max("position")).first()[0] or 0) + 1
    pairs = find_candidate_intervals(
        materialize(_build_interval_boxes(block_metadata, 1)), max_segments, epsilon
    )

    assignments = pairs.withColumn(
        "position", explode(array_distinct(F.array("left", "right")))
    )
    assignments = assignments.join(
        block_metadata.select("group", "position", "number"), ["group", "position"]
    )
    pair_blocks = materialize(assignments).join(
        blocks.drop("group", "low", "high"), "number"
    )
    join_segments = partial(
        _join_segments, axes=axes, threshold=threshold, epsilon=epsilon
    )
    return map_groups(
        pair_blocks,
        ["group", "left", "right"],
        join_segments,
        f"{LINK_SCHEMA}, partners long",
    )


def find_candidate_intervals(
    boxes: DataFrame, n_positions: int, epsilon: float
) -> DataFrame:
    """Return the position pairs ``left <= right`` per ``group`` whose boxes are within epsilon."""
    n_levels = max(1, math.ceil(math.log2(n_positions) / math.log2(_FAN_OUT)))
    root_position = lit(0).cast("long")
    pairs = boxes.select(
        "group", root_position.alias("left"), root_position.alias("right")
    ).distinct()
    for level in reversed(range(n_levels)):
        intervals = (
            materialize(_build_interval_boxes(boxes, _FAN_OUT**level))
            if level
            else boxes
        )
        for side in ("left", "right"):
            parent = expr(f"position div {_FAN_OUT}").alias(side)
            child = struct("position", "low", "high").alias(f"{side}_part")
            pairs = pairs.join(
                intervals.select("group", parent, child), ["group", side]
            )
        left = col("left_part")
        right = col("right_part")
        is_ordered = left["position"] <= right["position"]
        pairs = pairs.filter(
            is_ordered & (_squared_box_distance(left, right) <= epsilon**2)
        ).select(
            "group", left["position"].alias("left"), right["position"].alias("right")
        )
    return pairs


def find_similar_pairs(
    left: VectorSegment, right: VectorSegment, threshold: float, epsilon: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of matching row indices of two segments. A self-join yields each pair once."""
    box_getters = [
        cache(partial(_bounding_box, segment.places)) for segment in (left, right)
    ]
    left_factors, right_factors = _distance_factors(left.places, right.places)
    stack = [((0, len(left.nodes)), (0, len(right.nodes)))]
    while stack:
        left_range, right_range = stack.pop()
        if left is right and left_range[0] >= right_range[1]:
            continue
        (left_low, left_high), (right_low, right_high) = box_getters[0](
            *left_range
        ), box_getters[1](*right_range)
        gaps = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
        if gaps @ gaps > epsilon**2:
            continue
        left_size = left_range[1] - left_range[0]
        right_size = right_range[1] - right_range[0]
        if left_size > _LEAF_SIZE and left_size >= right_size:
            stack += [(half, right_range) for half in _halves(*left_range)]
        elif right_size > _LEAF_SIZE:
            stack += [(left_range, half) for half in _halves(*right_range)]
        else:
            # Prefilter on cheap projected distances so few rows need the exact dot product.
            min_sq_distances = (
                left_factors[slice(*left_range)] @ right_factors[slice(*right_range)].T
            ).min(axis=1)
            candidates = left_range[0] + np.flatnonzero(
                min_sq_distances <= epsilon**2 + _SINGLE_SLACK
            )
            rows, columns = np.nonzero(
                left.units[candidates] @ right.units[slice(*right_range)].T >= threshold
            )
            rows = candidates[rows]
            columns = columns + right_range[0]
            if (keep_mask := (rows < columns) | (left is not right)).any():
                yield rows[keep_mask], columns[keep_mask]


def _bounding_box(
    places: np.ndarray, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    return places[start:stop].min(axis=0), places[start:stop].max(axis=0)


def _distance_factors(
    left_points: np.ndarray, right_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two float32 matrices whose row dot products are the pairwise squared distances."""
    left = np.column_stack(
        [-2 * left_points, (left_points**2).sum(axis=1), np.ones(len(left_points))]
    )
    right = np.column_stack(
        [right_points, np.ones(len(right_points)), (right_points**2).sum(axis=1)]
    )
    return left.astype(np.float32), right.astype(np.float32)


def _fit_principal_axes(vectors: DataFrame, sample_size: int) -> np.ndarray:
    """Return ``NUM_AXES`` orthonormal PCA axes as columns, zero-padded if the sample has fewer."""
    sample = (
        vectors.select("vector")
        .orderBy(xxhash64("vector"))
        .limit(sample_size)
        .toArrow()
    )
    sample = sample["vector"].combine_chunks()
    if not len(sample):
        return np.zeros((1, NUM_AXES))
    lengths = pc.list_value_length(sample)
    unit_vectors = _to_unit_vectors(
        sample.filter(pc.equal(lengths, pc.mode(lengths)[0]["mode"]))
    )
    leading_axes = (
        np.linalg.svd(unit_vectors - unit_vectors.mean(axis=0), full_matrices=False)
        .Vh[:NUM_AXES]
        .T
    )
    return np.pad(leading_axes, [(0, 0), (0, NUM_AXES - leading_axes.shape[1])])


def _build_sorted_blocks(
    vectors: DataFrame, axes: np.ndarray, epsilon: float, block_values: int
) -> DataFrame:
    """Materialize grid-ordered blocks, each with a bounding box and an increasing ``number``."""

    def compute_grid_cells(list_array: pa.Array) -> Columns:
        same_length_runs = _run_slices(pc.list_value_length(list_array))
        projections = np.vstack(
            [
                _project(_to_unit_vectors(list_array[run]), axes)
                for run in same_length_runs
            ]
        )
        return [matrix_to_list_array(np.floor(projections / epsilon).astype(np.int32))]

    sort_keys = ["group", "cell", "node"]
    with_cells = add_computed_columns(
        vectors, col("vector"), compute_grid_cells, "cell array<int>"
    )
    sorted_vectors = with_cells.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    split_partition = partial(_split_into_blocks, axes=axes, block_values=block_values)
    blocks = map_partitions(
        sorted_vectors.select("group", "node", "copies", "vector"),
        split_partition,
        _BLOCK_SCHEMA,
    )
    return materialize(blocks.withColumn("number", monotonically_increasing_id()))


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], axes: np.ndarray, block_values: int
) -> Iterator[Columns]:
    for group_rows in (
        batch[run] for batch in batches for run in _run_slices(batch["group"])
    ):
        for block in (
            group_rows[row_slice]
            for row_slice in iter_slices(group_rows["vector"], block_values)
        ):
            raw_vectors = list_array_to_matrix(block["vector"])
            projections = _project(_l2_normalize(raw_vectors), axes)
            arrays = block["node"].to_numpy(), block["copies"].to_numpy(), raw_vectors
            box = [projections.min(axis=0)], [projections.max(axis=0)]
            yield block["group"][:1], *box, [raw_vectors.size], *(
                [array.tobytes()] for array in arrays
            )


def _build_interval_boxes(boxes: DataFrame, interval_size: int) -> DataFrame:
    """Compute the bounding box of every ``interval_size`` consecutive positions in a group."""
    return boxes.groupBy(
        "group", expr(f"position div {interval_size}").alias("position")
    ).agg(
        F.array([F.min(col("low")[axis]) for axis in range(NUM_AXES)]).alias("low"),
        F.array([F.max(col("high")[axis]) for axis in range(NUM_AXES)]).alias("high"),
    )


def _squared_box_distance(left: Column, right: Column) -> Column:
    gaps = (
        greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            lit(0.0),
        )
        for axis in range(NUM_AXES)
    )
    return reduce(add, (gap**2 for gap in gaps))


def _join_segments(
    blocks: pa.Table, axes: np.ndarray, threshold: float, epsilon: float
) -> Columns:
    """Join the two segments in ``blocks``, or self-join the segment if there is only one."""
    blocks = blocks.sort_by("number")
    segments = [
        VectorSegment.load(blocks[run], axes)
        for run in _run_slices(blocks["position"].combine_chunks())
    ]
    left = segments[0]
    right = segments[-1]
    nodes = np.concatenate([segment.nodes for segment in segments])
    right_offset = len(nodes) - len(right.nodes)
    components = DisjointSets(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    for rows, columns in find_similar_pairs(left, right, threshold, epsilon):
        np.add.at(match_counts, rows, right.copies[columns])
        np.add.at(match_counts, right_offset + columns, left.copies[rows])
        components.unite(rows, right_offset + columns)
    matched_indices = np.flatnonzero(match_counts)
    return (
        nodes[matched_indices],
        nodes[components.roots[matched_indices]],
        match_counts[matched_indices],
    )


def _to_unit_vectors(list_array: pa.Array) -> np.ndarray:
    return _l2_normalize(list_array_to_matrix(list_array))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, dividing by the largest component first to avoid overflow."""
    matrix = vectors.astype(np.float64)
    matrix /= np.abs(vectors).max(axis=1, keepdims=True)
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix


def _project(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto the axes. Truncating or padding them to fit never increases distance."""
    n_shared_dims = min(unit_vectors.shape[1], len(axes))
    return unit_vectors[:, :n_shared_dims] @ axes[:n_shared_dims]


def _run_slices(values: pa.Array) -> list[slice]:
    ends = pc.run_end_encode(values).run_ends.to_pylist()
    return [slice(start, end) for start, end in pairwise([0, *ends])]


def _halves(start: int, stop: int) -> list[tuple[int, int]]:
    return list(pairwise([start, (start + stop) // 2, stop]))
