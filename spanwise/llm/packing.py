"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length. The pieces are hash-partitioned
into shards of bounded size, and each shard is packed independently, longest piece first. A piece
goes into the best-fitting open bin of any capacity. If none has room, a new bin is opened with the
capacity that fits the piece at the lowest cost per token. Finally, each bin is resized to the
cheapest capacity that fits its load.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from spanwise.functions.columns import col
from spanwise.llm.tasks import Columns, map_groups
from spanwise.plans.scratch import materialize

SHARD_PIECES = 50_000

_PIECE_COLUMNS = ["id", "piece", "token_start", "n_tokens"]


def training_cost(length: int) -> float:
    """Estimate a sequence's cost in tokens: fixed overhead, length, and quadratic attention."""
    return 128 + length + length**2 / 32_768


DEFAULT_COSTS = {
    length: training_cost(length) for length in (512, 1024, 2048, 4096, 8192)
}


def pack_sequences(
    docs: DataFrame,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    costs: Mapping[int, float] = DEFAULT_COSTS,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign every document's tokens to positions in packed training sequences.

    ``costs`` maps each allowed length to the cost of one sequence. Returns one row per piece: the
    document id, the zero-based ``piece`` index, its ``token_start`` and ``n_tokens``, its
    ``bin_id`` and ``bin_offset``, and that bin's ``bin_capacity`` and total ``bin_tokens``.

    A document with a null, zero or negative length yields one empty piece with null bin columns.
    Pieces of equal length are placed in id order, nulls last, so the result does not depend on the
    order or partitioning of the input. Duplicate rows are packed separately. When opening a bin,
    ties in cost per token go to the largest capacity. Other columns are ignored, and empty input
    produces empty output.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "give a positive cost for one or more positive sequence lengths"
        )
    max_length = max(costs)
    length = greatest(col(length_col).cast("long"), lit(0))
    lengths = materialize(docs.select(col(id_col).alias("id"), length.alias("length")))

    starts = sequence(lit(0), greatest(F.col("length") - 1, lit(0)), lit(max_length))
    pieces = lengths.select(
        "id", "length", posexplode(starts).alias("piece", "token_start")
    )
    size = least(F.col("length") - F.col("token_start"), lit(max_length))
    pieces = pieces.withColumn("n_tokens", size).select(*_PIECE_COLUMNS)

    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    pieces = pieces.withColumn(
        "shard", pmod(xxhash64(*_PIECE_COLUMNS), lit(num_shards))
    )
    schema = (
        f"{pieces.drop('shard').schema.toDDL()}, "
        "bin_id long, bin_offset long, bin_capacity long, bin_tokens long"
    )
    packed = map_groups(
        pieces, ["shard"], partial(_pack_shard, costs=dict(costs)), schema
    )
    return packed.withColumnRenamed("id", id_col)


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], ...]:
    """Pack positive ``sizes`` in order; return each item's bin and offset, and each bin's load."""
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = defaultdict(list)
    bins, offsets, loads = [], [], []
    for size in sizes:
        index = bisect_left(free_capacities, size)
        if index < len(free_capacities):
            free_capacity = free_capacities[index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[index]
        else:
            free_capacity = next(length for length in by_unit_cost if length >= size)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_capacity := free_capacity - size:
            if not bins_by_free_capacity[free_capacity]:
                insort(free_capacities, free_capacity)
            bins_by_free_capacity[free_capacity].append(bin_id)
    return bins, offsets, loads


def select_sequence_lengths(loads: list[int], costs: Mapping[int, float]) -> list[int]:
    """Return the cheapest allowed length that fits each load, preferring the shortest on ties."""
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    return [next(length for length in by_cost if length >= load) for load in loads]


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> Columns:
    sort_keys = [
        ("n_tokens", "descending"),
        ("id", "ascending"),
        ("piece", "ascending"),
    ]
    pieces = pieces.sort_by(sort_keys)
    sizes = [size for size in pieces["n_tokens"].to_pylist() if size]
    bins, offsets, loads = pack_best_fit(sizes, costs)
    bins = np.array(bins, np.int64)
    first_bin_id = pieces["shard"][0].as_py() << 32
    bin_columns = (
        first_bin_id + bins,
        offsets,
        np.take(select_sequence_lengths(loads, costs), bins),
        np.take(loads, bins),
    )
    null_padding = [None] * (len(pieces) - len(sizes))
    return [
        *(pieces[name].combine_chunks() for name in _PIECE_COLUMNS),
        *([*values, *null_padding] for values in bin_columns),
    ]
