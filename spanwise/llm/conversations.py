"""Group conversations stored as one row per turn into *parts* of bounded size.

Most conversations fit in a single part. Very long ones are split at turn boundaries, so that no row
or task has to hold all of one. A parts table has the conversation id, a ``part`` number that
increases from 0 but may have gaps, and ``is_last``. Split points depend only on the turns.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    greatest,
    isnull,
    left,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from spanwise.functions.columns import col
from spanwise.llm.frames import text_or_empty
from spanwise.llm.tasks import Columns, map_partitions
from spanwise.plans.scans import Timelines, following, running_sum, build_timelines

_TIEBREAK_CHARS = 64


@dataclass(frozen=True)
class TurnColumns:
    """Column names of a table with one row per turn."""

    conversation: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"


@dataclass(frozen=True)
class PartSize:
    """Part limits: at most ``turns`` turns, and under ``chars`` characters before the last turn."""

    turns: int = 1024
    chars: int = 1 << 22

    def __post_init__(self) -> None:
        if self.turns < 2 or self.chars < 1:
            raise ValueError("a part needs room for two turns and one character")


def assign_turn_positions(
    df: DataFrame, columns: TurnColumns, size: PartSize
) -> Timelines:
    """Select ``id``, ``turn``, ``role`` and ``text``, and add ``place``, ``part`` and ``is_last``.

    A null role or text is treated as empty. Null turn numbers sort first. Ties on turn number are
    broken by role, then by text prefix, then by a hash of the full text.
    """
    turns = df.select(
        col(columns.conversation).alias("id"),
        col(columns.turn).alias("turn"),
        text_or_empty(columns.role).alias("role"),
        text_or_empty(columns.text).alias("text"),
    )
    order_by = [
        F.col("turn"),
        F.col("role"),
        left("text", lit(_TIEBREAK_CHARS)),
        xxhash64("text"),
    ]
    min_turn_size = lit(math.ceil(size.chars / size.turns))
    turn_size = greatest(length("role").cast("long") + length("text"), min_turn_size)
    positioned_turns = build_timelines(
        turns.withColumn("room", turn_size), ["id"], order_by
    ).scan(
        place=running_sum(lit(1)),
        filled=running_sum(F.col("room")),
        more=following(lit(True)),
    )
    part_columns = {
        "part": expr(f"(filled - room) div {size.chars}"),
        "is_last": isnull("more"),
    }
    return positioned_turns.transform(
        lambda rows: rows.withColumns(part_columns).drop("room", "filled", "more")
    )


def aggregate_parts(
    positioned_turns: DataFrame, fields: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per part, with ordered ``turns`` structs of ``fields`` and any ``aggregates``."""
    sorted_turns = sort_array(
        collect_list(struct("place", struct(*fields).alias("fields")))
    )
    return positioned_turns.groupBy("id", "part").agg(
        F.max("is_last").alias("is_last"),
        sorted_turns["fields"].alias("turns"),
        *aggregates,
    )


def is_single_part() -> Column:
    """Return a predicate that is true for parts that contain an entire conversation."""
    return (F.col("part") == 0) & F.col("is_last")


def combine_parts(
    parts: DataFrame,
    id_col: str,
    totals: Sequence[str],
    digests: Mapping[str, str],
    joined: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the given columns of ``parts`` into one row per conversation.

    Columns in ``totals`` are summed and columns in ``joined`` are concatenated. Each column in
    ``digests`` becomes the SHA-256 of its non-null values, joined by the given separator. Hashing
    is order-dependent, so the parts of a long conversation are sorted and streamed through the
    hash one at a time.
    """
    parts = parts.select(
        col(id_col).alias("id"),
        "part",
        "is_last",
        *(F.col(name).cast("long") for name in totals),
        *joined,
        *digests,
    )
    hash_columns = (sha2(coalesce(name, lit("")), 256).alias(name) for name in digests)
    single_part_df = parts.filter(is_single_part()).select(
        "id", *totals, *joined, *hash_columns
    )
    sorted_parts = (
        parts.filter(~is_single_part())
        .repartition("id")
        .sortWithinPartitions("id", "part")
    )
    combine = partial(
        _combine_sorted_parts, totals=totals, joined=joined, digests=digests
    )
    multi_part_df = map_partitions(
        sorted_parts, combine, ", ".join(map(" ".join, single_part_df.dtypes))
    )
    return single_part_df.union(multi_part_df).withColumnRenamed("id", id_col)


class _IncrementalDigest:
    """Incrementally compute the SHA-256 of non-null texts joined by a separator."""

    def __init__(self, separator: str) -> None:
        self.state = hashlib.sha256()
        self._separator = separator
        self._before_next = ""

    def add(self, text: str | None) -> None:
        if text is not None:
            self.state.update((self._before_next + text).encode())
            self._before_next = self._separator


def _combine_sorted_parts(
    batches: Iterator[pa.RecordBatch],
    totals: Sequence[str],
    joined: Sequence[str],
    digests: Mapping[str, str],
) -> Iterator[Columns]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        (part,) = row.to_pylist()
        if part["part"] == 0:
            sums = dict.fromkeys(totals, 0)
            segments = {name: [] for name in joined}
            hashers = {
                name: _IncrementalDigest(separator)
                for name, separator in digests.items()
            }
        for name in totals:
            sums[name] += part[name] or 0
        for name in joined:
            segments[name].append(part[name])
        for name in digests:
            hashers[name].add(part[name])
        if part["is_last"]:
            values = [*sums.values(), *map("".join, segments.values())]
            values += [hasher.state.hexdigest() for hasher in hashers.values()]
            yield row["id"], *([value] for value in values)
