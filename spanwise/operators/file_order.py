"""Reproduce the order-dependent repair of sequential tools, to assess migrating away from them.

These tools only compare each row with the next row in the file, so they miss conflicts in unsorted
files and some deeply nested ones, and on some inputs they never terminate. Use
``resolve_conflicts`` for actual repairs.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from spanwise.functions.columns import (
    any_null,
    col,
    cols,
    join_null_safe,
    require_absent_columns,
)
from spanwise.functions.instants import from_ticks, get_time_resolution, to_ticks
from spanwise.plans.scans import (
    following,
    max_before,
    previous,
    running_sum,
    build_timelines,
)
from spanwise.plans.scratch import materialize
from spanwise.plans.sweeps import SWEEP_RESULT, Step, sweep
from spanwise.spec import HistorySpec

NON_TERMINATING = "never_ends"

_INFINITE_LOOP = -1


def repair_in_file_order(
    df: DataFrame, spec: HistorySpec, file_col: str, line_col: str
) -> DataFrame:
    """Run a ``SequentialRepair`` and return its segments, each with its source line number."""
    return SequentialRepair(df, spec, file_col, line_col).pieces()


class SequentialRepair:
    """Repair closed intervals by comparing only consecutive rows with the same key.

    ``file_col`` and ``line_col`` identify and order the rows. A row with the same start as its
    successor is deferred until the successor ends, and a row that contains its successor is split
    around it. An inverted row or segment is dropped only when it is processed. Until then it still
    acts as a successor, and it is kept if it is the last of its key. Rows with a null bound are
    ignored.

    Splitting around an inverted segment can loop forever. Affected keys are not repaired: their
    rows are returned unchanged, with the ``NON_TERMINATING`` flag set.

    The algorithm is sequential only within a *conflict group*: consecutive rows of a key in which
    no row lies entirely after all earlier ones. Scans identify the groups, and only those with
    multiple rows are processed row by row.
    """

    def __init__(
        self, df: DataFrame, spec: HistorySpec, file_col: str, line_col: str
    ) -> None:
        require_absent_columns(df.columns, [NON_TERMINATING])
        dtype = spec.time_type(df)
        offset_ticks = spec.offset // get_time_resolution(dtype)
        if not offset_ticks:
            raise ValueError(
                "the repair in file order is defined for closed ranges only"
            )
        self._spec = spec
        self._file = file_col
        self._line = line_col
        self._key = [file_col, *spec.keys]
        self._dated = df.where(~any_null(cols(spec.bounds)))

        group_cols = [file_col, "__tangle"]
        group_window = Window.partitionBy(*cols(group_cols)).orderBy(col(line_col))
        is_first, is_last = (
            isnull(fn(col(line_col)).over(group_window)) for fn in (lag, lead)
        )
        segment = [
            to_ticks(spec.start, dtype),
            to_ticks(spec.end, dtype),
            col(line_col),
        ]
        should_keep = spec.holds_time | F.col("__ends_key")
        passthrough = when(should_keep, array(lit(0), *segment)).otherwise(lit([0]))
        sweep_df = sweep(
            _assign_conflict_groups(self._dated, spec, file_col, line_col),
            group_cols,
            [col(line_col)],
            [*segment, is_last, F.col("__ends_key")],
            _make_repair_step(offset_ticks),
            settled=when(is_first & is_last, passthrough),
        )
        self._steps = materialize(
            sweep_df.select(*cols([*self._key, line_col, "__block"]), SWEEP_RESULT)
        )
        non_terminating_df = self._steps.where(F.col(SWEEP_RESULT)[0] == _INFINITE_LOOP)
        self._endless = non_terminating_df.select(*cols(self._key)).distinct()

    def pieces(self) -> DataFrame:
        """Return the repaired segments with the input columns and the ``NON_TERMINATING`` flag."""
        return self._pieces_in_turn().drop("__turn")

    def numbered_pieces(self, number_col: str) -> DataFrame:
        """Return the segments with their 1-based position in the output file as ``number_col``."""
        segments_df = self._pieces_in_turn()
        output_order = [F.col("__turn")]
        timelines = build_timelines(
            segments_df, [self._file], output_order, source=self._steps, unique=True
        )
        return timelines.scan(**{number_col: running_sum(lit(1))}).rows.drop("__turn")

    def fix_log(self) -> DataFrame:
        """Count splits and deferrals as ``fixes`` for each block of consecutive rows of a key.

        A block is identified by its first line. Blocks without fixes and non-terminating keys are
        excluded.
        """
        first_line = F.min(col(self._line)).alias(self._line)
        blocks = self._steps.groupBy(*cols(self._key), "__block")
        blocks = blocks.agg(
            first_line, F.sum(F.col(SWEEP_RESULT)[0]).alias("fixes")
        ).drop("__block")
        return join_null_safe(
            blocks.where("fixes > 0"), self._endless, self._key, "left_anti"
        )

    def _pieces_in_turn(self) -> DataFrame:
        spec = self._spec
        file_col = self._file
        line_col = self._line
        step_result = F.col(SWEEP_RESULT)
        index = F.col("__at")
        dtype = spec.time_type(self._dated)
        segments_df = (
            self._steps.where(size(step_result) > 1)
            .withColumn(
                "__at", explode(sequence(lit(1), size(step_result) - 1, lit(3)))
            )
            .select(
                col(file_col),
                from_ticks(step_result[index], dtype).alias(spec.valid_from),
                from_ticks(step_result[index + 1], dtype).alias(spec.valid_to),
                step_result[index + 2].alias(line_col),
                array(col(line_col), index).alias("__turn"),
            )
            .join(self._dated.drop(*spec.bounds), [file_col, line_col])
        )
        unrepaired_df = join_null_safe(
            self._dated, self._endless, self._key, "left_semi"
        )
        unrepaired_df = unrepaired_df.withColumns(
            {NON_TERMINATING: lit(True), "__turn": array(col(line_col))}
        )
        repaired_df = join_null_safe(segments_df, self._endless, self._key, "left_anti")
        return unrepaired_df.unionByName(
            repaired_df.withColumn(NON_TERMINATING, lit(False))
        )


def _make_repair_step(offset_ticks: int) -> Callable[[], Step]:
    """Return a factory for the stateful step function that repairs a conflict group.

    Each step returns its fix count followed by the start, end and line of each finalized segment,
    or ``[_INFINITE_LOOP]`` once a cycle is detected.
    """

    def create_step() -> Step:
        # A queue of segments whose order is known, and a heap of remainders that sort after them.
        queue: deque[tuple[int, int, int]] = deque()
        remainder_heap: list[tuple[int, int, tuple[int, int, int]]] = []
        lifo_counter = count(0, -1)
        # Only an inverted successor can extend a segment, so every cycle must revisit one.
        seen_pairs, cycle_detected = set(), False

        def enqueue_remainder(remainder: tuple[int, int, int]) -> None:
            index = next(
                (i for i, segment in enumerate(queue) if segment[0] >= remainder[0]),
                None,
            )
            if index is None:
                heapq.heappush(
                    remainder_heap, (remainder[0], next(lifo_counter), remainder)
                )
            else:
                queue.insert(index, remainder)

        def process_row(
            start: int, end: int, line: int, ends_group: bool, ends_key: bool
        ) -> list[int]:
            nonlocal cycle_detected
            if cycle_detected:
                return [_INFINITE_LOOP]
            while remainder_heap and remainder_heap[0][0] <= start:
                queue.append(heapq.heappop(remainder_heap)[-1])
            queue.append((start, end, line))

            fix_count, finalized = 0, []
            while len(queue) > 1 or (ends_group and remainder_heap):
                if len(queue) == 1:
                    queue.append(heapq.heappop(remainder_heap)[-1])
                curr_start, curr_end, source_line = current = queue.popleft()
                next_start, next_end, _ = queue[0]
                has_conflict = curr_start == next_start or (
                    curr_start < next_start and next_end <= curr_end
                )
                if curr_start > curr_end or not has_conflict:
                    finalized += current if curr_start <= curr_end else ()
                    continue
                if next_start > next_end:
                    if cycle_detected := (current, queue[0]) in seen_pairs:
                        return [_INFINITE_LOOP]
                    seen_pairs.add((current, queue[0]))
                fix_count += 1
                if curr_start == next_start:
                    queue.insert(1, (next_end + offset_ticks, curr_end, source_line))
                else:
                    queue.appendleft(
                        (curr_start, next_start - offset_ticks, source_line)
                    )
                    enqueue_remainder((next_end + offset_ticks, curr_end, source_line))
            if ends_group and (ends_key or queue[0][0] <= queue[0][1]):
                finalized += queue[0]
            return [fix_count, *finalized]

        return process_row

    return create_step


def _assign_conflict_groups(
    df: DataFrame, spec: HistorySpec, file_col: str, line_col: str
) -> DataFrame:
    key = struct(*cols(spec.keys))
    block = F.col("__block")
    lower_bound = struct(block, least(spec.start, spec.end).alias("at"))
    exclusive_end = struct(
        block, spec.after(df, greatest(spec.start, spec.end)).alias("at")
    )
    starts_group = ~(lower_bound < F.col("__clear_from")).eqNullSafe(True)
    ends_key = ~key.eqNullSafe(F.col("__key_after"))
    return (
        build_timelines(
            df.select(*cols([file_col, line_col, *spec.roles])),
            [file_col],
            [col(line_col)],
            unique=True,
        )
        .scan(__key_before=previous(key), __key_after=following(key))
        .scan(__block=running_sum((~key.eqNullSafe(F.col("__key_before"))).cast("int")))
        .scan(__clear_from=max_before(exclusive_end))
        .scan(__tangle=running_sum(starts_group.cast("int")))
        .rows.withColumn("__ends_key", ends_key)
        .select(
            *cols(
                [file_col, line_col, *spec.roles, "__block", "__tangle", "__ends_key"]
            )
        )
    )
