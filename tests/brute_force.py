"""Brute-force reference implementations of the operators on plain tuples."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from itertools import groupby, takewhile


def nulls_first(value: object) -> tuple:
    return (value is not None, value)


def usable(rows: Iterable[tuple]) -> set[tuple]:
    return {row for row in rows if None not in row[2:4] and row[2] <= row[3]}


def drop_null_bounds(rows: Iterable[tuple]) -> list[tuple]:
    return [row for row in rows if None not in row[2:4]]


def to_ranges(days: Iterable[int]) -> list[tuple[int, int]]:
    """Return the maximal closed ranges of consecutive days."""
    runs = groupby(enumerate(sorted(set(days))), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1]) for run in (list(pairs) for _, pairs in runs)]


def collapse_days_to_ranges(labelled_days: Iterable[tuple]) -> Counter:
    """Collapse ``(*label, day)`` tuples into closed ``(*label, start, end)`` ranges."""
    days = defaultdict(set)
    for *label, day in labelled_days:
        days[tuple(label)].add(day)
    return Counter((*label, *span) for label in days for span in to_ranges(days[label]))


def is_nested(inner: tuple, outer: tuple) -> bool:
    if inner[0] != outer[0] or inner[2] < outer[2] or inner[3] > outer[3]:
        return False
    return inner[2:] != outer[2:] or nulls_first(inner[1]) > nulls_first(outer[1])


def repair(
    rows: Iterable[tuple],
    offset: int = 1,
    only: Callable[[tuple, tuple], bool] = is_nested,
) -> Counter:
    rows, segments = usable(rows), Counter()
    for row in rows:
        days = set(range(row[2], row[3] + 1))
        for other in rows:
            if is_nested(other, row) and only(other, row):
                days -= set(range(other[2] - offset + 1, other[3] + offset))
        segments.update((*row[:2], *span) for span in to_ranges(days))
    return segments


def get_effective_rows(rows: Iterable[tuple]) -> dict[tuple[int, int], tuple]:
    """Return the effective row for each key and day."""
    by_precedence = sorted(
        usable(rows), key=lambda row: (row[2], -row[3], nulls_first(row[1]))
    )
    return {
        (row[0], day): row for row in by_precedence for day in range(row[2], row[3] + 1)
    }


def group_by_state(rows: Iterable[tuple]) -> list[list[tuple]]:
    rows_by_state = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[2:]):
        rows_by_state[row[:2]].append(row)
    return list(rows_by_state.values())


def find_runs(rows: Iterable[tuple], offset: int = 0) -> list[list[tuple]]:
    runs = []
    for group in group_by_state(rows):
        for index, row in enumerate(group):
            if all(row[2] > earlier[3] + offset for earlier in group[:index]):
                runs.append([])
            runs[-1].append(row)
    return runs


def merge(rows: Iterable[tuple], offset: int = 0) -> Counter:
    return Counter(
        (*run[0][:3], max(row[3] for row in run))
        for run in find_runs(set(rows), offset)
    )


def deduplicate_snapshots(
    snapshots: Iterable[tuple],
) -> dict[tuple[int, int], str | None]:
    """Return the highest-revision payload for each key and day, ordered by key and day.

    Ties are broken by the greatest payload.
    """
    ordered = sorted(
        snapshots, key=lambda row: (row[0], row[2], row[3], nulls_first(row[1]))
    )
    return {(key, day): data for key, data, day, _ in ordered}


def find_islands(snapshots: Iterable[tuple]) -> Counter:
    grouped = groupby(
        deduplicate_snapshots(snapshots).items(), lambda item: (item[0][0], item[1])
    )
    islands = ((state, [day for (_, day), _ in items]) for state, items in grouped)
    return Counter((*state, days[0], days[-1]) for state, days in islands)


def sequential_repair(
    rows: list[tuple], offset: int = 1
) -> tuple[list[tuple], int] | None:
    """Repair one key's rows in order, one pair at a time.

    Return the repaired rows and the number of fixes, or None if the iteration limit is reached.
    """
    repaired, fixes = [], 0
    for _ in range(300):
        if len(rows) < 2:
            return repaired + rows, fixes
        (key, data, start, end), successor, *tail = rows
        remainder = (key, data, successor[3] + offset, end)
        if start <= end and start == successor[2]:
            rows = [successor, remainder, *tail]
            fixes = fixes + 1
        elif start <= end and start < successor[2] and successor[3] <= end:
            rows = [(key, data, start, successor[2] - offset), successor, *tail]
            fixes = fixes + 1
            rows.insert(
                len(list(takewhile(lambda row: row[2] < remainder[2], rows))), remainder
            )
        else:
            repaired = repaired + rows[: start <= end]
            rows = rows[1:]
    return None
