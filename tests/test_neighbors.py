from __future__ import annotations

from collections import Counter

import pytest

from spanwise.operators import neighbors
from tests import brute_force
from tests.support import (
    CLOSED_SPEC,
    HALF_OPEN_SPEC,
    bag,
    make_dirty_history,
    spans,
    table,
)

ROWS = brute_force.drop_null_bounds(make_dirty_history(9))
ROWS_BY_STATE = brute_force.group_by_state(ROWS)
NON_EMPTY_ROWS = {row for row in ROWS if row[2] < row[3]}


def prev_from(row):
    return min(
        (x[2] for x in NON_EMPTY_ROWS if x[:2] == row[:2] and x[3] == row[2]),
        default=None,
    )


def next_to(row):
    return max(
        (x[3] for x in NON_EMPTY_ROWS if x[:2] == row[:2] and x[2] == row[3]),
        default=None,
    )


@pytest.fixture
def history(spark):
    return table(spark, ROWS)


def test_separates_single_version_and_repeated_states(history):
    single_version_rows = Counter(
        group[0] for group in ROWS_BY_STATE if len(group) == 1
    )
    repeated_state_counts = Counter(
        (*group[0][:2], len(group)) for group in ROWS_BY_STATE if len(group) > 1
    )
    assert (
        bag(neighbors.find_single_version_states(history, HALF_OPEN_SPEC))
        == single_version_rows
    )
    assert (
        bag(neighbors.find_repeated_states(history, HALF_OPEN_SPEC))
        == repeated_state_counts
    )
    assert (
        bag(neighbors.repeated_state_rows(history, HALF_OPEN_SPEC))
        == Counter(ROWS) - single_version_rows
    )


def test_keeps_longest_version_per_start(history):
    longest = {row[:3]: row for group in ROWS_BY_STATE for row in group}
    assert bag(neighbors.keep_longest_per_start(history, HALF_OPEN_SPEC)) == Counter(
        longest.values()
    )


def test_neighbor_operators_handle_duplicate_rows(history, either_plan):
    expected = [
        (*row, prev_row and prev_row[3], next_row and next_row[2])
        for group in ROWS_BY_STATE
        for prev_row, row, next_row in zip(
            [None, *group], group, [*group[1:], None], strict=False
        )
    ]
    endpoints = Counter(row[:4] for row in expected if row[2:4] != row[4:])
    non_overlapped = Counter(
        row[:4] for row in expected if row[4] is None or row[2] >= row[4]
    )
    assert bag(neighbors.add_neighbor_bounds(history, HALF_OPEN_SPEC)) == Counter(
        expected
    )
    assert bag(neighbors.filter_run_endpoints(history, HALF_OPEN_SPEC)) == endpoints
    assert bag(neighbors.drop_overlapped(history, HALF_OPEN_SPEC)) == non_overlapped


def test_neighbor_joins_do_not_fan_out(history):
    assert bag(neighbors.link_previous(history, HALF_OPEN_SPEC)) == Counter(
        (*row, prev_from(row)) for row in ROWS
    )
    assert bag(neighbors.link_next(history, HALF_OPEN_SPEC)) == Counter(
        (*row, next_to(row)) for row in ROWS
    )
    assert bag(neighbors.extend_to_successor(history, HALF_OPEN_SPEC)) == Counter(
        (*row[:3], next_to(row) or row[3], next_to(row) is not None) for row in ROWS
    )
    assert bag(neighbors.find_isolated_versions(history, HALF_OPEN_SPEC)) == Counter(
        row for row in ROWS if prev_from(row) is None and next_to(row) is None
    )


def test_run_starts_and_ends_are_numbered_per_state(history, either_plan):
    expected = Counter(
        (*row, edge, number)
        for group in brute_force.group_by_state(NON_EMPTY_ROWS)
        for edge, link in (("start", prev_from), ("end", next_to))
        for number, row in enumerate(
            (row for row in group if link(row) is None), start=1
        )
    )
    assert bag(neighbors.number_runs(history, HALF_OPEN_SPEC)) == expected


def test_closed_ranges_use_offset_for_adjacency(spark):
    history = table(spark, spans("a1-4 a5-8 a9-9 a9-12"))
    assert bag(
        neighbors.link_next(history, CLOSED_SPEC).select("valid_to", "next_to")
    ) == Counter([(4, 8), (8, 12), (9, None), (12, None)])
    assert bag(neighbors.filter_run_endpoints(history, CLOSED_SPEC)) == Counter(
        spans("a1-4 a9-9 a9-12")
    )
    assert bag(neighbors.drop_overlapped(history, CLOSED_SPEC)) == Counter(
        spans("a1-4 a5-8 a9-9")
    )
