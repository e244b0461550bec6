from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import hypothesis
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spanwise import HistorySpec
from spanwise.operators import repair
from spanwise.plans import overlay
from spanwise.plans.slices import SLICE_ROWS_SETTING
from tests import brute_force
from tests.support import (
    CLOSED_SPEC,
    HALF_OPEN_SPEC,
    OPEN_END_DAY,
    bag,
    make_dirty_history,
    settings,
    spans,
    table,
)

# Key 1 has two adjacent periods nested in a third; key 2 has three periods nested in one another.
REVERT_ROWS = spans("a1-25 c11-15 b16-20", 1) + spans("a26-50 b31-45 c36-40", 2)
REPAIRED_REVERT_ROWS = spans("a1-10 c11-15 b16-20 a21-25", 1) + spans(
    "a26-30 b31-35 c36-40 b41-45 a46-50", 2
)

EDGE_CASES = {
    "single row": ("a1-1", "a1-1"),
    "partial overlap": ("a1-10 b5-15", "a1-10 b5-15"),
    "same start, longer first": ("a1-10 b1-5", "b1-5 a6-10"),
    "same start, shorter first": ("a1-5 b1-10", "a1-5 b6-10"),
    "one-day pieces": ("a1-3 b2-2", "a1-1 b2-2 a3-3"),
    "inverted first row": ("a10-5 b12-20", "b12-20"),
    "inverted last row": ("a1-5 b20-10", "a1-5"),
    "shared end": ("a1-10 b5-10", "a1-4 b5-10"),
    "equal ranges": ("a1-10 b1-10 _1-10", "b1-10"),
    "nesting behind a cut": ("a1-6 x2-2 b3-5 c4-4", "a1-1 x2-2 b3-3 c4-4 b5-5 a6-6"),
    "crossing inner rows": ("a1-30 b5-15 c10-20", "a1-4 b5-15 c10-20 a21-30"),
    "wholly covered": ("a1-10 b1-5 c6-10", "b1-5 c6-10"),
    "same payload inside": ("a1-10 a4-5", "a1-3 a4-5 a6-10"),
    "equal pieces of two rows": (
        "a1-6 a3-9 x3-3 y6-6",
        "a1-2 x3-3 a4-5 a4-5 y6-6 a7-9",
    ),
    "open ends": (
        f"a1-{OPEN_END_DAY} b5-{OPEN_END_DAY} c7-8",
        f"a1-4 b5-6 c7-8 b9-{OPEN_END_DAY}",
    ),
}


@pytest.fixture(scope="module")
def repaired_cases(spark):
    rows = [
        row
        for key, (case, _) in enumerate(EDGE_CASES.values())
        for row in spans(case, key)
    ]
    return bag(repair.resolve_conflicts(table(spark, rows), CLOSED_SPEC))


@pytest.mark.parametrize("case", EDGE_CASES)
def test_edge_case(repaired_cases, case):
    key = list(EDGE_CASES).index(case)
    actual = Counter(row for row in repaired_cases.elements() if row[0] == key)
    assert actual == Counter(spans(EDGE_CASES[case][1], key))


def test_reverted_states_are_split_and_counted(spark):
    history = table(spark, REVERT_ROWS)
    assert bag(repair.resolve_conflicts(history, CLOSED_SPEC)) == Counter(
        REPAIRED_REVERT_ROWS
    )
    assert bag(repair.conflict_report(history, CLOSED_SPEC)) == Counter(
        [(1, 2, 3), (2, 2, 3)]
    )
    assert bag(repair.repair_summary(history, CLOSED_SPEC)) == Counter([(4, 6, 2)])


@pytest.mark.parametrize("offset", [1, 7])
def test_repair_matches_brute_force(spark, either_plan, offset):
    rows = make_dirty_history(offset)
    spec = HistorySpec("id", offset=timedelta(days=offset))
    repaired = repair.resolve_conflicts(table(spark, rows), spec)
    assert bag(repaired) == brute_force.repair(rows, offset)


def test_repairs_deeply_nested_and_staggered_periods(spark, either_plan):
    nested = [(1, "ab"[i % 2], i, 700 - i) for i in range(300)]
    staggered = [(2, "s", 2 * i, 2 * i + 301) for i in range(150)] + spans(
        "x333-340", 2
    )
    repaired = repair.resolve_conflicts(table(spark, nested + staggered), CLOSED_SPEC)
    assert bag(repaired) == brute_force.repair(nested + staggered)


ROW_STRATEGY = st.tuples(
    st.integers(0, 9),
    st.sampled_from(["a", "b", None]),
    st.integers(0, 20),
    st.integers(0, 20),
)


@hypothesis.settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(ROW_STRATEGY, min_size=60, max_size=120))
def test_repair_preserves_date_coverage_per_key(spark, rows):
    repaired = bag(repair.resolve_conflicts(table(spark, rows), CLOSED_SPEC))
    assert (
        brute_force.get_effective_rows(repaired).keys()
        == brute_force.get_effective_rows(rows).keys()
    )
    assert repaired == brute_force.repair(rows)


def test_half_open_periods_are_split_without_offset(spark):
    history = table(spark, spans("a1-10 b3-5 c5-10 d7-7"))
    assert bag(repair.resolve_conflicts(history, HALF_OPEN_SPEC)) == Counter(
        spans("a1-3 b3-5 c5-10")
    )


def test_offset_with_hours_ignores_daylight_saving(spark):
    # The second split point falls in the daylight saving gap of the session time zone.
    start = datetime(2021, 3, 1)
    end = datetime(2021, 5, 1)
    inner = (1, "b", datetime(2021, 3, 20, 6), datetime(2021, 3, 24, 22, 30))
    schema = "id int, data string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    history = table(spark, [(1, "a", start, end), inner], schema)
    spec = HistorySpec("id", offset=timedelta(days=3, hours=4))
    assert bag(repair.resolve_conflicts(history, spec)) == Counter(
        [
            (1, "a", start, datetime(2021, 3, 17, 2)),
            inner,
            (1, "a", datetime(2021, 3, 28, 2, 30), end),
        ]
    )


def test_composite_null_keys_and_special_column_names(spark, either_plan):
    rows = make_dirty_history(3)
    schema = "`to.day` date, `the key` bigint, part int, `x``y` string, `from` date"
    history = table(
        spark, [(end, key, None, data, start) for key, data, start, end in rows], schema
    )
    repaired = repair.resolve_conflicts(
        history, HistorySpec(["the key", "part"], "from", "to.day")
    )
    assert repaired.columns == history.columns
    expected = brute_force.repair(rows).elements()
    assert bag(repaired) == Counter(
        (end, key, None, data, start) for key, data, start, end in expected
    )


def test_history_without_payload(spark):
    history = table(spark, spans("a1-9 b1-9 c1-3")).drop("data")
    assert bag(repair.resolve_conflicts(history, CLOSED_SPEC)) == Counter(
        [(1, 1, 3), (1, 4, 9)]
    )
    assert bag(repair.defer_same_start(history, CLOSED_SPEC)) == Counter(
        [(1, 1, 3), (1, 4, 9)]
    )
    assert bag(repair.fix_counts(history, CLOSED_SPEC)) == Counter([(1, 1, 3)])


def test_empty_history(spark):
    assert not bag(repair.resolve_conflicts(table(spark, []), CLOSED_SPEC))
    assert bag(repair.repair_summary(table(spark, []), CLOSED_SPEC)) == Counter(
        [(0, 0, 0)]
    )


def test_split_containing_skips_rows_with_same_start(spark, either_plan):
    rows = make_dirty_history(4)
    expected = brute_force.repair(rows, only=lambda inner, outer: inner[2] > outer[2])
    assert bag(repair.split_containing(table(spark, rows), CLOSED_SPEC)) == expected


def test_defer_same_start_only_trims_rows_with_same_start(spark, either_plan):
    rows = make_dirty_history(5) + [
        (0, "ab"[end % 2], 7, end // 2) for end in range(140)
    ]
    expected = brute_force.repair(rows, only=lambda inner, outer: inner[2] == outer[2])
    assert bag(repair.defer_same_start(table(spark, rows), CLOSED_SPEC)) == expected


def test_fix_counts_count_each_nested_row_once(spark, either_plan):
    rows = make_dirty_history(6)
    distinct = brute_force.usable(rows)
    fixes = Counter(
        i[0] for i in distinct if any(brute_force.is_nested(i, o) for o in distinct)
    )
    expected = [
        (key, fixes[key], n) for key, n in Counter(row[0] for row in rows).items()
    ]
    assert bag(repair.fix_counts(table(spark, rows), CLOSED_SPEC)) == Counter(expected)


def test_invalid_arguments_fail_fast(spark):
    history = table(spark, REVERT_ROWS)
    with pytest.raises(ValueError, match="missing columns"):
        repair.resolve_conflicts(history, HistorySpec("ID"))
    with pytest.raises(ValueError, match="negative"):
        HistorySpec("id", offset=timedelta(days=-1))
    with pytest.raises(ValueError, match="one role"):
        HistorySpec("id", "day", "day")
    with pytest.raises(ValueError, match="whole number of days"):
        repair.resolve_conflicts(history, HistorySpec("id", offset=timedelta(hours=4)))
    with pytest.raises(TypeError, match="date or timestamp"):
        repair.resolve_conflicts(history, HistorySpec("id", "data", "valid_to"))
    with pytest.raises(TypeError, match="maps"):
        repair.resolve_conflicts(
            history.selectExpr("*", "map(1, 2) AS tags"), CLOSED_SPEC
        )


@pytest.mark.parametrize("offset", [1, 3])
def test_repairs_long_overlapping_periods_with_sparse_nesting(
    spark, tiny_slices, offset
):
    rows = [(key, "a", 2 * i, 2 * i + 300) for i in range(140) for key in (0, 1, None)]
    rows += spans("x150-151 y400-420 z3-330 b200-500 a200-500 _260-560", 0) + spans(
        "a1-9 b2-3", 2
    )
    spec = HistorySpec("id", offset=timedelta(days=offset))
    repaired = repair.resolve_conflicts(table(spark, rows), spec)
    assert bag(repaired) == brute_force.repair(rows, offset)


def make_overlapping_timelines(depth: int) -> dict[str, list[tuple[int, int]]]:
    """Build named timelines in which about ``depth`` long periods overlap at once."""
    rng = random.Random(depth)
    staggered = [(i, i + depth) for i in range(depth)]
    return {
        "stairs": staggered,
        "stairs around one row": [*staggered, (depth, depth)],
        "stairs in one row": [*staggered, (-5, 2 * depth + 5)],
        "stairs in two rows": [
            *staggered,
            (-5, 2 * depth + 5),
            (depth // 3, 3 * depth),
        ],
        "noisy stairs": [
            (start + rng.randrange(9), end + rng.randrange(9))
            for start, end in staggered
        ],
        "stairs in stairs": [
            *staggered[::2],
            *((start, end + depth // 2) for start, end in staggered[1::2]),
        ],
        "stairs on a chain": [
            *staggered,
            *((day, day + 2) for day in range(0, 2 * depth, 3)),
        ],
        "random": [
            sorted(rng.choices(range(2 * depth), k=2)) for _ in range(2 * depth)
        ],
        "shared bounds": [
            *((0, end) for _, end in staggered),
            *((start, 3 * depth) for start, _ in staggered),
        ],
    }


@pytest.fixture(params=["sliced", "uncut"])
def either_crowded_plan(request, monkeypatch):
    """Lower thresholds so a key with 100 overlapping rows is sliced, or is high-overlap but unsliced."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")
    else:
        monkeypatch.setattr(overlay, "_UNCUT_CROWD", 16)


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_high_overlap_key_with_timestamps_and_special_column_names(
    spark, monkeypatch, kind
):
    add_hours = f"timestampadd(HOUR, {{}}, {kind} '2021-03-20 00:00:00')".format
    rows = [(None, *span) for span in make_overlapping_timelines(300)["random"]] + [
        (None, 9, 69_939_000)
    ]
    history = table(spark, rows, "k int, a int, b int").selectExpr(
        "k", add_hours("a"), add_hours("b")
    )
    spec = HistorySpec.half_open("the.key", "from", "x`y")
    expected = bag(repair.resolve_conflicts(history.toDF(*spec.roles), spec))
    with settings(spark, {SLICE_ROWS_SETTING: "200"}):
        assert (
            bag(repair.resolve_conflicts(history.toDF(*spec.roles), spec)) == expected
        )
    monkeypatch.setattr(overlay, "_UNCUT_CROWD", 16)
    assert bag(repair.resolve_conflicts(history.toDF(*spec.roles), spec)) == expected


def test_high_overlap_key_below_slice_threshold_skips_overlay(spark, monkeypatch):
    depth, overlaid_keys = 6000, []
    short_periods = [(day, day + 2) for day in range(0, 2 * depth, 3)]
    rows = [(0, "a", i, i + depth) for i in range(depth)] + [
        (0, "b", *period) for period in short_periods
    ]
    disjoint_rows = [(1, "b", *period) for period in short_periods]

    def spy_on_zoom(ranges, *args, original=overlay._zoom):
        overlaid_keys.extend(key for (key,) in ranges.select("id").distinct().collect())
        return original(ranges, *args)

    monkeypatch.setattr(overlay, "_zoom", spy_on_zoom)
    repaired = repair.resolve_conflicts(table(spark, rows + disjoint_rows), CLOSED_SPEC)
    assert overlaid_keys == [1]

    # A long period keeps only the days where it partially overlaps a short period at either end.
    leading_rows = [(0, "a", day, day + 2 - day % 3) for day in range(depth) if day % 3]
    trailing_rows = [
        (0, "a", day - day % 3, day) for day in range(depth, 2 * depth) if day % 3 < 2
    ]
    assert bag(repaired) == Counter(
        leading_rows + trailing_rows + rows[depth:] + disjoint_rows
    )
