"""Tests for operators that use effective rows: flattening, joins, corrections and reports."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from spanwise import HistorySpec
from spanwise.operators import in_force, joins, reports
from tests import brute_force
from tests.support import (
    CLOSED_SPEC,
    BASE_DATE,
    HISTORY_SCHEMA,
    bag,
    make_dirty_history,
    on,
    spans,
    table,
)

ROWS = make_dirty_history(10)
EFFECTIVE_ROWS = brute_force.get_effective_rows(ROWS)

CORRECTIONS_SCHEMA = (
    f"{HISTORY_SCHEMA}, change_kind string, recorded_at bigint, correction_id bigint"
)
PRICES = [
    ("a", 3, 5, 200),
    ("a", 2, 40, 45),
    ("a", 4, 210, 300),
    ("b", 0, 20, 9),
    ("z", 9, 0, 999),
]


@pytest.fixture
def history(spark):
    return table(spark, ROWS)


@pytest.fixture
def prices(spark):
    return table(spark, PRICES, "data string, fee int, valid_from date, valid_to date")


def make_dirty_corrections():
    rng = random.Random(1)
    change_kinds = ["set", "set", "set", "erase", "SET", None]
    rows = make_dirty_history(11, hot_rows=120)
    corrections = [
        (*row, rng.choice(change_kinds), rng.randrange(90), n)
        for n, row in enumerate(rows)
    ]
    return corrections + corrections[:30]


def sort_valid_corrections(corrections):
    valid = (
        row for row in brute_force.usable(corrections) if row[4] in ("set", "erase")
    )
    return sorted(valid, key=lambda row: row[5:])


def get_lowest_fee(data, day):
    return min(
        (
            fee
            for item, fee, start, end in PRICES
            if item == data and start <= day <= end
        ),
        default=None,
    )


def test_flatten_history_returns_one_state_per_day(history, either_plan):
    expected = brute_force.collapse_days_to_ranges(
        (key, row[1], day) for (key, day), row in EFFECTIVE_ROWS.items()
    )
    assert bag(in_force.flatten_history(history, CLOSED_SPEC)) == expected


def test_as_of_and_month_end_snapshots_return_effective_rows(history):
    assert bag(in_force.history_as_of(history, CLOSED_SPEC, on(12))) == Counter(
        row for (_, day), row in EFFECTIVE_ROWS.items() if day == 12
    )
    assert bag(
        in_force.build_month_end_snapshots(history, CLOSED_SPEC, on(20), on(200))
    ) == Counter(
        (key, day, row[1])
        for (key, day), row in EFFECTIVE_ROWS.items()
        if 20 <= day <= 200 and on(day + 1).day == 1
    )


def test_point_in_time_join_returns_state_at_event_time(spark, history, either_plan):
    facts = [
        (key, day)
        for key in (0, 1, 2, 99, None)
        for day in (*range(0, 420, 3), None, 3)
    ]
    facts_df = table(spark, facts, "id bigint, at date")
    joined = joins.point_in_time_join(facts_df, "at", history, CLOSED_SPEC)
    assert bag(joined) == Counter(
        (*fact, *EFFECTIVE_ROWS.get(fact, (None,) * 3)[1:3]) for fact in facts
    )


def test_facts_adjacent_to_nested_range_match_enclosing_range(spark):
    facts_df = table(spark, [(1, 14), (1, 16)], "id bigint, at date")
    weekly_spec = HistorySpec("id", offset=timedelta(days=7))
    joined = joins.point_in_time_join(
        facts_df, "at", table(spark, spans("a1-29 b15-15")), weekly_spec
    )
    assert bag(joined) == Counter([(1, 14, "a", 1), (1, 16, "a", 1)])


def test_align_histories_splits_on_changes_in_either_input(spark, history, either_plan):
    right_rows = make_dirty_history(12)
    right_effective = brute_force.get_effective_rows(right_rows)
    right_df = table(spark, right_rows).withColumnRenamed("data", "more")
    null_row = (None, None)
    expected = brute_force.collapse_days_to_ranges(
        (
            key_day[0],
            EFFECTIVE_ROWS.get(key_day, null_row)[1],
            right_effective.get(key_day, null_row)[1],
        )
        + (key_day in EFFECTIVE_ROWS, key_day in right_effective, key_day[1])
        for key_day in {*EFFECTIVE_ROWS, *right_effective}
    )
    assert bag(joins.align_histories(history, right_df, CLOSED_SPEC)) == expected
    with pytest.raises(ValueError, match="rename"):
        joins.align_histories(history, history, CLOSED_SPEC)


def test_time_in_state_counts_each_instant_once(history):
    days_by_state = Counter(row[:2] for row in EFFECTIVE_ROWS.values())
    days_by_key = Counter(key for key, _ in EFFECTIVE_ROWS)
    assert bag(reports.compute_time_in_state(history, CLOSED_SPEC, "data")) == Counter(
        (*state, n * 86_400_000, n / days_by_key[state[0]])
        for state, n in days_by_state.items()
    )


def test_daily_counts_and_totals(history):
    with_amounts = history.withColumn("amount", when(col("id") > 15, col("id")))
    keys_by_day_and_state = defaultdict(list)
    for (key, day), row in EFFECTIVE_ROWS.items():
        keys_by_day_and_state[day, row[1]].append(key)
    counts = reports.count_daily_states(
        with_amounts, CLOSED_SPEC, "data", "amount", on(5), on(60)
    )
    assert bag(counts) == Counter(
        (day, data, len(keys), sum(key for key in keys if key > 15) or None)
        for (day, data), keys in keys_by_day_and_state.items()
        if 5 <= day <= 60
    )


def test_each_day_is_billed_at_its_lowest_price(history, prices):
    fees = defaultdict(list)
    for (_, day), row in EFFECTIVE_ROWS.items():
        if 3 <= day <= 250:
            fees[(on(day).replace(day=1) - BASE_DATE).days, row[1]].append(
                get_lowest_fee(row[1], day)
            )
    billed = reports.compute_prorated_fees(
        history, prices, CLOSED_SPEC, "data", "fee", on(3), on(250)
    )
    assert bag(billed) == Counter(
        (*group, len(daily_fees), daily_fees.count(None), sum(filter(None, daily_fees)))
        for group, daily_fees in fees.items()
    )


def test_finds_periods_without_matching_parent_row(history, prices):
    assert bag(
        reports.find_unmatched_periods(history, prices, CLOSED_SPEC, "data")
    ) == brute_force.collapse_days_to_ranges(
        (key, row[1], day)
        for (key, day), row in EFFECTIVE_ROWS.items()
        if row[1] is not None and get_lowest_fee(row[1], day) is None
    )
