from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, expr

from spanwise.operators import snapshots
from spanwise.operators.repair import resolve_conflicts
from tests import brute_force
from tests.support import (
    CLOSED_SPEC,
    SNAPSHOT_SPEC,
    OPEN_END_DAY,
    SNAPSHOTS_SCHEMA,
    bag,
    make_dirty_snapshots,
    spans,
    table,
)

ROWS = make_dirty_snapshots(1)
DEDUPLICATED_SNAPSHOTS = brute_force.deduplicate_snapshots(ROWS)
SNAPSHOT_DAYS = sorted({day for _, day in DEDUPLICATED_SNAPSHOTS})


@pytest.fixture
def dumps(spark):
    return table(spark, ROWS, SNAPSHOTS_SCHEMA)


def daily(spark, payloads):
    return table(
        spark,
        [(1, data, day, 0) for day, data in enumerate(payloads, 1)],
        SNAPSHOTS_SCHEMA,
    )


def test_envelopes_lose_repeated_reverts_that_history_preserves(spark):
    snapshots_df = daily(spark, "ababa")
    envelopes = snapshots.snapshot_envelopes(snapshots_df, SNAPSHOT_SPEC)
    assert bag(envelopes) == Counter(spans("a1-5 b2-4"))
    assert bag(resolve_conflicts(envelopes, CLOSED_SPEC)) == Counter(
        spans("a1-1 b2-4 a5-5")
    )
    assert bag(snapshots.snapshots_to_history(snapshots_df, SNAPSHOT_SPEC)) == Counter(
        spans("a1-1 b2-2 a3-3 b4-4 a5-5")
    )
    assert bag(snapshots.find_reverted_states(snapshots_df, SNAPSHOT_SPEC)) == Counter(
        [(1, "a", 3, 2, 3), (1, "b", 2, 3, 4)]
    )


def test_history_has_one_row_per_island(dumps, either_plan):
    assert bag(
        snapshots.snapshots_to_history(dumps, SNAPSHOT_SPEC)
    ) == brute_force.find_islands(ROWS)


def test_polls_produce_history_without_gaps(dumps, either_plan):
    polls = dumps.withColumn("day", col("day").cast("timestamp_ntz"))
    history = snapshots.polls_to_history(polls, SNAPSHOT_SPEC)
    date_casts = {name: col(name).cast("date") for name in ("valid_from", "valid_to")}
    expected = Counter(
        (key, data, start, next_row[2] if next_row[0] == key else None)
        + (sum((key, day) in DEDUPLICATED_SNAPSHOTS for day in range(start, end + 1)),)
        for (key, data, start, end), next_row in pairwise(
            [*brute_force.find_islands(ROWS), (None,)]
        )
    )
    assert bag(history.withColumns(date_casts)) == expected


def test_key_missing_from_snapshot_closes_period(dumps):
    next_snapshot_day = dict(pairwise([*SNAPSHOT_DAYS, OPEN_END_DAY]))
    periods = [
        (key, data, day, next_snapshot_day[day])
        for (key, day), data in DEDUPLICATED_SNAPSHOTS.items()
    ]
    assert bag(
        snapshots.build_history_with_deletions(dumps, SNAPSHOT_SPEC)
    ) == brute_force.merge(periods)


def test_replaying_change_feed_reconstructs_each_snapshot(dumps):
    feed = bag(snapshots.build_change_feed(dumps, SNAPSHOT_SPEC))
    state = {}
    assert {row[1] for row in feed} <= set(SNAPSHOT_DAYS)
    for snapshot_day in SNAPSHOT_DAYS:
        for key, _, change_type, data in (
            row for row in feed.elements() if row[1] == snapshot_day
        ):
            assert (key in state) == (change_type != "insert")
            assert (state.pop(key, "absent") == data) == (change_type == "delete")
            if change_type != "delete":
                state[key] = data
        assert state == {
            key: data
            for (key, day), data in DEDUPLICATED_SNAPSHOTS.items()
            if day == snapshot_day
        }


def test_builds_separate_history_per_column(spark):
    snapshots_df = daily(spark, ["a", "a", None, None, "a"]).withColumn(
        "size", expr("day(day) div 4")
    )
    assert bag(
        snapshots.build_column_histories(snapshots_df, SNAPSHOT_SPEC)
    ) == Counter(
        [
            (1, "data", "a", 1, 2),
            (1, "data", None, 3, 4),
            (1, "data", "a", 5, 5),
            (1, "size", "0", 1, 3),
            (1, "size", "1", 4, 5),
        ]
    )
