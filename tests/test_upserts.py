"""Tests that incremental upserts into a history match the batch result and rewrite few rows."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest

from spanwise import HistorySpec
from spanwise.operators import upserts
from tests import brute_force
from tests.support import (
    SNAPSHOT_SPEC,
    HALF_OPEN_SPEC,
    SNAPSHOTS_SCHEMA,
    bag,
    make_dirty_history,
    spans,
    table,
)


def test_incremental_merge_updates_only_overlapping_or_adjacent_periods(
    spark, either_plan
):
    existing = table(spark, spans("_1-5 _8-10 _20-30 _50-60 b1-2"))
    incoming = table(spark, spans("_5-8 _22-23 _40-41 c1-2 b2-2"))
    old, new = upserts.merge_incrementally(existing, incoming, HALF_OPEN_SPEC)
    assert bag(old) == Counter(spans("_1-5 _8-10 _20-30"))
    assert bag(new) == Counter(
        [
            (1, None, 1, 10, "extended"),
            (1, None, 20, 30, "kept"),
            (1, None, 40, 41, "inserted"),
            (1, "c", 1, 2, "inserted"),
        ]
    )


@pytest.mark.parametrize("offset", [1, 3])
def test_incremental_repair_updates_only_periods_near_incoming_rows(spark, offset):
    initial_rows = make_dirty_history(21, hot_rows=300, days=3000)
    incoming = [row for row in make_dirty_history(22) if row[0] and row[3] in (5, 14)]
    incoming += spans("n1500-1510 m1503-1503", 0)
    existing = brute_force.repair(initial_rows, offset)

    input_dfs = (
        table(spark, rows)
        for rows in (existing.elements(), initial_rows + incoming, incoming)
    )
    spec = HistorySpec("id", offset=timedelta(days=offset))
    old, new = map(bag, upserts.repair_incrementally(*input_dfs, spec))
    assert existing - old + new == brute_force.repair(initial_rows + incoming, offset)
    assert old.total() < existing.total() / 2


def test_in_order_snapshots_do_not_require_earlier_snapshots(spark):
    history = table(spark, spans("a1-3 b4-9", 1) + spans("a1-9", 2) + spans("a1-9", 3))
    incoming = table(
        spark, [(1, "b", 10, 0), (2, "c", 10, 0), (4, "a", 10, 0)], SNAPSHOTS_SCHEMA
    )
    old, new = upserts.backfill_history(history, incoming, incoming, SNAPSHOT_SPEC)
    assert bag(old) == Counter(spans("b4-9", 1) + spans("a1-9", 2))
    assert bag(new) == Counter(
        spans("b4-10", 1) + spans("a1-9 c10-10", 2) + spans("a10-10", 4)
    )
