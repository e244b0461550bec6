"""Tests that results are unchanged by stage retries."""

from __future__ import annotations

import pytest

from spanwise import resolve_conflicts
from spanwise.plans import overlay
from tests import brute_force
from tests.lost_executors import losing_shuffle_output
from tests.support import CLOSED_SPEC, bag, make_dirty_history, table


@pytest.mark.parametrize("plan", ["sliced", "crowded without cuts"])
def test_repair_recovers_from_lost_shuffle_output(spark, request, monkeypatch, plan):
    if plan == "sliced":
        request.getfixturevalue("tiny_slices")
    else:
        monkeypatch.setattr(overlay, "_UNCUT_CROWD", 32)
    rows = make_dirty_history(8) + [
        (100, "a", day, day + 90 - day % 7) for day in range(100)
    ]
    with losing_shuffle_output(spark):
        actual = bag(
            resolve_conflicts(
                table(spark, rows).repartition(24, "valid_to"), CLOSED_SPEC
            )
        )
    assert actual == brute_force.repair(rows, 1)
