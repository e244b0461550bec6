"""Tests that operators behave consistently across time types and closed or half-open ranges."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from spanwise import HistorySpec
from spanwise.functions.instants import from_ticks, get_time_resolution, to_ticks
from spanwise.operators import audit, chains, in_force, joins, merge, repair, reports
from tests.support import CLOSED_SPEC, bag, make_dirty_history, table

# Day numbers map to time steps from this epoch offset, so hourly steps cross a DST transition.
EPOCH_OFFSET = timedelta(days=18_025)

CONVENTIONS = {
    "half-open days": (DateType(), timedelta(days=1), True),
    "closed zoned hours": (TimestampType(), timedelta(hours=1), False),
    "half-open milliseconds": (TimestampNTZType(), timedelta(milliseconds=1), True),
}


def align_with_part_of_itself(history, spec):
    subset = history.where("data = 'b'").withColumnRenamed("data", "more")
    return joins.align_histories(history, subset, spec)


def residual_overlaps(history, spec):
    return audit.find_residual_overlaps(history, spec).toDF(
        *spec.roles, "payload_count"
    )


def unmatched_periods(history, spec):
    return reports.find_unmatched_periods(
        history, history.where("id = 3").drop("id"), spec, "data"
    )


OPERATORS = [
    repair.resolve_conflicts,
    repair.defer_same_start,
    repair.fix_counts,
    merge.merge_adjacent,
    in_force.flatten_history,
    chains.nesting_depth,
    align_with_part_of_itself,
    residual_overlaps,
    unmatched_periods,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_results_match_across_conventions(spark, operator):
    history = table(spark, make_dirty_history(23)).where(CLOSED_SPEC.holds_time)
    expected = bag(operator(history, CLOSED_SPEC))
    for name, (dtype, step, half_open) in CONVENTIONS.items():
        origin, step_ticks = EPOCH_OFFSET // get_time_resolution(
            dtype
        ), step // get_time_resolution(dtype)
        bound_offsets = {"valid_from": 0, "valid_to": int(half_open)}
        converted_bounds = {
            bound: from_ticks(
                origin + (to_ticks(col(bound), DateType()) + n) * step_ticks, dtype
            )
            for bound, n in bound_offsets.items()
        }
        spec = (
            HistorySpec.half_open("id") if half_open else HistorySpec("id", offset=step)
        )
        result = operator(history.withColumns(converted_bounds), spec)
        restored_bounds = {
            bound: from_ticks(
                (to_ticks(col(bound), dtype) - origin) / step_ticks - n, DateType()
            )
            for bound, n in bound_offsets.items()
            if bound in result.columns
        }
        assert bag(result.withColumns(restored_bounds)) == expected, name
