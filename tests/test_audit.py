from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql.functions import col, date_add, lit

from spanwise.operators import audit, spells
from tests import brute_force
from tests.support import (
    CLOSED_SPEC,
    SNAPSHOT_SPEC,
    HALF_OPEN_SPEC,
    SNAPSHOTS_SCHEMA,
    bag,
    make_dirty_history,
    make_dirty_snapshots,
    on,
    spans,
    table,
)

MS_PER_DAY = 86_400_000


def group_payloads_by_day(rows):
    payloads = defaultdict(list)
    for key, data, start, end in rows:
        for day in range(start, end + 1):
            payloads[key, day].append(data)
    return payloads


def test_quality_issues_are_counted_per_distinct_row(spark, either_plan):
    rows = make_dirty_history(13)
    bounded = brute_force.drop_null_bounds(rows)
    distinct = brute_force.usable(rows)
    inverted_count = sum(row[2] > row[3] for row in bounded)

    def count_matching(predicate):
        return sum(
            any(o[0] == r[0] and predicate(r, o) for o in distinct - {r})
            for r in distinct
        )

    (actual,) = bag(audit.audit_history_quality(table(spark, rows), CLOSED_SPEC))
    assert actual == (
        len(rows),
        len(rows) - len(bounded),
        inverted_count,
        len(bounded) - inverted_count - len(distinct),
        len(distinct),
        count_matching(lambda r, o: r[2:] == o[2:]),
        count_matching(lambda r, o: r[2:] != o[2:] and o[2] <= r[2] and r[3] <= o[3]),
        count_matching(lambda r, o: o[2] < r[2] <= o[3] < r[3]),
    )


def test_adjacent_half_open_ranges_do_not_overlap(spark):
    history = table(spark, spans("a1-5 b5-9 c8-12 d8-12 e8-9 f20-20"))
    assert bag(audit.audit_history_quality(history, HALF_OPEN_SPEC)) == {
        (6, 0, 1, 0, 5, 2, 1, 2): 1
    }


def test_gaps_are_days_not_covered_by_any_row(spark):
    history = table(spark, spans("a1-10 b2-3 c6-7 d11-12 e15-15 f19-16 g17-20"))
    assert bag(audit.find_coverage_gaps(history, CLOSED_SPEC)) == Counter(
        [(1, 13, 14, 2 * MS_PER_DAY), (1, 16, 16, MS_PER_DAY)]
    )


def test_finds_residual_overlaps_after_repair(spark, either_plan):
    rows = make_dirty_history(14)
    payloads = group_payloads_by_day(brute_force.repair(rows))
    overlaps = audit.find_residual_overlaps(table(spark, rows), CLOSED_SPEC)
    actual = bag(overlaps.select("id", "payload_count", "overlap_from", "overlap_to"))
    assert actual == brute_force.collapse_days_to_ranges(
        (key, len(set(data)), day)
        for (key, day), data in payloads.items()
        if len(set(data)) > 1
    )


def test_reconciliation_reports_ambiguous_and_lost_snapshots(spark, either_plan):
    rows = make_dirty_snapshots(2)
    deduplicated = brute_force.deduplicate_snapshots(rows)
    observed_days = defaultdict(list)
    for (key, day), data in deduplicated.items():
        observed_days[key, data].append(day)
    payloads = group_payloads_by_day(
        brute_force.repair((*s, d[0], d[-1]) for s, d in observed_days.items())
    )
    assert bag(
        audit.reconcile_repair_with_snapshots(
            table(spark, rows, SNAPSHOTS_SCHEMA), SNAPSHOT_SPEC
        )
    ) == Counter(
        (
            *key_day,
            "ambiguous" if data in payloads[key_day] else "lost",
            len(payloads[key_day]),
        )
        for key_day, data in deduplicated.items()
        if payloads[key_day] != [data]
    )


def test_load_audit_includes_days_without_a_snapshot(spark):
    rows = [
        (1, "a", 1, 2),
        (1, "a", 1, 2),
        (2, "a", 1, 2),
        (2, None, 1, 3),
        (1, "", 3, 4),
    ]
    load_date = date_add(lit(on(0)), col("load").cast("int"))
    snapshots = table(spark, rows, SNAPSHOTS_SCHEMA).withColumn("load", load_date)
    assert bag(audit.audit_snapshot_loads(snapshots, SNAPSHOT_SPEC, "load")) == Counter(
        [(1, 4, 2, 1, 1, 1), (2, 0, 0, 0, 0, 0), (3, 1, 1, 0, 0, 0)]
    )


def test_inferred_offset_is_the_most_frequent_distance(spark):
    history = table(spark, spans("a1-2 b1-2 a3-4 a5-9 a7-10 a13-14 a17-18 a30-20"))
    assert bag(audit.infer_offset(history, HALF_OPEN_SPEC)) == Counter(
        [(MS_PER_DAY, 2, 4)]
    )
    assert bag(audit.infer_offset(history.limit(1), HALF_OPEN_SPEC)) == Counter(
        [(None, 0, 0)]
    )


def test_savings_are_undefined_for_an_empty_table(spark):
    assert bag(
        audit.compute_compaction_savings(spark.range(8), spark.range(2))
    ) == Counter([(8, 2, 0.75)])
    assert bag(
        audit.compute_compaction_savings(spark.range(0), spark.range(0))
    ) == Counter([(0, 0, None)])


def test_transition_matrix_and_survival_curve(spark):
    rows = spans("a1-3 a3-5 b5-6 a5-9 a7-8 a9-10") + spans("a1-2 c11-12 z12-12", 2)
    history = table(spark, rows + spans("a1-2 a7-9", 3))
    assert bag(
        spells.compute_transition_matrix(history, HALF_OPEN_SPEC, "data")
    ) == Counter(
        [
            ("a", "b", 1, 1, 0.5, 4.0),
            ("a", "c", 1, 0, 0.5, 10.0),
            ("b", "a", 1, 0, 1.0, 2.0),
        ]
    )
    assert bag(
        spells.estimate_survival_curve(history, HALF_OPEN_SPEC, "data")
    ) == Counter([("a", 4, 3, 1, 1 - 1 / 3), ("a", 10, 1, 1, 0.0), ("b", 2, 1, 1, 0.0)])
