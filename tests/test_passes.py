"""Tests that steps reuse shared data instead of rereading or recomputing it."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, udf

from spanwise import Table
from spanwise.jobs.build import normalize_history
from spanwise.operators import compaction, joins, merge, repair
from spanwise.plans import scratch
from spanwise.plans.slices import SLICE_ROWS_SETTING
from tests.support import CLOSED_SPEC, bag, make_dirty_history, settings, spans, table

ROWS = 2000


@pytest.fixture
def counted(spark):
    """Provide a function that returns a DataFrame paired with an accumulator of rows read from it."""

    def track_reads(df):
        reads = spark.sparkContext.accumulator(0)
        record_read = udf(lambda: reads.add(1) or True, "boolean").asNondeterministic()
        return df.where(record_read()), reads

    return track_reads


@pytest.fixture
def stored(monkeypatch):
    """Record the row count of each materialized intermediate result."""
    row_counts, original_store = [], scratch.store

    def store_and_count(df, path):
        df = original_store(df, path)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(scratch, "store", store_and_count)
    return row_counts


@pytest.fixture(scope="module", params=[0, None], ids=["hot key", "hot null key"])
def hot_history(spark, request):
    """Build a skewed history with invalid ranges and duplicates.

    One hot key has a fifth of the rows in a single state.
    """
    rows = [
        (100 + n // 8, "abc"[n % 3], n % 8 * 2, n % 8 * 2 + n % 5)
        for n in range(5 * ROWS)
    ]
    rows += [(request.param, "a", 2 * n, 2 * n + n % 3) for n in range(ROWS + 600)]
    rows += [(key or request.param, *row) for key, *row in make_dirty_history(3)]
    timestamp_bounds = {
        name: col(name).cast("timestamp_ntz") for name in CLOSED_SPEC.bounds
    }
    return scratch.materialize(table(spark, rows).withColumns(timestamp_bounds))


@pytest.mark.parametrize(("keys_with_facts", "history_passes"), [(20, 1), (ROWS, 3)])
def test_join_flat_history_limits_input_scans(
    spark, counted, keys_with_facts, history_passes
):
    rows = [(n if n % 2 else 0, "abc"[n % 3], n, n) for n in range(ROWS)]
    events = [(n % keys_with_facts, n) for n in range(ROWS)] + [
        (0, n) for n in range(600)
    ]
    events += [(None, 1), (1, None)] * 2
    flat_history, history_reads = counted(
        scratch.materialize(table(spark, [*rows, (None, "a", 0, 9)]))
    )
    facts_df, fact_reads = counted(
        scratch.materialize(table(spark, events, "id bigint, day date"))
    )
    with settings(spark, {SLICE_ROWS_SETTING: "100"}):
        actual = bag(
            joins.join_flat_history(facts_df, "day", flat_history, CLOSED_SPEC)
        )

    states = {(key, day): data for key, data, day, _ in rows}
    assert actual == Counter((*event, states.get(event)) for event in events)
    assert history_reads.value <= history_passes * (len(rows) + 1)
    assert fact_reads.value <= 3 * len(events)


def test_join_flat_history_with_empty_facts_returns_no_rows(spark):
    facts_df = table(spark, [], "id bigint, day date")
    flat_history = table(spark, [(1, "a", 0, 9)])
    assert not bag(joins.join_flat_history(facts_df, "day", flat_history, CLOSED_SPEC))


def test_absorb_samples_once_and_materializes_only_hot_key(
    spark, hot_history, counted, stored
):
    (history, reads), row_count = counted(hot_history), hot_history.count()
    with settings(spark, {SLICE_ROWS_SETTING: "500"}):
        actual = bag(
            compaction.absorb_short_versions(history, CLOSED_SPEC, timedelta(days=3))
        )
    assert reads.value <= 3 * row_count
    assert max(stored) < row_count / 3
    assert actual == bag(
        compaction.absorb_short_versions(hot_history, CLOSED_SPEC, timedelta(days=3))
    )


def test_absorb_does_not_merge_equal_payloads_across_gaps(spark):
    history = table(spark, spans("a1-5 a7-7 b8-8 a9-13 _14-14 a15-19 _20-24 a25-25"))
    result = compaction.absorb_short_versions(history, CLOSED_SPEC, timedelta(days=3))
    expected = spans("a1-5 a7-7 b8-8 a9-19 _20-25")
    assert bag(result.select(*history.columns)) == Counter(expected)


def test_absorb_handles_history_without_payload(spark):
    history = table(spark, spans("a1-5 a6-6 a8-8 a10-19")).drop("data")
    result = compaction.absorb_short_versions(history, CLOSED_SPEC, timedelta(days=3))
    assert bag(result) == Counter([(1, 1, 6, 1, 0), (1, 8, 8, 1, 0), (1, 10, 19, 1, 0)])


def test_absorb_handles_empty_history(spark, tiny_slices):
    assert not bag(
        compaction.absorb_short_versions(
            table(spark, []), CLOSED_SPEC, timedelta(days=3)
        )
    )


def test_normalize_samples_once_and_materializes_only_hot_key(
    spark, hot_history, counted, stored, tmp_path
):
    (history, reads), row_count = counted(hot_history), hot_history.count()
    target = Table(spark, tmp_path)
    with settings(spark, {SLICE_ROWS_SETTING: "500"}):
        normalize_history(history, CLOSED_SPEC, target)
    assert reads.value <= 3 * row_count
    assert max(stored) < row_count / 3
    repaired = scratch.materialize(repair.resolve_conflicts(hot_history, CLOSED_SPEC))
    assert bag(target.read()) == bag(merge.merge_adjacent(repaired, CLOSED_SPEC))
