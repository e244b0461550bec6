"""Tests that streams match the batch results, even when restarted during the second micro-batch."""

from __future__ import annotations

import gzip
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, rand

from spanwise import Table
from spanwise.plans.scratch import get_shared_dir
from spanwise.streaming import histories
from spanwise.streaming.batches import run_available_now, replay_as_stream
from spanwise.streaming.usage import FactColumns, build_daily_usage_writer
from tests import brute_force
from tests.support import (
    CLOSED_SPEC,
    SNAPSHOT_SPEC,
    HALF_OPEN_SPEC,
    HISTORY_SCHEMA,
    SNAPSHOTS_SCHEMA,
    bag,
    make_dirty_history,
    make_dirty_snapshots,
    settings,
    spans,
    stop_at_commit,
    table,
    without_old_years,
)

SNAPSHOT_ROWS = make_dirty_snapshots(5)
HISTORY_ROWS = make_dirty_history(19)


@pytest.fixture
def target(spark, tmp_path):
    return Table(spark, tmp_path / "target")


@pytest.fixture
def quarantine(spark, tmp_path):
    return Table(spark, tmp_path / "quarantine")


@pytest.fixture
def scrambled(tmp_path):
    """Return a function that streams rows in random order, spreading duplicates across batches."""
    return lambda df: replay_as_stream(df, [rand(0)], str(tmp_path / "inbox"))


def run_with_restart(writer, target, after):
    with stop_at_commit(target, 1, after), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_available_now(writer)
    assert target.head.mark == (1 if after else 0)
    run_available_now(writer)
    assert target.head.mark == 2


@pytest.mark.parametrize("after", [False, True], ids=["before commit", "after commit"])
def test_envelopes_match_batch_after_restart(spark, scrambled, target, after):
    stream_df = scrambled(table(spark, SNAPSHOT_ROWS, SNAPSHOTS_SCHEMA))
    run_with_restart(
        histories.build_envelope_writer(stream_df, SNAPSHOT_SPEC, target), target, after
    )
    assert bag(target.read()) == Counter(
        (*state[0][:3], state[-1][2])
        for state in brute_force.group_by_state(SNAPSHOT_ROWS)
    )


def test_late_rows_are_backfilled_into_history(spark, scrambled, target):
    stream_df = scrambled(table(spark, SNAPSHOT_ROWS, SNAPSHOTS_SCHEMA))
    run_with_restart(
        histories.keep_history(stream_df, SNAPSHOT_SPEC, target), target, after=False
    )
    assert bag(target.read()) == brute_force.find_islands(SNAPSHOT_ROWS)


def test_current_state_matches_batch_after_restart(spark, scrambled, target):
    stream_df = scrambled(table(spark, SNAPSHOT_ROWS, SNAPSHOTS_SCHEMA))
    run_with_restart(
        histories.keep_current_state(stream_df, SNAPSHOT_SPEC, target),
        target,
        after=False,
    )
    latest_by_key = {row[0]: row for row in brute_force.find_islands(SNAPSHOT_ROWS)}
    assert bag(target.read()) == Counter(latest_by_key.values())


def test_repair_matches_batch_after_restart(spark, scrambled, target, quarantine):
    stream_df = scrambled(table(spark, HISTORY_ROWS))
    writer = histories.build_history_repair_writer(
        stream_df, CLOSED_SPEC, target, quarantine
    )
    run_with_restart(writer, target, after=False)
    assert bag(target.read()) == brute_force.repair(HISTORY_ROWS)
    assert bag(quarantine.read()) == Counter(
        row for row in HISTORY_ROWS if None in row[2:]
    )


def test_merge_matches_batch_after_restart(spark, scrambled, target):
    stream_df = scrambled(table(spark, HISTORY_ROWS))
    run_with_restart(
        histories.build_period_merge_writer(stream_df, HALF_OPEN_SPEC, target),
        target,
        after=True,
    )
    non_empty_rows = (
        row for row in brute_force.usable(HISTORY_ROWS) if row[2] < row[3]
    )
    assert bag(target.read()) == brute_force.merge(non_empty_rows)


def test_usage_deduplicates_redelivered_facts(spark, scrambled, target):
    facts = [(n, n % 4 or None, n % 23, n % 5 or None) for n in range(150)]
    facts_df = table(
        spark,
        [*facts, *facts, (-1, 1, None, 9)],
        "n int, id bigint, at date, units int",
    )
    columns = FactColumns("n", "at", "units")
    history = table(spark, HISTORY_ROWS)
    writer = build_daily_usage_writer(
        scrambled(facts_df), columns, history, CLOSED_SPEC, "data", target
    )
    run_with_restart(writer, target, after=True)

    effective_rows = brute_force.get_effective_rows(HISTORY_ROWS)
    counts = Counter()
    units = Counter()
    for _, key, day, amount in facts:
        group = (day, effective_rows.get((key, day), (None, None))[1])
        counts[group] += 1
        units[group] += amount or 0
    assert bag(target.read()) == Counter(
        (*group, n, units[group]) for group, n in counts.items()
    )


def make_old_rows(*days: int) -> list[tuple]:
    """Build rows from 2012 and 2013 for many keys, with incompressible payloads."""
    return [(key, f"{hash(str(key)):x}", *days) for key in range(100, 5000)]


@pytest.fixture
def old_then_recent(spark, tmp_path):
    """Stream old rows, then recent ones, with old year partitions unreadable in the final run."""

    def run(build_writer, schema, old_rows, recent_rows, data_dir=tmp_path):
        input_dir = str(tmp_path / "inbox")
        table(spark, old_rows, schema).write.parquet(input_dir)
        run_available_now(
            writer := build_writer(spark.readStream.schema(schema).parquet(input_dir))
        )
        table(spark, recent_rows[:1], schema).write.parquet(input_dir, "append")
        run_available_now(writer)
        table(spark, recent_rows[1:], schema).write.parquet(input_dir, "append")
        with without_old_years(spark, data_dir):
            run_available_now(writer)

    return run


@pytest.fixture
def dated(spark, tmp_path):
    return Table(spark, tmp_path / "target", dated_by="valid_to")


OLD_SNAPSHOTS = make_old_rows(-500, 0) + [
    (1, "a", -500, 0),
    (1, "a", 3, 0),
    (1, "b", 6, 0),
    (2, "a", 5, 0),
]
# Covers in-order, late-arriving and restated snapshots, plus a new key.
RECENT_SNAPSHOTS = [
    (2, "b", 8, 0),
    (2, "b", 9, 0),
    (1, "b", 4, 0),
    (1, "c", 6, 1),
    (3, "a", 9, 0),
]


def test_recent_snapshots_do_not_read_old_partitions(old_then_recent, dated):
    def build_writer(stream_df):
        return histories.keep_history(stream_df, SNAPSHOT_SPEC, dated)

    old_then_recent(build_writer, SNAPSHOTS_SCHEMA, OLD_SNAPSHOTS, RECENT_SNAPSHOTS)
    assert bag(dated.read()) == brute_force.find_islands(
        OLD_SNAPSHOTS + RECENT_SNAPSHOTS
    )


def test_late_poll_does_not_read_old_partitions(old_then_recent, target):
    def build_writer(stream_df):
        return histories.keep_current_state(stream_df, SNAPSHOT_SPEC, target)

    old_then_recent(build_writer, SNAPSHOTS_SCHEMA, OLD_SNAPSHOTS, RECENT_SNAPSHOTS)
    latest_by_key = {
        row[0]: row
        for row in brute_force.find_islands(OLD_SNAPSHOTS + RECENT_SNAPSHOTS)
    }
    assert bag(target.read()) == Counter(latest_by_key.values())


@pytest.mark.parametrize("keep", [histories.keep_history, histories.keep_current_state])
def test_old_partitions_are_read_when_snapshot_extends_their_periods(
    spark, tmp_path, dated, keep
):
    rows = [
        (key, data, 100 * day - 2000, load) for key, data, day, load in SNAPSHOT_ROWS
    ]
    stream_df = replay_as_stream(
        table(spark, rows, SNAPSHOTS_SCHEMA), [col("load")], str(tmp_path / "inbox"), 4
    )
    run_available_now(keep(stream_df, SNAPSHOT_SPEC, dated))
    islands = brute_force.find_islands(rows)
    latest_rows = Counter({row[0]: row for row in islands}.values())
    assert bag(dated.read()) == (
        islands if keep is histories.keep_history else latest_rows
    )


def test_recent_rows_are_repaired_without_reading_old_partitions(
    old_then_recent, dated, quarantine
):
    def build_writer(stream_df):
        return histories.build_history_repair_writer(
            stream_df, CLOSED_SPEC, dated, quarantine
        )

    old_rows = make_old_rows(-900, -500)
    recent_rows = spans("a1-30 b10-12 c11-11 d25-40")
    old_then_recent(build_writer, HISTORY_SCHEMA, old_rows, recent_rows)
    assert bag(dated.read()) == Counter(old_rows) + brute_force.repair(recent_rows)


def test_recent_facts_do_not_read_old_history_partitions(
    spark, old_then_recent, target
):
    history = table(
        spark, make_old_rows(-900, -500) + [(1, "a", -900, 5), (1, "b", 6, 9)]
    )

    def build_writer(stream_df):
        return build_daily_usage_writer(
            stream_df, FactColumns("n", "at", "x"), history, CLOSED_SPEC, "data", target
        )

    schema = "n int, id bigint, at date, x int"
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    facts = [(0, 1, -600, 1), (1, 1, 5, 2), (2, 1, 5, 4), (3, 1, 7, 8)]
    old_then_recent(
        build_writer, schema, facts[:1], facts[1:], Path(shared_dir) / "scratch"
    )
    assert bag(target.read()) == Counter(
        [(-600, "a", 1, 1), (5, "a", 2, 6), (7, "b", 1, 8)]
    )
