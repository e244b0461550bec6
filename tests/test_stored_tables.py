"""Tests for stored tables and the batch jobs that modify them, including failure recovery."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from spanwise import Table, merge_adjacent, snapshots_to_history
from spanwise.jobs import build, maintain
from spanwise.sources import table as table_module
from tests import brute_force
from tests.support import (
    CLOSED_SPEC,
    SNAPSHOT_SPEC,
    HALF_OPEN_SPEC,
    HISTORY_SCHEMA,
    OPEN_END_DAY,
    SNAPSHOTS_SCHEMA,
    Stopped,
    bag,
    make_dirty_snapshots,
    on,
    settings,
    spans,
    stop_at_commit,
    table,
    without_old_years,
)


@pytest.fixture
def stored(spark, tmp_path):
    return Table(spark, tmp_path / "table")


@pytest.fixture
def other(spark, tmp_path):
    return Table(spark, tmp_path / "other")


def test_upserts_replace_and_delete_rows_and_compact_patches(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PATCHES", 2)
    stored.upsert(table(spark, spans("a1-2 a3-4 _1-2 b1-2")), ["data"])
    first_version = stored.read()
    stored.upsert(table(spark, spans("a5-6 _5-6 _5-6")), ["data"], mark="loaded")
    stored.upsert(
        table(spark, spans("a7-8")), ["data"], removed=table(spark, spans("a1-1 b1-1"))
    )
    assert bag(stored.read()) == Counter(spans("a7-8 _5-6 _5-6"))

    stored.upsert(table(spark, spans("c1-2")), ["data"])
    assert bag(stored.read()) == Counter(spans("a7-8 _5-6 _5-6 c1-2"))
    assert (len(stored.head.patches), stored.head.mark) == (1, "loaded")
    assert len(stored.unused_folders()) == 3
    assert bag(first_version) == Counter(spans("a1-2 a3-4 _1-2 b1-2"))


def test_small_batches_do_not_read_or_rewrite_old_partitions(spark, tmp_path):
    partitioned_table = Table(spark, tmp_path, dated_by="valid_to")
    old_rows = [
        (key, f"{hash(str(key)):x}", -900, -400 - key % 400) for key in range(8000)
    ]
    partitioned_table.replace(table(spark, old_rows + spans("a1-10")))
    base_folders = partitioned_table.head.folders

    with without_old_years(spark, tmp_path):
        for day in range(10, 30):
            maintain.upsert_periods(
                partitioned_table,
                table(spark, [(1, "a", day, day + 1)]),
                HALF_OPEN_SPEC,
            )

    assert partitioned_table.head.folders == base_folders
    assert len(partitioned_table.head.patches) <= table_module.MAX_PATCHES
    assert bag(partitioned_table.read()) == Counter(old_rows + spans("a1-30"))


def test_appends_are_compacted(spark, stored):
    rows = [(key, "a", 1, 2) for key in range(20)]
    for row in rows:
        stored.append(table(spark, [row]))
    assert len(stored.head.folders) <= table_module.MAX_PATCHES
    assert bag(stored.read()) == Counter(rows)


def test_table_rejects_schema_mismatch(spark, stored):
    with pytest.raises(FileNotFoundError):
        stored.read()
    stored.create_if_missing(HISTORY_SCHEMA)
    assert not bag(stored.read())
    with pytest.raises(ValueError, match="has the columns"):
        stored.append(table(spark, spans("a1-2")).drop("data"))


def test_interrupted_compaction_causes_no_data_loss(spark, stored):
    rows = spans("a1-5 a5-9 _1-2")
    stored.replace(table(spark, rows))
    with stop_at_commit(stored), pytest.raises(Stopped):
        maintain.compact_table(stored, HALF_OPEN_SPEC)
    assert bag(stored.read()) == Counter(rows)
    maintain.compact_table(stored, HALF_OPEN_SPEC)
    assert bag(stored.read()) == Counter(spans("a1-9 _1-2"))


def test_retried_repair_quarantines_null_bounds_once(spark, stored, other):
    history = table(spark, [*spans("a1-3 b2-2 c9-8"), (1, "d", None, 4)])
    with stop_at_commit(stored), pytest.raises(Stopped):
        build.repair_history(history, CLOSED_SPEC, stored, other)
    build.repair_history(history, CLOSED_SPEC, stored, other)
    assert bag(stored.read()) == Counter(spans("a1-1 b2-2 a3-3"))
    assert bag(other.read()) == Counter([(1, "d", None, 4)])


def test_interrupted_archiving_does_not_lose_or_duplicate_rows(spark, stored, other):
    stored.replace(table(spark, spans("a1-3 a1-3 b2-9 c6-7")))
    with stop_at_commit(stored), pytest.raises(Stopped):
        maintain.archive_before(stored, other, HALF_OPEN_SPEC, on(5))
    for _ in range(2):
        maintain.archive_before(stored, other, HALF_OPEN_SPEC, on(8))
        assert bag(other.read()) == Counter(spans("a1-3 a1-3 b2-5 b5-8 c6-7"))
        assert bag(stored.read()) == Counter(spans("b8-9"))


def test_upserts_and_corrections_are_idempotent(spark, stored, other):
    unchanged_rows = spans("a1-9 b2-3", 3)
    stored.replace(
        table(spark, spans("a1-4 a8-9 b20-30") + spans("a1-9", 2) + unchanged_rows)
    )
    corrections = table(
        spark,
        [
            (1, "x", 22, 23, "set", 1, 1),
            (1, "x", 23, 25, "erase", 1, 2),
            (3, "y", 1, 2, "?", 1, 3),
            (2, None, 0, 99, "erase", 1, 4),
        ],
        f"{HISTORY_SCHEMA}, change_kind string, recorded_at bigint, correction_id bigint",
    )
    for _ in range(2):
        maintain.upsert_periods(stored, table(spark, spans("a5-7")), CLOSED_SPEC)
        maintain.correct_table(stored, corrections, CLOSED_SPEC, other)
        assert bag(stored.read()) == Counter(
            spans("a1-9 b20-21 x22-22 b26-30") + unchanged_rows
        )
        assert bag(other.read().select("correction_id")) == Counter([(3,)])


@pytest.mark.parametrize("load_ends", [[30], [1, 14, 14, 30]])
def test_batch_loads_match_applying_snapshots_sequentially(spark, stored, load_ends):
    snapshot_rows = make_dirty_snapshots(3)
    rows = [
        (key, data, -key, OPEN_END_DAY)
        for key in range(2, 14)
        for data in ["a", None][: key % 3]
    ]
    rows += [(2, None, -2, 0), (3, "a", -9, -5)]
    stored.replace(table(spark, rows))
    for watermark, end in zip([0, *load_ends], load_ends):
        batch_df = table(
            spark, [row for row in snapshot_rows if row[2] <= end], SNAPSHOTS_SCHEMA
        )
        skipped_count = maintain.upsert_snapshots(
            stored, batch_df, CLOSED_SPEC, SNAPSHOT_SPEC
        )
        assert skipped_count == sum(row[2] <= watermark for row in snapshot_rows)

    for (key, day), data in brute_force.deduplicate_snapshots(snapshot_rows).items():
        rows_to_close = [
            r for r in rows if r[0] == key and r[3] == OPEN_END_DAY and r[1] != data
        ]
        rows = [(*r[:3], day - 1) if r in rows_to_close else r for r in rows]
        if not any(r[0] == key and r[3] == OPEN_END_DAY for r in rows):
            rows.append((key, data, day, OPEN_END_DAY))
    assert bag(stored.read()) == Counter(rows)
    assert stored.head.mark == str(on(30))


def test_late_snapshots_are_backfilled_into_stored_history(spark, stored):
    rows = [*make_dirty_snapshots(4), (50, "new", 3, 9), (1, "early", -4, 9)]
    late_rows = [row for row in rows if row[3] > row[2]]
    on_time_rows = [row for row in rows if row[3] <= row[2]]
    stored.replace(
        snapshots_to_history(
            table(spark, on_time_rows, SNAPSHOTS_SCHEMA), SNAPSHOT_SPEC
        )
    )
    args = (
        table(spark, rows, SNAPSHOTS_SCHEMA),
        table(spark, late_rows, SNAPSHOTS_SCHEMA),
        SNAPSHOT_SPEC,
    )

    old = brute_force.find_islands(on_time_rows)
    new = brute_force.find_islands(rows)
    assert bag(maintain.backfill_snapshots(stored, *args)) == Counter(
        [
            *(("delete", *row) for row in old - new),
            *(("insert", *row) for row in new - old),
        ]
    )
    assert not bag(maintain.backfill_snapshots(stored, *args))
    assert bag(stored.read()) == new
