"""Tests for lossless compaction, in-place catalog table compaction and lossy compaction."""

from __future__ import annotations

import random
import uuid
from collections import Counter
from datetime import timedelta

import pytest

from spanwise import absorb_short_versions, cli, compact_catalog_table
from spanwise.operators.compaction import compact_history
from spanwise.sources.catalog_tables import CatalogTable
from spanwise.sources.files import Location
from tests import brute_force
from tests.support import (
    CLOSED_SPEC,
    HALF_OPEN_SPEC,
    Stopped,
    bag,
    make_dirty_history,
    spans,
    table,
)

MS_PER_DAY = 86_400_000

# Merging the rows of key 2 would make b the effective payload on days 6 and 7.
UNSAFE_ROWS = spans("a1-5 a6-9 a6-9 b3-7", 2)
ROWS = spans("a1-5 a6-9 _10-12 _11-20 a9-3 a9-3") + UNSAFE_ROWS
EXPECTED_COMPACTED = Counter(spans("a1-9 _10-20 a9-3 a9-3") + UNSAFE_ROWS)


def test_skips_only_keys_whose_effective_payload_would_change(spark, either_plan):
    rows = make_dirty_history(26) + [(None, *row[1:]) for row in UNSAFE_ROWS]
    merged = brute_force.merge(brute_force.usable(rows), offset=1)
    before = brute_force.get_effective_rows(rows)
    after = brute_force.get_effective_rows(merged)
    skipped_keys = {
        key for key, day in before if before[key, day][1] != after[key, day][1]
    }
    unchanged_rows = [
        row for row in rows if row[0] in skipped_keys or not brute_force.usable([row])
    ]

    result = compact_history(table(spark, rows), CLOSED_SPEC)
    assert 1 < len(skipped_keys) < 20 and bag(result.skipped) == Counter(
        zip(skipped_keys)
    )
    assert bag(result.rows) == Counter(
        unchanged_rows + [row for row in merged if row[0] not in skipped_keys]
    )


@pytest.fixture
def create(spark, tmp_path):
    """Provide a factory that creates a table of ``ROWS`` in an isolated database and returns its name."""
    database = f"test_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :at",
        args={"at": f"{tmp_path}/it's a 100% db"},
    )

    def create_table(layout: str = "USING parquet") -> str:
        name = f"{database}.history"
        schema = (
            "id bigint COMMENT 'key', data varchar(5), valid_from date, valid_to date"
        )
        spark.sql(f"CREATE TABLE {name} ({schema}) {layout}")
        table(spark, ROWS).select(spark.table(name).columns).write.insertInto(name)
        return name

    return create_table


def collect_via_sql(spark, name: str) -> Counter:
    return bag(spark.sql(f"SELECT id, data, valid_from, valid_to FROM {name}"))


@pytest.mark.parametrize(
    "layout",
    [
        "USING parquet",
        "USING orc PARTITIONED BY (data, valid_to)",
        "USING parquet CLUSTERED BY (id) INTO 4 BUCKETS",
    ],
)
def test_sql_queries_and_existing_views_read_compacted_table(spark, create, layout):
    name = create(layout)
    original_ddl = spark.sql(f"SHOW CREATE TABLE {name}").first()
    spark.sql(f"CREATE VIEW {name}_view AS SELECT * FROM {name}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW by_statement AS SELECT * FROM {name}")
    spark.table(name).createOrReplaceTempView("by_frame")
    relations = name, f"{name}_view", "by_statement", "by_frame"
    assert all(
        collect_via_sql(spark, relation) == Counter(ROWS) for relation in relations
    )

    assert bag(compact_catalog_table(spark, name, CLOSED_SPEC)) == Counter([(2,)])
    assert [collect_via_sql(spark, relation) for relation in relations] == [
        EXPECTED_COMPACTED
    ] * len(relations)
    assert spark.sql(f"SHOW CREATE TABLE {name}").first() == original_ddl
    tables = spark.catalog.listTables(name.partition(".")[0])
    assert {entry.name for entry in tables if not entry.isTemporary} == {
        "history",
        "history_view",
    }


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_rerun_completes_interrupted_compaction(spark, create, monkeypatch, renames):
    name = create()
    original_move_to = Location.move_to
    allowed_moves = iter(range(renames))

    def move_or_fail(self, target):
        if next(allowed_moves, None) is None:
            raise Stopped
        original_move_to(self, target)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "move_to", move_or_fail)
        compact_catalog_table(spark, name, CLOSED_SPEC)
    assert renames == 2 or collect_via_sql(spark, name) == Counter(ROWS)
    cli.main(["compact", "id", name, "valid_from", "valid_to", "days=1"])
    assert collect_via_sql(spark, name) == EXPECTED_COMPACTED


def test_replace_supports_new_partitions(spark, create):
    name = create("USING parquet PARTITIONED BY (data)")
    rows = [(1, "x='/%", 1, 2), (2, "a", 1, 2)]
    CatalogTable(spark, name).replace(table(spark, rows))
    assert collect_via_sql(spark, name) == Counter(rows)


def test_rejects_views_and_partitions_outside_table_location(spark, create, tmp_path):
    name = create("USING parquet PARTITIONED BY (data)")
    table(spark, ROWS).drop("data").write.parquet(f"{tmp_path}/z")
    spark.sql(f"ALTER TABLE {name} ADD PARTITION (data = 'z') LOCATION '{tmp_path}/z'")
    spark.sql(f"CREATE VIEW {name}_view AS SELECT * FROM {name}")
    with pytest.raises(ValueError, match="outside"):
        CatalogTable(spark, name).replace(table(spark, ROWS))
    with pytest.raises(ValueError, match="view"):
        compact_catalog_table(spark, f"{name}_view", CLOSED_SPEC)


@pytest.mark.parametrize("lasting", [3, 6])
def test_short_versions_inherit_payload_of_previous_long_version(
    spark, either_plan, lasting
):
    rng, rows = random.Random(lasting), make_dirty_history(27)
    rows += [
        (None, rng.choice("ab"), day, day + rng.randrange(7))
        for day in range(0, 900, 4)
    ]
    daily_states = (
        (key, row[1], day)
        for (key, day), row in brute_force.get_effective_rows(rows).items()
    )
    versions = sorted(
        brute_force.collapse_days_to_ranges(daily_states),
        key=lambda x: (brute_force.nulls_first(x[0]), x[2]),
    )

    expected, anchor = [], None
    for key, data, start, end in versions:
        days = end - start + 1
        is_adjacent = (
            expected and expected[-1][0] == key and expected[-1][3] == start - 1
        )
        anchor = [data] if days >= lasting else anchor if is_adjacent else None
        (new_payload,) = anchor or [data]
        if not (is_adjacent and expected[-1][1] == new_payload):
            expected.append((key, new_payload, start, None, 0, 0))
        *row, _, version_count, changed_ms = expected.pop()
        expected.append(
            (
                *row,
                end,
                version_count + 1,
                changed_ms + (new_payload != data) * days * MS_PER_DAY,
            )
        )

    result = absorb_short_versions(
        table(spark, rows), CLOSED_SPEC, timedelta(days=lasting)
    )
    assert bag(result) == Counter(expected)


def test_absorb_short_versions_with_half_open_ranges(spark):
    history = table(spark, spans("b0-1 a1-4 b4-6 a6-7 c7-10 b11-12"))
    assert bag(
        absorb_short_versions(history, HALF_OPEN_SPEC, timedelta(days=2, hours=1))
    ) == Counter(
        [(1, "b", 0, 1, 1, 0), (1, "a", 1, 7, 3, 2 * MS_PER_DAY), (1, "c", 7, 10, 1, 0)]
        + [(1, "b", 11, 12, 1, 0)]
    )
