"""Test data and helpers. History rows are ``(id, data, valid_from, valid_to)`` with day offsets."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType

from spanwise import HistorySpec, SnapshotSpec, Table
from spanwise.plans.slices import SLICE_ROWS_SETTING
from spanwise.sources.files import Location

CLOSED_SPEC = HistorySpec("id")
HALF_OPEN_SPEC = HistorySpec.half_open("id")
SNAPSHOT_SPEC = SnapshotSpec("id", "day", revision="load")

HISTORY_SCHEMA = "id bigint, data string, valid_from date, valid_to date"
SNAPSHOTS_SCHEMA = "id bigint, data string, day date, load bigint"

# Tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)

BASE_DATE = date(2014, 12, 31)
OPEN_END_DAY = (date.max - BASE_DATE).days


def create_local_session() -> SparkSession:
    """Create a local session in a time zone with daylight saving to expose time zone bugs."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_commit(stored: Table, skip: int = 0, after: bool = False) -> Iterator[None]:
    """Allow ``skip`` table commits, then raise ``Stopped`` just before (or ``after``) the next."""
    target_commit_path = (
        f"{stored.path}/_commits/{stored.head.version + skip + 1:010d}.json"
    )
    original_create = Location.create

    def create_or_fail(file: Location, line: str) -> None:
        is_target_commit = str(file).endswith(target_commit_path)
        if after or not is_target_commit:
            original_create(file, line)
        if is_target_commit:
            raise Stopped

    with mock.patch.object(Location, "create", create_or_fail):
        yield


@contextmanager
def without_old_years(spark: SparkSession, folder: Path) -> Iterator[None]:
    """Temporarily zero out the 2012 and 2013 partitions under ``folder`` so reading them fails."""
    original_contents = {
        file: file.read_bytes() for file in folder.glob("**/__year=201[23]/*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    # Without an explicit slice size, sizing tables this small would read every Parquet footer.
    with settings(spark, {SLICE_ROWS_SETTING: "500"}):
        yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def on(day_offset: int) -> date:
    return BASE_DATE + timedelta(days=day_offset)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = HISTORY_SCHEMA
) -> DataFrame:
    """Create a DataFrame, treating integers in date columns as day offsets from ``BASE_DATE``."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        {
            field.name: (
                on(value)
                if field.dataType == DateType() and value is not None
                else value
            )
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def bag(rows: DataFrame) -> Counter:
    """Collect rows into a multiset of tuples, converting dates to day offsets."""
    columns = (column.to_pylist() for column in rows.toArrow().columns)
    return Counter(
        tuple(
            (value - BASE_DATE).days if type(value) is date else value for value in row
        )
        for row in zip(*columns, strict=True)
    )


def spans(text: str, key: int = 1) -> list[tuple]:
    """Parse shorthand such as ``a1-10 b5-15`` into history rows, where ``_`` is a null payload."""
    matches = re.findall(r"([a-z_])(\d+)-(\d+)", text)
    return [
        (key, None if data == "_" else data, int(start), int(end))
        for data, start, end in matches
    ]


def make_dirty_history(seed: int, hot_rows: int = 260, days: int = 400) -> list[tuple]:
    """Generate shuffled history rows with every kind of interval error, skewed toward hot key 0."""
    rng = random.Random(seed)
    rows = []
    for key, row_count, horizon in [
        (0, hot_rows, days),
        *((key, 8, 25) for key in range(1, 25)),
    ]:
        for _ in range(row_count):
            start = rng.randrange(1, horizon)
            length = rng.choice([-2, 0, 0, 1, 1, 2, 3, 5, rng.randrange(horizon // 4)])
            rows.append(
                (
                    key,
                    rng.choice(["a", "a", "a", "b", "B", None]),
                    start,
                    start + length,
                )
            )
    rows += [
        (0, "z", 0, days),
        (0, "y", 2, days + 9),
        (1, "a", None, 3),
        (2, "a", 3, None),
    ]
    rows += rng.sample(rows, 20) + [(0, "a", 50, 52)] * 60
    rng.shuffle(rows)
    return rows


def make_dirty_snapshots(seed: int) -> list[tuple]:
    """Generate shuffled daily snapshots with reverts, gaps, duplicates, restatements and late rows."""
    rng = random.Random(seed)
    rows = []
    for key in range(12):
        data = "a"
        for day in (day for day in range(1, 31) if day not in (10, 11)):
            data = rng.choice(["a", "b", "c", "", None]) if rng.random() < 0.3 else data
            rows += [(key, data, day, day)] * rng.choice([0, 1, 1, 1, 1, 1, 2])
            if rng.random() < 0.1:
                rows.append((key, rng.choice("abz"), day, day + rng.choice([0, 3, 20])))
    rows += [
        (0, rng.choice("ab"), rng.randrange(1, 9), rng.randrange(9)) for _ in range(150)
    ]
    rng.shuffle(rows)
    return rows
