"""Compare Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match, ignoring row order but counting duplicates."""
    actual = result.toArrow()
    expected = connect(data_dir).sql(query).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows, expected_rows = (
        Counter(_to_tuples(table.drop_columns(float_columns)))
        for table in (actual, expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"surplus {list(actual_rows - expected_rows)[:5]}, missing {list(expected_rows - actual_rows)[:5]}"

    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    for name in float_columns:
        values = (
            table.sort_by(sort_keys)[name].to_pylist() for table in (actual, expected)
        )
        for left, right in zip(*values, strict=True):
            assert left == right or math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-12
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
