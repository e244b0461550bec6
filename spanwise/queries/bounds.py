"""Queries that parse, convert, shift and sort the validity bounds of whole tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spanwise.functions.formats import TimeFormat
from spanwise.jobs.build import load_history
from spanwise.operators import bounds
from spanwise.plans.scratch import new_work_dir
from spanwise.queries.catalog import (
    ACCOUNTS,
    DEVICES,
    STOCK,
    STOCK_FORMAT,
    load,
    new_output_tables,
)
from spanwise.queries.sql_parts import format_columns
from spanwise.sources.ordered import history_order, write_numbered

_PARSED_TIMES = format_columns(
    "valid_from, valid_to",
    r"""if(regexp_full_match(s.{0}, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'),
        try_strptime(s.{0}, '%Y-%m-%d %H:%M:%S'), NULL) AS {0}""",
)


def conform_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stock export into a typed table and a quarantine table, and return their union."""
    target, quarantine = new_output_tables(
        spark, "conform_history", "stock", "quarantine"
    )
    load_history(
        load(spark, data_dir, "stock_export"), STOCK, STOCK_FORMAT, target, quarantine
    )
    loaded = target.read().withColumn("outcome", lit(bounds.LOADED))
    return loaded.unionByName(quarantine.read().drop("original"))


CONFORM_HISTORY_SQL = f"""
    SELECT * EXCLUDE (has_bounds), CASE
        WHEN article_code IS NULL OR depot_code IS NULL THEN 'missing_key'
        WHEN has_bounds IS NOT TRUE THEN 'missing_bound'
        WHEN valid_from IS NULL OR valid_to IS NULL THEN 'bad_bound' ELSE 'loaded' END AS outcome
    FROM (
        SELECT {format_columns("article_code, depot_code, stock_band", "nullif({0}, '') AS {0}")},
               {_PARSED_TIMES}, s.valid_from <> '' AND s.valid_to <> '' AS has_bounds
        FROM stock_export s)"""


def parse_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stock export's validity bounds, returning null for unparseable values."""
    raw_stock = load(spark, data_dir, "stock_export")
    return bounds.parse_validity(raw_stock, STOCK, STOCK_FORMAT, strict=False)


PARSE_VALIDITY_SQL = f"SELECT * REPLACE ({_PARSED_TIMES}) FROM stock_export s"


def format_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the device history's bounds as day-first strings with millisecond precision."""
    history = load(spark, data_dir, "device_history")
    return bounds.format_validity(
        history, DEVICES, TimeFormat("dd.MM.yyyy HH:mm:ss.SSS")
    )


_FORMATTED_TIMES = format_columns(
    "valid_from, valid_to", "strftime({0}, '%d.%m.%Y %H:%M:%S.%g') AS {0}"
)
FORMAT_VALIDITY_SQL = f"SELECT * REPLACE ({_FORMATTED_TIMES}) FROM device_history"


def shift_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the bounds to correct for a device clock that ran three days and four hours behind."""
    clock_skew = timedelta(days=3, hours=4)
    return bounds.shift_validity(
        load(spark, data_dir, "device_history"), DEVICES, clock_skew, clock_skew
    )


SHIFT_VALIDITY_SQL = f"""
    SELECT * REPLACE ({format_columns("valid_from, valid_to", "{0} + INTERVAL 76 HOUR AS {0}")})
    FROM device_history"""


def drop_inverted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop device history rows with null or inverted bounds."""
    return bounds.drop_inverted(load(spark, data_dir, "device_history"), DEVICES)


DROP_INVERTED_SQL = "SELECT * FROM device_history WHERE valid_from <= valid_to"


def closed_to_half_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the account history to half-open intervals, like the rating and renewal periods."""
    return bounds.to_half_open(load(spark, data_dir, "account_history"), ACCOUNTS)


CLOSED_TO_HALF_OPEN_SQL = """
    SELECT * REPLACE (least(valid_to + 1, DATE '9999-12-31') AS valid_to)
    FROM account_history h WHERE h.valid_from <= h.valid_to"""


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device history sorted by key and start, and number its rows in that order."""
    history = load(spark, data_dir, "device_history")
    output_dir = new_work_dir(spark, "order_history")
    return write_numbered(
        history, history_order(history, DEVICES), output_dir, "row_no"
    )


_DEVICE_ORDER = format_columns(
    "device_id, valid_from, valid_to, run_mode, firmware", "{} NULLS FIRST"
)
ORDER_HISTORY_SQL = f"""
    SELECT row_number() OVER (ORDER BY {_DEVICE_ORDER}) AS row_no, * FROM device_history"""
