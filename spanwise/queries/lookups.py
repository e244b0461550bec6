"""As-of lookups, point-in-time joins with fact tables, and temporal joins between histories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spanwise.operators import in_force, joins
from spanwise.queries import sql_parts as sql
from spanwise.queries.catalog import (
    ACCOUNTS,
    DEVICES,
    FIRST_DAY,
    LAST_DAY,
    PERIODS,
    load,
)
from spanwise.queries.sql_parts import ACCOUNT_PAYLOAD, DEVICE_PAYLOAD


def flatten_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlaps so that each device has at most one state at any millisecond."""
    return in_force.flatten_history(load(spark, data_dir, "device_history"), DEVICES)


FLATTEN_HISTORY_SQL = "SELECT * FROM " + sql.merged(
    sql.EFFECTIVE_DEVICE_ROWS, f"device_id, {DEVICE_PAYLOAD}", sql.MILLISECOND
)


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective row for each account as of 2022-06-30."""
    history = load(spark, data_dir, "account_history")
    return in_force.history_as_of(history, ACCOUNTS, date(2022, 6, 30))


HISTORY_AS_OF_SQL = f"""
    SELECT * FROM account_history h WHERE DATE '2022-06-30' BETWEEN valid_from AND valid_to
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY {sql.precedence_order(ACCOUNT_PAYLOAD)}) = 1"""


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the accounts at each month end in the history."""
    history = load(spark, data_dir, "account_history")
    return in_force.build_month_end_snapshots(history, ACCOUNTS, FIRST_DAY, LAST_DAY)


MONTH_END_SNAPSHOTS_SQL = f"""
    SELECT account_id, d AS snapshot_date, {ACCOUNT_PAYLOAD} FROM {sql.ACCOUNT_DAYS}
    WHERE d = last_day(d)"""


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate polls and join each to its device's run mode and firmware as of the poll time."""
    polls = load(spark, data_dir, "device_polls")
    facts = polls.select("poll_id", "device_id", "polled_at", "units_used").distinct()
    history = load(spark, data_dir, "device_history")
    return joins.point_in_time_join(facts, "polled_at", history, DEVICES, source=polls)


POINT_IN_TIME_JOIN_SQL = f"""
    SELECT poll_id, p.device_id, polled_at, units_used, {DEVICE_PAYLOAD}, valid_from AS state_from
    FROM device_polls p LEFT JOIN device_history h
      ON h.device_id = p.device_id AND polled_at BETWEEN valid_from AND valid_to
    QUALIFY row_number() OVER (
        PARTITION BY poll_id ORDER BY {sql.precedence_order(DEVICE_PAYLOAD)}) = 1"""


def align_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align rating and renewal periods into one history of grade and renewal date per account."""
    ratings = load(spark, data_dir, "rating_periods")
    renewals = load(spark, data_dir, "renewal_periods")
    aligned = joins.align_histories(ratings, renewals, PERIODS)
    return aligned.drop("in_left").withColumnRenamed("in_right", "has_renewal_row")


ALIGN_HISTORIES_SQL = f"""
    WITH cuts AS (FROM rating_periods UNION ALL BY NAME FROM renewal_periods),
    paired AS (
        SELECT account_id, grade, renews_on, r.account_id IS NOT NULL AS has_renewal_row,
               valid_from, valid_to
        FROM {sql.effective_rows("rating_periods", "account_id", "grade", "0", cuts="cuts")} g
        FULL JOIN {sql.effective_rows("renewal_periods", "account_id", "renews_on", "0", cuts="cuts")} r
        USING (account_id, valid_from, valid_to))
    SELECT * FROM {sql.merged("paired", "account_id, grade, renews_on, has_renewal_row")}"""
