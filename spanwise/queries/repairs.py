"""Repair range conflicts in the account and device histories and report repair statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwise.jobs import build
from spanwise.jobs.run_log import RunLog
from spanwise.operators import chains, repair
from spanwise.plans.scratch import get_shared_dir
from spanwise.queries import sql_parts as sql
from spanwise.queries.catalog import (
    ACCOUNTS,
    DAILY_DUMPS,
    DEVICES,
    PERIODS,
    load,
    new_output_tables,
)
from spanwise.queries.sql_parts import ACCOUNT_PAYLOAD, DEVICE_PAYLOAD, MILLISECOND


def repair_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account history with each range split around the ranges nested in it."""
    target, quarantine = new_output_tables(
        spark, "repair_account_history", "repaired", "quarantine"
    )
    build.repair_history(
        load(spark, data_dir, "account_history"), ACCOUNTS, target, quarantine
    )
    return target.read()


REPAIR_ACCOUNT_HISTORY_SQL = f"SELECT * FROM {sql.REPAIRED_ACCOUNTS}"


def repair_device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired device history, which has millisecond precision and heavy key skew."""
    target, quarantine = new_output_tables(
        spark, "repair_device_history", "repaired", "quarantine"
    )
    build.repair_history(
        load(spark, data_dir, "device_history"), DEVICES, target, quarantine
    )
    return target.read()


REPAIR_DEVICE_HISTORY_SQL = f"SELECT * FROM {sql.REPAIRED_DEVICES}"


def repair_rating_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair half-open rating periods, splitting with a zero offset and dropping empty segments."""
    return repair.resolve_conflicts(load(spark, data_dir, "rating_periods"), PERIODS)


REPAIR_RATING_PERIODS_SQL = f"""
    SELECT * FROM {sql.repaired(sql.non_empty_periods("rating_periods"), "account_id", "grade", "0")}
    WHERE valid_from < valid_to"""


def build_and_repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily snapshots to one range per account state, then split recurring states."""
    (target,) = new_output_tables(spark, "build_and_repair_history", "history")
    run_log = RunLog(
        f"{get_shared_dir(spark)}/logs/builds", f"{data_dir}/account_snapshots.parquet"
    )
    snapshots = load(spark, data_dir, "account_snapshots")
    build.build_and_repair(snapshots, DAILY_DUMPS, ACCOUNTS, target, run_log)
    return target.read()


BUILD_AND_REPAIR_HISTORY_SQL = "SELECT * FROM " + sql.repaired(
    sql.envelopes("account_snapshots"), "account_id", ACCOUNT_PAYLOAD, "1"
)


def repair_then_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the device history, merge adjacent same-state ranges, and write the result."""
    (target,) = new_output_tables(spark, "repair_then_merge", "history")
    build.normalize_history(load(spark, data_dir, "device_history"), DEVICES, target)
    return target.read()


REPAIR_THEN_MERGE_SQL = "SELECT * FROM " + sql.merged(
    sql.REPAIRED_DEVICES, f"device_id, {DEVICE_PAYLOAD}", MILLISECOND
)


def split_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split account ranges around nested ranges that start later, applying no other repairs."""
    return repair.split_containing(load(spark, data_dir, "account_history"), ACCOUNTS)


SPLIT_CONTAINING_SQL = "SELECT * FROM " + sql.repaired(
    "account_history",
    "account_id",
    ACCOUNT_PAYLOAD,
    "1",
    inner="i.valid_from > o.valid_from",
)


def defer_same_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the starts of same-start account ranges so they run consecutively, shortest first."""
    return repair.defer_same_start(load(spark, data_dir, "account_history"), ACCOUNTS)


DEFER_SAME_START_SQL = f"""
    WITH r AS {sql.with_nesting_order("account_history", ACCOUNT_PAYLOAD)}
    SELECT * FROM (
        SELECT account_id, {ACCOUNT_PAYLOAD}, coalesce((
            SELECT max(i.valid_to) + 1 FROM r i
            WHERE i.account_id = o.account_id AND i.valid_from = o.valid_from AND i.n > o.n
        ), o.valid_from) AS valid_from, valid_to FROM r o)
    WHERE valid_from <= valid_to"""


def conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fix and record counts for each device that a repair would change."""
    return repair.conflict_report(load(spark, data_dir, "device_history"), DEVICES)


CONFLICT_REPORT_SQL = f"""
    SELECT * FROM {sql.fixes_per_key("device_history", "device_id", DEVICE_PAYLOAD)}
    WHERE fixes > 0"""


def repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total fixes, records and affected keys for a repair of the account history."""
    return repair.repair_summary(load(spark, data_dir, "account_history"), ACCOUNTS)


REPAIR_SUMMARY_SQL = f"""
    SELECT coalesce(sum(fixes), 0)::BIGINT AS total_fixes,
           coalesce(sum(records), 0)::BIGINT AS total_records,
           count(*) FILTER (fixes > 0) AS keys_fixed
    FROM {sql.fixes_per_key("account_history", "account_id", ACCOUNT_PAYLOAD)}"""


def nesting_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nesting depth of each range within its device's history."""
    return chains.nesting_depth(load(spark, data_dir, "device_history"), DEVICES)


NESTING_DEPTH_SQL = """
    WITH RECURSIVE r AS (
        SELECT DISTINCT device_id, valid_from, valid_to FROM device_history
        WHERE valid_from <= valid_to),
    chains AS (
        SELECT *, 0 AS depth FROM r
        UNION
        SELECT i.*, o.depth + 1 FROM chains o JOIN r i ON i.device_id = o.device_id
        WHERE i.valid_from >= o.valid_from AND i.valid_to <= o.valid_to
          AND (i.valid_from > o.valid_from OR i.valid_to < o.valid_to))
    SELECT device_id, valid_from, valid_to, max(depth) AS depth FROM chains GROUP BY ALL"""
