"""Billing, usage and credit reports computed directly from the unrepaired histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from spanwise.operators import reports, spells
from spanwise.queries import sql_parts as sql
from spanwise.queries.catalog import (
    ACCOUNTS,
    DEVICES,
    FIRST_DAY,
    LAST_DAY,
    PERIODS,
    load,
)

GRADE_SPELLS = sql.value_islands(
    """(SELECT account_id, valid_from AS assessed_on, max(grade) AS grade FROM rating_periods
        WHERE valid_from < valid_to GROUP BY ALL)""",
    "account_id",
    "assessed_on",
    "grade",
)


def daily_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily account count and credit exposure for each status."""
    history_df = load(spark, data_dir, "account_history")
    return reports.count_daily_states(
        history_df, ACCOUNTS, "account_status", "credit_limit", FIRST_DAY, LAST_DAY
    ).select(
        "report_date",
        "account_status",
        col("key_count").alias("account_count"),
        col("total_amount").cast("decimal(28,2)").alias("total_limit"),
    )


DAILY_STATE_COUNTS_SQL = f"""
    SELECT d AS report_date, account_status, count(*) AS account_count,
           sum(credit_limit)::DECIMAL(28, 2) AS total_limit
    FROM {sql.ACCOUNT_DAYS} GROUP BY ALL"""


def prorated_plan_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per plan, billing each account-day at that day's lowest price."""
    history_df = load(spark, data_dir, "account_history")
    prices_df = load(spark, data_dir, "plan_prices")
    fees_df = reports.compute_prorated_fees(
        history_df, prices_df, ACCOUNTS, "plan_code", "daily_fee", FIRST_DAY, LAST_DAY
    )
    decimal_fee = col("total_fee").cast("decimal(28,4)")
    return fees_df.withColumnRenamed("key_days", "account_days").withColumn(
        "total_fee", decimal_fee
    )


PRORATED_PLAN_FEES_SQL = f"""
    SELECT date_trunc('month', d)::DATE AS month_start, plan_code, count(*) AS account_days,
           count(*) - count(fee) AS unpriced_days,
           coalesce(sum(fee), 0)::DECIMAL(28, 4) AS total_fee
    FROM (
        SELECT *, (
            SELECT min(daily_fee) FROM plan_prices p
            WHERE p.plan_code = a.plan_code AND d BETWEEN p.valid_from AND p.valid_to) AS fee
        FROM {sql.ACCOUNT_DAYS} a)
    GROUP BY ALL"""


def unpriced_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which an account was on a plan that had no price."""
    prices_df = load(spark, data_dir, "plan_prices").where(isnotnull("daily_fee"))
    history_df = load(spark, data_dir, "account_history")
    return reports.find_unmatched_periods(history_df, prices_df, ACCOUNTS, "plan_code")


UNPRICED_PERIODS_SQL = f"""
    WITH cuts AS (
        SELECT account_id, valid_from, valid_to FROM account_history
        UNION SELECT account_id, p.valid_from, p.valid_to
        FROM account_history JOIN plan_prices p USING (plan_code)),
    unpriced AS (
        FROM {sql.effective_rows("account_history", "account_id", sql.ACCOUNT_PAYLOAD, "1", "cuts")} f
        WHERE plan_code IS NOT NULL AND NOT EXISTS (
            FROM plan_prices p WHERE p.plan_code = f.plan_code AND daily_fee IS NOT NULL
                AND f.valid_from BETWEEN p.valid_from AND p.valid_to))
    SELECT * FROM {sql.merged("unpriced", "account_id, plan_code", "1")}"""


def time_in_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the milliseconds each device spent in each mode, without double-counting overlaps."""
    return reports.compute_time_in_state(
        load(spark, data_dir, "device_history"), DEVICES, "run_mode"
    )


TIME_IN_MODE_SQL = f"""
    SELECT device_id, run_mode,
           sum(date_diff('millisecond', valid_from, valid_to) + 1)::BIGINT AS total_ms,
           total_ms / sum(total_ms) OVER (PARTITION BY device_id) AS time_share
    FROM {sql.EFFECTIVE_DEVICE_ROWS} GROUP BY device_id, run_mode"""


def grade_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the credit grade transition matrix."""
    return spells.compute_transition_matrix(
        load(spark, data_dir, "rating_periods"), PERIODS, "grade"
    )


GRADE_TRANSITIONS_SQL = f"""
    SELECT grade AS from_grade, to_grade, count(*) AS transition_count,
           count(*) FILTER (after_next = grade) AS reverted_count,
           count(*) / sum(count(*)) OVER (PARTITION BY grade) AS probability,
           avg(next_from - valid_from) AS mean_days
    FROM (
        SELECT *, lead(grade) OVER w AS to_grade, lead(grade, 2) OVER w AS after_next
        FROM {GRADE_SPELLS} WINDOW w AS (PARTITION BY account_id ORDER BY valid_from))
    WHERE to_grade IS NOT NULL GROUP BY grade, to_grade"""


def grade_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a credit grade is unchanged after a given number of days."""
    return spells.estimate_survival_curve(
        load(spark, data_dir, "rating_periods"), PERIODS, "grade"
    )


GRADE_SURVIVAL_CURVE_SQL = f"""
    WITH spells AS (
        SELECT grade, (coalesce(next_from, valid_to) - valid_from)::INT AS duration_days, next_from
        FROM {GRADE_SPELLS}),
    steps AS (
        SELECT grade, duration_days, (
            SELECT count(*) FROM spells s
            WHERE s.grade = e.grade AND s.duration_days >= e.duration_days) AS at_risk,
            count(*) AS changed
        FROM spells e WHERE next_from IS NOT NULL GROUP BY grade, duration_days)
    SELECT *, product(1 - changed / at_risk) OVER (PARTITION BY grade ORDER BY duration_days)
        AS survival FROM steps"""
