"""Approximate aggregates, sampling and predictions.

These queries have no exact SQL equivalent. The reference SQL computes the exact values being
estimated and the simple baselines that the models must beat.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, desc, lit

from spanwise.functions.instants import day
from spanwise.models import anomalies, change_profiles, next_state, reversion
from spanwise.operators import sketches
from spanwise.operators.bounds import union_histories
from spanwise.operators.spells import extract_state_changes
from spanwise.plans.scratch import materialize, new_work_dir
from spanwise.queries import sql_parts as sql
from spanwise.queries.catalog import (
    DAILY_DUMPS,
    DEVICES,
    PERIODS,
    load,
    new_output_tables,
)
from spanwise.queries.reports import GRADE_SPELLS
from spanwise.sources.ordered import write_numbered


def approx_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct device and device state counts, grouped by the month of ``valid_from``."""
    counts = sketches.estimate_monthly_state_counts(
        load(spark, data_dir, "device_history"), DEVICES
    )
    return counts.withColumnRenamed("approx_keys", "approx_devices")


EXACT_STATE_COUNTS_SQL = """
    SELECT date_trunc('month', valid_from)::DATE AS month_start, count(*) AS row_count,
           count(DISTINCT device_id), count(DISTINCT (device_id, run_mode, firmware))
    FROM device_history WHERE valid_from IS NOT NULL GROUP BY ALL"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate device row duration quantiles per run mode, to help choose a snapshot interval."""
    return sketches.estimate_duration_quantiles(
        load(spark, data_dir, "device_history"), DEVICES, "run_mode"
    )


SORTED_DURATIONS_SQL = """
    SELECT run_mode, list_sort(list(date_diff('millisecond', valid_from, valid_to) + 1))
    FROM device_history WHERE valid_from <= valid_to GROUP BY ALL"""


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices that account for at least 0.2% of the history rows."""
    return sketches.find_heavy_hitters(
        load(spark, data_dir, "device_history"), "device_id", share=0.002
    )


ROWS_PER_DEVICE_SQL = "SELECT device_id, count(*) FROM device_history GROUP BY ALL"


def sample_whole_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the same 10% account sample from three histories and count rows per account in each."""
    count_columns = {
        "account_history": "history_rows",
        "rating_periods": "rating_rows",
        "renewal_periods": "renewal_rows",
    }
    samples = {}
    for name, table in zip(
        count_columns, new_output_tables(spark, "sample", *count_columns), strict=True
    ):
        sampled = sketches.sample_timelines(
            load(spark, data_dir, name), ["account_id"], share=0.1
        )
        samples[name] = table.replace(sampled).select("account_id")
    return (
        union_histories(samples)
        .groupBy("account_id")
        .agg(
            *(
                count_if(col("origin") == name).alias(alias)
                for name, alias in count_columns.items()
            )
        )
    )


ROWS_PER_ACCOUNT_SQL = """
    SELECT account_id, count_if(t = 1), count_if(t = 2), count_if(t = 3) FROM (
        SELECT account_id, 1 AS t FROM account_history
        UNION ALL SELECT account_id, 2 FROM rating_periods
        UNION ALL SELECT account_id, 3 FROM renewal_periods)
    GROUP BY ALL"""


def predict_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a model of the probability that an account change is reverted within 14 days.

    The model is trained on changes at least 50 days old and scores changes 14 to 35 days old.
    This avoids label leakage: every training label is known before the first scored change.
    """
    snapshots = load(spark, data_dir, "account_snapshots")
    changes = materialize(
        reversion.build_labelled_changes(snapshots, DAILY_DUMPS, "account_status", 14)
    )
    latest_date = snapshots.agg(F.max(DAILY_DUMPS.time).cast("string")).first()[0]
    age_days = datediff(lit(latest_date).cast("date"), DAILY_DUMPS.time)
    model_path = f"{new_work_dir(spark, 'predict_reversion')}/model"
    reversion.train_reversion_model(changes.where(age_days >= 50), model_path)
    return reversion.score_changes(changes.where(age_days.between(14, 35)), model_path)


_ACCOUNT_CHANGES = f"""(
    WITH w AS (SELECT *, ({sql.ACCOUNT_PAYLOAD})::VARCHAR AS payload FROM {sql.deduplicated_snapshots()})
    SELECT account_id, snapshot_date, account_status,
        (SELECT max(snapshot_date) FROM w) - snapshot_date AS age,
        EXISTS (FROM w WHERE w.account_id = c.account_id AND w.payload = c.payload
            AND w.snapshot_date < c.snapshot_date) AS seen,
        EXISTS (FROM w WHERE w.account_id = c.account_id AND w.payload = c.old
            AND w.snapshot_date - c.snapshot_date BETWEEN 1 AND 14) AS reverted
    FROM (
        SELECT *, lag(payload) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS old FROM w
    ) c WHERE payload <> old)"""
HELD_OUT_REVERSIONS_SQL = f"""
    SELECT account_id, snapshot_date, reverted FROM {_ACCOUNT_CHANGES}
    WHERE age BETWEEN 14 AND 35"""
RATE_PER_STATUS_ERROR_SQL = f"""
    WITH changes AS {_ACCOUNT_CHANGES}, past AS (FROM changes WHERE age >= 50)
    SELECT avg((reverted::INT - coalesce(
        (SELECT avg(reverted::INT) FROM past p
         WHERE p.seen = c.seen AND p.account_status IS NOT DISTINCT FROM c.account_status),
        (SELECT avg(reverted::INT) FROM past))) ** 2)
    FROM changes c WHERE age BETWEEN 14 AND 35"""


def predict_next_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest next-grade predictions on changes from 2023 onward, training on earlier changes."""
    changes = extract_state_changes(
        load(spark, data_dir, "rating_periods"), PERIODS, "grade"
    )
    is_train = col("changed_on") < day(date(2023, 1, 1))
    return next_state.predict_next_value(
        changes.where(is_train), changes.where(~is_train)
    ).select(
        "account_id",
        "changed_on",
        *(
            col(f"{prefix}_value").alias(f"{prefix}_grade")
            for prefix in ("old", "new", "predicted")
        ),
    )


_GRADE_CHANGES = f"""(
    SELECT account_id, valid_from AS changed_on,
           lag(grade) OVER (PARTITION BY account_id ORDER BY valid_from) AS old_grade,
           grade AS new_grade
    FROM {GRADE_SPELLS} QUALIFY old_grade IS NOT NULL)"""
HELD_OUT_GRADE_CHANGES_SQL = (
    f"SELECT * FROM {_GRADE_CHANGES} WHERE changed_on >= DATE '2023-01-01'"
)
MOST_FREQUENT_SUCCESSOR_ACCURACY_SQL = f"""
    SELECT avg((new_grade IS NOT DISTINCT FROM usual)::INT)
    FROM ({HELD_OUT_GRADE_CHANGES_SQL}) LEFT JOIN (
        SELECT old_grade, mode(new_grade ORDER BY new_grade) AS usual FROM {_GRADE_CHANGES}
        WHERE changed_on < DATE '2023-01-01' GROUP BY ALL) USING (old_grade)"""


def cluster_change_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into four clusters by their plan, status and credit limit change rates."""
    feature_columns = ["plan_rate", "status_rate", "limit_rate"]
    rates = change_profiles.compute_change_rates(
        load(spark, data_dir, "account_snapshots"), DAILY_DUMPS
    )
    return change_profiles.cluster_profiles(
        rates.toDF("account_id", *feature_columns), feature_columns, clusters=4
    )


_CHANGE_FLAGS = sql.format_columns(
    sql.ACCOUNT_PAYLOAD, "({0} IS DISTINCT FROM lag({0}) OVER w)::INT AS {0}"
)
CHANGE_RATES_SQL = f"""
    SELECT account_id, avg(plan_code) AS plan_rate, avg(account_status) AS status_rate,
           avg(credit_limit) AS limit_rate
    FROM (
        SELECT account_id, {_CHANGE_FLAGS} FROM {sql.deduplicated_snapshots()}
        WINDOW w AS (PARTITION BY account_id ORDER BY snapshot_date)
        QUALIFY row_number() OVER w > 1)
    GROUP BY ALL"""


def suspicious_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all devices by timeline anomaly score. Rows shorter than a minute count as flapping."""
    history = load(spark, data_dir, "device_history")
    scored = anomalies.score_timelines(history, DEVICES, brief=timedelta(minutes=1))
    work_dir = new_work_dir(spark, "suspicious_timelines")
    return write_numbered(
        scored, [desc("score"), col("device_id")], work_dir, "suspicion_rank"
    )
