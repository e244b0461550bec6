"""Schemas and column specs for the query input tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spanwise.functions.formats import TimeFormat
from spanwise.jobs.csv_repair import ExportLayout
from spanwise.plans.scratch import new_work_dir
from spanwise.sources.table import Table
from spanwise.spec import HistorySpec, SnapshotSpec

_ACCOUNT_PAYLOAD_DDL = (
    "plan_code string, account_status string, credit_limit decimal(10,2)"
)
_DATE_RANGE_DDL = "valid_from date, valid_to date"

SCHEMAS = {
    "account_corrections": (
        f"correction_id bigint, account_id bigint, change_kind string, {_ACCOUNT_PAYLOAD_DDL}, {_DATE_RANGE_DDL}, "
        "recorded_at timestamp_ntz"
    ),
    "account_history": f"account_id bigint, {_ACCOUNT_PAYLOAD_DDL}, {_DATE_RANGE_DDL}",
    "account_merges": "old_account_id bigint, new_account_id bigint, merged_on date",
    "account_snapshots": (
        f"account_id bigint, {_ACCOUNT_PAYLOAD_DDL}, snapshot_date date, loaded_at timestamp_ntz"
    ),
    "device_history": (
        "device_id bigint, run_mode string, firmware string, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz"
    ),
    "device_polls": (
        "poll_id bigint, device_id bigint, polled_at timestamp_ntz, link_state string, "
        "units_used bigint, received_at timestamp_ntz"
    ),
    "export_lines": "file_name string, line_no bigint, line_text string",
    "plan_prices": f"plan_code string, daily_fee decimal(8,4), {_DATE_RANGE_DDL}",
    "rating_periods": f"account_id bigint, grade string, {_DATE_RANGE_DDL}",
    "renewal_periods": f"account_id bigint, renews_on date, {_DATE_RANGE_DDL}",
    "stock_export": (
        "article_code string, depot_code string, stock_band string, "
        "valid_from string, valid_to string"
    ),
}

ACCOUNTS = HistorySpec("account_id")
DEVICES = HistorySpec("device_id", offset=timedelta(milliseconds=1))
PERIODS = HistorySpec.half_open("account_id")
STOCK = HistorySpec(["article_code", "depot_code"], offset=timedelta(days=7))
STOCK_FORMAT = TimeFormat("yyyy-MM-dd HH:mm:ss")
ADDRESSES = ExportLayout(
    ["ID", "Data", "Note", "From", "To"], HistorySpec("ID", "From", "To")
)

DAILY_DUMPS = SnapshotSpec("account_id", "snapshot_date", revision="loaded_at")
POLLS = SnapshotSpec("device_id", "polled_at", revision="poll_id")

# Date range covered by account_history.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2023, 12, 31)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def new_output_tables(
    spark: SparkSession, job_name: str, *table_names: str, dated_by: str | None = None
) -> list[Table]:
    """Return the output tables for one job run, located in a new work directory."""
    work_dir = new_work_dir(spark, job_name)
    return [Table(spark, f"{work_dir}/{name}", dated_by) for name in table_names]


def get_link_observations(polls: DataFrame) -> DataFrame:
    """Return link state observations from polls with a non-null device ID and timestamp."""
    valid_polls = polls.dropna(subset=["device_id", "polled_at"])
    return valid_polls.select("device_id", "link_state", "polled_at", "poll_id")
