"""Streaming jobs that replay a full table in micro-batches and return the final output table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from spanwise.plans.scratch import new_scratch_dir
from spanwise.queries import sql_parts as sql
from spanwise.queries.catalog import (
    ACCOUNTS,
    ADDRESSES,
    DAILY_DUMPS,
    DEVICES,
    PERIODS,
    POLLS,
    get_link_observations,
    load,
    new_output_tables,
)
from spanwise.queries.csv_files import (
    EXPORT_RECORDS,
    REPAIRED_EXPORTS,
    restore_exports,
    with_archived_names,
)
from spanwise.queries.lookups import POINT_IN_TIME_JOIN_SQL
from spanwise.sources.files import Location
from spanwise.sources.table import Table
from spanwise.streaming import histories
from spanwise.streaming.batches import run_available_now, replay_as_stream
from spanwise.streaming.csv_inbox import build_csv_repair_writer
from spanwise.streaming.usage import FactColumns, build_daily_usage_writer

NUM_BATCHES = 3


def stream_snapshot_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the first and last date of each account state as snapshots are loaded."""
    (table,) = new_output_tables(spark, "stream_snapshot_envelopes", "envelopes")
    snapshots_df = _stream(spark, data_dir, "account_snapshots", "loaded_at")
    run_available_now(histories.build_envelope_writer(snapshots_df, DAILY_DUMPS, table))
    return table.read()


def stream_snapshots_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the lossless account history as snapshots, late rows and restatements are loaded."""
    (table,) = new_output_tables(
        spark, "stream_snapshots_to_history", "history", dated_by="valid_to"
    )
    snapshots_df = _stream(spark, data_dir, "account_snapshots", "loaded_at")
    run_available_now(histories.keep_history(snapshots_df, DAILY_DUMPS, table))
    return table.read()


def stream_repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally repair the account history as its rows arrive out of order."""
    table_names = "repaired", "quarantine"
    table, quarantine = new_output_tables(
        spark, "stream_repair_history", *table_names, dated_by="valid_to"
    )
    history_df = _stream(spark, data_dir, "account_history")
    run_available_now(
        histories.build_history_repair_writer(history_df, ACCOUNTS, table, quarantine)
    )
    return table.read()


def stream_merge_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge renewal periods as they arrive out of order."""
    (table,) = new_output_tables(
        spark, "stream_merge_periods", "merged", dated_by="valid_to"
    )
    run_available_now(
        histories.build_period_merge_writer(
            _stream(spark, data_dir, "renewal_periods"), PERIODS, table
        )
    )
    return table.read()


STREAM_MERGE_PERIODS_SQL = "SELECT * FROM " + sql.merged(
    sql.non_empty_periods("renewal_periods"), "account_id, renews_on"
)


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each device's current link state and its start time as polls are received."""
    (table,) = new_output_tables(spark, "stream_current_state", "current")
    polls_df = get_link_observations(
        _stream(spark, data_dir, "device_polls", "received_at")
    )
    run_available_now(histories.keep_current_state(polls_df, POLLS, table))
    return table.read().withColumnRenamed("valid_to", "last_polled_at")


STREAM_CURRENT_STATE_SQL = f"""
    SELECT device_id, link_state, valid_from, valid_to AS last_polled_at
    FROM {sql.POLL_ISLANDS} WHERE next_from IS NULL"""


def stream_usage_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily usage per run mode as polls are received, counting each poll once."""
    (table,) = new_output_tables(spark, "stream_usage_by_mode", "usage")
    polls_df = _stream(spark, data_dir, "device_polls", "received_at")
    fact_cols = FactColumns(id="poll_id", at="polled_at", amount="units_used")
    history_df = load(spark, data_dir, "device_history")
    run_available_now(
        build_daily_usage_writer(
            polls_df, fact_cols, history_df, DEVICES, "run_mode", table
        )
    )
    return table.read().toDF("poll_date", "run_mode", "poll_count", "total_units")


STREAM_USAGE_BY_MODE_SQL = f"""
    SELECT polled_at::DATE AS poll_date, run_mode, count(*) AS poll_count,
           coalesce(sum(units_used), 0)::BIGINT AS total_units
    FROM ({POINT_IN_TIME_JOIN_SQL}) WHERE polled_at IS NOT NULL GROUP BY ALL"""


def stream_csv_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the address exports as they arrive in a watched directory and return the ledger."""
    base_dir = restore_exports(spark, data_dir, "stream_csv_repair")
    source = Location(spark, f"{base_dir}/source")
    inbox = Location(spark, f"{base_dir}/inbox")
    inbox.make_folder()
    ledger = Table(spark, f"{base_dir}/ledger")
    quarantine = Table(spark, f"{base_dir}/quarantine")
    writer = build_csv_repair_writer(
        str(inbox), f"{base_dir}/output", ADDRESSES, ledger, quarantine
    )

    file_names = source.names()
    for batch_index in range(NUM_BATCHES):
        for name in file_names[batch_index::NUM_BATCHES]:
            (source / name).move_to(inbox / name)
        run_available_now(writer)
    return with_archived_names(ledger.read(), data_dir)


STREAM_CSV_REPAIR_SQL = f"""
    WITH {EXPORT_RECORDS}
    SELECT file_name, if(file_name IN (SELECT file_name FROM accepted), 'repaired', 'refused')
            AS outcome,
        (SELECT count(*) FROM readable x WHERE x.file_name = f.file_name) AS records,
        (SELECT count(*) FROM {REPAIRED_EXPORTS} x WHERE x.file_name = f.file_name) AS rows_written
    FROM (SELECT DISTINCT file_name FROM export_lines) f"""


def _stream(
    spark: SparkSession, data_dir: str, table_name: str, *arrival_cols: str
) -> DataFrame:
    """Replay a table as a stream, ordered by any ``arrival_cols`` and then by row hash."""
    df = load(spark, data_dir, table_name)
    sort_cols: list[Column] = [*map(col, arrival_cols), xxhash64(*df.columns)]
    return replay_as_stream(
        df, sort_cols, f"{new_scratch_dir(spark)}/inbox", NUM_BATCHES
    )
