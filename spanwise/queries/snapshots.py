"""Histories built from daily account snapshots and device polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwise.operators import snapshots
from spanwise.queries import sql_parts as sql
from spanwise.queries.catalog import (
    DAILY_DUMPS,
    POLLS,
    get_link_observations,
    load,
    new_output_tables,
)
from spanwise.queries.sql_parts import ACCOUNT_PAYLOAD

_UNTIL_NEXT_DUMP = f"""(
    SELECT account_id, {ACCOUNT_PAYLOAD}, snapshot_date AS valid_from, valid_to
    FROM {sql.deduplicated_snapshots()} JOIN (
        SELECT snapshot_date,
               lead(snapshot_date, 1, DATE '9999-12-31') OVER (ORDER BY snapshot_date) AS valid_to
        FROM (SELECT DISTINCT snapshot_date FROM account_snapshots)) USING (snapshot_date))"""


def snapshot_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per account state, spanning its first to its last snapshot date."""
    (table,) = new_output_tables(spark, "snapshot_envelopes", "envelopes")
    snapshots_df = load(spark, data_dir, "account_snapshots")
    return table.replace(snapshots.snapshot_envelopes(snapshots_df, DAILY_DUMPS))


SNAPSHOT_ENVELOPES_SQL = f"SELECT * FROM {sql.envelopes('account_snapshots')}"


def snapshots_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lossless account history, which needs no repair."""
    (table,) = new_output_tables(spark, "snapshots_to_history", "history")
    snapshots_df = load(spark, data_dir, "account_snapshots")
    return table.replace(snapshots.snapshots_to_history(snapshots_df, DAILY_DUMPS))


SNAPSHOTS_TO_HISTORY_SQL = (
    f"SELECT * EXCLUDE (size, next_from) FROM {sql.account_islands()}"
)


def history_with_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account history, treating accounts missing from a snapshot as deleted on that date."""
    return snapshots.build_history_with_deletions(
        load(spark, data_dir, "account_snapshots"), DAILY_DUMPS
    )


HISTORY_WITH_DELETIONS_SQL = "SELECT * FROM " + sql.merged(
    _UNTIL_NEXT_DUMP, f"account_id, {ACCOUNT_PAYLOAD}"
)


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the inserts, updates and deletes between consecutive account snapshots."""
    return snapshots.build_change_feed(
        load(spark, data_dir, "account_snapshots"), DAILY_DUMPS
    )


SNAPSHOT_CHANGE_FEED_SQL = f"""
    WITH held AS {_UNTIL_NEXT_DUMP}
    SELECT coalesce(n.account_id, o.account_id) AS account_id,
           coalesce(n.valid_from, o.valid_to) AS snapshot_date,
           CASE WHEN o.account_id IS NULL THEN 'insert'
                WHEN n.account_id IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
           {sql.format_columns(ACCOUNT_PAYLOAD, "if(n.account_id IS NULL, o.{0}, n.{0}) AS {0}")}
    FROM held n FULL JOIN (FROM held WHERE valid_to < DATE '9999-12-31') o
      ON n.account_id = o.account_id AND n.valid_from = o.valid_to
    WHERE change_kind <> 'update'
       OR {sql.format_columns(ACCOUNT_PAYLOAD, "n.{0} IS DISTINCT FROM o.{0}", " OR ")}"""


def column_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate histories for each account's plan, status and credit limit."""
    return snapshots.build_column_histories(
        load(spark, data_dir, "account_snapshots"), DAILY_DUMPS
    )


_UNPIVOTED_COLUMNS_SQL = sql.format_columns(
    ACCOUNT_PAYLOAD,
    "SELECT account_id, snapshot_date, '{0}' AS column_name, {0}::VARCHAR AS column_value FROM w",
    " UNION ALL ",
)
COLUMN_HISTORIES_SQL = f"""
    WITH w AS {sql.deduplicated_snapshots()}, cells AS ({_UNPIVOTED_COLUMNS_SQL})
    SELECT * EXCLUDE (size, next_from)
    FROM {sql.value_islands("cells", "account_id, column_name", "snapshot_date", "column_value")}"""


def reverted_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the states that accounts reverted to, which cause overlapping envelopes."""
    return snapshots.find_reverted_states(
        load(spark, data_dir, "account_snapshots"), DAILY_DUMPS
    )


REVERTED_STATES_SQL = f"""
    SELECT account_id, {ACCOUNT_PAYLOAD}, count(*) AS stretch_count,
           first(next_from ORDER BY valid_from) AS first_left_on,
           list(valid_from ORDER BY valid_from)[2] AS first_back_on
    FROM {sql.account_islands()} GROUP BY ALL HAVING stretch_count > 1"""


def polls_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's link state history from its irregular polls."""
    polls_df = get_link_observations(load(spark, data_dir, "device_polls"))
    return snapshots.polls_to_history(polls_df, POLLS)


POLLS_TO_HISTORY_SQL = f"""
    SELECT device_id, link_state, valid_from, next_from AS valid_to, size AS poll_count
    FROM {sql.POLL_ISLANDS}"""
