"""History table maintenance: snapshot upserts, late-arriving data, corrections and archiving."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from spanwise.functions.columns import join_null_safe
from spanwise.functions.instants import day
from spanwise.jobs import maintain
from spanwise.operators import bounds, corrections
from spanwise.operators.dimension import number_versions, splice_snapshots
from spanwise.operators.in_force import flatten_history
from spanwise.operators.merge import merge_adjacent
from spanwise.operators.snapshots import snapshots_to_history
from spanwise.plans.scratch import new_work_dir
from spanwise.queries import sql_parts as sql
from spanwise.queries.catalog import (
    ACCOUNTS,
    DAILY_DUMPS,
    PERIODS,
    load,
    new_output_tables,
)
from spanwise.queries.sql_parts import ACCOUNT_PAYLOAD
from spanwise.sources.published import publish

_STATE_COLUMNS = f"account_id, {ACCOUNT_PAYLOAD}"
_VALID_CORRECTIONS = """(
    SELECT DISTINCT * FROM account_corrections
    WHERE change_kind IN ('set', 'erase') AND valid_from <= valid_to)"""


def upsert_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily snapshots into the stored account history in two batches."""
    (table,) = new_output_tables(
        spark, "upsert_daily_snapshots", "history", dated_by="valid_to"
    )
    table.replace(
        load(spark, data_dir, "account_history").where(ACCOUNTS.holds_time).distinct()
    )

    snapshots = load(spark, data_dir, "account_snapshots")
    snapshot_date = DAILY_DUMPS.time
    min_date, max_date = snapshots.agg(
        F.min(snapshot_date), F.max(snapshot_date)
    ).first()
    if min_date is not None:
        in_first_half = snapshot_date <= day(min_date + (max_date - min_date) / 2)
        for batch in (snapshots.where(in_first_half), snapshots.where(~in_first_half)):
            maintain.upsert_snapshots(table, batch, ACCOUNTS, DAILY_DUMPS)
    return table.read()


_PAYLOAD_CHANGED = sql.format_columns(
    ACCOUNT_PAYLOAD, "s.{0} IS DISTINCT FROM h.{0}", " OR "
)
UPSERT_DAILY_SNAPSHOTS_SQL = f"""
    WITH s AS {sql.account_islands()},
    old AS (
        SELECT * REPLACE (coalesce((
            SELECT min(s.valid_from) - 1 FROM s
            WHERE h.valid_to = DATE '9999-12-31' AND s.account_id = h.account_id AND ({_PAYLOAD_CHANGED})
        ), h.valid_to) AS valid_to), h.valid_to = DATE '9999-12-31' AS was_open
        FROM (SELECT DISTINCT * FROM account_history WHERE valid_from <= valid_to) h)
    SELECT * EXCLUDE (was_open) FROM old
    UNION ALL
    SELECT {_STATE_COLUMNS}, valid_from, coalesce(next_from - 1, DATE '9999-12-31') FROM s
    WHERE NOT EXISTS (
        FROM old h WHERE was_open AND h.account_id = s.account_id AND NOT ({_PAYLOAD_CHANGED})
            AND h.valid_to >= s.valid_from)"""


def backfill_late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a history from on-time snapshots, backfill the late ones, and return the changes."""
    snapshots = load(spark, data_dir, "account_snapshots")
    is_late = datediff(col("loaded_at").cast("date"), "snapshot_date") > 1
    (table,) = new_output_tables(spark, "backfill_late_snapshots", "history")
    table.replace(snapshots_to_history(snapshots.where(~is_late), DAILY_DUMPS))
    return maintain.backfill_snapshots(
        table, snapshots, snapshots.where(is_late), DAILY_DUMPS
    )


_ON_TIME_SNAPSHOTS = (
    "(FROM account_snapshots WHERE loaded_at::DATE <= snapshot_date + 1)"
)
BACKFILL_LATE_SNAPSHOTS_SQL = f"""
    WITH old AS (SELECT * EXCLUDE (size, next_from) FROM {sql.account_islands(_ON_TIME_SNAPSHOTS)}),
    new AS (SELECT * EXCLUDE (size, next_from) FROM {sql.account_islands()})
    SELECT 'delete' AS change_kind, * FROM (FROM old EXCEPT FROM new)
    UNION ALL SELECT 'insert', * FROM (FROM new EXCEPT FROM old)"""


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the backdated corrections to a stored copy of the account history and flatten it."""
    table, quarantine = new_output_tables(
        spark, "apply_corrections", "history", "quarantine"
    )
    table.replace(load(spark, data_dir, "account_history"))
    account_corrections = load(spark, data_dir, "account_corrections")
    maintain.correct_table(
        table, account_corrections, ACCOUNTS, quarantine, flatten_all=True
    )
    return table.read()


_EFFECTIVE_ROWS = sql.effective_rows(
    f"(FROM account_history UNION ALL BY NAME FROM {_VALID_CORRECTIONS})",
    "account_id",
    ACCOUNT_PAYLOAD,
    "1",
    first="recorded_at DESC NULLS LAST, correction_id DESC,",
)
APPLY_CORRECTIONS_SQL = "SELECT * FROM " + sql.merged(
    f"(FROM {_EFFECTIVE_ROWS} WHERE change_kind IS DISTINCT FROM 'erase')",
    _STATE_COLUMNS,
    "1",
)


def bitemporal_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid-time and transaction-time ranges of each correction."""
    account_corrections = load(spark, data_dir, "account_corrections")
    return corrections.bitemporal_corrections(account_corrections, ACCOUNTS)


_BITEMPORAL_COLUMNS = (
    "correction_id, account_id, change_kind, known_from, known_to, superseded_by"
)
BITEMPORAL_CORRECTIONS_SQL = f"""
    WITH beliefs AS (
        SELECT correction_id, account_id, change_kind, a AS valid_from, b - 1 AS valid_to,
               recorded_at AS known_from, lead(recorded_at) OVER w AS known_to,
               lead(correction_id) OVER w AS superseded_by
        FROM {sql.boundary_segments(_VALID_CORRECTIONS, "account_id", "1")}
        JOIN {_VALID_CORRECTIONS} e USING (account_id)
        WHERE a BETWEEN e.valid_from AND e.valid_to
        WINDOW w AS (PARTITION BY account_id, a ORDER BY recorded_at, correction_id))
    SELECT correction_id, account_id, change_kind, valid_from, valid_to,
           known_from, known_to, superseded_by
    FROM {sql.merged("beliefs", _BITEMPORAL_COLUMNS, "1")}"""


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ratings from July 2023 onward into a compacted table and label each row's outcome."""
    periods = load(spark, data_dir, "rating_periods").where(PERIODS.holds_time)
    is_new = PERIODS.start >= day(date(2023, 7, 1))
    (table,) = new_output_tables(
        spark, "incremental_merge", "ratings", dated_by="valid_to"
    )
    table.replace(merge_adjacent(periods.where(~is_new), PERIODS))
    upserted = maintain.upsert_periods(table, periods.where(is_new), PERIODS)
    labelled = join_null_safe(table.read(), upserted, periods.columns, "left")
    return labelled.fillna({"outcome": "kept"})


_RATINGS = sql.non_empty_periods("rating_periods")
INCREMENTAL_MERGE_SQL = f"""
    WITH early AS (FROM {_RATINGS} WHERE valid_from < DATE '2023-07-01'),
    stored AS {sql.merged("early", "account_id, grade")}
    SELECT f.*, CASE WHEN count(s.grade) = 0 THEN 'inserted'
                     WHEN bool_or(s = f) THEN 'kept' ELSE 'extended' END AS outcome
    FROM {sql.merged(_RATINGS, "account_id, grade")} f LEFT JOIN stored s
      ON s.account_id = f.account_id AND s.grade = f.grade
     AND s.valid_from >= f.valid_from AND s.valid_to <= f.valid_to
    GROUP BY ALL"""


def archive_old_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive renewal history before 2022 and return the union of the archive and live tables."""
    live, archive = new_output_tables(spark, "archive_old_history", "live", "archive")
    live.replace(load(spark, data_dir, "renewal_periods"))
    maintain.archive_before(live, archive, PERIODS, date(2022, 1, 1))
    return bounds.union_histories(
        {"archive": archive.read(), "live": live.read()}, "tier"
    )


ARCHIVE_OLD_HISTORY_SQL = """
    SELECT 'archive' AS tier, * REPLACE (least(valid_to, DATE '2022-01-01') AS valid_to)
    FROM renewal_periods WHERE valid_from < DATE '2022-01-01'
    UNION ALL
    SELECT 'live', * REPLACE (greatest(valid_from, DATE '2022-01-01') AS valid_from)
    FROM renewal_periods r
    WHERE r.valid_from >= DATE '2022-01-01' OR valid_to > DATE '2022-01-01'"""


def replace_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safely overwrite a stored account history with its own flattened rows."""
    (table,) = new_output_tables(spark, "replace_history", "history")
    table.replace(load(spark, data_dir, "account_history"))
    return table.replace(flatten_history(table.read(), ACCOUNTS))


FLATTENED_ACCOUNT_HISTORY_SQL = "SELECT * FROM " + sql.merged(
    sql.effective_rows("account_history", "account_id", ACCOUNT_PAYLOAD, "1"),
    _STATE_COLUMNS,
    "1",
)


def publish_account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an SCD Type 2 account dimension as plain Parquet, then refresh it from snapshots."""
    path = f"{new_work_dir(spark, 'publish_account_dimension')}/accounts"
    history = load(spark, data_dir, "account_history")
    published = publish(
        number_versions(flatten_history(history, ACCOUNTS), ACCOUNTS), path
    )

    snapshots = load(spark, data_dir, "account_snapshots")
    refreshed = splice_snapshots(
        published.select(history.columns), snapshots, ACCOUNTS, DAILY_DUMPS
    )
    return publish(number_versions(refreshed, ACCOUNTS), path)


PUBLISH_ACCOUNT_DIMENSION_SQL = f"""
    WITH seams AS (
        SELECT account_id, min(snapshot_date) AS seam FROM account_snapshots GROUP BY ALL),
    held AS (
        SELECT {_STATE_COLUMNS}, valid_from, least(valid_to, seam - 1) AS valid_to
        FROM ({FLATTENED_ACCOUNT_HISTORY_SQL}) LEFT JOIN seams USING (account_id)
        UNION ALL
        SELECT {_STATE_COLUMNS}, snapshot_date, coalesce(
            lead(snapshot_date) OVER (PARTITION BY account_id ORDER BY snapshot_date) - 1,
            if(snapshot_date = max(snapshot_date) OVER (), DATE '9999-12-31', snapshot_date))
        FROM {sql.deduplicated_snapshots()})
    SELECT account_id,
           row_number() OVER (PARTITION BY account_id ORDER BY valid_from) AS version_no,
           {ACCOUNT_PAYLOAD}, valid_from, valid_to, valid_to = DATE '9999-12-31' AS is_current
    FROM {sql.merged("(FROM held WHERE valid_from <= valid_to)", _STATE_COLUMNS, "1")}"""


def combine_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the account history with the ``set`` corrections, as input for a repair."""
    history = load(spark, data_dir, "account_history")
    account_corrections = load(spark, data_dir, "account_corrections")
    set_corrections = account_corrections.where(
        col("change_kind") == corrections.SET
    ).select(*history.columns)
    return bounds.union_histories({"history": history, "correction": set_corrections})


COMBINE_HISTORIES_SQL = f"""
    SELECT 'history' AS origin, * FROM account_history
    UNION ALL
    SELECT 'correction', {_STATE_COLUMNS}, valid_from, valid_to FROM account_corrections
    WHERE change_kind = 'set'"""
