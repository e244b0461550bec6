"""Compact histories by merging ranges that have the same state."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from spanwise.jobs.maintain import compact_table
from spanwise.operators import chains, merge
from spanwise.operators.bounds import assert_not_null
from spanwise.queries import sql_parts as sql
from spanwise.queries.catalog import ACCOUNTS, DEVICES, PERIODS, load, new_output_tables
from spanwise.sources.ordered import order_history

_RATING = "account_id, grade"
_RENEWAL = "account_id, renews_on"
_RATINGS = sql.non_empty_periods("rating_periods")
_RENEWALS = sql.non_empty_periods("renewal_periods")


def merge_rating_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rating periods to a table, failing on any null, and compact it in place."""
    periods = load(spark, data_dir, "rating_periods")
    (table,) = new_output_tables(spark, "merge_rating_periods", "ratings")
    table.replace(assert_not_null(periods, periods.columns))
    compact_table(table, PERIODS)
    return table.read()


def merge_adjacent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rating periods at query time, for consumers with read-only access to the table."""
    return merge.merge_adjacent(load(spark, data_dir, "rating_periods"), PERIODS)


MERGE_RATING_PERIODS_SQL = "SELECT * FROM " + sql.merged(
    "(SELECT DISTINCT * FROM rating_periods)", _RATING
)


def merge_renewal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a stored copy of the renewal periods. A null renewal date is a valid state."""
    (table,) = new_output_tables(spark, "merge_renewal_periods", "renewals")
    table.replace(
        assert_not_null(load(spark, data_dir, "renewal_periods"), PERIODS.roles)
    )
    compact_table(table, PERIODS)
    return order_history(table.read(), PERIODS)


MERGE_RENEWAL_PERIODS_SQL = "SELECT * FROM " + sql.merged(
    "(SELECT DISTINCT * FROM renewal_periods)", _RENEWAL
)


def merge_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid account rows, which have closed ranges and three nullable payload columns."""
    history = load(spark, data_dir, "account_history")
    return merge.merge_adjacent(history.where(ACCOUNTS.holds_time), ACCOUNTS)


MERGE_ACCOUNT_HISTORY_SQL = "SELECT * FROM " + sql.merged(
    "(FROM account_history WHERE valid_from <= valid_to)",
    f"account_id, {sql.ACCOUNT_PAYLOAD}",
    "1",
)


def project_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the device history onto ``firmware`` and merge the resulting ranges."""
    return merge.project_and_merge(
        load(spark, data_dir, "device_history"), DEVICES, ["firmware"]
    )


PROJECT_AND_MERGE_SQL = "SELECT * FROM " + sql.merged(
    "(SELECT DISTINCT * FROM device_history WHERE valid_from <= valid_to)",
    "device_id, firmware",
    sql.MILLISECOND,
    more="count(*) AS row_count",
)


def merge_across_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ratings across gaps of up to a week in which the account had no other grade."""
    periods = load(spark, data_dir, "rating_periods")
    return merge.merge_across_short_gaps(periods, PERIODS, timedelta(days=7))


MERGE_ACROSS_SHORT_GAPS_SQL = f"""
    WITH runs AS (
        SELECT *, lag(valid_to) OVER (PARTITION BY {_RATING} ORDER BY valid_from) AS gap_from
        FROM {sql.merged(_RATINGS, _RATING)}),
    judged AS (
        SELECT *, coalesce(valid_from - gap_from <= 7, false) AND NOT EXISTS (
            FROM {_RATINGS} x WHERE x.account_id = r.account_id AND x.grade <> r.grade
                AND x.valid_from < r.valid_from AND x.valid_to > r.gap_from) AS bridged
        FROM runs r),
    chained AS (
        SELECT *, sum((NOT bridged)::INT) OVER (PARTITION BY {_RATING} ORDER BY valid_from) AS chain
        FROM judged)
    SELECT {_RATING}, min(valid_from) AS valid_from, max(valid_to) AS valid_to,
           sum(if(bridged, c.valid_from - gap_from, 0))::BIGINT AS bridged_days
    FROM chained c GROUP BY {_RATING}, chain"""


def carry_run_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each rating period with the start date of its contiguous run of the same grade."""
    return merge.add_run_start(load(spark, data_dir, "rating_periods"), PERIODS)


CARRY_RUN_START_SQL = f"""
    SELECT * EXCLUDE (run), min(valid_from) OVER (PARTITION BY {_RATING}, run) AS run_from
    FROM {sql.with_run_ids("(FROM rating_periods WHERE valid_from < valid_to)", _RATING)}"""


def pair_run_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge of the renewal periods, returning only the runs that span multiple rows."""
    return merge.find_multi_row_runs(load(spark, data_dir, "renewal_periods"), PERIODS)


PAIR_RUN_BOUNDS_SQL = f"""
    SELECT {_RENEWAL}, row_number() OVER (PARTITION BY {_RENEWAL} ORDER BY valid_from) AS run_no,
           valid_from, valid_to, row_count
    FROM {sql.merged(_RENEWALS, _RENEWAL, more="count(*) AS row_count")} WHERE row_count > 1"""


def extend_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively merge same-grade rating periods where one ends exactly as the next starts."""
    return chains.merge_linked_ranges(load(spark, data_dir, "rating_periods"), PERIODS)


EXTEND_UNTIL_STABLE_SQL = f"""
    WITH RECURSIVE r AS {_RATINGS},
    reached AS (
        SELECT *, 0 AS hops FROM r WHERE NOT EXISTS (
            FROM r p WHERE p.account_id = r.account_id AND p.grade = r.grade
                AND p.valid_to = r.valid_from)
        UNION
        SELECT c.account_id, c.grade, c.valid_from, r.valid_to, hops + 1
        FROM reached c JOIN r USING ({_RATING}) WHERE r.valid_from = c.valid_to)
    SELECT * FROM reached
    QUALIFY row_number() OVER (
        PARTITION BY {_RATING}, valid_from ORDER BY valid_to DESC, hops) = 1"""


def rekey_merged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey ratings to the final surviving account; write out accounts unresolved due to cycles."""
    merges = load(spark, data_dir, "account_merges")
    survivors = chains.resolve_survivors(merges, "old_account_id", "new_account_id")
    (unresolved_table,) = new_output_tables(
        spark, "rekey_merged_accounts", "looping_accounts"
    )
    unresolved_table.replace(
        survivors.where(isnull("survivor")).select(col("key").alias("account_id"))
    )
    rekeyed = chains.rekey_history(
        load(spark, data_dir, "rating_periods"), survivors, PERIODS
    )
    return rekeyed.withColumnRenamed("source_keys", "source_accounts")


REKEY_MERGED_ACCOUNTS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT old_account_id AS source, new_account_id AS target FROM account_merges
        WHERE old_account_id <> new_account_id),
    paths AS (
        FROM links
        UNION SELECT p.source, l.target FROM paths p JOIN links l ON l.source = p.target),
    ends AS (FROM paths WHERE target NOT IN (SELECT source FROM links)),
    moved AS (
        SELECT coalesce(target, r.account_id) AS account_id, r.account_id AS original, grade,
               valid_from, valid_to
        FROM {_RATINGS} r LEFT JOIN ends ON source = r.account_id)
    SELECT *
    FROM {sql.merged("moved", _RATING, more="count(DISTINCT original) AS source_accounts")}"""
