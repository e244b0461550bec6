"""Diagnostic queries that show the intermediate steps of merging rating and renewal periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwise.operators import neighbors
from spanwise.queries.catalog import PERIODS, load

_STATE_ROW_COUNT = "count(*) OVER (PARTITION BY account_id, renews_on)"
_SAME_RENEWAL = """renewal_periods x WHERE x.valid_from < x.valid_to
    AND x.account_id = r.account_id AND x.renews_on IS NOT DISTINCT FROM r.renews_on"""
_PREV_FROM = (
    f"(SELECT min(x.valid_from) FROM {_SAME_RENEWAL} AND x.valid_to = r.valid_from)"
)
_NEXT_TO = (
    f"(SELECT max(x.valid_to) FROM {_SAME_RENEWAL} AND x.valid_from = r.valid_to)"
)


def single_version_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return renewal periods whose (account, renewal date) pair occurs exactly once."""
    return neighbors.find_single_version_states(
        load(spark, data_dir, "renewal_periods"), PERIODS
    )


SINGLE_VERSION_STATES_SQL = (
    f"SELECT * FROM renewal_periods QUALIFY {_STATE_ROW_COUNT} = 1"
)


def repeated_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (account, renewal date) pairs that occur more than once, with their row counts."""
    return neighbors.find_repeated_states(
        load(spark, data_dir, "renewal_periods"), PERIODS
    )


REPEATED_STATES_SQL = """
    SELECT account_id, renews_on, count(*) AS row_count FROM renewal_periods
    GROUP BY ALL HAVING row_count > 1"""


def repeated_state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return renewal periods whose (account, renewal date) pair occurs more than once."""
    return neighbors.repeated_state_rows(
        load(spark, data_dir, "renewal_periods"), PERIODS
    )


REPEATED_STATE_ROWS_SQL = (
    f"SELECT * FROM renewal_periods QUALIFY {_STATE_ROW_COUNT} > 1"
)


def longest_per_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest rating period for each account, grade and start date."""
    return neighbors.keep_longest_per_start(
        load(spark, data_dir, "rating_periods"), PERIODS
    )


LONGEST_PER_START_SQL = """
    SELECT account_id, grade, valid_from, max(valid_to) AS valid_to FROM rating_periods
    GROUP BY ALL"""


def neighbor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous rating period's end and the next one's start, per account and grade."""
    return neighbors.add_neighbor_bounds(
        load(spark, data_dir, "rating_periods"), PERIODS
    )


NEIGHBOR_BOUNDS_SQL = """
    SELECT *, lag(valid_to) OVER w AS prev_to, lead(valid_from) OVER w AS next_from
    FROM rating_periods
    WINDOW w AS (PARTITION BY account_id, grade ORDER BY valid_from, valid_to)"""


def run_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating periods that start or end a run of adjacent periods with the same grade."""
    return neighbors.filter_run_endpoints(
        load(spark, data_dir, "rating_periods"), PERIODS
    )


RUN_ENDPOINTS_SQL = f"""
    SELECT * EXCLUDE (prev_to, next_from) FROM ({NEIGHBOR_BOUNDS_SQL})
    WHERE prev_to IS DISTINCT FROM valid_from OR next_from IS DISTINCT FROM valid_to"""


def drop_overlapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rating periods that start before the previous period with the same grade ends."""
    return neighbors.drop_overlapped(load(spark, data_dir, "rating_periods"), PERIODS)


DROP_OVERLAPPED_SQL = f"""
    SELECT * EXCLUDE (prev_to, next_from) FROM ({NEIGHBOR_BOUNDS_SQL})
    WHERE prev_to IS NULL OR valid_from >= prev_to"""


def link_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each renewal period with the start of its adjacent same-state predecessor."""
    return neighbors.link_previous(load(spark, data_dir, "renewal_periods"), PERIODS)


LINK_PREVIOUS_SQL = f"SELECT *, {_PREV_FROM} AS prev_from FROM renewal_periods r"


def link_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each renewal period with the end of its adjacent same-state successor."""
    return neighbors.link_next(load(spark, data_dir, "renewal_periods"), PERIODS)


LINK_NEXT_SQL = f"SELECT *, {_NEXT_TO} AS next_to FROM renewal_periods r"


def isolated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return renewal periods with no adjacent same-state predecessor or successor."""
    return neighbors.find_isolated_versions(
        load(spark, data_dir, "renewal_periods"), PERIODS
    )


ISOLATED_VERSIONS_SQL = f"""
    SELECT * FROM renewal_periods r WHERE {_PREV_FROM} IS NULL AND {_NEXT_TO} IS NULL"""


def number_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the renewal periods that start or end a run of adjacent periods."""
    return neighbors.number_runs(load(spark, data_dir, "renewal_periods"), PERIODS)


NUMBER_RUNS_SQL = f"""
    SELECT *, row_number() OVER (
        PARTITION BY account_id, renews_on, edge ORDER BY valid_from, valid_to) AS run_no
    FROM (
        SELECT *, 'start' AS edge FROM renewal_periods r WHERE {_PREV_FROM} IS NULL
        UNION SELECT *, 'end' FROM renewal_periods r WHERE {_NEXT_TO} IS NULL)
    WHERE valid_from < valid_to"""


def extend_to_successor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each rating period to the end of its adjacent same-state successor, if any."""
    return neighbors.extend_to_successor(
        load(spark, data_dir, "rating_periods"), PERIODS
    )


EXTEND_TO_SUCCESSOR_SQL = """
    SELECT account_id, grade, valid_from, coalesce(next_to, valid_to) AS valid_to,
           next_to IS NOT NULL AS was_extended
    FROM (
        SELECT *, (
            SELECT max(x.valid_to) FROM rating_periods x
            WHERE x.account_id = r.account_id AND x.grade = r.grade
              AND x.valid_from = r.valid_to AND x.valid_from < x.valid_to) AS next_to
        FROM rating_periods r)"""
