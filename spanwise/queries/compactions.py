"""Compact shared history tables, either losslessly in place or by absorbing short versions."""

from __future__ import annotations

import uuid
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spanwise.functions.columns import join_null_safe
from spanwise.jobs.maintain import compact_catalog_table
from spanwise.operators import compaction
from spanwise.plans.scratch import run_concurrently, store, new_work_dir
from spanwise.queries import sql_parts as sql
from spanwise.queries.catalog import ACCOUNTS, DEVICES, PERIODS, load
from spanwise.queries.lookups import FLATTEN_HISTORY_SQL
from spanwise.sources.published import publish

_TABLES = {
    "rating_periods": PERIODS,
    "renewal_periods": PERIODS,
    "account_history": ACCOUNTS,
}


def compact_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three history tables into a new catalog database and compact each in place.

    Returns each table's rows as read by Spark SQL after compaction. The ``skipped`` flag marks
    accounts left uncompacted because merging would have changed their effective state on some day.
    """
    work_dir = new_work_dir(spark, "compact_catalog_tables")
    database = f"history_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION :folder",
        args={"folder": f"{work_dir}/tables"},
    )

    def load_and_compact(table_name: str) -> DataFrame:
        qualified_name = f"{database}.{table_name}"
        spec = _TABLES[table_name]
        load(spark, data_dir, table_name).write.saveAsTable(qualified_name, "parquet")
        skipped_keys = store(
            compact_catalog_table(spark, qualified_name, spec),
            f"{work_dir}/skipped/{table_name}",
        )
        compacted = spark.sql(
            f"SELECT '{table_name}' AS table_name, * FROM {qualified_name}"
        )
        skipped_flags = skipped_keys.withColumn("skipped", lit(True))
        return join_null_safe(compacted, skipped_flags, spec.keys, "left").fillna(
            {"skipped": False}
        )

    results = run_concurrently(
        spark, *(partial(load_and_compact, name) for name in _TABLES)
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    trailing_columns = [*ACCOUNTS.bounds, "skipped"]
    return combined.select(*combined.drop(*trailing_columns).columns, *trailing_columns)


def _build_compaction_sql(table_name: str, payload: str, offset: str) -> str:
    is_non_empty = f"valid_from < valid_to + {offset}"
    state_columns = f"account_id, {payload}"
    effective_before, effective_after = (
        sql.effective_rows(relation, "account_id", payload, offset, cuts="usable")
        for relation in ("usable", "merged")
    )
    return f"""(
        WITH usable AS (FROM {table_name} WHERE {is_non_empty}),
        merged AS {sql.merged("usable", state_columns, offset)},
        changed AS (SELECT account_id FROM (FROM {effective_before} EXCEPT FROM {effective_after}))
        SELECT '{table_name}' AS table_name, *, account_id IN (FROM changed) AS skipped FROM (
            FROM merged WHERE account_id NOT IN (FROM changed)
            UNION ALL BY NAME
            FROM {table_name} WHERE account_id IN (FROM changed) OR ({is_non_empty}) IS NOT TRUE))"""


COMPACT_CATALOG_TABLES_SQL = f"""
    SELECT table_name, account_id, grade, renews_on, {sql.ACCOUNT_PAYLOAD},
           valid_from, valid_to, skipped
    FROM ({_build_compaction_sql("rating_periods", "grade", "0")}
        UNION ALL BY NAME {_build_compaction_sql("renewal_periods", "renews_on", "0")}
        UNION ALL BY NAME {_build_compaction_sql("account_history", sql.ACCOUNT_PAYLOAD, "1")})"""


def absorb_short_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the device history with sub-minute versions absorbed by the previous stable one."""
    history = load(spark, data_dir, "device_history")
    smoothed = compaction.absorb_short_versions(history, DEVICES, timedelta(minutes=1))
    return publish(smoothed, f"{new_work_dir(spark, 'absorb_short_versions')}/history")


ABSORB_SHORT_VERSIONS_SQL = f"""
    WITH spells AS (
        SELECT *, struct_pack(run_mode, firmware) AS own,
               date_diff('millisecond', valid_from, valid_to) + 1 AS ms
        FROM {sql.with_run_ids(f"({FLATTEN_HISTORY_SQL})", "device_id", sql.MILLISECOND)}),
    absorbed AS (
        SELECT s.device_id, s.valid_from, s.valid_to, s.ms, coalesce(l.own, s.own) AS taken,
               taken IS DISTINCT FROM s.own AS changed
        FROM spells s ASOF LEFT JOIN (FROM spells WHERE ms >= 60000) l
          ON l.device_id = s.device_id AND l.run = s.run AND l.valid_from <= s.valid_from)
    SELECT device_id, taken.*, valid_from, valid_to, spells, changed_ms FROM """ + sql.merged(
    "absorbed",
    "device_id, taken",
    sql.MILLISECOND,
    more="count(*) AS spells, sum(if(changed, ms, 0))::BIGINT AS changed_ms",
)
