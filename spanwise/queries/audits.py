"""Data quality checks on the history tables and their source snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanwise.operators import audit
from spanwise.operators.bounds import union_histories
from spanwise.operators.merge import merge_adjacent
from spanwise.operators.snapshots import snapshots_to_history
from spanwise.queries import sql_parts as sql
from spanwise.queries.catalog import ACCOUNTS, DAILY_DUMPS, DEVICES, PERIODS, load
from spanwise.queries.sql_parts import ACCOUNT_PAYLOAD, MILLISECOND

_CLOSED_TABLES = {"account_history": ACCOUNTS, "device_history": DEVICES}
_HALF_OPEN_TABLES = {"rating_periods": PERIODS, "renewal_periods": PERIODS}
_HISTORY_TABLES = _CLOSED_TABLES | _HALF_OPEN_TABLES


def history_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quality issues in the account and device histories to preview a repair's effect."""
    counts = {
        name: audit.audit_history_quality(load(spark, data_dir, name), spec)
        for name, spec in _CLOSED_TABLES.items()
    }
    return union_histories(counts, "table_name")


_QUALITY_SQL_TEMPLATE = """(
    WITH u AS (SELECT DISTINCT * FROM {table} WHERE valid_from <= valid_to)
    SELECT '{table}' AS table_name, count(*) AS total_rows,
        count(*) FILTER (valid_from IS NULL OR valid_to IS NULL) AS null_bound_rows,
        count(*) FILTER (valid_from > valid_to) AS inverted_rows,
        count(*) FILTER (valid_from <= valid_to) - (SELECT count(*) FROM u) AS repeated_rows,
        (SELECT count(*) FROM u) AS usable_rows,
        (SELECT count(*) FROM (
            FROM u QUALIFY count(*) OVER (PARTITION BY {key}, valid_from, valid_to) > 1)
        ) AS same_range_rows,
        (SELECT count(*) FROM u WHERE EXISTS (
            FROM u o WHERE o.{key} = u.{key} AND o.valid_from <= u.valid_from
                AND o.valid_to >= u.valid_to
                AND (o.valid_from < u.valid_from OR o.valid_to > u.valid_to))) AS enclosed_rows,
        (SELECT count(*) FROM u WHERE EXISTS (
            FROM u o WHERE o.{key} = u.{key} AND o.valid_from < u.valid_from
                AND o.valid_to >= u.valid_from AND o.valid_to < u.valid_to)) AS crossing_rows
    FROM {table})"""
HISTORY_QUALITY_AUDIT_SQL = " UNION ALL ".join(
    _QUALITY_SQL_TEMPLATE.format(table=name, key=spec.keys[0])
    for name, spec in _CLOSED_TABLES.items()
)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the coverage gaps in each device's history."""
    return audit.find_coverage_gaps(load(spark, data_dir, "device_history"), DEVICES)


COVERAGE_GAPS_SQL = f"""
    WITH u AS (FROM device_history WHERE valid_from <= valid_to)
    SELECT device_id, a AS gap_from, b - {MILLISECOND} AS gap_to,
           date_diff('millisecond', a, b) AS gap_ms
    FROM {sql.boundary_segments("u", "device_id", MILLISECOND)} s
    WHERE NOT EXISTS (
        FROM u WHERE u.device_id = s.device_id AND a BETWEEN valid_from AND valid_to)"""


def residual_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which an account still has multiple states after repair."""
    return audit.find_residual_overlaps(
        load(spark, data_dir, "account_history"), ACCOUNTS
    )


RESIDUAL_OVERLAPS_SQL = f"""
    WITH fixed AS {sql.REPAIRED_ACCOUNTS},
    counted AS (
        SELECT account_id, a AS valid_from, b - 1 AS valid_to,
               count(DISTINCT ({ACCOUNT_PAYLOAD})) AS payload_count
        FROM {sql.boundary_segments("fixed", "account_id", "1")} JOIN fixed f USING (account_id)
        WHERE a BETWEEN f.valid_from AND f.valid_to
        GROUP BY account_id, a, b HAVING payload_count > 1)
    SELECT account_id, valid_from AS overlap_from, valid_to AS overlap_to, payload_count
    FROM {sql.merged("counted", "account_id, payload_count", "1")}"""


def repair_vs_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots that cannot be reconstructed from their repaired envelopes alone."""
    return audit.reconcile_repair_with_snapshots(
        load(spark, data_dir, "account_snapshots"), DAILY_DUMPS
    )


_SAME_PAYLOAD = sql.format_columns(
    ACCOUNT_PAYLOAD, "w.{0} IS NOT DISTINCT FROM h.{0}", " AND "
)
REPAIR_VS_SNAPSHOTS_SQL = f"""
    WITH w AS {sql.deduplicated_snapshots()}
    SELECT w.account_id, snapshot_date,
           if(bool_or({_SAME_PAYLOAD}), 'ambiguous', 'lost') AS verdict, count(*) AS history_states
    FROM w JOIN {sql.repaired(sql.envelopes("w"), "account_id", ACCOUNT_PAYLOAD, "1")} h
      ON h.account_id = w.account_id AND snapshot_date BETWEEN valid_from AND valid_to
    GROUP BY ALL HAVING verdict = 'lost' OR history_states > 1"""


def snapshot_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the daily account snapshots for missing, partial, late or conflicting loads."""
    snapshots = load(spark, data_dir, "account_snapshots")
    return audit.audit_snapshot_loads(
        snapshots, DAILY_DUMPS, "loaded_at"
    ).withColumnsRenamed(
        {"key_count": "account_count", "conflicting_keys": "conflicting_accounts"}
    )


SNAPSHOT_LOAD_AUDIT_SQL = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
            AS snapshot_date FROM account_snapshots),
    s AS (
        SELECT *, count(DISTINCT ({ACCOUNT_PAYLOAD}))
            OVER (PARTITION BY account_id, snapshot_date) AS versions FROM account_snapshots)
    SELECT snapshot_date, count(account_id) AS row_count,
        count(DISTINCT account_id) AS account_count,
        count(DISTINCT account_id) FILTER (versions > 1) AS conflicting_accounts,
        count(account_id) FILTER (loaded_at::DATE > snapshot_date + 1) AS late_rows,
        count(account_id) FILTER ({sql.format_columns(ACCOUNT_PAYLOAD, "{} IS NULL", " OR ")})
            AS null_payload_rows
    FROM calendar LEFT JOIN s USING (snapshot_date) GROUP BY snapshot_date"""


def compaction_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that compacting snapshots and merging periods would save. Writes nothing."""
    snapshots = load(spark, data_dir, "account_snapshots")
    history = snapshots_to_history(snapshots, DAILY_DUMPS)
    savings = {
        "account_snapshots": audit.compute_compaction_savings(snapshots, history)
    }
    for name, spec in _HALF_OPEN_TABLES.items():
        periods = load(spark, data_dir, name)
        merged = merge_adjacent(periods.where(spec.holds_time), spec)
        savings[name] = audit.compute_compaction_savings(periods, merged)
    return union_histories(savings, "table_name")


_COMPACTED_SQL_BY_TABLE = {
    "account_snapshots": sql.account_islands(),
    "rating_periods": sql.merged(
        sql.non_empty_periods("rating_periods"), "account_id, grade"
    ),
    "renewal_periods": sql.merged(
        sql.non_empty_periods("renewal_periods"), "account_id, renews_on"
    ),
}
COMPACTION_SAVINGS_SQL = " UNION ALL ".join(
    f"""SELECT *, 1 - rows_after / nullif(rows_before, 0) AS saved_share FROM (
        SELECT '{name}' AS table_name, count(*) AS rows_before,
               (SELECT count(*) FROM {compacted}) AS rows_after FROM {name})"""
    for name, compacted in _COMPACTED_SQL_BY_TABLE.items()
)


def infer_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each history table's interval convention from its data."""
    offsets = {
        name: audit.infer_offset(load(spark, data_dir, name), spec)
        for name, spec in _HISTORY_TABLES.items()
    }
    return union_histories(offsets, "table_name")


_OFFSET_SQL_TEMPLATE = """
    SELECT '{table}' AS table_name, first(ms ORDER BY n DESC, ms) AS offset_ms,
           coalesce(max(n), 0) AS offset_pairs, coalesce(sum(n), 0)::BIGINT AS all_pairs
    FROM (
        SELECT ms, count(*) AS n FROM (
            SELECT date_diff('millisecond', valid_to, lead(valid_from) OVER (
                PARTITION BY {key} ORDER BY valid_from, valid_to)) AS ms
            FROM (SELECT DISTINCT {key}, valid_from, valid_to FROM {table})
            WHERE valid_from <= valid_to)
        WHERE ms >= 0 GROUP BY ms)"""
INFER_OFFSET_SQL = " UNION ALL ".join(
    _OFFSET_SQL_TEMPLATE.format(table=name, key=spec.keys[0])
    for name, spec in _HISTORY_TABLES.items()
)
