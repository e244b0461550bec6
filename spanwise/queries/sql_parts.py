"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

ACCOUNT_PAYLOAD = "plan_code, account_status, credit_limit"
DEVICE_PAYLOAD = "run_mode, firmware"
MILLISECOND = "INTERVAL 1 MILLISECOND"


def format_columns(columns: str, template: str, separator: str = ", ") -> str:
    """Apply ``template`` to each of the comma-separated columns and join the results."""
    return separator.join(template.format(name.strip()) for name in columns.split(","))


def with_nesting_order(relation: str, payload: str) -> str:
    """Assign a row number ``n`` to distinct valid intervals, with enclosing before nested ones."""
    return f"""(
        SELECT *, row_number() OVER (
            ORDER BY valid_from, valid_to DESC, {format_columns(payload, "{} NULLS FIRST")}) AS n
        FROM (SELECT DISTINCT * FROM {relation} WHERE valid_from <= valid_to))"""


def repaired(
    relation: str, keys: str, payload: str, offset: str, inner: str = "i.n > o.n"
) -> str:
    """Subtract nested intervals from their enclosing intervals using a self-join."""
    return f"""(
        WITH r AS {with_nesting_order(relation, payload)},
        holes AS (
            SELECT o.n, i.valid_from AS a, i.valid_to AS b
            FROM r o JOIN r i USING ({keys}) WHERE {inner} AND i.valid_to <= o.valid_to
            UNION ALL SELECT n, valid_to + {offset}, valid_to + {offset} FROM r),
        pieces AS (
            SELECT n, a - {offset} AS piece_to, max(b) OVER (PARTITION BY n ORDER BY a, b
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + {offset} AS piece_from
            FROM holes)
        SELECT {keys}, {payload}, coalesce(piece_from, r.valid_from) AS valid_from,
               piece_to AS valid_to
        FROM r JOIN pieces USING (n) WHERE coalesce(piece_from, r.valid_from) <= piece_to)"""


def fixes_per_key(relation: str, keys: str, payload: str) -> str:
    """Count nested intervals (``fixes``) and input rows (``records``) per key."""
    key_condition = format_columns(keys, "o.{0} = i.{0}", " AND ")
    return f"""(
        WITH r AS {with_nesting_order(relation, payload)},
        fixed AS (
            SELECT {keys}, count(*) AS nested FROM r i
            WHERE EXISTS (FROM r o WHERE {key_condition} AND o.n < i.n AND o.valid_to >= i.valid_to)
            GROUP BY ALL)
        SELECT {keys}, coalesce(any_value(nested), 0) AS fixes, count(*) AS records
        FROM {relation} LEFT JOIN fixed USING ({keys}) GROUP BY {keys})"""


def with_run_ids(relation: str, state_cols: str, offset: str = "0") -> str:
    """Add a ``run`` ID per state, grouping intervals that overlap or are at most ``offset`` apart."""
    window_spec = f"PARTITION BY {state_cols} ORDER BY valid_from, valid_to"
    return f"""(
        SELECT * EXCLUDE (begins), sum(begins) OVER ({window_spec}) AS run FROM (
            SELECT *, coalesce(valid_from > max(valid_to) OVER ({window_spec}
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + {offset}, true)::INT AS begins
            FROM {relation}))"""


def merged(relation: str, state_cols: str, offset: str = "0", more: str = "") -> str:
    """Merge each run of intervals into one row, with any extra aggregates given in ``more``."""
    return f"""(
        SELECT {state_cols}, min(valid_from) AS valid_from, max(valid_to) AS valid_to, {more}
        FROM {with_run_ids(relation, state_cols, offset)} GROUP BY {state_cols}, run)"""


def non_empty_periods(table: str) -> str:
    """Select the distinct half-open periods that cover at least one day."""
    return f"(SELECT DISTINCT * FROM {table} WHERE valid_from < valid_to)"


def precedence_order(payload: str) -> str:
    """Build the ORDER BY list that ranks the effective row first, for a table aliased ``h``."""
    return f"h.valid_from DESC, h.valid_to, {format_columns(payload, 'h.{} DESC NULLS LAST')}"


def boundary_segments(relation: str, key: str, step: str) -> str:
    """Select the half-open segments ``[a, b)`` between each key's consecutive interval boundaries."""
    return f"""(
        SELECT {key}, a, lead(a) OVER (PARTITION BY {key} ORDER BY a) AS b
        FROM (SELECT DISTINCT {key}, unnest([valid_from, valid_to + {step}]) AS a FROM {relation})
        QUALIFY b IS NOT NULL)"""


def effective_rows(
    relation: str, key: str, payload: str, step: str, cuts: str = "", first: str = ""
) -> str:
    """Select each segment's bounds and effective row, segmenting by ``cuts`` or else ``relation``."""
    return f"""(
        SELECT h.* EXCLUDE (valid_from, valid_to), a AS valid_from, b - {step} AS valid_to
        FROM {boundary_segments(cuts or relation, key, step)} s JOIN {relation} h
          ON h.{key} = s.{key} AND h.valid_from <= a AND a < h.valid_to + {step}
        QUALIFY row_number() OVER (
            PARTITION BY s.{key}, a ORDER BY {first} {precedence_order(payload)}) = 1)"""


def value_islands(relation: str, keys: str, time_col: str, value_cols: str) -> str:
    """Group consecutive equal values into islands, with bounds, ``size`` and the next island's start."""
    return f"""(
        SELECT {keys}, {value_cols}, min({time_col}) AS valid_from, max({time_col}) AS valid_to, count(*) AS size,
               lead(min({time_col})) OVER (PARTITION BY {keys} ORDER BY min({time_col})) AS next_from
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {time_col})
                    - row_number() OVER (PARTITION BY {keys}, {value_cols} ORDER BY {time_col}) AS island
            FROM {relation})
        GROUP BY {keys}, {value_cols}, island)"""


def deduplicated_snapshots(snapshots: str = "account_snapshots") -> str:
    """Select the most recently loaded snapshot for each account and date."""
    return f"""(
        FROM {snapshots} QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_date
            ORDER BY loaded_at DESC, {format_columns(ACCOUNT_PAYLOAD, "{} DESC NULLS LAST")}) = 1)"""


def account_islands(snapshots: str = "account_snapshots") -> str:
    """Group the deduplicated snapshots into islands of unchanged account state."""
    return value_islands(
        deduplicated_snapshots(snapshots),
        "account_id",
        "snapshot_date",
        ACCOUNT_PAYLOAD,
    )


def envelopes(snapshots: str) -> str:
    """Select the first and last snapshot date of each account state."""
    return f"""(
        SELECT account_id, {ACCOUNT_PAYLOAD},
               min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to
        FROM {snapshots} GROUP BY ALL)"""


REPAIRED_ACCOUNTS = repaired("account_history", "account_id", ACCOUNT_PAYLOAD, "1")
REPAIRED_DEVICES = repaired("device_history", "device_id", DEVICE_PAYLOAD, MILLISECOND)
EFFECTIVE_DEVICE_ROWS = effective_rows(
    "device_history", "device_id", DEVICE_PAYLOAD, MILLISECOND
)

ACCOUNT_DAYS = f"""(
    SELECT account_id, d, {ACCOUNT_PAYLOAD}
    FROM account_history h JOIN (
        SELECT range::DATE AS d FROM range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 DAY)
    ) ON d BETWEEN valid_from AND valid_to
    QUALIFY row_number() OVER (
        PARTITION BY account_id, d ORDER BY {precedence_order(ACCOUNT_PAYLOAD)}) = 1)"""

POLL_ISLANDS = value_islands(
    """(FROM device_polls WHERE device_id IS NOT NULL AND polled_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY device_id, polled_at ORDER BY poll_id DESC) = 1)""",
    "device_id",
    "polled_at",
    "link_state",
)
