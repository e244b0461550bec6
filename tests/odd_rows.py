"""Copy the stored tables, appending synthetic rows sampled from small sets of edge-case values."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spanwise.queries.catalog import SCHEMAS

KEYS = [-1, 0, 1, 2, 2**63 - 1]
DATES = [
    *(date(2019, 12, 29) + timedelta(days=n) for n in range(6)),
    *(
        date(2022, 1, 1),
        date(2022, 6, 30),
        date(2023, 7, 1),
        date(2023, 12, 31),
        date(2024, 2, 29),
    ),
    *(date(1500, 1, 1), date(9999, 12, 30), date.max),
]
TIMESTAMPS = [
    *(
        datetime(2021, 3, 28, 1, 59, 59, 996_000) + timedelta(milliseconds=n)
        for n in range(9)
    ),
    *(datetime(1969, 12, 31, 23, 59, 59, 999_000), datetime(9999, 1, 1)),
]
# The last two characters sort differently in UTF-8 and UTF-16.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "NULL",
    'x,"y"\n',
    "\\",
    chr(0xFF5E),
    chr(0x10400),
]
AMOUNTS = [Decimal("0.00"), Decimal("-1.50"), Decimal("9999.99"), None]
TIMESTAMP_STRINGS = [
    *(f"2021-3-{day} 2:30:{second}" for day in (7, 14, 21, 28) for second in (0, 1)),
    *(
        "2020-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "2021-02-29 00:00:00",
        "2021-3-7",
        "",
        None,
    ),
]

VALUES_BY_COLUMN = {
    "account_id": KEYS,
    "device_id": KEYS,
    "new_account_id": KEYS,
    "change_kind": ["set", "set", "erase", "Set", None],
    "credit_limit": AMOUNTS,
    "daily_fee": AMOUNTS,
    "units_used": [-5, 7, None],
    "renews_on": [date.max, None],
    "merged_on": [None],
    "snapshot_date": [date(2023, 12, 29) + timedelta(days=n) for n in range(9)],
    "loaded_at": [datetime(2024, 1, day) for day in (1, 4, 9)],
    "recorded_at": TIMESTAMPS[:5],
    "received_at": TIMESTAMPS,
    "polled_at": [
        *TIMESTAMPS,
        *(ts + timedelta(microseconds=500) for ts in TIMESTAMPS),
        None,
    ],
    "grade": ["A", "a", ""],
    "article_code": ["1", "1", "01", "", None],
    "depot_code": [" ", " ", " ", ""],
}
BOUNDS_BY_TABLE = {
    "account_corrections": [*DATES, None],
    "account_history": [*DATES, None],
    "device_history": [*TIMESTAMPS, None],
    "stock_export": TIMESTAMP_STRINGS,
}
ID_COLUMNS = ("correction_id", "poll_id", "old_account_id")


def copy_with_edge_case_rows(source: Path, target: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    for name in SCHEMAS:
        original = pq.read_table(source / f"{name}.parquet")
        rows = (
            _make_edge_case_lines(rng)
            if name == "export_lines"
            else _make_edge_case_rows(rng, name, original.schema)
        )
        extended = pa.concat_tables(
            [original, pa.Table.from_pylist(rows, original.schema)]
        )
        pq.write_table(extended, target / f"{name}.parquet")


def _make_edge_case_rows(
    rng: random.Random, table_name: str, schema: pa.Schema
) -> list[dict]:
    choices = VALUES_BY_COLUMN | dict.fromkeys(
        ["valid_from", "valid_to"], BOUNDS_BY_TABLE.get(table_name, DATES)
    )
    rows = [
        {
            name: (
                1 - row_index
                if name in ID_COLUMNS
                else rng.choice(choices.get(name, TEXTS))
            )
            for name in schema.names
        }
        for row_index in range(12 if table_name == "plan_prices" else 90)
    ]
    return rows if table_name == "account_merges" else rows + rows[:9]


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    """Generate CSV export lines with edge-case file names and deliberately malformed records."""
    ids = ["1", "1", '"1"', "01", " 1", '""']
    texts = [
        "",
        '""',
        "a",
        '"a"',
        '","',
        '"\n"',
        '""""',
        '"a\n\n1,a,b,c,d\n"',
        "\\",
        '5"',
        '"a"b',
    ]
    days = [
        *(f"2020-1-{n}" for n in range(1, 8)),
        "9999-12-31",
        '"1500-01-01"',
        "2020-2-30",
        "",
    ]
    headers = {
        "_odd name+%.csv": "ID,Data,Note,From,To",
        "sub/földer": '\N{BYTE ORDER MARK}"ID",Note,Data,To,From',
        "twice.csv": "ID,Data,Note,From,To,To",
        "blank.csv": "",
        "plain.csv.gz": "ID,Data,Note,From,To",
        "upload._COPYING_": "ID,Data,Note,From,To",
        "": "ID,Data,Note,From,To",
        "ü" * 25: "ID,Data,Note,From,To",
        "too long " * 40: "ID,Data,Note,From,To",
    }
    lines = []
    for file_name, header in headers.items():
        records = [
            ",".join(map(rng.choice, [ids, texts, texts, days, days]))
            for _ in range(60)
        ]
        lines += [
            {"file_name": file_name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(
                [header, "", " ", ",,,,", header, *records], start=1
            )
        ]
    return lines
