from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from spanwise.operators import bounds
from tests.support import (
    CLOSED_SPEC,
    HALF_OPEN_SPEC,
    OPEN_END_DAY,
    bag,
    on,
    spans,
    table,
)

STRING_HISTORY_SCHEMA = "id string, data string, valid_from string, valid_to string"

PARSE_CASES = [
    ("yyyy-MM-dd", "2015-1-05", "2015-01-05"),
    ("yyyy-MM-dd", "9999-12-31", "9999-12-31"),
    ("yyyy-MM-dd", "2015-02-29", None),
    ("yyyy-MM-dd", "15-01-05", None),
    ("yyyy-MM-dd", "0000-01-05", None),
    ("yyyy-MM-dd", "2015-001-05", None),
    ("yyyy-MM-dd", "2015-01-05\n", None),
    ("yyyy-MM-dd", " 2015-01-05", None),
    ("%d.%m.%Y", "5.1.2015", "2015-01-05"),
    ("%d.%m.%Y", "5/1/2015", None),
    ("%Y%m%d", "20150105", "2015-01-05"),
    ("%d %b %Y", "5 Jan 2015", "2015-01-05"),
    ("%d/%m/%y", "01/01/98", "1998-01-01"),
    ("%d/%m/%y", "31/12/05", "2005-12-31"),
    ("%m%d%y", "010169", "1969-01-01"),
    ("%y%m%d", "680229", "2068-02-29"),
    ("%A %d %b %Y", "Wednesday 01 Jan 2020", "2020-01-01"),
    ("%A %d %b %Y", "Wed 01 Jan 2020", None),
    ("%a, %d %b %y %H:%M", "tue, 29 Feb 00 9:05", "2000-02-29 09:05:00"),
    ("%Y-%j", "2015-32", "2015-02-01"),
    ("%Y-%m-%d %H:%M:%S", "2021-3-28 2:17:0", "2021-03-28 02:17:00"),
    ("%Y-%m-%d %H:%M:%S", "2021-03-28 24:00:00", None),
    ("%Y-%m-%d %H:%M:%S", "2021-03-28", None),
    ("%Y-%m-%dT%H:%M:%S.%f", "2021-03-28T02:17:00.25", "2021-03-28 02:17:00.25"),
    ("%m/%d/%Y %I:%M %p", "3/28/2021 2:17 PM", "2021-03-28 14:17:00"),
    ("%c", "Sun Mar 7 02:17:00 2021", "2021-03-07 02:17:00"),
    ("%x %X %Z", "03/28/21 02:17:00 gmt", "2021-03-28 02:17:00"),
    ("%x %X %Z", "03/28/21 02:17:00 CET", None),
    ("%Y-%W-%w", "2021-0-1", "2020-12-28"),
    ("%Y-%W-%w", "2021-54-1", None),
    ("%Y-%W-%w", "2021-1-7", None),
    ("%Y-%m-%d, week %U", "2021-03-28, week 1", "2021-03-28"),
    ("%Y %U %a %H:%M%z", "2021 13 Sun 00:30+0200", "2021-03-27 22:30:00"),
]


def test_invalid_values_raise_in_strict_mode(spark):
    raw_df = table(spark, [(None, "a", "2015-01-01", "soon")], STRING_HISTORY_SCHEMA)
    lenient = bounds.parse_validity(raw_df, CLOSED_SPEC, strict=False)
    assert bag(lenient) == Counter([(None, "a", 1, None)])
    with pytest.raises(
        PySparkException, match="valid_to is not a time .* yyyy-MM-dd: soon"
    ):
        bounds.parse_validity(raw_df, CLOSED_SPEC).collect()
    with pytest.raises(PySparkException, match="id must not be null"):
        bounds.assert_not_null(raw_df, CLOSED_SPEC.roles).collect()


def test_conform_history_reports_first_validation_error(spark):
    rows = [
        ("", "a", "", "never"),
        ("1", "a", "", "never"),
        ("1", "a", "2015-01-02", "never"),
        ("01", "", "2015-01-02", "2015-1-1"),
    ]
    conformed = bounds.conform_history(
        table(spark, rows, STRING_HISTORY_SCHEMA), CLOSED_SPEC
    )
    assert bag(conformed.select("original.*")) == Counter(rows)
    assert bag(conformed.drop("original")) == Counter(
        [
            (None, "a", None, None, "missing_key"),
            ("1", "a", None, None, "missing_bound"),
            ("1", "a", 2, None, "bad_bound"),
            ("01", None, 2, 1, "loaded"),
        ]
    )


def test_conform_history_casts_keys_and_payload(spark):
    values = [("01", "2015-01-03"), ("2", ""), ("x", ""), ("3", "2015-13-01")]
    raw_df = table(
        spark,
        [(*row, "2015-01-01", "2015-01-02") for row in values],
        STRING_HISTORY_SCHEMA,
    )
    conformed = bounds.conform_history(
        raw_df, CLOSED_SPEC, types={"id": "int", "data": "date"}
    )
    assert bag(conformed.select("id", "data", "outcome")) == Counter(
        [
            (1, 3, "loaded"),
            (2, None, "loaded"),
            (None, None, "bad_value"),
            (3, None, "bad_value"),
        ]
    )


def test_timezone_aware_timestamps_shift_by_elapsed_time(spark):
    start = datetime(2021, 3, 27, 12, tzinfo=UTC)
    history = table(
        spark, [(1, start, None)], "id int, valid_from timestamp, valid_to timestamp"
    )
    delta = timedelta(days=3, hours=4)
    assert bag(bounds.shift_validity(history, CLOSED_SPEC, delta, delta)) == Counter(
        [(1, start + delta, None)]
    )


def test_converts_closed_ranges_to_half_open(spark):
    history = table(spark, [*spans(f"a1-1 b2-{OPEN_END_DAY} c5-4"), (1, "d", None, 3)])
    assert bag(bounds.drop_inverted(history, CLOSED_SPEC)) == Counter(
        spans(f"a1-1 b2-{OPEN_END_DAY}")
    )
    assert bag(bounds.to_half_open(history, CLOSED_SPEC)) == Counter(
        spans(f"a1-2 b2-{OPEN_END_DAY}")
    )


@pytest.mark.parametrize(
    ("spec", "early", "late"),
    [
        (HALF_OPEN_SPEC, "a1-5 b1-5 d4-2", "b5-9 c5-6 e7-2"),
        (CLOSED_SPEC, "a1-4 b1-4 d4-2", "a5-5 b5-9 c5-6 e7-2"),
    ],
)
def test_splits_history_at_date(spark, spec, early, late):
    splits = bounds.split_at(
        table(spark, spans("a1-5 b1-9 c5-6 d4-2 e7-2")), spec, on(5)
    )
    assert [bag(df) for df in splits] == [Counter(spans(early)), Counter(spans(late))]


def test_union_resolves_columns_by_name_and_keeps_duplicates(spark):
    history = table(spark, spans("a1-2 a1-2"))
    combined = bounds.union_histories(
        {"x": history, "y": history.select(history.columns[::-1])}
    )
    assert bag(combined) == Counter({("x", 1, "a", 1, 2): 2, ("y", 1, "a", 1, 2): 2})
