from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, last, lead, lit, row_number

from spanwise.plans import scans, slices
from tests.support import bag, settings


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, a third of which have a null key and mostly fall in a narrow time range."""
    return spark.range(3000).selectExpr(
        "if(id < 1000, NULL, id div 10) AS key",
        "if(id < 900, id, id * 1000) AS at",
        "if(pmod(hash(id), 40) = 0, hash(id), NULL) AS value",
    )


def test_sliced_scans_match_native_window_functions(skewed, tiny_slices):
    value = col("value")
    window = Window.partitionBy("key").orderBy("at")
    following_frame = window.rowsBetween(1, Window.unboundedFollowing)
    expected = skewed.select(
        "*",
        lag(value).over(window),
        lead(value).over(window),
        F.max(value).over(scans.preceding_frame(window)),
        row_number().over(window),
        last(value, ignorenulls=True).over(window),
        F.first(value, ignorenulls=True).over(following_frame),
    )
    timelines = scans.build_timelines(skewed, ["key"], [col("at")])
    scanned = timelines.scan(
        before=scans.previous(value),
        after=scans.following(value),
        highest=scans.max_before(value),
        number=scans.running_sum(lit(1)),
        last=scans.last_non_null(value),
        next=scans.next_non_null(value),
    )
    assert slices.SLICE in timelines.table.columns
    assert bag(scanned.rows) == bag(expected)


@pytest.mark.parametrize("order", ["at", "0"], ids=["burst", "copies"])
def test_slices_are_at_most_twice_the_target_size(spark, skewed, order):
    with settings(spark, {slices.SLICE_ROWS_SETTING: "100"}):
        timelines = scans.build_timelines(skewed, ["key"], [expr(order)])
    sizes = timelines.table.groupBy("key", slices.SLICE).count()
    assert tuple(sizes.agg(F.max("count") <= 200, F.sum("count")).first()) == (
        True,
        3000,
    )


def test_tables_without_skew_are_not_sliced(skewed, tiny_slices):
    timelines = scans.build_timelines(
        skewed.dropna(subset=["key"]), ["key"], [col("at")]
    )
    assert slices.SLICE not in timelines.table.columns


@pytest.mark.parametrize("cold_rows", [0, 30_000])
def test_slice_size_scales_only_with_hot_key_rows(
    spark, skewed, tiny_slices, monkeypatch, cold_rows
):
    monkeypatch.setattr(slices, "MAX_SLICES", 20)
    cold_df = spark.range(cold_rows).selectExpr("-1 - id", "id", "0")
    _, boundaries = slices.find_slices(skewed.union(cold_df), ["key"], col("at"))
    assert boundaries.sizes.rows_per_slice == 100
    assert 0 < boundaries.cuts <= 20


def test_detects_hot_key_in_highly_compressed_input(spark, tmp_path):
    spark.range(20_000_000).select(lit(1).alias("key")).write.parquet(
        f"{tmp_path}/a b%20"
    )
    df = spark.read.parquet(f"{tmp_path}/a b%20")
    assert slices.estimate_source_bytes(df) < 500_000
    assert slices.estimate_group_sizes(df, ["key"]).most_slices > 300


def test_slice_boundaries_are_deterministic(spark):
    df = spark.range(50_000).selectExpr("0 AS key", "id")
    with settings(spark, {slices.SLICE_ROWS_SETTING: "1000"}):
        first, second = (
            slices.find_slices(df, ["key"], col("id"))[1] for _ in range(2)
        )
    assert first.table.collect() == second.table.collect()
