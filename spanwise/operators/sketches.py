"""Single-pass estimates and samples for sizing a repair or merge before running it."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from spanwise.functions.columns import col, cols
from spanwise.functions.instants import millis_between
from spanwise.spec import HistorySpec

# 2^15 HyperLogLog registers have a standard error of 0.6%.
_HLL_PRECISION = 15
# The relative rank error of a quantile within its group is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# The frequent-items sketch has a maximum error of 3.5 / size as a fraction of all rows, so this
# keeps the error below a quarter of the requested share.
_COUNTERS_PER_HEAVY_KEY = 16


def estimate_monthly_state_counts(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Compute ``row_count``, ``approx_keys`` and ``approx_states`` per start month."""

    def estimate_distinct(col_names: Sequence[str]) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(_hash_columns(col_names), _HLL_PRECISION)
        )

    return (
        history.where(spec.start.isNotNull())
        .groupBy(trunc(spec.start.cast("date"), "month").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            estimate_distinct(spec.keys).alias("approx_keys"),
            estimate_distinct(spec.state(history)).alias("approx_states"),
        )
    )


def estimate_duration_quantiles(
    history: DataFrame,
    spec: HistorySpec,
    group_col: str,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute ``row_count`` and approximate duration percentiles (e.g. ``p50_ms``) per group."""
    duration_ms = millis_between(spec.start, spec.after(history, spec.end))
    estimates = percentile_approx(
        duration_ms, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        history.where(spec.holds_time)
        .groupBy(col(group_col))
        .agg(
            count("*").alias("row_count"),
            *(estimates[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitters(df: DataFrame, key_col: str, share: float) -> DataFrame:
    """Find keys that account for at least ``share`` of all rows, without shuffling a row per key.

    Keys with at least half that share may also be returned. The error in ``approx_rows`` is less
    than a quarter of the share, and ``total_rows`` is exact.
    """
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(_COUNTERS_PER_HEAVY_KEY / share)
    sketch = call_function("approx_top_k", col(key_col), lit(top_k), lit(num_counters))
    return (
        df.agg(sketch.alias("top"), count("*").alias("total_rows"))
        .select(inline("top"), "total_rows")
        .where(F.col("count") >= 0.75 * share * F.col("total_rows"))
        .toDF(key_col, "approx_rows", "total_rows")
    )


def sample_timelines(
    df: DataFrame, key_cols: Sequence[str], share: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction (``share``) of the keys and return all of their rows.

    Sampling depends only on the key's value, its type and the seed, so samples of related tables
    contain the same keys and no shuffle is needed.
    """
    normalized_hash = _hash_columns(key_cols, seed) / 2.0**64 + 0.5
    return df.where(normalized_hash < share)


def _hash_columns(col_names: Sequence[str], seed: int = 0) -> Column:
    # xxhash64 skips nulls, so also hash a null flag per column to capture their positions.
    return xxhash64(
        lit(seed), *cols(col_names), *(column.isNull() for column in cols(col_names))
    )
