"""Score each key's timeline for anomalies to help identify faulty data sources."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from spanwise.functions.columns import cols, total
from spanwise.functions.instants import shift
from spanwise.operators.repair import count_records_per_range
from spanwise.plans.scratch import materialize
from spanwise.spec import HistorySpec

ANOMALY_TYPES = ("flapping", "gaps", "overlaps", "nesting", "repeats", "bad_bounds")

# Pseudocount for smoothing each key's rates towards the table-wide rates, so that a single anomaly
# in a short timeline does not inflate its score.
_PRIOR_ROWS = 20


def count_anomalies(
    history: DataFrame, spec: HistorySpec, brief: timedelta
) -> DataFrame:
    """Count the total ``records`` and the occurrences of each of the ``ANOMALY_TYPES`` per key.

    A row is flapping if its duration is shorter than ``brief``. It overlaps if it starts inside an
    earlier row and ends after all earlier rows.
    """
    records = col("records")
    max_prior_end = col("reach")
    has_valid_range = spec.holds_time
    is_short_lived = spec.end < shift(spec.start, spec.time_type(history), brief)
    counts = {
        "records": records,
        "flapping": when(has_valid_range & is_short_lived, records),
        "gaps": when(
            has_valid_range & (spec.start > spec.after(history, max_prior_end)), 1
        ),
        "overlaps": when(
            ~col("enclosed") & (spec.start < spec.after(history, max_prior_end)),
            records,
        ),
        "nesting": when(col("enclosed"), records),
        "repeats": records - col("payloads"),
        "bad_bounds": when(~has_valid_range.eqNullSafe(True), records),
    }
    return (
        count_records_per_range(history, spec)
        .groupBy(*cols(spec.keys))
        .agg(*(total(count).alias(name) for name, count in counts.items()))
    )


def score_timelines(
    history: DataFrame, spec: HistorySpec, brief: timedelta
) -> DataFrame:
    """Return ``count_anomalies`` with a ``score`` and a ``main_symptom`` (null if the score is 0).

    The baseline is the mean and standard deviation of each anomaly type's log-odds across all keys.
    The score is the L2 norm of the positive z-scores.
    """
    anomaly_counts = materialize(count_anomalies(history, spec, brief))
    global_rates = anomaly_counts.agg(
        *(
            (total(col(name)) + 1) / (total(col("records")) + 2)
            for name in ANOMALY_TYPES
        )
    ).first()
    log_odds = []
    for name, global_rate in zip(ANOMALY_TYPES, global_rates, strict=True):
        rate = (col(name) + _PRIOR_ROWS * global_rate) / (col("records") + _PRIOR_ROWS)
        log_odds.append(log(rate / (1 - rate)))

    baseline = anomaly_counts.agg(
        *(array(avg(x), stddev_pop(x)) for x in log_odds)
    ).first()
    z_score_exprs = [
        when(col(name) > 0, greatest(try_divide(x - mean, lit(stddev)), lit(0.0)))
        for name, x, (mean, stddev) in zip(
            ANOMALY_TYPES, log_odds, baseline, strict=True
        )
    ]
    z_scores = col("__excess")
    max_position = array_position(z_scores, array_max(z_scores)).cast("int")
    return anomaly_counts.withColumn(
        "__excess", array(*(x.otherwise(0.0) for x in z_score_exprs))
    ).select(
        *cols(spec.keys),
        sqrt(aggregate(z_scores, lit(0.0), lambda acc, x: acc + x * x)).alias("score"),
        when(array_max(z_scores) > 0, lit(list(ANOMALY_TYPES))[max_position - 1]).alias(
            "main_symptom"
        ),
        "records",
        *ANOMALY_TYPES,
    )
