"""Predict the next value of a categorical column with a second-order Markov chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct

from spanwise.functions.columns import join_null_safe
from spanwise.plans.scratch import materialize

# Weight of the first-order prior, in pseudo-observations per pair of previous values.
_PRIOR_STRENGTH = 10

_CONTEXT_COLUMNS = ["earlier_value", "old_value"]


def predict_next_value(training: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``predicted_value`` to ``changes``. Both inputs come from ``extract_state_changes``.

    Predicts the most likely new value given the last two values, smoothed towards the first-order
    estimate. Unseen values fall back to the most frequent new value overall.
    """
    counts = materialize(training.groupBy(*_CONTEXT_COLUMNS, "new_value").count())
    first_order_counts = counts.groupBy("old_value", "new_value").agg(
        F.sum("count").alias("count")
    )
    transition_probability = col("count") / F.sum("count").over(
        Window.partitionBy("old_value")
    )
    prior = join_null_safe(
        counts.select(*_CONTEXT_COLUMNS).distinct(),
        first_order_counts.withColumn(
            "count", _PRIOR_STRENGTH * transition_probability
        ),
        ["old_value"],
    )

    second_order_modes = _most_frequent_value(
        counts.unionByName(prior), _CONTEXT_COLUMNS, "__by_two"
    )
    first_order_modes = _most_frequent_value(counts, ["old_value"], "__by_one")
    global_mode = _most_frequent_value(counts, [], "__overall").scalar()
    predictions = join_null_safe(changes, second_order_modes, _CONTEXT_COLUMNS, "left")
    return (
        join_null_safe(predictions, first_order_modes, ["old_value"], "left")
        .withColumn("predicted_value", coalesce("__by_two", "__by_one", global_mode))
        .drop("__by_two", "__by_one")
    )


def _most_frequent_value(
    counts: DataFrame, group_cols: list[str], output_col: str
) -> DataFrame:
    """Return the new value with the highest total count per group, taking the lowest on a tie."""
    totals = counts.groupBy(*group_cols, "new_value").agg(F.sum("count").alias("count"))
    mode = min_by("new_value", struct(-col("count"), "new_value"))
    return totals.groupBy(*group_cols).agg(mode.alias(output_col))
