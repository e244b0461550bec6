"""Analyze state transitions and state durations.

Each row with a non-empty interval is treated as an observation of its key on its start date. If a
key has several on one date, the greatest value is kept. A *spell* is a maximal sequence of
consecutive observations with the same value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    datediff,
    desc,
    product,
    struct,
)

from spanwise.functions.columns import col, cols
from spanwise.operators.snapshots import FIRST_AT, NEXT_AT, find_snapshot_runs
from spanwise.plans.scans import Timelines, following, previous, cumulative_frame
from spanwise.spec import HistorySpec, SnapshotSpec


def extract_state_changes(
    history: DataFrame, spec: HistorySpec, value_col: str
) -> DataFrame:
    """Return one row per ``value_col`` change: ``old_value`` to ``new_value`` on ``changed_on``.

    ``old_since`` is the start of the spell that ended and ``earlier_value`` the value before that
    spell. ``undone`` indicates whether the next change reverts to the old value.
    """
    current_spell = struct(
        col(value_col).alias("value"), F.col(FIRST_AT).alias("since")
    )
    prev_spell = F.col("__old")
    next_spell = F.col("__later")
    return (
        _build_spells(history, spec, value_col)
        .scan(__old=previous(current_spell), __later=following(current_spell))
        .scan(earlier_value=previous(prev_spell["value"]))
        .rows.where(prev_spell.isNotNull())
        .select(
            *cols(spec.keys),
            F.col(FIRST_AT).alias("changed_on"),
            "earlier_value",
            prev_spell["value"].alias("old_value"),
            prev_spell["since"].alias("old_since"),
            col(value_col).alias("new_value"),
            (
                next_spell.isNotNull()
                & next_spell["value"].eqNullSafe(prev_spell["value"])
            ).alias("undone"),
        )
    )


def compute_transition_matrix(
    history: DataFrame, spec: HistorySpec, value_col: str
) -> DataFrame:
    """Compute a categorical column's transition matrix, counting reversals by the next change."""
    total_outgoing = F.sum("transition_count").over(Window.partitionBy("old_value"))
    return (
        extract_state_changes(history, spec, value_col)
        .groupBy("old_value", "new_value")
        .agg(
            count("*").alias("transition_count"),
            count_if("undone").alias("reverted_count"),
            avg(datediff("changed_on", "old_since")).alias("mean_days"),
        )
        .select(
            F.col("old_value").alias(f"from_{value_col}"),
            F.col("new_value").alias(f"to_{value_col}"),
            "transition_count",
            "reverted_count",
            (F.col("transition_count") / total_outgoing).alias("probability"),
            "mean_days",
        )
    )


def estimate_survival_curve(
    history: DataFrame, spec: HistorySpec, value_col: str
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of how many days each value lasts before it changes.

    A key's last spell is right-censored, so it is at risk only up to its last observation.
    """
    duration = datediff(coalesce(NEXT_AT, spec.start), FIRST_AT).alias("duration_days")
    # After aggregation, each value has at most one row per duration in days.
    value_window = Window.partitionBy(col(value_col))
    at_risk = F.sum("__spells").over(
        cumulative_frame(value_window.orderBy(desc("duration_days")))
    )
    step_survival = 1 - F.col("changed") / F.col("at_risk")
    return (
        _build_spells(history, spec, value_col)
        .rows.groupBy(col(value_col), duration)
        .agg(count("*").alias("__spells"), count(NEXT_AT).alias("changed"))
        .select(col(value_col), "duration_days", at_risk.alias("at_risk"), "changed")
        .where(F.col("changed") > 0)
        .withColumn(
            "survival",
            product(step_survival).over(
                cumulative_frame(value_window.orderBy("duration_days"))
            ),
        )
    )


def _build_spells(history: DataFrame, spec: HistorySpec, value_col: str) -> Timelines:
    observations = history.where(spec.holds_time).select(
        *cols([*spec.keys, value_col, spec.valid_from])
    )
    return find_snapshot_runs(
        observations, SnapshotSpec(spec.keys, taken_at=spec.valid_from)
    )
