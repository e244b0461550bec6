"""Predict which changes will soon be reverted, so short-lived versions can be flagged early."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    datediff,
    format_string,
    isnull,
    lit,
    struct,
    when,
)

from spanwise.functions.columns import col, cols
from spanwise.operators.snapshots import FIRST_AT, find_runs_with_recurrences
from spanwise.plans.scans import previous, build_timelines
from spanwise.plans.scratch import materialize
from spanwise.spec import SnapshotSpec

_NUM_HASH_FEATURES = 4096


def build_labelled_changes(
    snapshots: DataFrame, spec: SnapshotSpec, category_col: str, within_days: int
) -> DataFrame:
    """Return one row per payload change, with a ``reverted`` label and features in ``traits``.

    The label is true if the previous payload recurs within ``within_days``. The features use only
    information available on the day of the change: which columns were modified, set to null or
    populated, the new value of ``category_col``, and whether the key has had the new payload before.
    """
    payload = spec.payload(snapshots)
    timelines = build_timelines(
        find_runs_with_recurrences(snapshots, spec),
        spec.keys,
        [spec.time],
        source=snapshots,
        unique=True,
    )
    previous_run = F.col("__before")

    def classify_change(name: str) -> Column:
        return (
            when(col(name).eqNullSafe(previous_run[name]), "kept")
            .when(col(name).isNull(), "lost")
            .when(previous_run[name].isNull(), "regained")
            .otherwise("altered")
        )

    novelty = when(isnull("last_held_at"), "new").otherwise("return")
    category_value = format_string("value=%s", col(category_col))
    change_pattern = concat_ws(",", *map(classify_change, payload))
    feature_crosses = [
        *([lit(name), classify_change(name)] for name in payload),
        [novelty],
        [novelty, category_value],
        [novelty, change_pattern],
        [novelty, change_pattern, category_value],
    ]
    days_to_revert = datediff(previous_run["back_at"], FIRST_AT)
    return (
        timelines.scan(__before=previous(struct(*cols(payload), "back_at")))
        .rows.where(previous_run.isNotNull())
        .select(
            *cols(spec.keys),
            F.col(FIRST_AT).alias(spec.taken_at),
            (days_to_revert <= within_days).eqNullSafe(True).alias("reverted"),
            array(*(concat_ws("|", *parts) for parts in feature_crosses)).alias(
                "traits"
            ),
        )
    )


def train_reversion_model(changes: DataFrame, path: str) -> None:
    """Fit a logistic regression on the output of ``build_labelled_changes`` and save it to ``path``.

    ``path`` must not already exist. Changes with identical features and labels are aggregated into
    one weighted example, so the cost of each optimizer iteration does not grow with the data.
    """
    label = F.col("reverted").cast("double").alias("label")
    # Add one featureless example per class so that the fit is well defined on single-class data.
    prior = changes.sparkSession.range(2, numPartitions=1).select(
        array().cast("array<string>"), F.col("id").cast("double"), lit(1)
    )
    examples = materialize(changes.groupBy("traits", label).count().union(prior))
    # The loss is averaged, so this L2 penalty equals a standard normal prior on each coefficient.
    reg_param = 1 / examples.agg(F.sum("count")).first()[0]
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        LogisticRegression(
            weightCol="count",
            regParam=reg_param,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    Pipeline(stages=stages).fit(examples).save(path)


def score_changes(changes: DataFrame, path: str) -> DataFrame:
    """Replace ``traits`` with the ``revert_probability`` predicted by the model saved at ``path``."""
    probability = vector_to_array(F.col("probability"))[1].alias("revert_probability")
    passthrough_cols = cols(changes.drop("traits").columns)
    return (
        PipelineModel.load(path)
        .transform(changes)
        .select(*passthrough_cols, probability)
    )
