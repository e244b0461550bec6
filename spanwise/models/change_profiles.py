"""Cluster keys by their per-column change rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    max_by,
    struct,
)

from spanwise.functions.columns import col, cols
from spanwise.operators.snapshots import deduplicate_snapshots
from spanwise.plans.scans import previous
from spanwise.plans.scratch import materialize
from spanwise.spec import SnapshotSpec

# Lloyd's algorithm stops once another iteration would reassign at most this fraction of the keys.
_CONVERGENCE_THRESHOLD = 0.005

Point = list[float]


def compute_change_rates(snapshots: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """Compute column change rates between consecutive snapshots, per key seen at least twice."""
    payload = spec.payload(snapshots)
    previous_row = F.col("__before")
    rates = [
        avg((~col(n).eqNullSafe(previous_row[n])).cast("int")).alias(n) for n in payload
    ]
    return (
        deduplicate_snapshots(snapshots, spec)
        .scan(__before=previous(struct(*cols(payload))))
        .rows.where(previous_row.isNotNull())
        .groupBy(*cols(spec.keys))
        .agg(*rates)
    )


def cluster_profiles(
    profiles: DataFrame, rate_cols: Sequence[str], clusters: int
) -> DataFrame:
    """Run k-means on ``rate_cols`` and add the resulting ``cluster_id``.

    Keys are initially grouped by their most frequently changing column, so the result is
    deterministic and never worse than that grouping. Spark ML's k-means does not support custom
    initialization. Each iteration is one aggregation over the distinct points.
    """
    if clusters < len(rate_cols):
        raise ValueError(f"need at least one cluster for each of {list(rate_cols)}")
    profiles = materialize(profiles)
    points = materialize(profiles.groupBy(*cols(rate_cols)).count())
    values = array(*cols(rate_cols))
    assignment = (array_position(values, array_max(values)) - 1).cast("int")

    centroids, _ = _update_centroids(points, rate_cols, assignment, assignment)
    while centroids:
        num_nonempty = len(centroids)
        while len(centroids) < clusters and (
            outlier := _find_farthest_point(points, rate_cols, centroids)
        ):
            centroids.append(outlier)
        distances = _squared_distances(rate_cols, centroids)
        nearest_cluster = (array_position(distances, array_min(distances)) - 1).cast(
            "int"
        )
        new_centroids, reassigned_fraction = _update_centroids(
            points, rate_cols, nearest_cluster, assignment
        )
        if (
            num_nonempty == len(centroids)
            and reassigned_fraction <= _CONVERGENCE_THRESHOLD
        ):
            break
        centroids = new_centroids
        assignment = nearest_cluster
    return profiles.withColumn("cluster_id", assignment)


def _squared_distances(rate_cols: Sequence[str], centroids: Sequence[Point]) -> Column:
    return array(
        *(
            sum(
                (col(name) - value) ** 2
                for name, value in zip(rate_cols, centroid, strict=True)
            )
            for centroid in centroids
        )
    )


def _find_farthest_point(
    points: DataFrame, rate_cols: Sequence[str], centroids: Sequence[Point]
) -> Point | None:
    """Return the point with the largest weighted squared error, or None if all are centroids."""
    cost = F.col("count") * array_min(_squared_distances(rate_cols, centroids))
    point = array(*cols(rate_cols))
    return points.where(cost > 1e-20).agg(max_by(point, struct(cost, point))).first()[0]


def _update_centroids(
    points: DataFrame,
    rate_cols: Sequence[str],
    assignment: Column,
    previous_assignment: Column,
) -> tuple[list[Point], float]:
    """Return the centroid of each non-empty cluster and the fraction of keys reassigned."""
    weight = F.col("count")
    cluster_stats = (
        points.groupBy(assignment.alias("cluster"))
        .agg(
            array(
                *(F.sum(weight * col(name)) / F.sum(weight) for name in rate_cols)
            ).alias("mean"),
            F.sum(weight).alias("size"),
            F.sum(weight * (assignment != previous_assignment).cast("int")).alias(
                "moved"
            ),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in cluster_stats) / max(
        1, sum(row.size for row in cluster_stats)
    )
    return [row.mean for row in sorted(cluster_stats)], reassigned_fraction
