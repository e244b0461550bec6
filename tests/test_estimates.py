"""Tests comparing estimates with exact results, and models with baselines on held-out data."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, desc

from spanwise.models import anomalies, change_profiles, next_state, reversion
from spanwise.operators import sketches
from spanwise.queries import estimates
from tests.compare import assert_matches_sql, connect
from tests.support import (
    CLOSED_SPEC,
    SNAPSHOT_SPEC,
    SNAPSHOTS_SCHEMA,
    bag,
    make_dirty_snapshots,
    on,
    table,
)


@pytest.fixture(params=["sf0.001", "sf0.01"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def run_duckdb_query(statement, data_dir):
    return connect(data_dir).sql(statement).fetchall()


def test_sketches_stay_within_error_bounds(spark, data_dir):
    exact = run_duckdb_query(estimates.EXACT_STATE_COUNTS_SQL, data_dir)
    estimated = estimates.approx_state_counts(spark, data_dir).collect()
    for estimated_row, exact_row in zip(sorted(estimated), sorted(exact), strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.03, abs=1)

    durations_by_mode = dict(run_duckdb_query(estimates.SORTED_DURATIONS_SQL, data_dir))
    for mode, n, *quantiles in estimates.approx_duration_quantiles(
        spark, data_dir
    ).collect():
        sorted_durations = durations_by_mode.pop(mode)
        assert n == len(sorted_durations)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, duration in enumerate(sorted_durations, 1)
                if duration == value
            ]
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.001 * n + 1
    assert not durations_by_mode

    row_counts = dict(run_duckdb_query(estimates.ROWS_PER_DEVICE_SQL, data_dir))
    total_rows = sum(row_counts.values())
    heavy_hitters = estimates.approx_heavy_keys(spark, data_dir).collect()
    assert {key for key, n in row_counts.items() if n >= 0.002 * total_rows} <= {
        row[0] for row in heavy_hitters
    }
    for key, estimate, total in heavy_hitters:
        assert total == total_rows and row_counts[key] >= 0.001 * total_rows >= abs(
            estimate - row_counts[key]
        )


def test_finds_heavy_hitters_when_keys_exceed_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        "CASE pmod(id, 50) WHEN 0 THEN -1 ELSE id END AS key"
    )
    ((key, estimate, total),) = sketches.find_heavy_hitters(
        df, "key", share=0.02
    ).collect()
    assert (key, total) == (-1, 200_000) and estimate == pytest.approx(4000, abs=1000)


def test_samples_contain_complete_timelines(spark, data_dir):
    population = Counter(run_duckdb_query(estimates.ROWS_PER_ACCOUNT_SQL, data_dir))
    sample = bag(estimates.sample_whole_timelines(spark, data_dir))
    assert sample <= population
    assert abs(len(sample) - 0.1 * len(population)) <= 4 * math.sqrt(
        0.09 * len(population)
    )


def test_reversion_model_beats_per_status_rate_baseline(spark, data_dir):
    scored = estimates.predict_reversion(spark, data_dir)
    labels = scored.drop("revert_probability")
    assert_matches_sql(labels, estimates.HELD_OUT_REVERSIONS_SQL, data_dir)

    [(baseline,)] = run_duckdb_query(estimates.RATE_PER_STATUS_ERROR_SQL, data_dir)
    brier_score = avg((col("reverted").cast("int") - col("revert_probability")) ** 2)
    assert scored.agg(brier_score).first()[0] < baseline


def test_reversion_features_do_not_leak_future_data(spark):
    snapshots_df = table(spark, make_dirty_snapshots(6), SNAPSHOTS_SCHEMA)
    up_to_cutoff = col("day") <= on(15)
    with_future = reversion.build_labelled_changes(
        snapshots_df, SNAPSHOT_SPEC, "data", 14
    ).where(up_to_cutoff)
    without_future = reversion.build_labelled_changes(
        snapshots_df.where(up_to_cutoff), SNAPSHOT_SPEC, "data", 14
    )
    assert bag(with_future.selectExpr("id", "day", "string(traits)")) == bag(
        without_future.selectExpr("id", "day", "string(traits)")
    )


def test_next_grade_model_matches_or_beats_most_frequent_successor(spark, data_dir):
    predicted = estimates.predict_next_grade(spark, data_dir)
    labels = predicted.drop("predicted_grade")
    assert_matches_sql(labels, estimates.HELD_OUT_GRADE_CHANGES_SQL, data_dir)

    [(baseline,)] = run_duckdb_query(
        estimates.MOST_FREQUENT_SUCCESSOR_ACCURACY_SQL, data_dir
    )
    accuracy = avg((col("predicted_grade") == col("new_grade")).cast("int"))
    assert predicted.agg(accuracy).first()[0] >= baseline


def test_next_value_backs_off_for_unseen_contexts(spark):
    schema = "earlier_value string, old_value string, new_value string"
    training = table(spark, [("a", "b", "a")] * 30 + [("c", "b", "c")] * 40, schema)
    changes = table(spark, [("a", "b", "?"), (None, "b", "?"), ("a", "z", "?")], schema)
    assert bag(
        next_state.predict_next_value(training, changes).drop("new_value")
    ) == Counter([("a", "b", "a"), (None, "b", "c"), ("a", "z", "c")])


def test_clustering_matches_or_beats_grouping_by_most_changed_column(spark, data_dir):
    clustered = estimates.cluster_change_profiles(spark, data_dir)
    assert_matches_sql(
        clustered.drop("cluster_id"), estimates.CHANGE_RATES_SQL, data_dir
    )

    values = np.array(clustered.drop("account_id").collect())
    points = values[:, :3]
    labels = values[:, 3].astype(int)

    def squared_error(groups):
        return sum(
            points[groups == g].var(axis=0).sum() * sum(groups == g)
            for g in set(groups)
        )

    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.99
    assert squared_error(labels) <= squared_error(points.argmax(axis=1))


def test_fewer_distinct_points_than_clusters(spark):
    points = table(spark, [(0.1, 0.0)] * 3 + [(0.7, 0.0)], "x double, y double")
    clustered = bag(change_profiles.cluster_profiles(points, ["x", "y"], clusters=4))
    assert len(clustered) == len({cluster for *_, cluster in clustered}) == 2


def test_injected_anomalies_get_highest_scores(spark):
    def make_timeline(key, step, length):
        return [(key, "a", n * step, n * step + length - 1) for n in range(30)]

    normal_rows = [row for key in range(60) for row in make_timeline(key, 10, 10)]
    noise_rows = [(key, "b", 400, 400) for key in range(0, 60, 7)]
    injected_anomalies = {
        "flapping": make_timeline(101, 1, 1),
        "gaps": make_timeline(102, 10, 5),
        "overlaps": make_timeline(103, 10, 15),
    }
    history = table(
        spark, normal_rows + noise_rows + sum(injected_anomalies.values(), [])
    )
    scored = anomalies.score_timelines(history, CLOSED_SPEC, brief=timedelta(days=2))
    top = scored.orderBy(desc("score")).limit(3).select("main_symptom", "id")
    assert dict(top.collect()) == {
        symptom: rows[0][0] for symptom, rows in injected_anomalies.items()
    }


def test_ranks_all_devices_with_flapping_device_first(spark, data_dir):
    row_counts = dict(run_duckdb_query(estimates.ROWS_PER_DEVICE_SQL, data_dir))
    ranked = sorted(estimates.suspicious_timelines(spark, data_dir).collect())
    assert [row.suspicion_rank for row in ranked] == list(range(1, len(row_counts) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert {row.device_id: row.records for row in ranked} == row_counts
    assert (ranked[0].records, ranked[0].main_symptom) == (
        max(row_counts.values()),
        "flapping",
    )
