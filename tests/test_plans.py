"""Tests that operators produce scalable physical plans."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from spanwise.operators import in_force, merge, neighbors, repair, snapshots
from spanwise.plans import scans, scratch
from spanwise.sources.files import Location
from tests.support import (
    CLOSED_SPEC,
    SNAPSHOT_SPEC,
    SNAPSHOTS_SCHEMA,
    make_dirty_history,
    make_dirty_snapshots,
    on,
    settings,
    table,
)

FORBIDDEN_PLAN_PATTERN = (
    "CartesianProduct|NestedLoopJoin|SinglePartition|Python|InArrow|InPandas"
)
OPERATORS = [
    repair.resolve_conflicts,
    repair.fix_counts,
    merge.merge_adjacent,
    in_force.flatten_history,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def history(spark):
    return scratch.materialize(table(spark, make_dirty_history(20)))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("operator", OPERATORS)
def test_non_skewed_keys_use_one_shuffle_and_no_join(history, plan_of, operator):
    plan = plan_of(operator(history, CLOSED_SPEC))
    assert count_shuffles(plan) == 1
    assert not re.search(f"Join|{FORBIDDEN_PLAN_PATTERN}", plan)


@pytest.mark.parametrize("operator", OPERATORS)
def test_hot_keys_are_partitioned_by_slice_without_shuffle_joins(
    history, plan_of, tiny_slices, operator
):
    plan = plan_of(operator(history, CLOSED_SPEC))
    assert re.search(r"hashpartitioning\([^)]*__slice", plan)
    assert not re.search(
        f"SortMergeJoin|ShuffledHashJoin|{FORBIDDEN_PLAN_PATTERN}", plan
    )


def test_chained_sliced_scans_read_input_once(history, plan_of, tiny_slices):
    timelines = scans.build_timelines(history, ["id"], [CLOSED_SPEC.start])
    node_counts = []
    for _ in range(4):
        timelines = timelines.scan(valid_to=scans.max_before(CLOSED_SPEC.end))
        plan = plan_of(timelines.rows)
        node_counts.append(len(re.findall(r"^\(\d+\) ", plan, re.MULTILINE)))
        assert plan.count(history.inputFiles()[0].split("/")[-3]) == 1
        assert count_shuffles(plan) == 2
    assert node_counts[3] - node_counts[2] == node_counts[2] - node_counts[1]


def test_snapshots_to_history_uses_one_shuffle(spark, plan_of):
    snapshots_df = scratch.materialize(
        table(spark, make_dirty_snapshots(7), SNAPSHOTS_SCHEMA)
    )
    assert (
        count_shuffles(
            plan_of(snapshots.snapshots_to_history(snapshots_df, SNAPSHOT_SPEC))
        )
        == 1
    )


def test_predicate_pushdown_and_column_pruning(history, plan_of):
    as_of_plan = plan_of(in_force.history_as_of(history, CLOSED_SPEC, on(5)))
    assert (
        "LessThanOrEqual(valid_from,2015-01-05)" in as_of_plan
        and "partial_max" in as_of_plan
    )
    gaps_plan = plan_of(merge.find_gaps(history, CLOSED_SPEC, CLOSED_SPEC.keys))
    assert "ReadSchema: struct<id:bigint,valid_from:date,valid_to:date>" in gaps_plan


def test_intermediate_results_are_written_to_shared_dir(spark, history):
    shared_dir = scratch.get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in history.inputFiles())


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)


def test_scratch_scope_removes_only_its_own_intermediate_results(spark, history):
    with scratch.scratch_scope():
        scoped_df = scratch.materialize(history)
        assert scoped_df.count() == history.count()
    assert not Location(spark, scoped_df.inputFiles()[0]).exists()
    assert Location(spark, history.inputFiles()[0]).exists()


@pytest.mark.parametrize(
    "operator", [neighbors.repeated_state_rows, neighbors.link_next]
)
def test_aqe_applies_skew_join_to_hot_state(spark, plan_of, operator):
    skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(pmod(id, 3) = 0, id, 0) AS id", "DATE '2020-01-01' AS valid_from"
    )
    history = scratch.materialize(
        skewed_df.selectExpr("*", "valid_from + 9 AS valid_to")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.05",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        result = operator(history, CLOSED_SPEC)
        result.collect()
        assert "SortMergeJoin(skew=true)" in plan_of(result)
