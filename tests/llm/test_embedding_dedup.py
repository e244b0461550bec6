from __future__ import annotations

import math
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from spanwise.llm import grid_join
from spanwise.llm.embedding_dedup import find_similar_vectors
from spanwise.llm.grid_join import (
    NUM_AXES,
    VectorSegment,
    find_similar_pairs,
    find_candidate_intervals,
)
from tests.llm.texts import (
    collect_by_id,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import bag, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.mark.parametrize(
    ("dimensions", "block_values", "kind"),
    [(3, 1, "double"), (24, 48, "float"), (24, 1 << 17, "double")],
)
def test_links_match_brute_force(spark, dimensions, block_values, kind):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(12, dimensions))
    points = (
        centroids[rng.integers(12, size=500)]
        + rng.normal(size=(500, dimensions)) * 0.15
    )
    points = np.vstack([points, points[[0] * 150], points[:20] * 3])
    points = points.astype(np.float32).astype(float) if kind == "float" else points
    labels = rng.choice(3, len(points), p=[0.7, 0.2, 0.1])
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = brute_force_components(
        range(len(points)), lambda *pair: adjacency[pair]
    )

    df = table(
        spark, zip(range(len(points)), points.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    df = df.withColumn("embedding", df["embedding"].cast(f"array<{kind}>"))
    result = find_similar_vectors(df, block_values=block_values, sample_size=50)
    assert collect_by_id(result, "n_links", "component_id", "kept") == {
        n: (adjacency[n].sum() - 1, min_id, n == min_id)
        for n, min_id in components.items()
    }


def test_float_vectors_are_shuffled_once_as_float32_when_label_fits_one_segment(
    spark, monkeypatch
):
    map_groups_spy = mock.Mock(wraps=grid_join.map_groups)
    monkeypatch.setattr(grid_join, "map_groups", map_groups_spy)
    vector_expr = "transform(sequence(1, 64), n -> float(hash(id, n))) AS embedding"
    find_similar_vectors(
        spark.range(6000).selectExpr("id AS vec_id", vector_expr, "id % 2 AS label")
    )
    join_input = map_groups_spy.call_args.args[0]
    assert join_input.selectExpr("sum(length(vectors))").first()[0] == 6000 * 64 * 4


def test_distant_segments_are_never_paired(spark):
    padding = [0.0] * (NUM_AXES - 1)
    boxes = [
        ("g", n, [n * 0.15, *padding], [n * 0.15 + 0.12, *padding]) for n in range(600)
    ]
    schema = "group string, position long, low array<double>, high array<double>"
    blocks = table(spark, boxes, schema)
    assert bag(find_candidate_intervals(blocks, 600, 0.2).drop("group")) == Counter(
        (n, other) for n in range(600) for other in range(n, min(n + 3, 600))
    )


def test_distant_intervals_within_segment_are_pruned(monkeypatch):
    halves_spy = mock.Mock(wraps=grid_join._halves)
    monkeypatch.setattr(grid_join, "_halves", halves_spy)
    angles = np.linspace(0, 2 * math.pi, 4096, endpoint=False)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    segment = VectorSegment(np.arange(4096), np.ones(4096), unit_vectors, unit_vectors)
    batches = list(find_similar_pairs(segment, segment, 0.98, 0.2))
    assert (
        sum(len(rows) for rows, _ in batches)
        == ((unit_vectors @ unit_vectors.T >= 0.98).sum() - 4096) / 2
    )
    assert len(batches) <= halves_spy.call_count <= 3 * 4096 / 128


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    similar_rows = [(30, [1e300] * 2, 1), (31, [1e-300] * 2, 1), (None, [2.0, 2.1], 1)]
    similar_rows += [(32, [1.0, 1.0], 1)] * 2
    result = find_similar_vectors(
        with_conflicting_columns(table(spark, rows + similar_rows, VECTORS_SCHEMA))
    )
    assert bag(result) == Counter(
        [(n, 0, n, True) for n, _, _ in rows]
        + [(n, 4, 30, n == 30) for n, _, _ in similar_rows]
    )


def test_empty_table(spark):
    assert find_similar_vectors(table(spark, [], VECTORS_SCHEMA)).isEmpty()
