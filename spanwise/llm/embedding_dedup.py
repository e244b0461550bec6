"""Find near-duplicate embeddings with an exact cosine similarity join (``grid_join``)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from spanwise.functions.columns import col, join_null_safe
from spanwise.llm.components import connected_components, with_component
from spanwise.llm.grid_join import BLOCK_VALUES, SAMPLE_SIZE, grid_join
from spanwise.plans.scratch import materialize


def find_similar_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    threshold: float = 0.98,
    block_values: int = BLOCK_VALUES,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Link vectors with the same label whose cosine similarity is at least ``threshold``.

    Returns one row per input row with its id, ``n_links`` (the number of other rows directly linked
    to it), ``component_id`` (the smallest id in its connected component) and ``kept``. Similarity
    is computed in double precision, and identical vectors are deduplicated before the join. Without
    ``label_col``, all rows are compared.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or has a
    null or non-finite element. Vectors of different lengths are never linked. ``component_id`` is
    null only if every id in the component is null. Duplicate rows are linked to each other and get
    the same result. Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_float32 = embeddings.select(col(vector_col)).dtypes[0][1] == "array<float>"
    vectors = embeddings.select(
        col(id_col).alias("id"),
        (col(label_col).cast("string") if label_col else lit("")).alias("label"),
        col(vector_col)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    is_valid = (
        F.col("label").isNotNull()
        & forall("vector", lambda value: F.abs(value) < math.inf)
        & exists("vector", lambda value: value != 0)
    )
    digest = array([xxhash64(lit(seed), "label", "vector") for seed in range(2)])
    vectors = vectors.withColumn("digest", when(is_valid, digest))

    distinct_vectors = (
        vectors.dropna(subset="digest")
        .groupBy("digest", concat_ws(":", size("vector"), "label").alias("group"))
        .agg(
            first("vector").alias("vector"),
            F.min("id").alias("first_id"),
            count("*").alias("copies"),
        )
    )
    distinct_vectors = materialize(
        distinct_vectors.withColumn("node", monotonically_increasing_id())
    )
    matches = materialize(
        grid_join(distinct_vectors, threshold, block_values, sample_size)
    )

    neighbor_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked_nodes = distinct_vectors.drop("group", "vector").join(
        neighbor_counts, "node", "left"
    )
    linked_nodes = linked_nodes.filter("copies > 1 OR partners > 0")
    linked_nodes = materialize(
        with_component(linked_nodes, connected_components(matches))
    )
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = join_null_safe(linked_nodes, component_ids, ["component"])

    component_id = coalesce("component_id", "id")
    return join_null_safe(
        vectors.select("id", "digest"), assignments, ["digest"], "left"
    ).select(
        F.col("id").alias(id_col),
        (zeroifnull("partners") + zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )
