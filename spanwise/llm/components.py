"""Connected components by distributed union-find.

Links are hash-partitioned into shards on both endpoints, so a high-degree node causes no skew. Each
shard runs union-find locally. Every node is then assigned to its lowest-ranked root across shards,
with ranks re-randomized each round, and the links between those roots form the next round's graph.
On average a round eliminates at least a quarter of the nodes, even on long chains. Iteration stops
once the graph fits in a single shard.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from spanwise.functions.columns import join_null_safe
from spanwise.llm.arrays import DisjointSets, mix_hash64
from spanwise.llm.tasks import Columns, map_groups
from spanwise.plans.scratch import materialize

LINK_SCHEMA = "node long, other long"
SHARD_LINKS_SETTING = "spark.spanwise.llm.shardLinks"

_DEFAULT_SHARD_LINKS = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` in ``links`` with its ``component``, identified by a member node.

    ``links`` must have the columns of ``LINK_SCHEMA``, without nulls. Link direction, duplicates
    and self-loops do not affect the result.
    """
    links_per_shard = int(
        links.sparkSession.conf.get(SHARD_LINKS_SETTING, str(_DEFAULT_SHARD_LINKS))
    )
    round_mappings: list[DataFrame] = []
    while True:
        links = materialize(links.select("node", "other"))
        num_shards = max(1, math.ceil(links.count() / links_per_shard))
        sharded_links = links.withColumn(
            "shard", pmod(xxhash64("node", "other"), lit(num_shards))
        )
        find_roots = partial(_find_shard_roots, seed=len(round_mappings))
        roots = materialize(
            map_groups(
                sharded_links, ["shard"], find_roots, f"{LINK_SCHEMA}, rank long"
            )
        )
        if num_shards == 1:
            break
        mapping = materialize(
            roots.groupBy("node").agg(min_by("other", "rank").alias("component"))
        )
        round_mappings.append(mapping)
        links = _relabel_nodes(
            _relabel_nodes(roots.drop("rank"), "node", mapping), "other", mapping
        )
        links = links.filter(col("node") != col("other")).distinct()

    components = roots.select("node", col("other").alias("component"))
    for mapping in reversed(round_mappings):
        components = materialize(_relabel_nodes(mapping, "component", components))
    return components


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    return _relabel_nodes(
        df.withColumn("component", col("node")), "component", components
    )


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    mapping = components.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    joined = join_null_safe(df, mapping, [column], "left")
    return joined.withColumn(column, coalesce("new_name", column)).drop("new_name")


def _find_shard_roots(links: pa.Table, seed: int) -> Columns:
    """Return each node in a shard, its lowest-ranked reachable node there, and that rank."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["other"].to_numpy()])
    hashes = mix_hash64(mix_hash64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
        np.int64
    )
    ranks, first_indices, inverse_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    union_find = DisjointSets(len(ranks))
    union_find.unite(*np.split(inverse_indices, 2))
    nodes = endpoints[first_indices]
    return nodes, nodes[union_find.roots], ranks[union_find.roots]
