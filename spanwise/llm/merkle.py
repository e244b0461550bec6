"""Build a Merkle manifest: a root hash for a dataset and an inclusion proof for every row.

Each group of rows has its own tree, and the roots of those trees, the *subroots*, are the leaves of
a top-level tree. A leaf's rank in base ``fan_out`` encodes its path. Within a *block* of bounded
size, the low digits are aggregated one at a time. Each step nests the children in their parent, so
a block reduces to one row holding its whole subtree. The block roots are the next *tier*'s leaves.
In the top-down pass, each block is grouped with its ancestor path, and ``transform`` and
``explode`` expand it into the proofs of its leaves. This avoids joining nodes to their siblings.

All hashes are lowercase hex SHA-256, and a parent hashes its children's concatenated hex digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    flatten,
    isnotnull,
    lit,
    octet_length,
    sha2,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
    zeroifnull,
)

from spanwise.functions.columns import col, cols, require_absent_columns
from spanwise.plans.scans import preceding_frame, cumulative_frame
from spanwise.plans.scratch import materialize

PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"

_MANIFEST_COLUMNS = ("leaf_index", "leaf", "subroot", "root", "proof")


@dataclass(frozen=True)
class TreeShape:
    """Children per parent (``fan_out``) and levels per block. Block size does not affect hashes."""

    fan_out: int = 3
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "a parent needs room for two children, and a block for one level"
            )


def leaf_hash(values: Sequence[Column]) -> Column:
    """Hash a row, encoding each value as ``<UTF-8 length>:<text>`` and null as ``-``."""
    texts = [value.cast("string") for value in values]
    encoded = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(text, lit("-")) for text in encoded)), 256)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    id_col: str = "doc_id",
    group_col: str = "source",
    carry: Sequence[str] = (),
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Build a Merkle manifest over the ``fields`` of every row, ordered by group and then by id.

    Returns one row per input row: its id, group and ``carry`` columns, its zero-based
    ``leaf_index`` in the group, its ``leaf`` hash, the group's ``subroot``, the ``root``, and the
    ``proof``. The proof lists the siblings ``before`` and ``after`` each node from leaf to root.

    The last parent of a level may have as few as one child, and a single-node tree is its own root.
    Null ids and the null group sort first. Rows with the same id are ordered by leaf hash, and
    duplicate rows each get a leaf. Text of any length is hashed map-side and never shuffled. Other
    columns are ignored regardless of their names, and empty input produces empty output.
    """
    require_absent_columns([id_col, group_col, *carry], _MANIFEST_COLUMNS)
    payload = struct(*cols([id_col, *carry])).alias("cargo")
    node = struct(leaf_hash(cols(fields)).alias("hash"), payload).alias("node")
    leaves = materialize(df.select(col(group_col).alias("tree"), node))
    group_tiers = _build_tiers(
        leaves, [F.col("node.cargo")[id_col], F.col("node.hash")], shape
    )

    subroot = struct("node.hash", F.col("tree").alias("cargo")).alias("node")
    subroots = group_tiers[-1].select(lit(True).alias("tree"), subroot)
    top_tiers = _build_tiers(subroots, [F.col("node.cargo")], shape)

    root = top_tiers[-1].select(
        "tree",
        array().cast(PROOF_TYPE).alias("proof"),
        F.col("node.hash").alias("root"),
    )
    subroot_proofs = _propagate_proofs(top_tiers, root, shape).select(
        F.col("node.cargo").alias("tree"),
        "proof",
        F.col("node.hash").alias("subroot"),
        "root",
    )
    entries = _propagate_proofs(group_tiers, subroot_proofs, shape)
    passthrough_cols = [
        F.col("node.cargo")[name].alias(name) for name in [id_col, *carry]
    ]
    passthrough_cols.insert(1, F.col("tree").alias(group_col))
    leaf_cols = F.col("position").alias("leaf_index"), F.col("node.hash").alias("leaf")
    return entries.select(*passthrough_cols, *leaf_cols, "subroot", "root", "proof")


def verify_leaves(entries: DataFrame, leaf: Column) -> DataFrame:
    """Verify each entry's inclusion proof against ``leaf``, the row's current ``leaf_hash``.

    Adds or replaces ``folded_root``, the root recomputed from the leaf and ``proof``, and
    ``verified``, whether it equals the entry's ``root``. A null leaf or proof fails verification.
    """

    def hash_parent(node: Column, step: Column) -> Column:
        before, after = (array_join(step[side], "") for side in ("before", "after"))
        return sha2(concat(before, node, after), 256)

    recomputed = entries.withColumn(
        "folded_root", aggregate("proof", leaf, hash_parent)
    )
    root_matches = F.col("folded_root") == F.col("root")
    return recomputed.withColumn("verified", root_matches.eqNullSafe(True))


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof into one digest, level by level and left to right."""
    siblings = transform(proof, lambda step: concat(step["before"], step["after"]))
    return sha2(array_join(flatten(siblings), ""), 256)


def _build_tiers(
    leaves: DataFrame, order_by: Sequence[Column], shape: TreeShape
) -> list[DataFrame]:
    """Materialize the blocks of each tier, bottom-up. The last tier has one block per ``tree``."""
    nodes = materialize(_rank_leaves(leaves, order_by))
    last_position = nodes.agg(F.max("position")).first()[0] or 0
    height = 1
    while shape.fan_out**height <= last_position:
        height += 1

    tiers = []
    for remaining in range(height, 0, -shape.block_levels):
        tiers.append(
            materialize(
                _group_into_blocks(
                    nodes, shape.fan_out, min(remaining, shape.block_levels)
                )
            )
        )
        block_root = struct("node.hash").alias("node")
        nodes = tiers[-1].select(
            "tree", F.col("block").alias("position"), "is_last", block_root
        )
    return tiers


def _rank_leaves(leaves: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Assign each ``node`` its ``position`` within its ``tree`` and an ``is_last`` flag."""
    # Range partitioning splits a large tree about evenly; the source partition id salts ties.
    partitioned = leaves.withColumn("origin", spark_partition_id())
    partitioned = partitioned.repartitionByRange("tree", *order_by, "origin")
    partitioned = materialize(
        partitioned.select("tree", "node", spark_partition_id().alias("range"))
    )

    # Prepend a header row to each range with the count of preceding leaves and the tree's total.
    tree_window = Window.partitionBy("tree")
    leaf_count = F.sum(count("*"))
    offset = zeroifnull(
        leaf_count.over(preceding_frame(tree_window.orderBy("range")))
    ).alias("before")
    headers = partitioned.groupBy("tree", "range").agg(
        offset, leaf_count.over(tree_window).alias("total")
    )
    range_window = cumulative_frame(
        Window.partitionBy("tree", "range").orderBy(isnotnull("node"), *order_by)
    )
    rank = first("before").over(range_window) + count("node").over(range_window)
    position_cols = (rank - 1).alias("position"), (
        rank == first("total").over(range_window)
    ).alias("is_last")
    combined = partitioned.unionByName(headers, allowMissingColumns=True)
    return combined.select("tree", *position_cols, "node").filter(isnotnull("node"))


def _group_into_blocks(nodes: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """Nest the nodes of each ``block`` ``levels`` deep. All aggregations share one shuffle."""
    digits = {
        f"digit_{n}": expr(f"position div {fan_out**n}") % fan_out
        for n in range(levels)
    }
    df = nodes.withColumns({**digits, "block": expr(f"position div {fan_out**levels}")})
    df = df.repartition("tree", "block")
    group_keys = [*digits, "block"]
    for digit in digits:
        group_keys.remove(digit)
        children = collect_list(struct(F.col(digit).cast("int").alias("digit"), "node"))
        sorted_children = array_sort(children, lambda a, b: a["digit"] - b["digit"])[
            "node"
        ]
        df = df.groupBy("tree", *group_keys).agg(
            sorted_children.alias("children"), F.max("is_last").alias("is_last")
        )
        hashes = F.col("children.hash")
        is_root = (
            F.col("is_last")
            & (sum(map(F.col, group_keys)) == 0)
            & (size("children") == 1)
        )
        node_hash = when(is_root, hashes[0]).otherwise(
            sha2(array_join(hashes, ""), 256)
        )
        df = df.withColumn("node", struct(node_hash.alias("hash"), "children"))
    return df.select("tree", "block", "is_last", "node")


def _propagate_proofs(
    tiers: Sequence[DataFrame], roots: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return each leaf ``node`` with its ``position`` and its tree's columns from ``roots``.

    These include the root's ``proof``, which is extended by one step at each level.
    """
    inherited_cols = roots.drop("tree").columns
    paths = roots.withColumn("position", lit(0).cast("long"))
    for blocks in reversed(tiers):
        parent_paths = paths.select(
            "tree", "position", struct(*inherited_cols).alias("path")
        )
        combined = blocks.select(
            "tree", F.col("block").alias("position"), "node"
        ).unionByName(parent_paths, allowMissingColumns=True)
        agg_exprs = (
            first(name, ignorenulls=True).alias(name) for name in ("node", "path")
        )
        paths = combined.groupBy("tree", "position").agg(*agg_exprs)
        paths = paths.select("tree", "position", "node", "path.*")
        while "children" in paths.schema["node"].dataType.names:
            paths = _explode_children(paths, shape.fan_out)
    return paths


def _explode_children(parents: DataFrame, fan_out: int) -> DataFrame:
    """Explode each ``node`` into one row per child, prepending its sibling hashes to ``proof``."""
    hashes = F.col("node.children.hash")

    def extend_proof(child: Column, index: Column) -> Column:
        before = F.slice(hashes, 1, index)
        after = F.slice(hashes, index + 2, size(hashes))
        step = array(struct(before.alias("before"), after.alias("after")))
        # Nodes above the root of a shallow tree only pass its hash through, so they add no step.
        is_root = child["hash"] == F.col("node.hash")
        proof = when(is_root, F.col("proof")).otherwise(concat(step, "proof"))
        position = F.col("position") * fan_out + index
        return struct(
            child.alias("node"), position.alias("position"), proof.alias("proof")
        )

    passthrough_cols = parents.drop("node", "position", "proof").columns
    child = explode(transform("node.children", extend_proof)).alias("child")
    return parents.select(*passthrough_cols, child).select(*passthrough_cols, "child.*")
