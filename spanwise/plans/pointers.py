"""Resolve pointer chains by pointer jumping, in about log2(chain length) iterations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, zeroifnull

from spanwise.functions.columns import cols, join_null_safe
from spanwise.plans.scratch import materialize

NODE = "__node"
NEXT = "__next"
WEIGHT = "__weight"

_RESOLVED = "__arrived"


def resolve_pointer_chains(pointers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Advance each ``NEXT`` to the end of its chain, summing ``WEIGHT`` along the path.

    ``pointers`` must be materialized and acyclic, with one row per ``keys`` and ``NODE``. A chain
    ends at a ``NEXT`` with no matching node. Only nodes with incoming pointers are iterated over.
    """
    targets = pointers.select(*cols(keys), col(NEXT).alias(NODE)).distinct()
    inner_nodes = pointers.select(
        *cols(keys), NODE, NEXT, WEIGHT, lit(False).alias(_RESOLVED)
    )
    inner_nodes = materialize(
        join_null_safe(inner_nodes, targets, [*keys, NODE], "left_semi")
    )
    while not inner_nodes.where(~col(_RESOLVED)).isEmpty():
        inner_nodes = materialize(_jump_pointers(inner_nodes, inner_nodes, keys))
    return _jump_pointers(pointers, inner_nodes, keys).drop(_RESOLVED)


def _jump_pointers(
    pointers: DataFrame, inner_nodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    next_hop = struct(NEXT, WEIGHT, _RESOLVED).alias("__onward")
    successors = inner_nodes.select(*cols(keys), col(NODE).alias(NEXT), next_hop)
    updates = {
        NEXT: coalesce(col("__onward")[NEXT], NEXT),
        WEIGHT: col(WEIGHT) + zeroifnull(col("__onward")[WEIGHT]),
        _RESOLVED: coalesce(col("__onward")[_RESOLVED], lit(True)),
    }
    return (
        join_null_safe(pointers, successors, [*keys, NEXT], "left")
        .withColumns(updates)
        .drop("__onward")
    )
