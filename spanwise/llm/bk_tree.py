"""A vectorized BK-tree over 64-bit fingerprints, built and searched level by level.

A node's children are keyed by their Hamming distance to it, and every fingerprint in a child's
subtree is at that same distance from the node. By the triangle inequality, a search within
``radius`` of a query that is ``d`` bits from a node only needs to follow the edges from
``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spanwise.llm.arrays import lengths_to_offsets, concat_ranges

_NUM_DISTANCES = 65
_PROBE_BATCH_SIZE = 512


class BKTree(NamedTuple):
    """An array-backed BK-tree with nodes in breadth-first order, starting at the root.

    Edge ``j`` points to node ``j + 1`` and is encoded as ``parent * 65 + distance``. Edges are
    sorted in ascending order.
    """

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from one or more fingerprints, inserting them in the given order."""
        keys = np.zeros(len(fingerprints), np.int64)
        pending = fingerprints
        node_count = 0
        level_keys, level_nodes = [], []
        while len(pending):
            unique_keys, first_indices, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            level_keys.append(unique_keys)
            level_nodes.append(pending[first_indices])
            keys = (node_count + inverse) * _NUM_DISTANCES + hamming(
                pending, pending[first_indices][inverse]
            )
            keys = np.delete(keys, first_indices)
            pending = np.delete(pending, first_indices)
            node_count += len(unique_keys)
        return cls(np.concatenate(level_nodes), np.concatenate(level_keys)[1:])

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, tree fingerprint) pairs within Hamming distance ``radius``."""
        num_slots = len(self.fingerprints) * _NUM_DISTANCES
        edge_offsets = lengths_to_offsets(np.bincount(self.edges, minlength=num_slots))
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            active_probes = probes[start : start + _PROBE_BATCH_SIZE]
            nodes = np.zeros(len(active_probes), np.int64)
            while len(nodes):
                candidates = self.fingerprints[nodes]
                distances = hamming(active_probes, candidates)
                if (is_match := distances <= radius).any():
                    yield active_probes[is_match], candidates[is_match]
                min_keys = nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
                max_keys = nodes * _NUM_DISTANCES + np.minimum(
                    distances + radius, _NUM_DISTANCES - 1
                )
                edge_starts = edge_offsets[min_keys]
                edge_counts = edge_offsets[max_keys + 1] - edge_starts
                active_probes = np.repeat(active_probes, edge_counts)
                nodes = 1 + concat_ranges(edge_starts, edge_counts)


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
