"""Shortest paths through a layered edit lattice, using bidirectional Dijkstra.

A node is a state between two layers. An edge crosses one layer and has a cost and an *audit*, its
fragment of the edit log. Ties between equal-cost paths are broken by the lexicographically smallest
concatenated audit. The audits of a node's outgoing edges must be prefix-free.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import product
from typing import NamedTuple


class Edge(NamedTuple):
    """A transition between two states across one or more layers."""

    source: int
    target: int
    cost: int
    audit: str


Layer = Sequence[Edge]
# A (depth, state) pair, where depth is the number of preceding layers.
Node = tuple[int, int]


class _DirectionalSearch:
    """One direction of the search, tracking the best cost and audit of each node reached.

    Edges may have zero cost, so among equal-cost nodes those closest to the origin are settled
    first. This ensures that all equal-cost paths to a node are seen before it is settled.
    """

    def __init__(
        self, layers: Sequence[Layer], start_state: int, forward: bool
    ) -> None:
        origin = (0 if forward else len(layers), start_state)
        self._layers, self._forward = layers, forward
        self.labels: dict[Node, tuple[int, str]] = {origin: (0, "")}
        self.heap: list[tuple[int, int, Node]] = [(0, 0, origin)]

    def settle_next(self) -> Iterator[Node]:
        """Settle the lowest-cost queued node and yield the neighbors whose labels improve."""
        queued_cost, hops, (depth, state) = heappop(self.heap)
        cost, audit = self.labels[depth, state]
        if cost < queued_cost or hops == len(self._layers):
            return
        for edge in self._layers[depth if self._forward else depth - 1]:
            if self._forward and edge.source == state:
                node = (depth + 1, edge.target)
                label = (cost + edge.cost, audit + edge.audit)
            elif not self._forward and edge.target == state:
                node = (depth - 1, edge.source)
                label = (cost + edge.cost, edge.audit + audit)
            else:
                continue
            current_label = self.labels.get(node)
            if not current_label or label[0] < current_label[0]:
                heappush(self.heap, (label[0], hops + 1, node))
            if not current_label or label < current_label:
                self.labels[node] = label
                yield node


def find_shortest_path(
    layers: Sequence[Layer], source: int, target: int
) -> Edge | None:
    """Return the shortest path across one or more layers as a single edge, or None if none exists.

    The two searches continue after meeting until the sum of their minimum queued costs exceeds
    the best path's cost, so every equal-cost candidate is found and compared.
    """
    forward = _DirectionalSearch(layers, source, True)
    reverse = _DirectionalSearch(layers, target, False)
    best: tuple[int, str] | None = None
    while forward.heap and reverse.heap:
        if best and forward.heap[0][0] + reverse.heap[0][0] > best[0]:
            break
        for node in min(
            forward, reverse, key=lambda search: search.heap[0]
        ).settle_next():
            if (prefix := forward.labels.get(node)) and (
                suffix := reverse.labels.get(node)
            ):
                candidate = (prefix[0] + suffix[0], prefix[1] + suffix[1])
                best = min(best or candidate, candidate)
    return best and Edge(source, target, *best)


def iter_path_edges(layers: Sequence[Layer], path: Edge) -> Iterator[Edge]:
    """Yield the edge that ``path`` takes in each layer."""
    state, audit_offset = path.source, 0
    for layer in layers:
        outgoing_edges = (edge for edge in layer if edge.source == state)
        path_edge = next(
            edge
            for edge in outgoing_edges
            if path.audit.startswith(edge.audit, audit_offset)
        )
        state, audit_offset = path_edge.target, audit_offset + len(path_edge.audit)
        yield path_edge


def contract(layers: Sequence[Layer]) -> list[tuple[Edge, list[int]]]:
    """Contract ``layers`` into one equivalent layer of shortest paths, each with its state sequence.

    Each audit is replaced by a single letter with the same sort order, which bounds the result size.
    """
    sources = {edge.source for edge in layers[0]}
    targets = {edge.target for edge in layers[-1]}
    paths = filter(
        None,
        (
            find_shortest_path(layers, *endpoints)
            for endpoints in product(sources, targets)
        ),
    )
    return [
        (
            path._replace(audit=chr(ord("A") + rank)),
            [path.source, *(edge.target for edge in iter_path_edges(layers, path))],
        )
        for rank, path in enumerate(
            sorted(paths, key=lambda path: (path.audit, path.source))
        )
    ]
