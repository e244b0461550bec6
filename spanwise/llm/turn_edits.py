"""Conversation repair edits, represented as the layers of an ``edit_lattice``.

A valid conversation is either empty or an optional system turn followed by one or more
user/assistant turn pairs. Roles are encoded by their initials. Each lattice state tracks the
current position in that pattern, and each turn is one layer.

A repair's audit string consists of the initials of its edits: Keep, Rerole, Delete and Insert. An
insertion is attached to the following turn. This never excludes the best repair, since consecutive
insertions are never optimal, and insert-then-delete sorts after the equivalent delete-then-insert.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import cache

from spanwise.llm.edit_lattice import Edge, Layer

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
# Marks the end of a conversation in its encoded turns.
END_MARKER = "$$"

# Maps each state to the expected role of the next turn and the resulting state.
_EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a turn is free; ``truncated`` is added per retained truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and an insertion may not be free"
            )


def build_edit_layers(encoded_turns: str, costs: EditCosts) -> list[Layer]:
    """Build layers from each turn's role initial and defect code, plus an optional ``END_MARKER``."""
    return [
        _build_turn_layer(encoded_turns[start : start + 2], costs)
        for start in range(0, len(encoded_turns), 2)
    ]


def iter_output_turns(edges: Iterable[Edge]) -> Iterator[tuple[int | None, str | None]]:
    """Yield each output turn's source index (None if inserted) and new role (None if unchanged)."""
    for index, edge in enumerate(edges):
        state = edge.source
        for edit in edge.audit:
            if edit == "K":
                yield index, None
            elif edit != "D":
                role, state = _EXPECTED_TRANSITIONS[state]
                yield (index if edit == "R" else None), role


@cache
def _build_turn_layer(turn: str, costs: EditCosts) -> Layer:
    if turn == END_MARKER:
        missing_turns = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
        return [
            Edge(state, END, n * costs.insert, n * "I")
            for state, n in missing_turns.items()
        ]

    role_initial, defect = turn
    edges = [Edge(state, state, costs.delete, "D") for state in _EXPECTED_TRANSITIONS]
    if defect in (BLANK, DUPLICATE):
        return edges
    truncation_cost = costs.truncated if defect == TRUNCATED else 0
    if role_initial == "s":
        edges.append(Edge(START, AFTER_SYSTEM, truncation_cost, "K"))
    for state in _EXPECTED_TRANSITIONS:
        for current_state, insertions in (
            (state, ""),
            (_EXPECTED_TRANSITIONS[state][1], "I"),
        ):
            role, next_state = _EXPECTED_TRANSITIONS[current_state]
            edit, cost = ("K", 0) if role[0] == role_initial else ("R", costs.rerole)
            cost += truncation_cost + len(insertions) * costs.insert
            edges.append(Edge(state, next_state, cost, insertions + edit))
    return edges
