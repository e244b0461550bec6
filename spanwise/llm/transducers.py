"""Weighted finite-state transducers, scored by the maximum product of arc weights along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

State = Hashable
# (output symbol, weight, next state)
Arc = tuple[str, float, State]
# Candidate (symbol, weight) pairs for one token.
WeightedSymbols = Sequence[tuple[str, float]]


@dataclass(frozen=True)
class Transducer:
    """Stores each state's arcs by input symbol and its final weight. State 0 is the start state."""

    arcs: list[dict[str, list[Arc]]]
    finals: list[float]

    @classmethod
    def explore(
        cls,
        alphabet: Iterable[str],
        start: State,
        transition: Callable[[State, str], Iterable[Arc]],
        final_weight: Callable[[State], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer by tabulating ``transition`` over states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []

        def get_or_assign_id(state: State) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        def build_arcs(state: State, symbol: str) -> list[Arc]:
            return [
                (output, weight, get_or_assign_id(next_state))
                for output, weight, next_state in transition(state, symbol)
            ]

        while len(arcs) < len(states):
            arcs.append(
                {symbol: build_arcs(states[len(arcs)], symbol) for symbol in alphabet}
            )
        return cls(arcs, [final_weight(state) for state in states])

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which takes this transducer's output as its input."""

        def transition(state: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for intermediate, left_weight, left_state in self.arcs[state[0]][symbol]:
                for output, right_weight, right_state in other.arcs[state[1]].get(
                    intermediate, ()
                ):
                    yield output, left_weight * right_weight, (left_state, right_state)

        def final_weight(state: tuple[int, int]) -> float:
            return self.finals[state[0]] * other.finals[state[1]]

        return Transducer.explore(list(self.arcs[0]), (0, 0), transition, final_weight)

    def best_weight(self, tokens: Iterable[WeightedSymbols]) -> float:
        """Return the highest accepted path weight over the tokens' candidate symbols, or 0."""
        state_weights = {0: 1.0}
        for weighted_symbols in tokens:
            previous_weights, state_weights = state_weights, {}
            for state, path_weight in previous_weights.items():
                for symbol, likelihood in weighted_symbols:
                    for _, weight, next_state in self.arcs[state][symbol]:
                        state_weights[next_state] = max(
                            state_weights.get(next_state, 0.0),
                            path_weight * likelihood * weight,
                        )
        return max(
            (weight * self.finals[state] for state, weight in state_weights.items()),
            default=0.0,
        )
