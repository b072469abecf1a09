"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

# Maps (state, input symbol) to (next state, output symbol, weight).
TransitionFunction = Callable[[Hashable, str], tuple[Hashable, str, float]]


@dataclass(frozen=True)
class Transducer:
    """A transducer where ``arcs[state][symbol]`` is (next state, output, multiplicative weight)."""

    arcs: list[dict[str, tuple[int, str, float]]]

    @classmethod
    def tabulate(
        cls, start: Hashable, alphabet: Iterable[str], transition: TransitionFunction
    ) -> "Transducer":
        """Build the transition table for states reachable from ``start``, which becomes state 0."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                target, output, weight = transition(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                arcs[-1][symbol] = state_ids[target], output, weight
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a single transducer that applies ``other`` to the output of this one."""

        def transition(
            states: tuple[int, int], symbol: str
        ) -> tuple[Hashable, str, float]:
            target, intermediate, weight = self.arcs[states[0]][symbol]
            other_target, output, other_weight = other.arcs[states[1]][intermediate]
            return (target, other_target), output, weight * other_weight

        return self.tabulate((0, 0), list(self.arcs[0]), transition)

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and arc weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
