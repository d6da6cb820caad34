"""Probabilistic automata inferred from example strings by merging prefix-tree states.

Implements ALERGIA (Carrasco and Oncina, 1994) with red-blue state merging. It builds a frequency
prefix tree and visits candidate (blue) states, most frequent first. A blue state is merged into
an accepted (red) state if the Hoeffding bound cannot distinguish their suffix distributions, and
is promoted to red otherwise.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END = ""


@dataclass(eq=False, slots=True)
class _State:
    counts: Counter = field(default_factory=Counter)
    following: dict[str, "_State"] = field(default_factory=dict)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.following:
                state.following[symbol] = _State()
            state = state.following[symbol]
        state.counts[END] += 1
    return root


def _are_compatible(red_state: _State, blue_state: _State, significance: float) -> bool:
    """Check that the two states and all their successor pairs pass the Hoeffding test."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(red_state, blue_state)]
    while stack:
        left, right = stack.pop()
        m, n = left.counts.total(), right.counts.total()
        bound = scale * (m**-0.5 + n**-0.5)
        symbols = left.counts.keys() | right.counts.keys()
        if any(abs(left.counts[s] / m - right.counts[s] / n) > bound for s in symbols):
            return False
        # Skip low-count branches: their bound exceeds 1, so they cannot fail the test.
        frequent = [s for s in right.following if right.counts[s] > scale**2]
        stack += [
            (left.following[s], right.following[s])
            for s in frequent
            if s in left.following
        ]
    return True


def _count_matched_symbols(red_state: _State, blue_state: _State) -> int:
    """Count the symbols in the blue subtree that the automaton already matches from `red_state`."""
    total, stack = 0, [(red_state, blue_state)]
    while stack:
        left, right = stack.pop()
        for symbol in right.counts.keys() & left.counts.keys():
            total += right.counts[symbol]
            if symbol != END:
                stack.append((left.following[symbol], right.following[symbol]))
    return total


def _merge_states(red_state: _State, blue_state: _State) -> None:
    stack = [(red_state, blue_state)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.following.items():
            if target.following.setdefault(symbol, child) is not child:
                stack.append((target.following[symbol], child))


@dataclass(frozen=True)
class Automaton:
    """Per-state transition tables of symbol -> (log probability, next state), starting at 0."""

    states: tuple[dict[str, tuple[float, int | None]], ...]

    def log_likelihood(self, string: str) -> float:
        """Return the log probability of the full string, or -inf if the automaton rejects it."""
        total, state = 0.0, 0
        for symbol in (*string, END):
            if symbol not in self.states[state]:
                return -math.inf
            log_probability, state = self.states[state][symbol]
            total += log_probability
        return total


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from example strings; a higher `significance` merges fewer states.

    Low-count states are compatible with almost any other, so when several red states qualify,
    the one that matches the most symbols in the blue state's subtree is chosen.
    """
    red_states = {_build_prefix_tree(sorted(examples)): 0}
    while frontier := [
        (state, symbol)
        for state in red_states
        for symbol, child in state.following.items()
        if child not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        blue_state = parent.following[symbol]
        if matches := [
            state
            for state in red_states
            if _are_compatible(state, blue_state, significance)
        ]:
            best = max(
                matches,
                key=lambda state: (
                    _count_matched_symbols(state, blue_state),
                    state.counts.total(),
                ),
            )
            parent.following[symbol] = best
            _merge_states(best, blue_state)
        else:
            red_states[blue_state] = len(red_states)

    def build_transitions(state: _State) -> dict[str, tuple[float, int | None]]:
        visits = state.counts.total()
        return {
            symbol: (
                math.log(count / visits),
                red_states.get(state.following.get(symbol)),
            )
            for symbol, count in state.counts.items()
        }

    return Automaton(tuple(map(build_transitions, red_states)))
