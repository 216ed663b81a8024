"""Probabilistic automaton inference with ALERGIA (Carrasco and Oncina, 1994).

The examples are loaded into a prefix tree with counts. Starting from the root, each candidate
state is merged into an existing (red) state if Hoeffding tests find no difference between their
suffix distributions. Otherwise it is promoted to a red state.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

END = "$"


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    following: dict[str, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Transition table mapping each state and symbol to a log-probability and the next state.

    State 0 is the initial state.
    """

    steps: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, symbols: str) -> float:
        """Return the log-likelihood of the exact sequence, or -inf if it cannot be generated."""
        total, state = 0.0, 0
        for symbol in symbols + END:
            if symbol not in self.steps[state]:
                return -math.inf
            log_prob, state = self.steps[state][symbol]
            total += log_prob
        return total


def infer_automaton(
    examples: Mapping[str, int], significance: float = 0.01
) -> Automaton:
    """Infer an automaton from sequence counts. A lower `significance` merges more states."""
    root = _build_prefix_tree(examples)
    red_states = {root: 0}
    hoeffding_factor = math.sqrt(0.5 * math.log(2 / significance))
    while frontier := [
        (parent, symbol, child)
        for parent in red_states
        for symbol, child in parent.following.items()
        if child not in red_states
    ]:
        parent, symbol, child = max(frontier, key=lambda edge: edge[2].counts.total())
        if compatible_states := [
            state
            for state in red_states
            if _are_compatible(state, child, hoeffding_factor)
        ]:
            parent.following[symbol] = max(
                compatible_states, key=lambda state: _score_merge(state, child)
            )
            _merge_subtree(child, into=parent.following[symbol])
        else:
            red_states[child] = len(red_states)
    return Automaton([_build_transitions(state, red_states) for state in red_states])


def _build_transitions(
    state: _State, state_ids: Mapping[_State, int]
) -> dict[str, tuple[float, int]]:
    return {
        symbol: (
            math.log(count / state.counts.total()),
            state_ids.get(state.following.get(symbol), 0),
        )
        for symbol, count in state.counts.items()
    }


def _build_prefix_tree(examples: Mapping[str, int]) -> _State:
    root = _State()
    for symbols, count in sorted(examples.items()):
        state = root
        for symbol in symbols:
            state.counts[symbol] += count
            state = state.following.setdefault(symbol, _State())
        state.counts[END] += count
    return root


def _pair_states(state: _State, subtree: _State) -> list[tuple[_State, _State]]:
    """Return the state pairs reached by following the same symbols from `state` and `subtree`."""
    pairs = [(state, subtree)]
    for target, source in pairs:
        shared_symbols = [
            symbol for symbol in source.following if symbol in target.following
        ]
        pairs += [
            (target.following[symbol], source.following[symbol])
            for symbol in shared_symbols
        ]
    return pairs


def _are_compatible(state: _State, subtree: _State, hoeffding_factor: float) -> bool:
    def passes_hoeffding_test(a: Counter, b: Counter) -> bool:
        n, m = a.total(), b.total()
        bound = hoeffding_factor * (n**-0.5 + m**-0.5)
        return all(abs(a[symbol] / n - b[symbol] / m) < bound for symbol in (*a, *b))

    return all(
        passes_hoeffding_test(target.counts, source.counts)
        for target, source in _pair_states(state, subtree)
    )


def _score_merge(state: _State, subtree: _State) -> tuple[int, float]:
    """Return the count and log-likelihood of the subtree's symbols that `state` can generate."""
    symbol_scores = [
        (count, count * math.log(target.counts[symbol] / target.counts.total()))
        for target, source in _pair_states(state, subtree)
        for symbol, count in source.counts.items()
        if symbol in target.counts
    ]
    return sum(count for count, _ in symbol_scores), sum(
        log_likelihood for _, log_likelihood in symbol_scores
    )


def _merge_subtree(subtree: _State, into: _State) -> None:
    stack = [(into, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.following.items():
            if target.following.setdefault(symbol, child) is not child:
                stack.append((target.following[symbol], child))
