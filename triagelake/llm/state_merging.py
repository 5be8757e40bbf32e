"""Learn a probabilistic automaton from example strings using ALERGIA (Carrasco and Oncina, 1994).

The examples form a prefix tree with counts. A state is merged into a confirmed (red) state when a Hoeffding test cannot
distinguish their suffix distributions. A fixed prefix remains a chain of states, while a random suffix becomes a loop.
"""

import math
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field

SIGNIFICANCE = 0.01

# Symbols are the ASCII codes plus an end-of-string marker.
_END_SYMBOL = 128
_SYMBOLS = range(_END_SYMBOL + 1)


@dataclass(frozen=True)
class ProbabilisticAutomaton:
    """Transition and cost (in bits) tables, indexed by state and symbol. State 0 is the initial state."""

    successors: list[list[int]]
    costs: list[list[float]]

    def bits(self, value: str) -> float:
        """Return the negative log2 probability of an ASCII string."""
        state, total = 0, 0.0
        for symbol in value.encode("ascii"):
            total += self.costs[state][symbol]
            state = self.successors[state][symbol]
        return total + self.costs[state][_END_SYMBOL]


@dataclass(eq=False)
class _State:
    visits: int = 0
    counts: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)


def infer_automaton(
    examples: Collection[str], significance: float = SIGNIFICANCE
) -> ProbabilisticAutomaton:
    """Infer an automaton from ASCII strings, smoothed so that every string has nonzero probability."""
    root = _build_prefix_tree(examples)
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    red_states = {root: 0}
    while frontier := [
        (parent, symbol, child)
        for parent in red_states
        for symbol, child in parent.children.items()
        if child not in red_states
    ]:
        parent, symbol, child = max(
            frontier, key=lambda transition: transition[2].visits
        )
        # A low-count state passes every compatibility test, so try the most likely merge targets first.
        merge_candidates = sorted(
            red_states, key=lambda state: (state is not parent, -state.visits)
        )
        merge_target = next(
            (
                state
                for state in merge_candidates
                if _is_compatible(state, child, tolerance)
            ),
            None,
        )
        if merge_target is None:
            red_states[child] = len(red_states)
        else:
            parent.children[symbol] = merge_target
            _fold(merge_target, child)
    return _build_automaton(red_states)


def _build_prefix_tree(examples: Collection[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in [*example.encode("ascii"), _END_SYMBOL]:
            state.visits += 1
            state.counts[symbol] += 1
            if symbol != _END_SYMBOL:
                state = state.children.get(symbol) or state.children.setdefault(
                    symbol, _State()
                )
    return root


def _is_compatible(state: _State, subtree: _State, tolerance: float) -> bool:
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        bound = tolerance * (left.visits**-0.5 + right.visits**-0.5)
        if bound >= 1:
            continue
        symbols = left.counts.keys() | right.counts.keys()
        if any(
            abs(left.counts[symbol] / left.visits - right.counts[symbol] / right.visits)
            > bound
            for symbol in symbols
        ):
            return False
        stack += [
            (left.children[symbol], child)
            for symbol, child in right.children.items()
            if symbol in left.children
        ]
    return True


def _fold(state: _State, subtree: _State) -> None:
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))


def _build_automaton(state_ids: dict[_State, int]) -> ProbabilisticAutomaton:
    """Build the automaton with one pseudocount per state, split by global symbol frequency. Unseen symbols self-loop."""
    global_counts = sum((state.counts for state in state_ids), Counter(_SYMBOLS))
    prior = [global_counts[symbol] / global_counts.total() for symbol in _SYMBOLS]
    return ProbabilisticAutomaton(
        [
            [state_ids[state.children.get(symbol, state)] for symbol in _SYMBOLS]
            for state in state_ids
        ],
        [
            [
                math.log2((state.visits + 1) / (state.counts[symbol] + prior[symbol]))
                for symbol in _SYMBOLS
            ]
            for state in state_ids
        ],
    )
