"""Infer a probabilistic automaton from example strings by red-blue state merging.

The examples form a prefix tree, processed from the root outward. Each candidate (blue) state is
merged into a statistically compatible accepted (red) state, or is otherwise promoted to red
(Carrasco and Oncina, 1994). Fixed prefixes remain chains of states; random parts become loops.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

END = ""


class Automaton(NamedTuple):
    """Transition table mapping each state and symbol to the next state and a log2 probability."""

    steps: list[dict[str, tuple[int, float]]]

    def log2_likelihood(self, text: str) -> float:
        """Return the log2 probability of emitting ``text`` followed by END."""
        state, total = 0, 0.0
        for symbol in text:
            state, log_prob = self.steps[state][symbol]
            total += log_prob
        return total + self.steps[state][END][1]


@dataclass(eq=False, slots=True)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(
    examples: Iterable[str], alphabet: str, alpha: float = 0.01
) -> Automaton:
    """Infer an automaton over ``alphabet``. A lower significance level merges more states."""
    red_states = {_build_prefix_tree(examples): 0}
    while frontier := [
        (parent, symbol)
        for parent in red_states
        for symbol, child in parent.children.items()
        if child not in red_states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        blue = parent.children[symbol]
        compatible = [red for red in red_states if _are_compatible(red, blue, alpha)]
        if compatible:
            closest = min(compatible, key=lambda red: _g_test_ratio(red, blue, alpha))
            parent.children[symbol] = closest
            _merge_subtree(closest, blue)
        else:
            red_states[blue] = len(red_states)

    def build_transitions(state: _State) -> dict[str, tuple[int, float]]:
        log_probs = smoothed_log_probs(state.counts, alphabet).items()
        return {
            sym: (red_states[state.children.get(sym, state)], logp)
            for sym, logp in log_probs
        }

    return Automaton([build_transitions(state) for state in red_states])


def build_bigram_automaton(
    bigram_counts: dict[str, Counter], alphabet: str
) -> Automaton:
    """Build an automaton whose state is the previous symbol, from bigram counts including END."""
    states = {symbol: index for index, symbol in enumerate([END, *alphabet])}
    rows = (
        smoothed_log_probs(bigram_counts.get(prev, Counter()), alphabet)
        for prev in states
    )
    return Automaton(
        [{symbol: (states[symbol], row[symbol]) for symbol in row} for row in rows]
    )


def smoothed_log_probs(counts: Counter, alphabet: str) -> dict[str, float]:
    """Return log2 probabilities for all symbols and END, with Witten-Bell smoothing."""
    num_distinct = max(len(counts), 1)
    pseudocount = num_distinct / (len(alphabet) + 1)
    total = counts.total() + num_distinct
    return {
        sym: math.log2((counts[sym] + pseudocount) / total) for sym in [END, *alphabet]
    }


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.counts[END] += 1
    return root


def _g_test_ratio(left: _State, right: _State, alpha: float) -> float:
    """Return the G statistic for two next-symbol distributions, divided by its critical value."""

    def log_likelihood(counts: Counter) -> float:
        total = counts.total()
        return sum(count * math.log(count / total) for count in counts.values())

    pooled = left.counts + right.counts
    g = 2 * (
        log_likelihood(left.counts)
        + log_likelihood(right.counts)
        - log_likelihood(pooled)
    )
    # Use the chi-squared tail bound from Laurent and Massart (2000) as the critical value.
    dof = len(pooled) - 1
    neg_log_alpha = -math.log(alpha)
    return g / (dof + 2 * math.sqrt(dof * neg_log_alpha) + 2 * neg_log_alpha)


def _are_compatible(red: _State, blue: _State, alpha: float) -> bool:
    """Check that the two states, and all pairs reached by a common string, pass the G-test."""
    stack = [(red, blue)]
    while stack:
        left, right = stack.pop()
        if _g_test_ratio(left, right, alpha) > 1:
            return False
        common_symbols = (
            symbol for symbol in right.children if symbol in left.children
        )
        stack.extend(
            (left.children[symbol], right.children[symbol]) for symbol in common_symbols
        )
    return True


def _merge_subtree(red: _State, blue: _State) -> None:
    """Merge the subtree rooted at ``blue`` into ``red``, keeping the automaton deterministic."""
    stack = [(red, blue)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))
