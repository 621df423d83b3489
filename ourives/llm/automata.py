"""Probabilistic automata over ASCII, inferred by state merging (Carrasco and Oncina, 1994).

Inference starts from a prefix tree of the examples with frequency counts. Working from the root,
each candidate (blue) state is merged into a retained (red) state if a Hoeffding test cannot
distinguish their suffix distributions, and is otherwise promoted to red. Fixed prefixes and
separators remain as chains of states, while random segments collapse into loops.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

from ourives.llm.ragged import RaggedArray

_END = 0
_SYMBOLS = 128
_CLASSES = {
    **dict.fromkeys(b"0123456789", "digit"),
    **dict.fromkeys(range(ord("a"), ord("z") + 1), "lower"),
    **dict.fromkeys(range(ord("A"), ord("Z") + 1), "upper"),
}
# Additive smoothing gives unseen symbols a nonzero count in every state.
_PSEUDO_COUNT = 0.01
# A low-count state is compatible with many states. Merge it into the one that best predicts this
# many symbols ahead.
_LOOK_AHEAD = 4


@dataclass(frozen=True)
class Automaton:
    """Next state (`following`) and `cost` in bits per state and symbol. The initial state is 0."""

    following: np.ndarray
    cost: np.ndarray

    def code_lengths(self, strings: RaggedArray) -> np.ndarray:
        """Return the negative log2 probability of each ASCII string, including its end symbol."""
        order = np.argsort(-strings.lengths)
        starts = strings.bounds[order]
        lengths = strings.lengths[order]
        states = np.zeros(len(order), np.int64)
        bits = np.zeros(len(order))
        steps = np.arange(lengths.max(initial=0))
        for step, num_active in enumerate(np.searchsorted(-lengths, -steps).tolist()):
            transitions = (
                states[:num_active],
                strings.values[starts[:num_active] + step],
            )
            bits[:num_active] += self.cost[transitions]
            states[:num_active] = self.following[transitions]
        return (bits + self.cost[states, _END])[np.argsort(order)]


@dataclass(eq=False)
class _State:
    counts: Counter[int] = field(default_factory=Counter)
    children: dict[int, _State] = field(default_factory=dict)
    visits: int = 0


def infer_automaton(examples: Iterable[bytes], significance: float = 0.01) -> Automaton:
    """Infer an automaton from NUL-free ASCII strings. A lower `significance` merges more states."""
    root = _build_prefix_tree(examples)
    red_states = [root]
    margin = math.sqrt(math.log(2 / significance) / 2)
    while frontier := _get_frontier_edges(red_states):
        parent, symbol, blue = max(frontier, key=lambda edge: edge[2].visits)
        compatible_states = [
            red for red in red_states if _are_compatible(red, blue, margin)
        ]
        if compatible_states:
            target = max(compatible_states, key=lambda red: _score_merge(red, blue))
            parent.children[symbol] = target
            _merge_subtree(target, blue)
        else:
            red_states.append(blue)
    return _build_transition_tables(red_states)


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in (*example, _END):
            state.counts[symbol] += 1
            state.visits += 1
            if symbol != _END and symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children.get(symbol)
    return root


def _get_frontier_edges(red_states: list[_State]) -> list[tuple[_State, int, _State]]:
    """Return the edges from red states to unmerged subtrees."""
    red_set = set(red_states)
    return [
        (parent, symbol, child)
        for parent in red_states
        for symbol, child in parent.children.items()
        if child not in red_set
    ]


def _are_compatible(red: _State, blue: _State, margin: float) -> bool:
    """Check that symbol frequencies agree within the Hoeffding bound along all shared paths.

    Character classes are also tested, because none of 62 random characters is frequent enough on
    its own to distinguish a state that emits digits from one that emits letters.
    """
    pairs = [(red, blue)]
    while pairs:
        left, right = pairs.pop()
        bound = margin * (left.visits**-0.5 + right.visits**-0.5)
        if bound >= 1:
            continue
        diffs = Counter()
        for symbol in left.counts.keys() | right.counts.keys():
            diffs[symbol] = (
                left.counts[symbol] / left.visits - right.counts[symbol] / right.visits
            )
            diffs[_CLASSES.get(symbol, "other")] += diffs[symbol]
        if max(map(abs, diffs.values())) > bound:
            return False
        shared_symbols = left.children.keys() & right.children.keys()
        pairs += [
            (left.children[symbol], right.children[symbol]) for symbol in shared_symbols
        ]
    return True


def _score_merge(red: _State, blue: _State, depth: int = _LOOK_AHEAD) -> float:
    """Return the log-likelihood ratio of `blue`'s next symbols under `red` vs. a uniform model."""
    uniform_count = red.visits / _SYMBOLS + _PSEUDO_COUNT
    score = 0.0
    for symbol, count in blue.counts.items():
        score += count * math.log((red.counts[symbol] + _PSEUDO_COUNT) / uniform_count)
        if depth > 1 and symbol in red.children:
            score += _score_merge(
                red.children[symbol], blue.children[symbol], depth - 1
            )
    return score


def _merge_subtree(red: _State, blue: _State) -> None:
    """Add the counts in `blue`'s subtree to the states reached from `red` by the same strings."""
    pairs = [(red, blue)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        target.visits += source.visits
        for symbol, child in source.children.items():
            if symbol in target.children:
                pairs.append((target.children[symbol], child))
            else:
                target.children[symbol] = child


def _build_transition_tables(states: list[_State]) -> Automaton:
    """Build the automaton's next-state and cost tables.

    Unseen symbols have a high cost and use the transition of the state's most frequent symbol.
    """
    state_ids = {state: i for i, state in enumerate(states)}
    transitions = np.empty((len(states), _SYMBOLS), np.int64)
    counts = np.full(transitions.shape, _PSEUDO_COUNT)
    for state, i in state_ids.items():
        counts[i, list(state.counts)] += list(state.counts.values())
        transitions[i] = state_ids[state.children.get(counts[i].argmax(), state)]
        transitions[i, list(state.children)] = [
            state_ids[dst] for dst in state.children.values()
        ]
    return Automaton(transitions, -np.log2(counts / counts.sum(axis=1, keepdims=True)))
