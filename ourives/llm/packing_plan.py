"""Bin packing on a histogram of lengths, by linear grouping (de la Vega and Lueker, 1981).

Sequences with the same layout are represented by one `SequenceBatch`. Each step splits only a few
batches per distinct length, so planning time and plan size depend on capacity, not corpus size.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from operator import attrgetter

import numpy as np

# The solver stops once the packing of the rounded lengths is within this relative optimality gap.
_TOLERANCE = 1e-4
# Hitting this limit still yields a valid packing, just a less efficient one.
_MAX_PRICING_ROUNDS = 400
_EPSILON = 1e-9

Runs = deque[tuple[int, int]]


@dataclass(frozen=True)
class SequenceBatch:
    """A batch of sequences with the same layout.

    Attributes:
        sequences: Number of sequences in the batch.
        free: Unused tokens in each sequence.
        contents: The `(chunk length, chunk count)` pairs in each sequence.
    """

    sequences: int
    free: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, n_sequences: int, length: int, n_chunks: int = 1) -> SequenceBatch:
        """Return a batch of `n_sequences` with `n_chunks` chunks of `length` appended to each."""
        return SequenceBatch(
            n_sequences,
            self.free - length * n_chunks,
            (*self.contents, (length, n_chunks)),
        )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, small_share: float, groups: int
) -> list[SequenceBatch]:
    """Build a packing plan for `histogram[length]` chunks of each length from 1 to `capacity`."""
    large_counts = {
        n: count
        for n, count in histogram.items()
        if small_share * capacity < n < capacity
    }
    unassigned = Counter(
        {n: count for n, count in histogram.items() if n not in large_counts}
    )

    runs_by_size = _group_lengths(large_counts, groups)
    sizes = np.array(list(runs_by_size), np.int64)
    demand = np.array(
        [sum(count for _, count in runs) for runs in runs_by_size.values()], float
    )
    batches = []
    for configuration, n_sequences in _solve_configuration_lp(sizes, demand, capacity):
        filled = [SequenceBatch(n_sequences, capacity)]
        for size in np.repeat(sizes, configuration).tolist():
            filled = [
                part
                for batch in filled
                for part in _assign_group_chunks(batch, runs_by_size[size])
            ]
        batches += [batch for batch in filled if batch.contents]

    for runs in runs_by_size.values():
        for length, count in runs:
            unassigned[length] += count
    return _best_fit_decreasing(batches, unassigned, capacity)


def _group_lengths(histogram: Mapping[int, int], groups: int) -> dict[int, Runs]:
    """Split the lengths, longest first, into equal-count groups keyed by their maximum length."""
    remaining = deque(sorted(histogram.items(), reverse=True))
    group_size = math.ceil(sum(histogram.values()) / groups)
    runs_by_size = defaultdict(deque)
    while remaining:
        runs_by_size[remaining[0][0]].extend(_pop_chunks(remaining, group_size))
    return runs_by_size


def _pop_chunks(runs: Runs, limit: int) -> list[tuple[int, int]]:
    """Remove and return up to `limit` chunks from the front of the `(length, count)` runs."""
    popped = []
    while runs and limit:
        length, count = runs.popleft()
        if count > limit:
            runs.appendleft((length, count - limit))
        popped.append((length, min(count, limit)))
        limit -= popped[-1][1]
    return popped


def _assign_group_chunks(batch: SequenceBatch, group: Runs) -> Iterator[SequenceBatch]:
    """Assign one chunk from `group` to each sequence in `batch`, until the group is exhausted."""
    assigned = _pop_chunks(group, batch.sequences)
    yield from (batch.adding(count, length) for length, count in assigned)
    if n_remaining := batch.sequences - sum(count for _, count in assigned):
        yield replace(batch, sequences=n_remaining)


def _solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration LP by column generation (Gilmore and Gomory, 1961).

    A configuration is the number of chunks of each size in one sequence. Its sequence count is
    rounded down, which leaves less than one sequence's worth of chunks unassigned per size.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    solution = inverse @ demand
    for _ in range(_MAX_PRICING_ROUNDS):
        prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        gains = candidates @ prices - 1
        if gains.max() <= _TOLERANCE:
            break
        for candidate in candidates[np.argsort(-gains)]:
            gain = candidate @ prices - 1
            if gain <= _TOLERANCE:
                continue
            nonzero_idx = np.flatnonzero(candidate)
            direction = inverse[:, nonzero_idx] @ candidate[nonzero_idx]
            limiting = np.flatnonzero(direction > _EPSILON)
            leaving = limiting[np.argmin(solution[limiting] / direction[limiting])]
            pivot_row = inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            solution = np.maximum(solution - direction * step, 0)
            basis[leaving], inverse[leaving], solution[leaving] = (
                candidate,
                pivot_row,
                step,
            )
            prices -= gain * pivot_row
    sequence_counts = np.floor(solution + _TOLERANCE).astype(np.int64).tolist()
    return [
        (configuration, count)
        for configuration, count in zip(basis, sequence_counts)
        if count
    ]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    min_size = sizes.min()
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, start + min_size)
        remaining = capacities[:, None] - sizes
        values = np.where(remaining >= 0, best_value[remaining.clip(min=0)] + prices, 0)
        best_value[capacities] = values.max(axis=1).clip(min=0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes), dtype=np.int64)
    capacities = capacity - sizes
    while len(active_idx := np.flatnonzero(best_item[capacities] >= 0)):
        items = best_item[capacities[active_idx]]
        configurations[active_idx, items] += 1
        capacities[active_idx] -= sizes[items]
    return configurations


def _best_fit_decreasing(
    batches: list[SequenceBatch], unassigned: Mapping[int, int], capacity: int
) -> list[SequenceBatch]:
    """Assign each chunk, longest first, to the fullest sequence it fits in, or to a new one."""
    free_tokens = attrgetter("free")
    batches = sorted(batches, key=free_tokens)
    for length, count in sorted(unassigned.items(), reverse=True):
        while count:
            idx = bisect_left(batches, length, key=free_tokens)
            target = (
                batches.pop(idx)
                if idx < len(batches)
                else SequenceBatch(count, capacity)
            )
            per_sequence = min(target.free // length, count)
            n_sequences = min(target.sequences, count // per_sequence)
            insort(
                batches,
                target.adding(n_sequences, length, per_sequence),
                key=free_tokens,
            )
            if n_sequences < target.sequences and target.contents:
                insort(
                    batches,
                    replace(target, sequences=target.sequences - n_sequences),
                    key=free_tokens,
                )
            count -= n_sequences * per_sequence
    return batches
