"""Shingling, min-max hash signatures (Ji et al., 2013) and exact intersections for small groups.

The probability that two sets have the same minimum under a random permutation equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two unbiased estimates in one
pass over the set, and their mean has lower variance than that of two independent minima.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ourives.llm.ragged import RaggedArray, concat_ranges, run_starts
from ourives.llm.text import (
    NON_SPACE,
    ngram_hashes,
    mix_hash,
    split_words,
    count_remaining_words,
)

# Sized so that a batch of shingles stays in the CPU cache across all permutations.
_SHINGLE_BATCH_SIZE = 2**16
# Shingles shared by more sets than this are counted by matrix multiplication instead of pairwise.
_RARE_SHINGLE_THRESHOLD = 8
_COLUMN_BATCH_SIZE = 2048


def shingle_sets(texts: pa.Array, size: int) -> RaggedArray:
    """Return sorted, distinct hashes of `size`-word shingles. A shorter text forms one shingle."""
    words = split_words(texts, NON_SPACE).hashes()
    is_complete = count_remaining_words(words) >= np.repeat(
        np.minimum(words.lengths, size), words.lengths
    )
    return ngram_hashes(words, size).where(is_complete).distinct()


def compute_signatures(sets: RaggedArray, num_permutations: int) -> np.ndarray:
    """Return one signature per set: per-permutation minima, then maxima. Empty sets get zeros."""
    multipliers, increments = np.random.default_rng(0).integers(
        2**32, size=(2, num_permutations), dtype="u4"
    )
    values = (sets.values >> 16).astype(np.uint32)
    nonempty_rows = np.flatnonzero(sets.lengths)
    extrema = np.empty((2, num_permutations, len(nonempty_rows)), np.uint32)
    bounds = np.append(sets.bounds[nonempty_rows], len(values))
    batch_starts = run_starts(bounds[:-1] // _SHINGLE_BATCH_SIZE)
    for start, end in zip(batch_starts, [*batch_starts[1:], len(nonempty_rows)]):
        batch = values[bounds[start] : bounds[end]]
        offsets = bounds[start:end] - bounds[start]
        permuted = np.empty_like(batch)
        for i, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
            np.multiply(batch, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, offsets, out=extrema[0, i, start:end])
            np.maximum.reduceat(permuted, offsets, out=extrema[1, i, start:end])
    signatures = np.zeros((len(sets), 2 * num_permutations), np.uint32)
    signatures[nonempty_rows] = extrema.reshape(
        2 * num_permutations, len(nonempty_rows)
    ).T
    return signatures


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of `band_size` values. Values in a band come from different permutations."""
    bands = signatures.reshape(len(signatures), -1, band_size)
    keys = mix_hash(np.arange(1, bands.shape[1] + 1, dtype=np.uint64))
    for row in range(band_size):
        keys = mix_hash(keys + bands[:, :, row])
    return keys.view(np.int64)


def pairwise_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are undefined."""
    order = np.argsort(sets.values)
    postings = RaggedArray(
        sets.owners()[order], np.append(run_starts(sets.values[order]), len(order))
    )
    starts = postings.bounds[:-1]
    counts = postings.lengths
    starts = starts[counts > 1]
    counts = counts[counts > 1]

    intersections = np.zeros((len(sets), len(sets)), np.int32)
    is_rare = counts <= _RARE_SHINGLE_THRESHOLD
    for distance in range(1, counts[is_rare].max(initial=0)):
        positions = concat_ranges(
            starts[is_rare], (counts[is_rare] - distance).clip(min=0)
        )
        row_offsets = postings.values[positions].astype(np.int64) * len(sets)
        np.add.at(
            intersections.ravel(),
            row_offsets + postings.values[positions + distance],
            np.int32(1),
        )
    intersections += intersections.T

    starts = starts[~is_rare]
    counts = counts[~is_rare]
    for batch_start in range(0, len(starts), _COLUMN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _COLUMN_BATCH_SIZE)
        positions = concat_ranges(starts[batch], counts[batch])
        columns = RaggedArray.of_lengths(postings.values[positions], counts[batch])
        incidence = np.zeros((len(sets), len(columns)), np.float32)
        incidence[columns.values, columns.owners()] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
