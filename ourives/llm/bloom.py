"""A fixed-size Bloom filter over 64-bit hashes, built with Spark from a table of any size.

The false positive rate grows as the filter fills, but there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from ourives.operators.frames import summarize

# 16 MB, for a false positive rate of about 2% at ten million entries.
_ADDRESS_BITS = 27
_MASK = 2**_ADDRESS_BITS - 1


def build_bloom_filter(
    df: DataFrame, column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function for executors that finds the indices of hashes that may be in `column`."""
    bit_sql = f"explode(array({column} & {_MASK}, shiftright({column}, 32) & {_MASK})) AS address"
    nonzero_words = summarize(
        df.selectExpr(bit_sql),
        ["int(shiftright(address, 6)) AS word"],
        "bit_or(shiftleft(1L, int(address & 63))) AS bits",
    ).toArrow()
    bitset = np.zeros(2 ** (_ADDRESS_BITS - 6), np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset)

    def find_candidates(hashes: np.ndarray) -> np.ndarray:
        indices = np.flatnonzero(_is_set(broadcast_bitset.value, hashes & _MASK))
        return indices[_is_set(broadcast_bitset.value, hashes[indices] >> 32 & _MASK)]

    return find_candidates


def _is_set(bitset: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
    return bitset[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
