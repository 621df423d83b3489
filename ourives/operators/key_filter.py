"""A Bloom filter for testing rows against a large key set without a shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ourives.operators.frames import summarize
from ourives.storage.scratch import materialize

_PAGE_WORDS = 256
# Caps the filter at 32 MB. An undersized filter only raises the false positive rate.
_MAX_PAGES = 16_384
# The lowest 18 bits of the hash select three bits within a word; the rest select the word.
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


class KeyBloomFilter:
    """A Bloom filter of roughly `bits` bits over `keys`, stored as a broadcastable table.

    Probed rows must have the same key columns and types. Null is treated as a regular value.
    """

    def __init__(self, keys: DataFrame, bits: int) -> None:
        num_words = _PAGE_WORDS * min(
            max(1, math.ceil(bits / 64 / _PAGE_WORDS)), _MAX_PAGES
        )
        self._hash = f"xxhash64({', '.join(keys.columns)}) AS _hash"
        self._word = f"pmod(shiftright(_hash, 18), {num_words})"

        masks_df = keys.selectExpr(self._hash).selectExpr(
            f"{self._word} AS word", f"{_MASK} AS bits"
        )
        zeros_df = keys.sparkSession.range(num_words).selectExpr(
            "id AS word", "0L AS bits"
        )
        pages_df = summarize(
            summarize(masks_df.union(zeros_df), ["word"], "bit_or(bits) AS bits"),
            [f"word div {_PAGE_WORDS} AS _page"],
            "sort_array(collect_list(struct(word, bits))).bits AS _words",
        )
        self._pages = materialize(pages_df)

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the set, plus any false positives."""
        return self._test(df, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is definitely absent: the exact complement of `possible`."""
        return self._test(df, "left_anti")

    def _test(self, df: DataFrame, how: str) -> DataFrame:
        on_page = f"{self._word} div {_PAGE_WORDS} = _page"
        bits_set = f"(({_MASK}) & ~_words[int({self._word} % {_PAGE_WORDS})]) = 0"
        probe_df = df.selectExpr("*", self._hash)
        result_df = probe_df.join(
            broadcast(self._pages), expr(f"{on_page} AND {bits_set}"), how
        )
        return result_df.drop("_hash")
