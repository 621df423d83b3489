"""A word unigram model with additive smoothing, used as a baseline for other language models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, log10

from ourives.llm.ragged import RaggedArray
from ourives.llm.scoring import count_events
from ourives.llm.text import NON_SPACE, split_words
from ourives.operators.frames import summarize
from ourives.operators.joins import join_parent

_END_KEY = 0


class UnigramModel:
    """A unigram model fit on all of `docs`, using whitespace tokens plus one end token per text."""

    def __init__(self, docs: DataFrame, smoothing: float = 0.1) -> None:
        self.events = _tokens
        self.counts = count_events(docs, _tokens)
        totals = summarize(self.counts, [], "coalesce(sum(count), 0)", "count(*)")
        self.tokens, vocabulary_size = totals.first()
        self._smoothing = smoothing
        self._total = self.tokens + smoothing * (vocabulary_size + 1)

    def log_probabilities(self, keys: DataFrame) -> DataFrame:
        with_counts = join_parent(keys, self.counts, ["key"], "left", spread_by="row")
        count = coalesce("count", lit(0))
        log_p = log10((count + self._smoothing) / self._total)
        return with_counts.select(
            "key", "row", log_p.alias("log_p"), (count > 0).alias("known")
        )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
    words = split_words(texts, NON_SPACE)
    codes_with_end = np.insert(
        words.codes.values, words.codes.bounds[1:], len(words.vocabulary)
    )
    keys = np.append(words.vocabulary_hashes(), _END_KEY)
    return keys, RaggedArray.of_lengths(codes_with_end, words.codes.lengths + 1)
