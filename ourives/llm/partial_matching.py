"""Prediction by partial matching (PPM; Cleary and Witten, 1984), pretrained on a corpus.

The model is a trie of byte strings, stored as a table. Each byte is predicted from its longest
observed context. If the byte is unseen in that context, the model applies an escape probability and
backs off to the next shorter context, excluding the bytes that the longer one would have predicted.
Escapes follow method D (Howard, 1993): each distinct byte contributes half a count to the escape.
The empty context backs off to a uniform distribution over the remaining bytes.

A node is encoded as an integer: a leading 1 bit followed by its bytes. Both its parent in the trie
and its backoff context, which is one byte shorter, can be derived with a single shift.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ourives.llm.ragged import RaggedArray, concat_ranges
from ourives.llm.scoring import count_events
from ourives.operators.frames import summarize, union_all
from ourives.operators.joins import join_parent
from ourives.storage.scratch import materialize

# This byte never occurs in UTF-8. It pads the initial context and is predicted as end-of-text.
_BOUNDARY = b"\xff"
_MAX_ORDER = 6


class PartialMatchingModel:
    """PPM language model trained on all texts in `docs`, with contexts of up to `order` bytes.

    Attributes:
        trie: One row per `node`. `log_p` is the log probability of its last byte given the
            preceding bytes. `log_escape` is its log backoff weight as a context: the escape
            probability, renormalised for exclusion.
    """

    def __init__(self, docs: DataFrame, order: int = 4) -> None:
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"the order is between 0 and {_MAX_ORDER}")
        self.order = order
        self.events = partial(_encode_byte_ngrams, order=order)
        self.counts = count_events(docs, self.events)
        self.trie = materialize(self._estimate())

    def log_probabilities(self, keys: DataFrame) -> DataFrame:
        """Score each byte in the longest context it was seen in, plus escapes from longer ones."""
        suffixes = self._with_suffixes(keys.select("key").distinct())
        lookups = "stack(2, true, node, false, shiftright(node, 8)) AS (predicts, node)"
        lookups = materialize(suffixes.selectExpr("key", "level", lookups))
        backoff_paths = summarize(
            join_parent(lookups, self.trie, ["node"], "left", spread_by="key"),
            ["key"],
            "max(struct(level, log_p)) FILTER (WHERE predicts AND log_p IS NOT NULL) AS coded",
            "collect_list(struct(level, log_escape)) FILTER (WHERE NOT predicts) AS contexts",
        )
        log_probs = backoff_paths.selectExpr(
            "key",
            f"coded.level <=> {self.order} AS known",
            "aggregate("
            " filter(sort_array(contexts), context -> context.level > coalesce(coded.level, -1)),"
            " coalesce(coded.log_p, -log10(256)),"
            " (cost, context) -> cost + coalesce(context.log_escape, 0)) AS log_p",
        )
        return join_parent(
            keys, materialize(log_probs), ["key"], "inner", spread_by="row"
        )

    def _estimate(self) -> DataFrame:
        """Estimate byte and escape log probabilities for the trie nodes.

        There is no key skew, since at most 256 distinct bytes can follow or precede a context.
        """
        edges = summarize(
            self._with_suffixes(self.counts), ["node"], "sum(count) AS count"
        )
        edges = edges.selectExpr("*", "shiftright(node, 8) AS context").selectExpr(
            "node",
            "context",
            "count",
            "sum(count) OVER (PARTITION BY context) AS total",
        )
        edges = materialize(edges.selectExpr("*", "(count - 0.5D) / total AS p"))

        leading_bit = "shiftleft(1L, length(bin(node)) - 9)"
        backoff_probs = edges.selectExpr("node AS shorter", "p AS shorter_p")
        edges_with_backoff = edges.selectExpr(
            "*", f"{leading_bit} + node % {leading_bit} AS shorter"
        )
        contexts = summarize(
            edges_with_backoff.join(backoff_probs, "shorter", "left"),
            ["context AS node"],
            "log10(count(*) * 0.5D / max(total) / (1 - sum(coalesce(shorter_p, 1D / 256))))"
            " AS log_escape",
        )
        nodes = union_all([edges.selectExpr("node", "log10(p) AS log_p"), contexts])
        return summarize(
            nodes, ["node"], "max(log_p) AS log_p", "max(log_escape) AS log_escape"
        )

    def _with_suffixes(self, keys: DataFrame) -> DataFrame:
        """Explode each key to one row per `level`, with `node` encoding its last `level + 1` bytes."""
        leading_bit = "shiftleft(1L, 8 * level + 8)"
        levels = keys.selectExpr("*", f"explode(sequence(0, {self.order})) AS level")
        return levels.selectExpr("*", f"{leading_bit} + key % {leading_bit} AS node")


def _encode_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, RaggedArray]:
    """Encode each byte, including end-of-text, and its `order` preceding bytes as an integer key.

    Returns the distinct keys and each text's indices into them.
    """
    delimited = pc.binary_join_element_wise(
        _BOUNDARY * order, texts.cast(pa.binary()), _BOUNDARY, b""
    )
    delimited = RaggedArray.of_bytes(delimited)
    padded = np.append(delimited.values, np.zeros(8, np.uint8))
    windows = np.ndarray(len(delimited.values), ">u8", padded, strides=1)
    cross_boundary_idx = concat_ranges(
        delimited.bounds[1:] - order, np.full(len(delimited), order)
    )
    keys = np.delete(windows >> np.uint64(56 - 8 * order), cross_boundary_idx).view(
        np.int64
    )
    encoded = pa.array(keys).dictionary_encode()
    codes = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), delimited.lengths - order
    )
    return encoded.dictionary.to_numpy(), codes
