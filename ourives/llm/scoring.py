"""Score texts with count-based language models that may be far too large for one machine.

A model represents a text as a sequence of events, each identified by a 64-bit key, and sums their
log probabilities. A bounded number of the most frequent keys are broadcast and scored map-side.
Only the remaining keys are shuffled and joined with the model's tables. This avoids shuffling the
text and keeps hot keys out of the joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from ourives.llm.ragged import RaggedArray, find, run_starts
from ourives.llm.text import (
    apply_text_udf,
    make_struct_array,
    slice_batches,
    valid_text,
)
from ourives.operators.frames import summarize
from ourives.storage.scratch import materialize

# Maps texts to their distinct keys and each text's events, encoded as indices into those keys.
EventExtractor = Callable[[pa.Array], tuple[np.ndarray, RaggedArray]]

_KEYS_PER_PARTIAL_COUNT = 2_000_000
# Rarer keys are cheaper to look up with a join than to broadcast to every executor.
_MIN_BROADCAST_COUNT = 4
_PARTIAL_SCORE_TYPE = pa.struct(
    {
        "events": pa.int64(),
        "known": pa.int64(),
        "score": pa.float64(),
        "rest": pa.list_(pa.int64()),
    }
)


class CountModel(Protocol):
    """A model with an `events` extractor and training `counts` (`key` and `count` per event)."""

    events: EventExtractor
    counts: DataFrame

    def log_probabilities(self, keys: DataFrame) -> DataFrame:
        """Add `log_p` (base 10) and a `known` flag to a DataFrame with `key` and `row` columns."""


def count_events(docs: DataFrame, extract_events: EventExtractor) -> DataFrame:
    """Count events across all texts and return a materialized DataFrame of `key` and `count`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for batch in slice_batches(batches):
            distinct_keys, codes = extract_events(batch["text"])
            keys.append(distinct_keys)
            counts.append(np.bincount(codes.values, minlength=len(distinct_keys)))
            if sum(map(len, keys)) > _KEYS_PER_PARTIAL_COUNT:
                yield _sum_counts_by_key(np.concatenate(keys), np.concatenate(counts))
                keys, counts = [], []
        if keys:
            yield _sum_counts_by_key(np.concatenate(keys), np.concatenate(counts))

    partial_counts = docs.select(valid_text()).mapInArrow(
        count_partition, "key bigint, count bigint"
    )
    return materialize(summarize(partial_counts, ["key"], "sum(count) AS count"))


def score_texts(
    docs: DataFrame, *, broadcast_keys: int = 2**21, **models: CountModel
) -> DataFrame:
    """Replace `text` with a struct column per model: `events` and `known` counts, and `score`.

    The score is the log10 probability of the whole text. Rows are scored independently, so null
    and duplicate ids have no effect. Null text is treated as empty. Other columns are preserved
    unless they share a name with a model.

    Args:
        broadcast_keys: Maximum number of keys to broadcast per model, at 16 bytes each.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    lookups = {
        name: (m.events, broadcast(_collect_top_events(m, broadcast_keys)))
        for name, m in models.items()
    }

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = {
            name: _compute_partial_scores(*extract(texts), *top_events.value)
            for name, (extract, top_events) in lookups.items()
        }
        return make_struct_array(**scores)

    passthrough = docs.drop("text", *models)
    partial_scores = materialize(
        docs.select(
            struct(*(col(f"`{name}`") for name in passthrough.columns)).alias("others"),
            apply_text_udf(
                score_batch, pa.struct(dict.fromkeys(models, _PARTIAL_SCORE_TYPE))
            ).alias("sums"),
        ).withColumn("row", monotonically_increasing_id())
    )

    scored, score_exprs = partial_scores, []
    for index, (name, model) in enumerate(models.items()):
        tail_scores = model.log_probabilities(
            partial_scores.selectExpr("row", f"explode(sums.{name}.rest) AS key")
        )
        totals_expr = (
            f"struct(count_if(known) AS known, sum(log_p) AS score) AS rest_{index}"
        )
        scored = scored.join(
            summarize(tail_scores, ["row"], totals_expr), "row", "left"
        )
        score_exprs.append(
            f"struct(sums.{name}.events AS events,"
            f" sums.{name}.known + coalesce(rest_{index}.known, 0) AS known,"
            f" sums.{name}.score + coalesce(rest_{index}.score, 0) AS score) AS {name}"
        )
    return scored.selectExpr("others.*", *score_exprs)


def _sum_counts_by_key(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    totals = np.add.reduceat(counts[order], group_starts)
    return pa.record_batch({"key": keys[order[group_starts]], "count": totals})


def _collect_top_events(model: CountModel, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and log probabilities of up to `limit` of the most frequent events."""
    bucket_expr = "floor(log2(count))"
    candidates = model.counts.where(f"count >= {_MIN_BROADCAST_COUNT}")
    histogram = summarize(candidates, [bucket_expr], "count(*)").collect()
    total_keys, condition = 0, "false"
    for bucket, num_keys in sorted(histogram, reverse=True):
        total_keys += num_keys
        if total_keys <= limit:
            condition = f"{bucket_expr} >= {bucket}"
    top_keys = candidates.where(condition).selectExpr("key", "key AS row")
    top_events = (
        model.log_probabilities(top_keys)
        .select("key", "log_p")
        .toArrow()
        .sort_by("key")
    )
    return top_events["key"].to_numpy(), top_events["log_p"].to_numpy()


def _compute_partial_scores(
    distinct_keys: np.ndarray,
    codes: RaggedArray,
    top_keys: np.ndarray,
    log_p: np.ndarray,
) -> pa.Array:
    indices = find(top_keys, distinct_keys)
    unmatched_codes = codes.where((indices < 0)[codes.values])
    unmatched_keys = unmatched_codes.with_values(distinct_keys[unmatched_codes.values])
    key_scores = np.zeros(len(distinct_keys))
    key_scores[indices >= 0] = log_p[indices[indices >= 0]]
    return make_struct_array(
        events=codes.lengths,
        known=codes.lengths - unmatched_keys.lengths,
        score=codes.with_values(key_scores[codes.values]).sums(float),
        rest=unmatched_keys.to_lists(),
    )
