"""Secret detection using three regex rules and credential formats learned as probabilistic automata.

One automaton is inferred per label from example credentials. Every long run of token characters in
the corpus is a candidate. A candidate is flagged as a secret if it is much more likely under a
learned format than under the background model, which is the better fit of the corpus character
distribution and a uniform distribution.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode_outer, length, lit, row_number, xxhash64

from ourives.llm import shapes
from ourives.llm.automata import Automaton, infer_automaton
from ourives.llm.ragged import RaggedArray
from ourives.llm.spans import (
    SPANS_TYPE,
    Rule,
    Span,
    apply_rules,
    iter_matching_texts,
    to_arrow,
)
from ourives.llm.text import apply_text_udf, slice_batches, valid_text
from ourives.operators.frames import summarize

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        _ASSIGNMENT_PATTERN,
        lambda match: len(match[2]) >= 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", r"AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}"),
)

# Templates for common access token formats, as documented by their issuers.
PUBLISHED_FORMATS = {
    "aws": "<AKIA|ASIA>{base32:16}",
    "github": "gh<p|o|u|s|r>_{base62:36}",
    "gitlab": "glpat-{base64url:19}{base62:1}",
    "google": "AIza{base64url:34}{base62:1}",
    "jwt": "eyJ{base64url:17-40}.eyJ{base64url:20-60}.{base64url:42}{base62:1}",
    "npm": "npm_{base62:36}",
    "slack": "xox<b|p>-{digit:10-13}-{digit:10-13}-{base62:24}",
    "stripe": "<sk|rk>_<live|test>_{base62:24-34}",
}

# Exclude `=` so that `name=value` is not matched as one token. A candidate cannot end in a period.
_CANDIDATE_PATTERN = r"[A-Za-z0-9][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9_-]"
_CANDIDATE_ALPHABET_SIZE = 67
_MAX_EXAMPLE_LENGTH = 512
_MIN_EXAMPLES = 8
# Cost in bits of encoding the end of a string under the background model.
_END_BITS = 6.0


@dataclass(frozen=True)
class CredentialFormat:
    label: str
    automaton: Automaton
    shortest: int


@dataclass(frozen=True)
class CredentialModel:
    """Likelihood-ratio classifier for candidate secrets.

    Attributes:
        formats: Learned credential formats.
        ordinary_cost: Code length in bits of each byte under the corpus character distribution.
        min_bits: Log2 likelihood ratio a candidate must exceed to be flagged as a secret.
    """

    formats: Sequence[CredentialFormat]
    ordinary_cost: np.ndarray
    min_bits: float

    def classify(self, candidates: Sequence[str]) -> list[str | None]:
        """Return each candidate's most likely format label, or None if none passes the threshold."""
        strings = RaggedArray.of_bytes(pa.array(candidates, pa.large_string()))
        corpus_bits = strings.with_values(self.ordinary_cost[strings.values]).sums(
            float
        )
        uniform_bits = strings.lengths * np.log2(_CANDIDATE_ALPHABET_SIZE)
        best_bits = np.minimum(corpus_bits, uniform_bits) + _END_BITS - self.min_bits
        labels = np.full(len(strings), None)
        for fmt in self.formats:
            bits = fmt.automaton.code_lengths(strings)
            is_better = (bits < best_bits) & (strings.lengths >= fmt.shortest)
            labels[is_better], best_bits[is_better] = fmt.label, bits[is_better]
        return labels.tolist()


def generate_format_examples(
    spark: SparkSession, examples_per_format: int = 400
) -> DataFrame:
    """Generate synthetic (`label`, `value`) examples for each of the `PUBLISHED_FORMATS`."""
    rng = Random(0)
    rows = [
        {"label": label, "value": shapes.sample_from_template(template, rng)}
        for label, template in PUBLISHED_FORMATS.items()
        for _ in range(examples_per_format)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def extract_assignment_examples(docs: DataFrame) -> DataFrame:
    """Extract training examples from values assigned to names such as `password` or `api_key`."""

    def extract_values(texts: pa.Array) -> pa.Array:
        values = [[] for _ in range(len(texts))]
        for row, text in iter_matching_texts(_ASSIGNMENT_PATTERN, texts):
            values[row] = [
                value for _, value in re.findall(_ASSIGNMENT_PATTERN, text, re.ASCII)
            ]
        return pa.array(values, pa.list_(pa.string()))

    values = explode_outer(apply_text_udf(extract_values, pa.list_(pa.string())))
    return docs.select(lit("credential").alias("label"), values.alias("value")).dropna()


def learn_formats(
    examples: DataFrame,
    docs: DataFrame,
    *,
    max_examples: int = 400,
    min_bits: float = 12.0,
) -> CredentialModel:
    """Learn one format per `label` in `examples` and estimate the background model from `docs`.

    Nulls, duplicates and rows whose `value` does not match the candidate pattern are dropped.
    Labels with fewer than eight remaining values are skipped.

    Args:
        max_examples: Maximum number of training values per label, sampled deterministically by
            hash. Values longer than 512 characters are excluded.
        min_bits: Detection threshold, as a log2 likelihood ratio against the background model.
    """
    valid_df = examples.select("label", "value").dropna()
    valid_df = valid_df.where(length("value") <= _MAX_EXAMPLE_LENGTH)
    valid_df = valid_df.where(
        col("value").rlike(rf"\A{_CANDIDATE_PATTERN}\z")
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("value"), "value")
    )
    sample_df = valid_df.withColumn("draw", rank).where(col("draw") <= max_examples)
    values_by_label = defaultdict(list)
    for label, value, _ in sorted(sample_df.collect()):
        values_by_label[label].append(value.encode())
    return CredentialModel(
        _infer_formats(values_by_label), _compute_background_cost(docs), min_bits
    )


def find_secrets(docs: DataFrame, model: CredentialModel) -> DataFrame:
    """Add a `spans` column with `RULES` matches and any model detections they do not fully cover.

    Each row is scanned independently and in full, so ids and duplicates do not affect the result.
    Null or empty text yields no spans. An existing `spans` column is overwritten; other columns
    are preserved.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans = apply_rules(RULES, texts)
        candidates = list(_find_uncovered_candidates(texts, spans))
        labels = model.classify([match[0] for _, match in candidates])
        for (row, match), label in zip(candidates, labels):
            if label is not None:
                spans[row].append(Span(label, *match.span(), learned=True))
        return to_arrow(spans)

    return docs.withColumn("spans", apply_text_udf(detect_spans, SPANS_TYPE))


def _find_uncovered_candidates(
    texts: pa.Array, rule_spans: Sequence[list[Span]]
) -> Iterator[tuple[int, re.Match]]:
    for row, text in iter_matching_texts(_CANDIDATE_PATTERN, texts):
        covered = np.zeros(len(text), bool)
        for span in rule_spans[row]:
            covered[span.start : span.end] = True
        for match in re.finditer(_CANDIDATE_PATTERN, text):
            if not (rule_spans[row] and covered[match.start() : match.end()].all()):
                yield row, match


def _infer_formats(
    values_by_label: Mapping[str, list[bytes]],
) -> list[CredentialFormat]:
    return [
        CredentialFormat(label, infer_automaton(examples), min(map(len, examples)))
        for label, examples in values_by_label.items()
        if len(examples) >= _MIN_EXAMPLES
    ]


def _compute_background_cost(docs: DataFrame) -> np.ndarray:
    """Compute each byte's code length in bits from token character frequencies in the corpus."""

    def count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                RaggedArray.of_bytes(batch["text"]).values, minlength=256
            )
        yield pa.record_batch({"byte": np.arange(256), "count": counts})

    partial_counts = docs.select(valid_text()).mapInArrow(
        count_bytes, "byte bigint, count bigint"
    )
    counts = np.ones(256)
    for byte, count in summarize(partial_counts, ["byte"], "sum(count)").collect():
        if re.fullmatch(r"[A-Za-z0-9+/_.-]", chr(byte)):
            counts[byte] += count
    return -np.log2(counts / counts.sum())
