"""Rule-based detection, reporting and redaction of text spans."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, expr, sha2, transform

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A code point range `start:end`. `learned` marks a model prediction, not a rule match."""

    kind: str
    start: int
    end: int
    learned: bool = False


@dataclass(frozen=True)
class Rule:
    """A rule that finds leftmost, non-overlapping matches of `pattern`, filtered by `accepts`.

    `clue` is an RE2 prefilter that must occur in every accepted match. Arrow scans for it at
    hundreds of megabytes per second, so Python can skip texts that cannot match.
    """

    kind: str
    pattern: str
    clue: str
    accepts: Callable[[re.Match], bool] = bool


def iter_matching_texts(pattern: str, texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return (index, text) pairs for the texts that contain a match of the RE2 pattern."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def apply_rules(rules: Sequence[Rule], texts: pa.Array) -> list[list[Span]]:
    """Return the matching spans for each text, in rule order."""
    spans_by_row = [[] for _ in range(len(texts))]
    for rule in rules:
        for row, text in iter_matching_texts(rule.clue, texts):
            matches = filter(rule.accepts, re.finditer(rule.pattern, text, re.ASCII))
            spans_by_row[row] += (Span(rule.kind, *match.span()) for match in matches)
    return spans_by_row


def to_arrow(spans_by_row: Iterable[list[Span]]) -> pa.Array:
    """Convert spans to an Arrow array, stably sorting each text's spans by start offset."""
    return pa.array(
        [sorted(spans, key=lambda span: span.start) for spans in spans_by_row],
        SPANS_TYPE,
    )


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with `[KIND]`. Overlapping spans are merged and use the first one's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def span_report(tagged_docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Summarize the `spans` column without exposing the matched text.

    Returns `doc_id`, a count `n_<kind>` for each rule, `base_sha256` over the rule-based spans,
    `spans` with every span formatted as `kind:start:end`, and the count `n_learned`.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(condition: str) -> Column:
        return expr(f"bigint(size(filter(spans, span -> {condition})))")

    return tagged_docs.select(
        "doc_id",
        *(
            count_spans(f"span.kind = '{rule.kind}' AND NOT span.learned").alias(
                f"n_{rule.kind}"
            )
            for rule in rules
        ),
        sha2(format_spans(F.filter("spans", lambda span: ~span.learned)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        count_spans("span.learned").alias("n_learned"),
    )
