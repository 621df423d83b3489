"""PII detection with four regex rules and a character-level BiLSTM-CRF for the cases they miss.

The tagger is trained on labelled spans; the rules provide weak labels when no annotations exist.
The training set is augmented by inserting synthetic PII in alternative formats, along with hard
negatives, into snippets from the corpus, so that the tagger also detects mistyped card numbers,
local phone numbers and obfuscated email addresses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ourives.llm import shapes
from ourives.llm.span_tagging import EXAMPLE_LENGTH, Example, SpanTagger, fit_tagger
from ourives.llm.spans import (
    SPANS_TYPE,
    Rule,
    Span,
    apply_rules,
    redact_spans,
    to_arrow,
)
from ourives.llm.text import apply_text_udf
from ourives.operators.frames import summarize

# Templates for common PII formats.
PII_TEMPLATES = {
    "email": (
        "{lower:2-9}<|.|_|-><{lower:2-8}|{digit:1-4}>@{lower:3-8}<|{digit:1}><|.{lower:3-7}>"
        ".<com|org|net|{lower:2}>",
        "{lower:2-9}<|.{lower:2-8}><[at]|(at)>{lower:3-9}<.|[dot]|(dot)><com|org|net>",
    ),
    "ip": (".".join(["<{digit:1}|{digit:2}|{digit:2}|1{digit:2}|1{digit:2}>"] * 4),),
    "card": (
        "{digit:15-16}",
        "<{digit:4} {digit:4} {digit:4} {digit:4}|{digit:4}-{digit:4}-{digit:4}-{digit:4}>",
    ),
    "phone": (
        "+{digit:1-2} <({digit:3})|{digit:2-3}> {digit:3-4}< |->{digit:4}",
        "<({digit:3}) |{digit:3}->{digit:3}-{digit:4}",
    ),
}
# Values that resemble PII but are not: dates, times, amounts, versions, checksums, URLs and handles.
HARD_NEGATIVE_TEMPLATES = (
    "<{digit:4}-{digit:2}-{digit:2}|{digit:2}/{digit:2}/{digit:4}|{digit:2}.{digit:2}.{digit:4}>",
    "<{digit:4}-{digit:2}-{digit:2} |>{digit:2}:{digit:2}<|:{digit:2}>",
    "<|$|+|#|({digit:4}) >{digit:1-7}<||%|.{digit:2}|,{digit:3}|,{digit:3},{digit:3}>",
    "<{digit:4}-{digit:4}|{digit:1-4} {digit:1-4}|{digit:1-2} {digit:1-2} {digit:1-2} {digit:1-2}>",
    "<|v|version >{digit:1-2}.{digit:1-2}<|.|.{digit:1-2}>",
    "<{hex:12-40}|{base62:12-30}|{upper:4}{base32:16}|{lower:2-6}{digit:1-5}>",
    "<https://|www.|>{lower:3-9}.<com|org|txt><|/{lower:3-8}>",
    "<@{lower:3-10}|{lower:3-8}@@@|({lower:2-8})|[{lower:2-8}]|{lower:3-7}_{lower:3-7}>",
)

_SPANS_PER_DOCUMENT = 4
_NUM_SYNTHETIC_EXAMPLES = 8000
_MIN_LENGTH, _MIN_CONFIDENCE = 7, 0.8
_SLICE_BYTES = 2**20


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ipv4_address(match: re.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The email and IP patterns never restart inside a run of characters, avoiding quadratic time.
RULES = (
    Rule(
        "email",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]",
        lambda match: match[1] is not None,
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        _is_ipv4_address,
    ),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])+",
        r"[0-9](?:[\x20-]?[0-9]){13}",
        _is_card_number,
    ),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
)


def label_by_rules(docs: DataFrame) -> DataFrame:
    """Add a `spans` column with the matches of `RULES`, for use as training labels."""
    return docs.withColumn(
        "spans",
        apply_text_udf(lambda texts: to_arrow(apply_rules(RULES, texts)), SPANS_TYPE),
    )


def learn_tagger(labelled_docs: DataFrame, *, max_examples: int = 4000) -> SpanTagger:
    """Train a tagger on rows with `text` and `spans` (kind, start, end). Any span kind is allowed.

    Null texts are ignored, and null spans are treated as empty. If the input is empty, the tagger
    is trained on synthetic examples only.

    Args:
        max_examples: Maximum number of 80-character snippets to sample from the input. Snippets
            are sampled by hash, with half of the limit reserved for those around a span.
    """
    examples = _sample_snippets(labelled_docs, max_examples // 2)
    negative_texts = [text for text, spans in examples if not spans]
    return fit_tagger([*examples, *_generate_synthetic_examples(negative_texts)])


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a `spans` column with `RULES` matches and tagger predictions that cover additional text.

    Each row is processed independently and in full, so ids and duplicates have no effect. Null or
    empty texts have no spans. An existing `spans` column is replaced; other columns are preserved.
    """
    spans = apply_text_udf(
        lambda texts: to_arrow(_detect_spans(texts, tagger)), SPANS_TYPE, _SLICE_BYTES
    )
    return docs.withColumn("spans", spans)


def redact(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace the spans that `find_personal_data` detects with placeholders such as `[EMAIL]`.

    Updates `n_chars` if present. All rows and columns are preserved. Texts without spans,
    including null texts, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, _detect_spans(texts, tagger))
        redacted = [
            redact_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(redacted, pa.string())

    redacted_text = apply_text_udf(redact_batch, pa.string(), _SLICE_BYTES)
    columns = {"text": coalesce(redacted_text, "text")}
    if "n_chars" in docs.columns:
        length = F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(columns)


def _detect_spans(texts: pa.Array, tagger: SpanTagger) -> list[list[Span]]:
    spans_by_row = apply_rules(RULES, texts)
    uncovered_masks = {}
    for row, span, confidence in tagger.find(texts):
        if span.end - span.start >= _MIN_LENGTH and confidence >= _MIN_CONFIDENCE:
            if row not in uncovered_masks:
                uncovered_masks[row] = _uncovered_alphanumeric_mask(
                    texts[row].as_py(), spans_by_row[row]
                )
            if uncovered_masks[row][span.start : span.end].any():
                spans_by_row[row].append(span)
    return spans_by_row


def _uncovered_alphanumeric_mask(text: str, spans: Sequence[Span]) -> np.ndarray:
    """Return a boolean mask of the alphanumeric characters not covered by any span."""
    mask = np.char.isalnum(np.frombuffer(text.encode("utf-32-le"), "<U1"))
    for span in spans:
        mask[span.start : span.end] = False
    return mask


def _sample_snippets(labelled_docs: DataFrame, num_buckets: int) -> list[Example]:
    """Sample at most one snippet around a span and one at an arbitrary offset per hash bucket."""
    hashed_docs = labelled_docs.where("text IS NOT NULL").selectExpr(
        "text", "spans", "xxhash64(text) AS draw"
    )
    random_offset_expr = (
        "struct(false AS aimed, pmod(draw, greatest(length(text) - 40, 1)) AS origin)"
    )
    span_offsets_expr = f"""transform(slice(coalesce(spans, array()), 1, {_SPANS_PER_DOCUMENT}),
        span -> struct(true AS aimed, greatest(span.start - pmod(draw, 40), 0) AS origin))"""
    snippets = hashed_docs.selectExpr(
        "*", f"inline(concat(array({random_offset_expr}), {span_offsets_expr}))"
    ).selectExpr(
        "aimed",
        f"make_valid_utf8(substring(text, origin + 1, {EXAMPLE_LENGTH})) AS text",
        f"""transform(
            filter(spans, span -> span.end > origin AND span.start < origin + {EXAMPLE_LENGTH}),
            span -> struct(span.kind, span.start - origin, span.end - origin)) AS spans""",
    )
    bucket_expr = f"pmod(xxhash64(text), {num_buckets}) AS slot"
    min_hash_expr = "min(struct(xxhash64(text), text, spans)) AS drawn"
    sample = summarize(snippets, ["aimed", bucket_expr], min_hash_expr)
    return [
        (text, [Span(*span) for span in spans or ()])
        for _, _, (_, text, spans) in sorted(sample.collect())
        if all(0 <= start and end <= EXAMPLE_LENGTH for _, start, end in spans or ())
    ]


def _generate_synthetic_examples(context_texts: Sequence[str]) -> Iterator[Example]:
    """Yield snippets with one or two synthetic values (PII or hard negatives) in context."""
    rng = Random(0)
    for _ in range(_NUM_SYNTHETIC_EXAMPLES):
        text, spans = "", []
        for kind in rng.choices(
            [*PII_TEMPLATES, None, None, None], k=rng.choice([1, 1, 1, 2])
        ):
            value = shapes.sample_from_template(
                rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)), rng
            )
            if not text or len(text + value) < EXAMPLE_LENGTH - 8:
                text += shapes.sample_from_template(
                    ' <||||||||"|(|:|{lower:4-8}=>', rng
                )
                spans += [Span(kind, len(text), len(text + value))] if kind else []
                text += value + shapes.sample_from_template('<||||||.|,|"|)|!!>', rng)
        max_prefix_length = rng.randint(0, max(0, EXAMPLE_LENGTH - len(text)))
        prefix, suffix = (_sample_context(context_texts, rng) for _ in range(2))
        offset = len(prefix[:max_prefix_length])
        shifted_spans = [
            Span(kind, start + offset, end + offset) for kind, start, end, _ in spans
        ]
        yield f"{prefix[:max_prefix_length]}{text} {suffix}", shifted_spans


def _sample_context(context_texts: Sequence[str], rng: Random) -> str:
    """Sample context: usually a corpus snippet, else random words or padding as at a text's edge."""
    if context_texts and rng.random() < 0.75:
        return rng.choice(context_texts)
    word_template = (
        "<{lower:1-9}|{lower:1-9}|{upper:1}{lower:1-8}|{upper:2-7}><||||,|.|:|!> "
    )
    return (
        shapes.sample_from_template(word_template * 12, rng)
        if rng.random() < 0.7
        else " " * EXAMPLE_LENGTH
    )
