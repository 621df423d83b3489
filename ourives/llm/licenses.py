"""License detection by phrase matching and an exact set-similarity join of blocks with templates.

The first pass counts template words across the corpus to rank them by frequency. The second joins
every text block with the templates, which are small enough to ship in the task closure. No text is
shuffled.

Blocks are sliding windows of words with 50% overlap. Each template is compared with windows at
least 2.5 times its length, so a copy with a few inserted words still fits in one window. Short
notices have too few words to be distinguished from surrounding text, so their windows also end at
line breaks, unless the break is just a line wrap.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ourives.llm.containment import TemplateIndex
from ourives.llm.license_templates import PHRASES, TEMPLATES
from ourives.llm.ragged import RaggedArray, find, concat_ranges
from ourives.llm.text import (
    ALPHANUMERIC,
    TokenizedTexts,
    byte_class,
    in_class,
    apply_text_udf,
    make_struct_array,
    slice_batches,
    split_words,
    valid_text,
)
from ourives.operators.frames import summarize

_MAX_NOTICE_BLOCK_WIDTH = 32
_LINE_END = byte_class(rb"[\r\n]")
_LINE_CONTINUATION = ALPHANUMERIC | byte_class(rb"[,\r]")

_PHRASE_MATCHES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "label": pa.string()}))
_BLOCK_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "label": pa.string(),
            "containment": pa.float64(),
        }
    )
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "phrases": _PHRASE_MATCHES_TYPE,
        "blocks": _BLOCK_MATCHES_TYPE,
    }
)

LabelledTexts = Sequence[tuple[str, str]]


def find_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Add the columns `n_words`, `phrases` (phrase matches) and `blocks` (template matches).

    A block matches if it contains at least a `threshold` fraction of the template's distinct words.
    All matching blocks are returned, including overlapping ones. Words are runs of letters and
    digits, indexed from 0. Each row is scanned in full, and ids and duplicates do not affect its
    result. Null or empty text has no words. Existing columns with the three output names are
    overwritten; other columns are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a share above 0")
    hashed_phrases = _hash_labelled_texts(phrases)
    hashed_templates = _hash_labelled_texts(templates)
    vocabulary = np.unique(
        np.concatenate(
            [np.empty(0, np.int64), *(hashes for _, hashes in hashed_templates)]
        )
    )
    ranks = np.argsort(np.argsort(_count_frequencies(docs, vocabulary), kind="stable"))
    templates_by_width = defaultdict(list)
    for label, word_hashes in hashed_templates:
        width = 2 ** math.ceil(math.log2(2.5 * len(word_hashes)))
        templates_by_width[width].append((label, ranks[find(vocabulary, word_hashes)]))
    indexes = []
    for width, group in templates_by_width.items():
        labels, template_sets = zip(*group)
        indexes.append(
            (width, labels, TemplateIndex(template_sets, len(vocabulary), threshold))
        )

    def match_licenses(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        hashes = words.vocabulary_hashes()
        tokens = words.mapped(np.append(ranks, -1)[find(vocabulary, hashes)])
        lines = RaggedArray(tokens.values, _line_bounds(texts, words))
        blocks = [[] for _ in range(len(texts))]
        for width, labels, index in indexes:
            segments = lines if width <= _MAX_NOTICE_BLOCK_WIDTH else tokens
            starts, ends, block_sets = _find_candidate_blocks(segments, width, index)
            for block, template, containment in zip(*index.join(block_sets)):
                row = tokens.owners_of(starts[block])
                start = starts[block] - tokens.bounds[row]
                end = ends[block] - tokens.bounds[row]
                blocks[row].append((start, end, labels[template], containment))
        return make_struct_array(
            n_words=tokens.lengths,
            phrases=pa.array(
                _find_phrase_matches(words.mapped(hashes), hashed_phrases),
                _PHRASE_MATCHES_TYPE,
            ),
            blocks=pa.array(map(sorted, blocks), _BLOCK_MATCHES_TYPE),
        )

    findings = apply_text_udf(match_licenses, _FINDINGS_TYPE)
    return docs.withColumns({name: findings[name] for name in _FINDINGS_TYPE.names})


def license_report(scanned_docs: DataFrame) -> DataFrame:
    """Return one flat row per document. `score` is the max containment, or 0 if no template matches."""

    def join_labels_sql(labels_expr: str) -> str:
        return f"array_join(array_sort(array_distinct({labels_expr})), ',')"

    return scanned_docs.select(
        "doc_id",
        "n_words",
        expr("bigint(size(phrases)) AS n_base"),
        expr("array_min(phrases.start) AS first_word"),
        expr("array_max(phrases.start) AS last_word"),
        expr(join_labels_sql("phrases.label")).alias("base_labels"),
        expr(join_labels_sql("concat(phrases.label, blocks.label)")).alias("labels"),
        expr("coalesce(array_max(blocks.containment), 0) AS score"),
    )


def _hash_labelled_texts(labelled_texts: LabelledTexts) -> list[tuple[str, np.ndarray]]:
    """Return the label and word hashes of each text, skipping texts with no words."""
    texts = pa.array([text for _, text in labelled_texts], pa.string())
    hashed = zip(labelled_texts, split_words(texts, ALPHANUMERIC).hashes())
    return [(label, words) for (label, _), words in hashed if len(words)]


def _count_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in slice_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            tokens = words.mapped(find(vocabulary, words.vocabulary_hashes())).values
            counts += np.bincount(tokens[tokens >= 0], minlength=len(counts))
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(valid_text()).mapInArrow(
        count_partition, "token bigint, count bigint"
    )
    frequencies = np.zeros(len(vocabulary), np.int64)
    for token, total in summarize(partial_counts, ["token"], "sum(count)").collect():
        frequencies[token] = total
    return frequencies


def _line_bounds(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Return line boundaries as word offsets. Breaks after a word or comma are treated as wraps."""
    data = RaggedArray.of_bytes(texts).values
    breaks = np.flatnonzero(in_class(data, _LINE_END))
    breaks = breaks[~_LINE_CONTINUATION[data[breaks - 1]]]
    return np.union1d(np.searchsorted(words.starts, breaks), words.codes.bounds)


def _find_candidate_blocks(
    segments: RaggedArray, width: int, index: TemplateIndex
) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    """Return the start, end and token set of each window with a prefix token; others cannot match."""
    stride = width // 2
    vocab_size = len(index.is_prefix_token)
    hits = np.flatnonzero(np.append(index.is_prefix_token, False)[segments.values])
    segment_starts = segments.bounds[segments.owners_of(hits)]
    aligned_starts = hits - (hits - segment_starts) % stride
    starts = np.union1d(
        aligned_starts, np.maximum(aligned_starts - stride, segment_starts)
    )
    ends = np.minimum(starts + width, segments.bounds[segments.owners_of(starts) + 1])

    in_vocab_positions = np.flatnonzero(segments.values >= 0)
    offsets = np.searchsorted(in_vocab_positions, starts)
    counts = np.searchsorted(in_vocab_positions, ends) - offsets
    block_ids = np.repeat(np.arange(len(starts)), counts)
    pairs = np.unique(
        block_ids * vocab_size
        + segments.values[in_vocab_positions[concat_ranges(offsets, counts)]]
    )
    sizes = np.bincount(pairs // vocab_size, minlength=len(starts))
    return starts, ends, RaggedArray.of_lengths(pairs % vocab_size, sizes)


def _find_phrase_matches(
    words: RaggedArray, phrases: Sequence[tuple[str, np.ndarray]]
) -> list[list[tuple]]:
    matches_by_row = [[] for _ in range(len(words))]
    for label, phrase in phrases:
        starts = np.flatnonzero(words.values == phrase[0])
        starts = starts[
            starts + len(phrase) <= words.bounds[words.owners_of(starts) + 1]
        ]
        for offset in range(1, len(phrase)):
            starts = starts[words.values[starts + offset] == phrase[offset]]
        for start, row in zip(starts, words.owners_of(starts)):
            matches_by_row[row].append((start - words.bounds[row], label))
    return [sorted(matches) for matches in matches_by_row]
