"""Train a character-level span tagger and apply it to texts of any length.

The network runs on overlapping windows. Each character takes its emission scores from the window
in which it has the most context. Viterbi decoding then finds one path through the whole text, so
window boundaries do not affect spans. The path is fixed wherever the "outside" tag leads by a large
enough margin, so only the segments between those positions need to be stored and decoded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ourives.llm.bilstm_crf import Tagger, train
from ourives.llm.ragged import RaggedArray, concat_ranges, run_starts
from ourives.llm.spans import Span
from ourives.llm.text import in_class

EXAMPLE_LENGTH = 80
_CORE, _MARGIN = 320, 32
_WINDOW_BATCH_SIZE = 512
_EMBEDDING_DIM = 7

# ASCII characters map to themselves, except that digits share one symbol, and whitespace and
# padding share another. All non-ASCII characters map to symbol 128.
_SYMBOL_OF_BYTE = np.arange(256).clip(ord(" "), 128).astype(np.uint8)
_SYMBOL_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")
_PADDING = ord(" ")

Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class SpanTagger:
    """A tagging network and its span kinds. Tag 0 is "outside" and tag `i` is `kinds[i - 1]`."""

    kinds: Sequence[str]
    network: Tagger

    def find(self, texts: pa.Array) -> Iterator[tuple[int, Span, float]]:
        """Yield (row index, span, mean tag probability) for each predicted span."""
        symbols = _encode_symbols(texts)
        positions, scores = self._open_places(symbols)
        rows = symbols.owners_of(positions)
        run_ids = positions - np.arange(len(positions))
        runs = RaggedArray(scores, np.append(run_starts(rows, run_ids), len(positions)))
        tags = self.network.best_paths(runs)

        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        tag_probs = exp_scores[np.arange(len(tags)), tags] / exp_scores.sum(axis=1)
        span_probs = RaggedArray(
            tag_probs, np.append(run_starts(rows, run_ids, tags), len(positions))
        )
        lengths = span_probs.lengths
        confidences = span_probs.sums(float) / span_probs.lengths
        for span_index in np.flatnonzero(tags[span_probs.bounds[:-1]]):
            first = span_probs.bounds[span_index]
            start = int(positions[first] - symbols.bounds[rows[first]])
            span = Span(
                self.kinds[tags[first] - 1],
                start,
                start + int(lengths[span_index]),
                True,
            )
            yield int(rows[first]), span, confidences[span_index]

    def _open_places(self, symbols: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions that may belong to a span, and their emission scores."""
        window_counts = -(-symbols.lengths // _CORE)
        rows = np.repeat(np.arange(len(symbols)), window_counts)
        offsets = concat_ranges(np.zeros_like(window_counts), window_counts) * _CORE
        # Pad between texts so that no window overlaps an adjacent text.
        padding = np.full(_CORE + _MARGIN, _PADDING, np.uint8)
        padded = np.concatenate(
            [*(part for text in symbols for part in (padding, text)), padding, padding]
        )
        windows = np.lib.stride_tricks.sliding_window_view(padded, _CORE + 2 * _MARGIN)
        core_starts = symbols.bounds[rows] + offsets
        window_starts = core_starts + (rows + 1) * len(padding) - _MARGIN

        score_margin = self.network.certainty_margin()
        positions = [np.empty(0, np.int64)]
        scores = [np.empty((0, len(self.kinds) + 1), np.float32)]
        for batch_start in range(0, len(rows), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            emissions = self.network.emissions(windows[window_starts[batch]].T)[
                _MARGIN:-_MARGIN
            ]
            best_span_scores = emissions[:, 1:].max(axis=1, initial=-np.inf)
            window, step = np.nonzero(
                (emissions[:, 0] - best_span_scores <= score_margin).T
            )
            candidates = core_starts[batch][window] + step
            in_bounds = candidates < symbols.bounds[rows[batch][window] + 1]
            positions.append(candidates[in_bounds])
            scores.append(emissions[step[in_bounds], :, window[in_bounds]])
        return np.concatenate(positions), np.concatenate(scores)


def fit_tagger(
    examples: Sequence[Example], *, hidden: int = 12, steps: int = 700
) -> SpanTagger:
    """Train a tagger on labelled snippets, truncated or padded to `EXAMPLE_LENGTH`."""
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    padded = [text[:EXAMPLE_LENGTH].ljust(EXAMPLE_LENGTH) for text, _ in examples]
    symbols = _encode_symbols(pa.array(padded, pa.string())).values.reshape(
        -1, EXAMPLE_LENGTH
    )
    tags = np.zeros(symbols.shape, np.int8)
    for row, (_, spans) in enumerate(examples):
        for span in spans:
            tags[row, max(span.start, 0) : max(span.end, 0)] = (
                kinds.index(span.kind) + 1
            )

    network = Tagger.untrained(_init_embedding(), hidden, len(kinds) + 1)
    if kinds:
        train(network, symbols.T, tags.T, steps)
    return SpanTagger(kinds, network)


def _encode_symbols(texts: pa.Array) -> RaggedArray:
    """Encode texts as one symbol id per code point."""
    text_bytes = RaggedArray.of_bytes(texts)
    continuation_indices = np.flatnonzero(text_bytes.values & 0xC0 == 0x80)
    symbols = in_class(
        np.delete(text_bytes.values, continuation_indices), _SYMBOL_OF_BYTE
    )
    return RaggedArray(
        symbols,
        text_bytes.bounds - np.searchsorted(continuation_indices, text_bytes.bounds),
    )


def _init_embedding() -> np.ndarray:
    """Initialize embeddings around a centroid per character class, so rare symbols generalize."""
    rng = np.random.default_rng(0)
    symbols = [*map(chr, range(128)), "é"]
    classes = [
        char.isalpha() + 2 * char.isdigit() + 3 * char.isspace() for char in symbols
    ]
    centroids = rng.normal(size=(4, _EMBEDDING_DIM))[classes]
    return (centroids + rng.normal(0, 0.1, centroids.shape)).astype(np.float32)
