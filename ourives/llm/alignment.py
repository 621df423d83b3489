"""Local alignment of word sequences (Smith and Waterman, 1981), in linear memory."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment score and its `start:end` word offsets in the passage."""
    score, query_end, end = _find_best_cell(query, passage)
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the first highest-scoring cell.

    Gaps within a row are computed with a cumulative maximum.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    scores = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row, word in enumerate(query, 1):
        diagonal_scores = scores[:-1] + np.where(passage == word, MATCH, MISMATCH)
        scores[1:] = np.maximum(np.maximum(diagonal_scores, scores[1:] + GAP), 0)
        scores = np.maximum.accumulate(scores - gap_penalties) + gap_penalties
        column = int(scores.argmax())
        if scores[column] > best[0]:
            best = (int(scores[column]), row, column)
    return best
