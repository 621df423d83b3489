"""Classifier chains (Read et al., 2009) of sparse logistic models over sets of words.

Each classifier uses the words and the preceding classifiers' probabilities as features. Training
uses out-of-fold probabilities, so each classifier learns how reliable they are on unseen text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from ourives.llm.ragged import RaggedArray

_MAX_WORDS = 8192
# A word must be this many times more frequent in positive examples than in negative ones.
_MIN_LIFT = 4
_LASSO, _RIDGE = 0.02, 0.02
_STEPS, _MAX_STRIDE = 200, 0.25


@dataclass(frozen=True)
class ChainClassifier:
    """A logistic model with weights for selected `words` and preceding classifiers, plus a bias."""

    words: np.ndarray
    weights: np.ndarray

    def predict(self, examples: RaggedArray, prev_probs: np.ndarray) -> np.ndarray:
        return _sigmoid(
            _margins(
                self.weights, _restrict_to_vocabulary(examples, self.words), prev_probs
            )
        )


def fit_chain(
    examples: RaggedArray, labels: Mapping[str, np.ndarray], folds: int
) -> list[ChainClassifier]:
    """Fit one classifier per category, in order. Labels are 0, 1, or NaN if unknown."""
    fold_ids = np.arange(len(examples)) % folds
    prev_probs = np.empty((len(examples), 0))
    classifiers = []
    for position, target in enumerate(labels.values(), 1):
        classifiers.append(_fit_classifier(examples, prev_probs, target))
        if position < len(labels):
            out_of_fold = np.empty(len(examples))
            for held_out in (fold_ids == fold for fold in range(folds)):
                model = _fit_classifier(
                    examples, prev_probs, np.where(held_out, np.nan, target)
                )
                out_of_fold[held_out] = model.predict(examples, prev_probs)[held_out]
            prev_probs = np.column_stack([prev_probs, out_of_fold])
    return classifiers


def predict_chain(
    classifiers: Sequence[ChainClassifier], examples: RaggedArray
) -> np.ndarray:
    """Return predicted probabilities with one row per example and one column per category."""
    probs = np.empty((len(examples), 0))
    for classifier in classifiers:
        probs = np.column_stack([probs, classifier.predict(examples, probs)])
    return probs


def _fit_classifier(
    examples: RaggedArray, prev_probs: np.ndarray, target: np.ndarray
) -> ChainClassifier:
    """Minimise log loss with an elastic net penalty using resilient backpropagation (Rprop).

    Word weights are constrained to be non-negative, so benign text cannot offset toxic words.
    """
    vocabulary = _select_features(examples, target)
    features = _restrict_to_vocabulary(examples, vocabulary)
    row_ids = features.owners()
    is_labelled = ~np.isnan(target)
    dense_features = np.column_stack([prev_probs, np.ones(len(examples))])

    weights = np.zeros(len(vocabulary) + dense_features.shape[1])
    step_sizes = np.full(len(weights), 0.1)
    prev_signs = np.zeros(len(weights))
    for _ in range(_STEPS):
        errors = np.where(
            is_labelled, _sigmoid(_margins(weights, features, prev_probs)) - target, 0
        )
        word_grads = (
            np.bincount(features.values, errors[row_ids], len(vocabulary)) + _LASSO
        )
        signs = np.sign(
            np.concatenate([word_grads, errors @ dense_features]) + _RIDGE * weights
        )
        step_sizes = (step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2)).clip(
            max=_MAX_STRIDE
        )
        weights = weights - signs * step_sizes
        prev_signs = signs
        weights[: len(vocabulary)] = weights[: len(vocabulary)].clip(min=0)
    return ChainClassifier(vocabulary, weights)


def _select_features(examples: RaggedArray, target: np.ndarray) -> np.ndarray:
    """Select words that are more frequent in positive examples, using a likelihood ratio test.

    The threshold grows with the sample size, as larger samples have more words that could pass
    by chance.
    """
    size = examples.values.max(initial=-1) + 1
    pos_counts, neg_counts = (
        np.bincount(
            examples.values[np.repeat(target == label, examples.lengths)],
            minlength=size,
        )
        for label in (1, 0)
    )
    num_pos = np.sum(target == 1)
    num_neg = np.sum(target == 0)
    word_ids = np.flatnonzero(pos_counts * num_neg > _MIN_LIFT * neg_counts * num_pos)
    pos_counts = pos_counts[word_ids]
    neg_counts = neg_counts[word_ids]
    g_statistic = 2 * (
        _log_likelihood(pos_counts, neg_counts)
        + _log_likelihood(num_pos - pos_counts, num_neg - neg_counts)
        - _log_likelihood(num_pos, num_neg)
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[:_MAX_WORDS]
    threshold = 2 * np.log(max(num_pos + num_neg, 1))
    return np.sort(word_ids[top_indices[g_statistic[top_indices] >= threshold]])


def _log_likelihood(num_pos: np.ndarray, num_neg: np.ndarray) -> np.ndarray:
    total = np.maximum(num_pos + num_neg, 1)
    return sum(
        count * np.log(np.maximum(count, 1) / total) for count in (num_pos, num_neg)
    )


def _restrict_to_vocabulary(examples: RaggedArray, words: np.ndarray) -> RaggedArray:
    """Map each example's words to their indices in `words`, dropping out-of-vocabulary words."""
    lookup = np.full(
        max(examples.values.max(initial=0), words.max(initial=0)) + 1, -1, np.int32
    )
    lookup[words] = np.arange(len(words))
    filtered = examples.where((lookup >= 0)[examples.values])
    return filtered.with_values(lookup[filtered.values])


def _margins(
    weights: np.ndarray, features: RaggedArray, prev_probs: np.ndarray
) -> np.ndarray:
    word_scores = features.with_values(weights[features.values]).sums(float)
    return (
        word_scores
        + prev_probs @ weights[len(weights) - prev_probs.shape[1] - 1 : -1]
        + weights[-1]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
