"""A bidirectional LSTM with a linear-chain CRF output layer (Huang et al., 2015), in NumPy.

The batch axis comes last so that each gate is a contiguous block. Both directions are stacked on
a separate axis and computed together. Tag 0 means "outside any span".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ourives.llm.ragged import RaggedArray

# Clip transition scores so that a confident emission alone determines the tag at its position.
_MAX_TRANSITION = 1.0
_MAX_GRADIENT_NORM = 5.0


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF weights, or their gradients.

    Attributes:
        embedding: Embedding matrix of shape (symbols, features).
        gates: Per-direction weights mapping the hidden state, features and a bias term to the
            input, forget and output gates and the candidate cell state.
        emission: Per-direction weights mapping the hidden state to tag scores.
        bias: Per-tag emission bias.
        transition: Tag-to-tag transition scores.
    """

    embedding: np.ndarray
    gates: np.ndarray
    emission: np.ndarray
    bias: np.ndarray
    transition: np.ndarray

    @classmethod
    def untrained(
        cls, embedding: np.ndarray, hidden: int, tags: int, seed: int = 0
    ) -> Tagger:
        rng = np.random.default_rng(seed)
        input_size = hidden + embedding.shape[1] + 1
        gates = rng.normal(0, 0.5 * input_size**-0.5, (2, 4 * hidden, input_size))
        gates[:, hidden : 2 * hidden, -1] = 1
        emission = rng.normal(0, hidden**-0.5, (2, tags, hidden))
        arrays = embedding, gates, emission, 3 * np.eye(tags, 1), np.zeros((tags, tags))
        return cls(*(array.astype(embedding.dtype) for array in arrays))

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores (position, tag, batch) for `symbols` (position, batch).

        If `cache` is provided, append each step's activations to it for backpropagation.
        """
        (seq_len, batch_size), dim = symbols.shape, self.emission.shape[2]
        features = self.embedding.take(symbols, axis=0).transpose(0, 2, 1)
        state = np.zeros((2, self.gates.shape[2], batch_size), self.gates.dtype)
        state[:, -1] = 1
        cell = np.zeros_like(state[:, :dim])
        scores = (
            np.zeros((seq_len, len(self.bias), batch_size), state.dtype) + self.bias
        )
        for step in range(seq_len):
            state[0, dim:-1], state[1, dim:-1] = features[step], features[~step]
            gates = self.gates @ state
            np.tanh(gates, out=gates)
            # Sigmoid is a scaled and shifted tanh, so one call covers all four activations.
            gates[:, : 3 * dim] += 1
            gates[:, : 3 * dim] *= 0.5
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates)
            prev_cell, cell = cell, forget_gate * cell
            cell += in_gate * candidate
            tanh_cell = np.tanh(cell)
            if cache is not None:
                cache.append((state.copy(), gates, prev_cell, tanh_cell))
            logits = self.emission @ np.multiply(
                out_gate, tanh_cell, out=state[:, :dim]
            )
            scores[step] += logits[0]
            scores[~step] += logits[1]
        return scores

    def loss_and_gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Tagger]:
        """Return the summed CRF and per-token negative log-likelihood of `tags`, and its gradient.

        The per-token term ignores transitions. It encourages confident emissions, which reduces
        decoding work.
        """
        cache = []
        scores = self.emissions(symbols, cache)
        sequence_loss, d_scores, d_transition = _crf_loss(scores, self.transition, tags)
        token_loss, d_token_scores, _ = _crf_loss(
            scores, np.zeros_like(self.transition), tags
        )
        d_scores += d_token_scores
        d_embed, d_gates, d_emission = self._backpropagate(symbols, cache, d_scores)
        d_bias = d_scores.sum(axis=(0, 2))[:, None]
        return sequence_loss + token_loss, Tagger(
            d_embed, d_gates, d_emission, d_bias, d_transition
        )

    def certainty_margin(self) -> float:
        """Return the emission margin above which tag 0 is guaranteed to be on every best path."""
        two_step_scores = self.transition[:, :, None] + self.transition[None, :, :]
        return float((two_step_scores - two_step_scores[:, :1]).max())

    def best_paths(self, segments: RaggedArray) -> np.ndarray:
        """Viterbi-decode segments of (position, tag) scores, each bounded by tag 0 on both ends."""
        order = np.argsort(-segments.lengths)
        starts = segments.bounds[order]
        lengths = segments.lengths[order]
        active_counts = np.searchsorted(
            -lengths, -np.arange(lengths.max(initial=0))
        ).tolist()
        scores = segments.values.astype(float)
        scores[starts] += self.transition[0]
        for step in range(1, len(active_counts)):
            positions = starts[: active_counts[step]] + step
            scores[positions] += (scores[positions - 1, :, None] + self.transition).max(
                axis=1
            )

        tags = np.zeros(len(scores), np.int64)
        next_tags = np.zeros(len(starts), np.int64)
        for step, count in reversed(list(enumerate(active_counts))):
            positions = starts[:count] + step
            path_scores = scores[positions] + self.transition.T[next_tags[:count]]
            tags[positions] = next_tags[:count] = path_scores.argmax(axis=1)
        return tags

    def _backpropagate(
        self, symbols: np.ndarray, cache: list, d_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradients of the embedding, gate and emission weights."""
        dim = self.emission.shape[2]
        d_gates = np.zeros_like(self.gates)
        d_emission = np.zeros_like(self.emission)
        d_features = np.zeros((self.embedding.shape[1], *symbols.shape), d_scores.dtype)
        d_hidden = d_cell = 0
        for step in reversed(range(len(cache))):
            state, gates, prev_cell, tanh_cell = cache[step]
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates)
            d_logits = d_scores[[step, ~step]]
            d_emission += d_logits @ (out_gate * tanh_cell).swapaxes(1, 2)
            d_hidden = d_hidden + self.emission.swapaxes(1, 2) @ d_logits
            d_cell = d_cell + d_hidden * out_gate * (1 - tanh_cell**2)
            grads = [
                d_cell * candidate,
                d_cell * prev_cell,
                d_hidden * tanh_cell,
                d_cell * in_gate,
            ]
            d_preactivation = np.concatenate(grads, axis=1)
            d_preactivation[:, : 3 * dim] *= (
                2 * gates[:, : 3 * dim] * (1 - gates[:, : 3 * dim])
            )
            d_preactivation[:, 3 * dim :] *= 1 - candidate**2
            d_gates += d_preactivation @ state.swapaxes(1, 2)
            d_state = self.gates.swapaxes(1, 2) @ d_preactivation
            d_features[:, step] += d_state[0, dim:-1]
            d_features[:, ~step] += d_state[1, dim:-1]
            d_hidden = d_state[:, :dim]
            d_cell = d_cell * forget_gate
        vocab_size = len(self.embedding)
        d_embed = [
            np.bincount(symbols.ravel(), grad.ravel(), vocab_size)
            for grad in d_features
        ]
        return np.column_stack(d_embed), d_gates, d_emission


def train(
    tagger: Tagger,
    symbols: np.ndarray,
    tags: np.ndarray,
    steps: int,
    batch_size: int = 48,
    base_lr: float = 0.02,
) -> None:
    """Train the weights in place with Adam on random batches of (position, sequence) examples."""
    rng = np.random.default_rng(0)
    params = list(vars(tagger).values())
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(symbols.shape[1], size=batch_size)
        _, gradient = tagger.loss_and_gradient(
            symbols[:, batch_indices], tags[:, batch_indices]
        )
        grads = [grad / batch_size for grad in vars(gradient).values()]
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        lr = (
            base_lr
            * min(1, 2.05 - 2 * step / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(params, grads, first_moments, second_moments):
            grad = grad / max(1, grad_norm / _MAX_GRADIENT_NORM)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-6)
        tagger.transition.clip(-_MAX_TRANSITION, _MAX_TRANSITION, out=tagger.transition)


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, 4, -1, gates.shape[2]).swapaxes(0, 1)


def _crf_loss(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using scaled forward-backward."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_trans = np.exp(transition)
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    prior = 1
    for step in range(len(exp_scores)):
        unnormalized = exp_scores[step] * prior
        scales[step] = unnormalized.sum(axis=0)
        forward[step] = unnormalized / scales[step]
        prior = exp_trans.T @ forward[step]
    exp_scores /= scales
    for step in reversed(range(1, len(exp_scores))):
        backward[step - 1] = exp_trans @ (exp_scores[step] * backward[step])

    gold = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(scores.dtype)
    sum_axes = ([0, 2], [0, 2])
    gold_counts = np.tensordot(gold[:-1], gold[1:], sum_axes)
    expected_counts = exp_trans * np.tensordot(
        forward[:-1], (exp_scores * backward)[1:], sum_axes
    )
    loss = (
        np.log(scales).sum() - (gold * scores).sum() - (gold_counts * transition).sum()
    )
    return float(loss), forward * backward - gold, expected_counts - gold_counts
