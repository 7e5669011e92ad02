"""A log-bilinear language model over a fixed vocabulary (Mnih and Teh, 2012).

The predicted vector is the position-weighted sum of the context embeddings. A token's score is its log frequency plus
the dot product of its output embedding and the predicted vector. Training uses noise-contrastive estimation (NCE),
which needs no normalisation. Scoring is normalised exactly by a two-level hierarchical softmax: the vocabulary is laid
out as a square grid, and a token's probability is P(row) * P(token | row).
"""

from __future__ import annotations

import math

import numpy as np

from tabwright.kernels.arrays import group_indices
from tabwright.llm.kernels.runs import concat_ranges

END_TOKEN = 0

_TOKENS_PER_STEP = 2048
_TOKENS_PER_NOISE_GROUP = 16
_NOISE_SAMPLES = 8
_LEARNING_RATE = 0.2
_TOKENS_PER_SCORING_BATCH = 65536
_MIN_PROBABILITY = 1e-30


def build_context_windows(
    tokens: np.ndarray, lengths: np.ndarray, context: int
) -> np.ndarray:
    """Return the ``context`` tokens before each token in concatenated texts, left-padding texts with ``END_TOKEN``."""
    position = concat_ranges(0, lengths)
    return np.stack(
        [
            np.where(position >= lag, np.roll(tokens, lag), END_TOKEN)
            for lag in range(1, context + 1)
        ]
    )


class LogBilinear:
    """A log-bilinear model. ``state[0]`` holds the parameters and ``state[1]`` their accumulated squared gradients."""

    def __init__(
        self, frequencies: np.ndarray, dimensions: int, context: int, seed: int
    ):
        """Initialise the model to predict the unigram ``frequencies``, whose length must be a perfect square."""
        self.side = math.isqrt(len(frequencies))
        self.dimensions = dimensions
        self.context = context
        self.symbol_shares = frequencies / frequencies.sum()
        self.row_shares = self.symbol_shares.reshape(self.side, self.side).sum(axis=1)
        self.state = np.zeros(
            (2, (2 * self.side**2 + self.side + context) * dimensions), np.float32
        )
        self.state[1] = 1
        inputs, weights, _, _ = self._parts(self.state[0])
        inputs[:] = np.random.default_rng(seed).normal(0, 0.1, inputs.shape)
        weights[:] = 1 / np.arange(1, context + 1)[:, None]

    def train(
        self, tokens: np.ndarray, lengths: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad epoch over the tokens of concatenated texts, in random order."""
        windows = build_context_windows(tokens, lengths, self.context)
        order = np.resize(
            rng.permutation(len(tokens)),
            len(tokens) + -len(tokens) % _TOKENS_PER_NOISE_GROUP,
        )
        order = order.reshape(-1, _TOKENS_PER_NOISE_GROUP)
        noise = rng.choice(
            self.side**2, (len(order), _NOISE_SAMPLES), p=self.symbol_shares
        )
        parameters, squared_grad_sum = self.state
        step = _TOKENS_PER_STEP // _TOKENS_PER_NOISE_GROUP
        for start in range(0, len(order), step):
            batch_idx = order[start : start + step].ravel()
            gradient = self.gradient(
                windows.take(batch_idx, axis=1),
                tokens[batch_idx],
                noise[start : start + step],
            )
            squared_grad_sum += gradient * gradient
            parameters += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)

    def gradient(
        self, windows: np.ndarray, tokens: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood for the target tokens and their grid rows."""
        inputs, weights, rows, outputs = self._parts(self.state[0])
        # Avoid zeros_like: an unpickled array has its own copy of the dtype, which triggers np.add.at's slow path.
        gradient = np.zeros(self.state.shape[1], np.float32)
        grad_inputs, grad_weights, grad_rows, grad_outputs = self._parts(gradient)
        embeddings = inputs.take(windows, axis=0)
        predicted = np.einsum("cnd,cd->nd", embeddings, weights)
        grad_predicted = _accumulate_nce_gradients(
            predicted, outputs, tokens, noise, grad_outputs
        )
        grad_predicted += _accumulate_nce_gradients(
            predicted, rows, tokens // self.side, noise // self.side, grad_rows
        )
        grad_weights[:] = np.einsum("cnd,nd->cd", embeddings, grad_predicted)
        _scatter_add(grad_inputs, windows, grad_predicted * weights[:, None])
        return gradient

    def log_probabilities(self, windows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token given its context window."""
        inputs, weights, rows, outputs = self._parts(self.state[0])
        outputs = outputs.reshape(self.side, self.side, -1)
        row_bias = np.log(self.row_shares + _MIN_PROBABILITY).astype(np.float32)
        token_bias = (
            np.log(self.symbol_shares + _MIN_PROBABILITY)
            .astype(np.float32)
            .reshape(self.side, self.side)
        )
        result = np.empty(len(tokens))
        for start in range(0, len(tokens), _TOKENS_PER_SCORING_BATCH):
            batch = slice(start, start + _TOKENS_PER_SCORING_BATCH)
            predicted = np.einsum(
                "cnd,cd->nd", inputs.take(windows[:, batch], axis=0), weights
            )
            row_ids, col_ids = np.divmod(tokens[batch], self.side)
            for row, idx in group_indices(row_ids):
                row_preds = predicted.take(idx, axis=0)
                row_logp = _log_softmax(row_preds, rows, row_bias, row)
                result[start + idx] = row_logp + _log_softmax(
                    row_preds, outputs[row], token_bias[row], col_ids[idx]
                )
        return result

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split ``flat`` into views of the input embeddings, position weights, row embeddings and output embeddings."""
        return np.split(
            flat.reshape(-1, self.dimensions),
            np.cumsum([self.side**2, self.context, self.side]),
        )


def _accumulate_nce_gradients(
    predicted: np.ndarray,
    embeddings: np.ndarray,
    targets: np.ndarray,
    noise: np.ndarray,
    grad_embeddings: np.ndarray,
) -> np.ndarray:
    """Accumulate the gradient for ``embeddings`` into ``grad_embeddings`` and return the gradient for ``predicted``.

    The noise distribution uses the same frequencies as the fixed bias term, so the two cancel in the log odds.
    """
    n_samples = noise.shape[1]
    positives = embeddings.take(targets, axis=0)
    negatives = embeddings.take(noise, axis=0)
    grouped_preds = predicted.reshape(len(noise), -1, predicted.shape[1])
    pos_weights = _sigmoid(
        math.log(n_samples) - np.einsum("nd,nd->n", predicted, positives)
    )[:, None]
    neg_weights = _sigmoid(
        grouped_preds @ negatives.transpose(0, 2, 1) - math.log(n_samples)
    )
    _scatter_add(grad_embeddings, targets, pos_weights * predicted)
    _scatter_add(
        grad_embeddings, noise, -(neg_weights.transpose(0, 2, 1) @ grouped_preds)
    )
    return pos_weights * positives - (neg_weights @ negatives).reshape(predicted.shape)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, accumulating duplicate indices. NumPy does this much faster on flat arrays."""
    flat_idx = np.arange(table.size).reshape(table.shape).take(rows, axis=0)
    np.add.at(table.reshape(-1), flat_idx.reshape(-1), values.reshape(-1))


def _log_softmax(
    predicted: np.ndarray,
    embeddings: np.ndarray,
    bias: np.ndarray,
    targets: np.ndarray | int,
) -> np.ndarray:
    logits = embeddings @ predicted.T
    logits += bias[:, None]
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(predicted))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))
