"""Batched predictions, metrics and gradients for a network with fixed weights."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np

from lexishard.model.blocks import CONTEXTS_PER_PASS, iter_distinct_contexts
from lexishard.model.network import (
    FactoredGradient,
    Network,
    Tensors,
    positional_encoding,
    project_qkv,
    softmax,
)

# Limit on the number of attention weights in memory at once, regardless of text length.
MAX_ATTENTION_CELLS = 1 << 18

# Targets per pass, chosen so that their activations and weights fit in the CPU cache.
TARGETS_PER_PASS = 256


def score_targets(network: Network, contexts: np.ndarray, targets: np.ndarray) -> tuple:
    """Return each row's prediction, its log probability and the target's log probability.

    Ties resolve to the lowest id.
    """
    predictions = np.empty(len(contexts), np.int64)
    prediction_log_probs, target_log_probs = np.empty((2, len(contexts)))
    for distinct, rows, inverse in iter_distinct_contexts(contexts):
        scores = network.scores(contexts[distinct])
        best_ids = scores.argmax(axis=1, keepdims=True)
        scores -= np.take_along_axis(scores, best_ids, axis=1)
        target_scores = scores[inverse, targets[rows]]
        log_sum_exp = np.log(np.exp(scores, out=scores).sum(axis=1))[inverse]
        predictions[rows] = best_ids[inverse, 0]
        prediction_log_probs[rows] = -log_sum_exp
        target_log_probs[rows] = target_scores - log_sum_exp
    return predictions, prediction_log_probs, target_log_probs


def make_target_scorer(network: Network) -> Callable[[np.ndarray, np.ndarray], tuple]:
    """Return a callable equivalent to :func:`score_targets` for reuse across batches."""
    if network.architecture.window_size == 1:
        return _CachedWordScorer(network)
    return partial(score_targets, network)


class _CachedWordScorer:
    """Scorer for single-word contexts that caches each word's forward pass across batches.

    It stores a word's last hidden activations instead of its scores, so the cache takes as much
    memory as the output layer. The last row is reserved for ``PAD_ID``.
    """

    def __init__(self, network: Network):
        num_rows = network.architecture.vocab_size + 1
        self._network = network
        self._weights = np.ascontiguousarray(network.tensors["dense3"].T)
        self._signals = np.empty((num_rows, network.architecture.hidden_size))
        self._best = np.full(num_rows, -1)
        self._best_scores, self._log_totals = np.empty((2, num_rows))

    def __call__(self, contexts: np.ndarray, targets: np.ndarray) -> tuple:
        word_ids = contexts[:, 0]
        uncached_ids = np.unique(word_ids[self._best[word_ids] < 0])
        for start in range(0, len(uncached_ids), CONTEXTS_PER_PASS):
            self._remember(uncached_ids[start : start + CONTEXTS_PER_PASS])
        scores = self._network.tensors["bias3"][0, targets].astype(np.float64)
        for start in range(0, len(word_ids), TARGETS_PER_PASS):
            chunk = slice(start, start + TARGETS_PER_PASS)
            hidden = self._signals[word_ids[chunk]]
            weights = self._weights[targets[chunk]]
            scores[chunk] += np.einsum("ij,ij->i", hidden, weights)
        predictions = self._best[word_ids]
        log_sum_exp = self._log_totals[word_ids]
        shifted_scores = np.where(
            targets == predictions, 0, scores - self._best_scores[word_ids]
        )
        return predictions, -log_sum_exp, np.minimum(shifted_scores, 0) - log_sum_exp

    def _remember(self, word_ids: np.ndarray) -> None:
        activations = self._network.forward(word_ids[:, None])
        scores = activations.scores
        self._signals[word_ids] = activations.layer_inputs[-1]
        self._best[word_ids], self._best_scores[word_ids] = scores.argmax(
            axis=1
        ), scores.max(axis=1)
        scores -= self._best_scores[word_ids, None]
        self._log_totals[word_ids] = np.log(np.exp(scores, out=scores).sum(axis=1))


def predict_top_k(
    network: Network, contexts: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids per context, lower ids first on ties, and their probabilities."""
    ids = np.empty((len(contexts), k), np.int64)
    top_probs = np.empty(ids.shape)
    for distinct, rows, inverse in iter_distinct_contexts(contexts):
        scores = network.scores(contexts[distinct])
        probs = softmax(scores)
        for rank in range(k):
            best_idx = np.arange(len(scores)), scores.argmax(axis=1)
            ids[rows, rank], top_probs[rows, rank] = (
                best_idx[1][inverse],
                probs[best_idx][inverse],
            )
            scores[best_idx] = -np.inf
    return ids, top_probs


def compute_diversity_metrics(
    network: Network,
    contexts: np.ndarray,
    temperatures: Sequence[float],
    tracked_ids: np.ndarray,
) -> np.ndarray:
    """Compute entropy, top-1 probability and the probability mass of ``tracked_ids``.

    The result is indexed by metric, context and temperature.
    """
    metrics = np.empty((3, len(contexts), len(temperatures)))
    for distinct, rows, inverse in iter_distinct_contexts(contexts):
        scores = network.scores(contexts[distinct])
        scores -= scores.max(axis=1, keepdims=True)
        for column, temperature in enumerate(temperatures):
            weights = np.exp(scores / temperature)
            totals = weights.sum(axis=1)
            entropy = np.log(totals) - (weights * scores).sum(axis=1) / (
                temperature * totals
            )
            chunk_metrics = np.stack(
                [entropy, 1 / totals, weights[:, tracked_ids].sum(axis=1) / totals]
            )
            metrics[:, rows, column] = chunk_metrics[:, inverse]
    return metrics


def loss_gradients(
    network: Network, contexts: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> Iterator[dict[str, FactoredGradient]]:
    """Yield partial gradients that sum to the gradient of the total loss, weighted by ``counts``."""
    for distinct, rows, inverse in iter_distinct_contexts(contexts):
        activations = network.forward(contexts[distinct])
        grad_scores = (
            softmax(activations.scores) * np.bincount(inverse, counts[rows])[:, None]
        )
        np.subtract.at(grad_scores, (inverse, targets[rows]), counts[rows])
        yield network.backward(activations, grad_scores)


def compute_span_attention(
    tensors: Tensors, ids: np.ndarray, start: int, end: int
) -> tuple:
    """Attend from a span of positions over the full text; return outputs and diagonal weights."""
    size = tensors["embedding"].shape[1]
    embedded = tensors["embedding"][ids] + positional_encoding(
        np.arange(len(ids)), size
    )
    query, key, value = project_qkv(tensors, embedded)
    outputs, diagonal_weights = [], []
    stride = max(1, MAX_ATTENTION_CELLS // len(ids))
    for chunk_start in range(start, end, stride):
        weights = softmax(
            query[chunk_start : min(chunk_start + stride, end)]
            / math.sqrt(size)
            @ key.T
        )
        outputs.append(weights @ value)
        diagonal_weights.append(weights.diagonal(chunk_start).copy())
    return np.concatenate(outputs), np.concatenate(diagonal_weights)
