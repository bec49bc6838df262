"""Token sampling and batched autoregressive decoding.

Outputs are flattened: the ``steps[0]`` values of the first context, then those of the second, etc.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from lexishard.model.blocks import iter_distinct_contexts
from lexishard.model.inference import score_targets
from lexishard.model.network import Network, softmax


def _apply_temperature(scores: np.ndarray, temperatures: np.ndarray) -> np.ndarray:
    """Convert each row, in place, to weights proportional to ``exp(score / temperature)``."""
    scores -= scores.max(axis=1, keepdims=True)
    with np.errstate(over="ignore"):
        scores /= temperatures[:, None]
    return np.exp(scores, out=scores)


def sample_inverse_cdf(
    scores: np.ndarray, temperatures: np.ndarray, draws: np.ndarray
) -> tuple:
    """Sample one id per row and return the ids with their probabilities.

    Selects the first id whose cumulative probability reaches the draw, or 0 if none does.
    """
    probs = _apply_temperature(scores, temperatures)
    probs /= probs.sum(axis=1, keepdims=True)
    ids = (probs.cumsum(axis=1) >= draws[:, None]).argmax(axis=1)
    return ids, probs[np.arange(len(ids)), ids]


def _searchsorted_rows(
    cumsums: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Find the first index at which each value's row reaches it, by vectorized binary search."""
    low = np.zeros_like(rows)
    high = np.full_like(rows, cumsums.shape[1] - 1)
    for _ in range(cumsums.shape[1].bit_length()):
        middle = (low + high) // 2
        is_below = cumsums[rows, middle] < values
        low = np.where(is_below, middle + 1, low)
        high = np.where(is_below, high, middle)
    return high


def _run_decode_loop(
    contexts: np.ndarray, steps: np.ndarray, select_ids: Callable
) -> np.ndarray:
    """Call ``select_ids(contexts, output_idx)`` per step and shift its ids into the contexts."""
    ends = steps.cumsum()
    output_idx = ends - steps
    output_ids = np.empty(steps.sum(), np.int64)
    while (active := output_idx < ends).any():
        contexts = contexts[active]
        output_idx = output_idx[active]
        ends = ends[active]
        output_ids[output_idx] = select_ids(contexts, output_idx)
        contexts = np.column_stack([contexts[:, 1:], output_ids[output_idx]])
        output_idx += 1
    return output_ids


def decode_greedy(network: Network, contexts: np.ndarray, steps: np.ndarray) -> tuple:
    """Return the most likely id at each step and its log probability."""
    log_probs = np.empty(steps.sum())

    def select_ids(active_contexts: np.ndarray, output_idx: np.ndarray) -> np.ndarray:
        ids, log_probs[output_idx], _ = score_targets(
            network, active_contexts, np.zeros_like(output_idx)
        )
        return ids

    return _run_decode_loop(contexts, steps, select_ids), log_probs


def decode_with_sampling(
    network: Network,
    contexts: np.ndarray,
    steps: np.ndarray,
    temperatures: np.ndarray,
    draws: np.ndarray,
    temper_probabilities: bool = False,
) -> np.ndarray:
    """At each step, sample the first id whose temperature-scaled CDF reaches the draw."""
    step_temperatures = np.repeat(temperatures, steps)

    def select_ids(active_contexts: np.ndarray, output_idx: np.ndarray) -> np.ndarray:
        ids = np.empty_like(output_idx)
        temperature = step_temperatures[output_idx]
        for distinct, rows, inverse in iter_distinct_contexts(
            np.column_stack([active_contexts, temperature])
        ):
            scores = network.scores(active_contexts[distinct])
            if temper_probabilities:
                scores = softmax(scores)
            cumsums = _apply_temperature(scores, temperature[distinct]).cumsum(
                axis=1, out=scores
            )
            thresholds = draws[output_idx[rows]] * cumsums[inverse, -1]
            ids[rows] = _searchsorted_rows(cumsums, inverse, thresholds)
        return ids

    return _run_decode_loop(contexts, steps, select_ids)
