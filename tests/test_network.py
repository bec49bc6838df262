"""Unit tests for the numerical code that runs on executors. No Spark session is needed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from lexishard.model import blocks, inference
from lexishard.model.network import (
    PAD_ID,
    Architecture,
    InvalidModelError,
    Network,
    softmax,
)
from tests.by_hand import ReferenceModel

CONTEXTS = np.array([[0, 1, 2], [3, 3, 6], [0, 1, 2], [5, 4, 0], [0, 1, 2]])
TARGETS = np.array([3, 1, 4, 4, 3])


def make_small_network(learned_attention=False):
    architecture = Architecture(7, 4, 3, 5, learned_attention)
    rng = np.random.default_rng(1)
    tensors = {
        name: rng.normal(0, 0.7, shape) for name, shape in architecture.shapes.items()
    }
    return Network(architecture, tensors).astype(np.float32).astype(np.float64)


def fixed_dropout(shape):
    return 2.0 * (np.random.default_rng(shape).random(shape) < 0.5)


def mean_loss(network, dropout=None):
    probs = softmax(network.forward(CONTEXTS, dropout).scores)
    return -np.log(probs[np.arange(len(TARGETS)), TARGETS]).mean()


def numeric_gradients(network, dropout=None):
    shapes = network.architecture.trained_shapes
    gradients = {name: np.empty(shape) for name, shape in shapes.items()}
    for name, gradient in gradients.items():
        for index in np.ndindex(gradient.shape):
            plus = network.astype(np.float64)
            minus = network.astype(np.float64)
            plus.tensors[name][index] += 1e-6
            minus.tensors[name][index] -= 1e-6
            gradient[index] = (
                mean_loss(plus, dropout) - mean_loss(minus, dropout)
            ) / 2e-6
    return gradients


@pytest.mark.parametrize("learned_attention", [False, True])
@pytest.mark.parametrize("context", [[2], [2, 0], [6, 2, 0]])
def test_scores_match_reference_for_full_and_padded_contexts(
    learned_attention, context
):
    network = make_small_network(learned_attention)
    padded = np.array([[PAD_ID] * (3 - len(context)) + context])
    expected = ReferenceModel(network.tensors).scores(tuple(context))
    np.testing.assert_allclose(network.scores(padded)[0], expected)


@pytest.mark.parametrize("learned_attention", [False, True])
@pytest.mark.parametrize("dropout", [None, fixed_dropout])
def test_gradients_match_finite_differences(learned_attention, dropout):
    network = make_small_network(learned_attention)
    outputs = network.forward(CONTEXTS, dropout)
    actual = network.backward(
        outputs, (softmax(outputs.scores) - np.eye(7)[TARGETS]) / len(TARGETS)
    )
    expected = numeric_gradients(network, dropout)
    assert actual.keys() == expected.keys()
    for name, gradient in expected.items():
        assert np.abs(gradient).max() > 1e-4
        np.testing.assert_allclose(
            actual[name].product(), gradient, atol=1e-7, err_msg=name
        )


def reference_adam(network, batches, keep_prob, seed):
    """Run standard Adam with dropout in float64 and return the losses and trained network."""
    network, rng, losses = network.astype(np.float64), np.random.default_rng(seed), []
    first_moment, second_moment = (
        dict.fromkeys(network.tensors, 0.0) for _ in range(2)
    )

    def dropout(shape):
        return (rng.random(shape, np.float32) < keep_prob) / keep_prob

    for t, (contexts, targets) in enumerate(batches, start=1):
        outputs = network.forward(contexts, dropout)
        target_idx = (np.arange(len(targets)), targets)
        errors = softmax(outputs.scores)
        losses.append(-np.log(errors[target_idx]).mean())
        errors[target_idx] -= 1
        for name, factors in network.backward(outputs, errors / len(targets)).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * factors.product()
            second_moment[name] = (
                0.999 * second_moment[name] + 0.001 * factors.product() ** 2
            )
            scale = np.sqrt(second_moment[name] / (1 - 0.999**t)) + 1e-8
            network.tensors[name] -= 0.01 * first_moment[name] / (1 - 0.9**t) / scale
    return losses, network


def assert_matches_reference_adam(trainer, steps, network, batches, keep_prob):
    losses, trained = reference_adam(network, batches, keep_prob, (0,))
    assert [step.loss for step in steps] == pytest.approx(losses, abs=1e-4)
    for name, tensor in trainer.network.tensors.items():
        np.testing.assert_allclose(
            tensor, trained.tensors[name], atol=1e-4, err_msg=name
        )


def record_call_shapes(monkeypatch, name):
    """Spy on a NumPy function and return a list that records the input shape of each call."""
    shapes, original = [], getattr(np, name)
    monkeypatch.setattr(
        np,
        name,
        lambda values, **kwargs: shapes.append(values.shape)
        or original(values, **kwargs),
    )
    return shapes


def test_predict_short_circuits_when_first_layer_is_inactive_for_all_contexts(
    monkeypatch,
):
    network = make_small_network()
    network.tensors["bias1"][:] = -1000
    expected = network.scores(CONTEXTS).argmax(axis=1)
    abs_calls = record_call_shapes(monkeypatch, "abs")
    assert network.predict(CONTEXTS).tolist() == expected.tolist()
    assert not abs_calls


def test_network_is_initialized_with_xavier_weights_and_zero_biases():
    tensors = Network.draw(Architecture(3000, 32, 1), seed=42).tensors
    assert (
        sum(tensor.size for name, tensor in tensors.items() if name != "embedding")
        == 407_736
    )
    assert tensors["embedding"].std() == pytest.approx(0.1, rel=0.02)
    assert tensors["dense3"].std() == pytest.approx(np.sqrt(2 / 3128), rel=0.02)
    assert not tensors["bias3"].any()


def test_ties_are_broken_by_lowest_token_id():
    network = make_small_network()
    network.tensors["dense3"][:] = 0
    network.tensors["bias3"][:] = [0, 1, 2, 0, 2, 1, 2]
    assert set(inference.score_targets(network, CONTEXTS, TARGETS)[0]) == {2}
    assert (
        inference.predict_top_k(network, CONTEXTS, 5)[0].tolist()
        == [[2, 4, 6, 1, 5]] * 5
    )


def test_weights_of_inactive_units_are_not_read():
    network = make_small_network(learned_attention=True)
    network.tensors["bias2"][:] = [100, 100, -1000, 100, 100]
    expected = network.scores(CONTEXTS)
    network.tensors["dense3"][2] = np.nan
    outputs = network.forward(CONTEXTS)
    np.testing.assert_array_equal(outputs.scores, expected)
    gradients = network.backward(outputs, softmax(outputs.scores) - np.eye(7)[TARGETS])
    assert all(np.isfinite(gradient.product()).all() for gradient in gradients.values())


@pytest.mark.parametrize("spread", [0, 0.1, 1, 100])
def test_predictions_match_argmax_of_scores(spread):
    rng = np.random.default_rng(0)
    network = Network.draw(Architecture(400, 8, 2, 16), seed=0).astype(np.float64)
    network.tensors["embedding"] *= 30
    network.tensors["bias3"][:] = rng.normal(0, spread, 400)
    contexts = rng.integers(0, 400, (300, 2))
    assert (network.predict(contexts) == network.scores(contexts).argmax(axis=1)).all()
    network.tensors["dense3"][:] = 0
    network.tensors["bias3"][0, [7, 300]] = 1000
    assert set(network.predict(contexts)) == {7}


def test_rejects_network_too_large_to_broadcast():
    with pytest.raises(InvalidModelError, match="parameters"):
        Architecture(10_000_000, 32, 1)


def test_to_contexts_truncates_pads_and_replaces_out_of_range_ids():
    token_ids = pa.array([[9], [], [1], [1, -5], [1, 2, 3, 7]])[1:]
    contexts = blocks.to_contexts(token_ids, make_small_network().architecture)
    assert contexts.tolist() == [
        [PAD_ID, PAD_ID, PAD_ID],
        [PAD_ID, PAD_ID, 1],
        [PAD_ID, 1, 0],
        [2, 3, 0],
    ]
    assert not make_small_network().features(contexts)[0].any()


@for_all(st.lists(st.lists(st.integers(0, 9), max_size=9)), st.integers(1, 6))
def test_rebatch_preserves_row_order(chunks, size):
    batches = [pa.record_batch({"n": pa.array(chunk, pa.int64())}) for chunk in chunks]
    values = sum(chunks, [])
    expected = [values[start : start + size] for start in range(0, len(values), size)]
    assert [
        batch["n"].to_pylist() for batch in blocks.rebatch(batches, size)
    ] == expected
