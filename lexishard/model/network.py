"""Next-word prediction network: embeddings, one attention head, two ReLU layers and a softmax."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Every task holds a copy of the network, so its size is validated before it is built or loaded.
MAX_PARAMETERS = 50_000_000

# Left-pads contexts that are shorter than the window.
PAD_ID = -1

POSITION_BASE = 10_000.0
EMBEDDING_INIT_STD = 0.1
PROJECTIONS = ("query", "key", "value")

# Conservative bound on a score's floating-point error, relative to the magnitude of its terms.
ROUNDING_TOLERANCE = 1e-3

Tensors = dict[str, np.ndarray]


class InvalidModelError(ValueError):
    """Raised when a model is missing, too large, or inconsistent with its configuration."""


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters that determine the shape of every tensor."""

    vocab_size: int
    embedding_size: int
    window_size: int
    hidden_size: int = 128
    learned_attention: bool = False

    def __post_init__(self) -> None:
        if (
            min(
                self.vocab_size, self.embedding_size, self.window_size, self.hidden_size
            )
            < 1
        ):
            raise InvalidModelError(f"all sizes must be positive: {self}")
        if sum(map(math.prod, self.shapes.values())) > MAX_PARAMETERS:
            raise InvalidModelError(
                f"{self} has more than {MAX_PARAMETERS:,} parameters"
            )

    @property
    def trained_shapes(self) -> dict[str, tuple[int, int]]:
        """Shapes of the trainable tensors."""
        size = self.embedding_size
        hidden = self.hidden_size
        return {
            **dict.fromkeys(
                PROJECTIONS if self.learned_attention else (), (size, size)
            ),
            "dense1": (size * self.window_size, hidden),
            "bias1": (1, hidden),
            "dense2": (hidden, hidden),
            "bias2": (1, hidden),
            "dense3": (hidden, self.vocab_size),
            "bias3": (1, self.vocab_size),
        }

    @property
    def shapes(self) -> dict[str, tuple[int, int]]:
        """Shapes of all tensors. The embedding is randomly initialized and stays frozen."""
        return {
            "embedding": (self.vocab_size, self.embedding_size),
            **self.trained_shapes,
        }


class AttentionOutputs(NamedTuple):
    """Intermediate attention results and the ``features`` passed to the first dense layer."""

    embedded: np.ndarray
    projected: list[np.ndarray]
    attention: np.ndarray
    features: np.ndarray


class Activations(NamedTuple):
    """Forward pass results saved for the backward pass."""

    attended: AttentionOutputs
    masks: list[np.ndarray]
    layer_inputs: list[np.ndarray]
    used: np.ndarray
    scores: np.ndarray


class FactoredGradient(NamedTuple):
    """A tensor's gradient stored as two factors, which are much smaller than their product."""

    inputs: np.ndarray
    errors: np.ndarray

    def product(self, out: np.ndarray | None = None) -> np.ndarray:
        """Materialize the full gradient, with the same shape as its tensor."""
        return np.matmul(self.inputs.T, self.errors, out=out)


def positional_encoding(positions: np.ndarray, size: int) -> np.ndarray:
    """Return the sine (even dims) or cosine (odd dims) of ``position / 10000^(2 * dim / size)``."""
    dims = np.arange(size)
    angles = positions[..., None] / POSITION_BASE ** (2 * dims / size)
    return np.where(dims % 2 == 0, np.sin(angles), np.cos(angles))


def project_qkv(tensors: Tensors, embedded: np.ndarray) -> list[np.ndarray]:
    """Compute queries, keys and values. Without learned projections, all three equal the input."""
    rows = embedded.reshape(-1, embedded.shape[-1])
    return [
        (rows @ tensors[name]).reshape(embedded.shape) if name in tensors else embedded
        for name in PROJECTIONS
    ]


def softmax(scores: np.ndarray) -> np.ndarray:
    """Compute the softmax over the last axis."""
    probs = scores - scores.max(axis=-1, keepdims=True)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=-1, keepdims=True)
    return probs


class Network:
    """A model architecture and its weights. Contexts are integer matrices, one window per row."""

    def __init__(self, architecture: Architecture, tensors: Tensors):
        shapes = {name: tensor.shape for name, tensor in tensors.items()}
        if shapes != architecture.shapes:
            raise InvalidModelError(f"tensors {shapes} do not fit {architecture}")
        self.architecture = architecture
        self.tensors = tensors
        positions = np.arange(architecture.window_size)
        encodings = positional_encoding(positions, architecture.embedding_size)
        self._positions = encodings.astype(tensors["embedding"].dtype)

    @classmethod
    def draw(cls, architecture: Architecture, seed: int) -> Network:
        """Initialize a network with Xavier weights (Glorot and Bengio, 2010) and zero biases."""
        rng = np.random.default_rng(seed)
        tensors = {}
        for name, shape in architecture.shapes.items():
            if name == "embedding":
                std = EMBEDDING_INIT_STD
            else:
                std = 0.0 if name.startswith("bias") else math.sqrt(2 / sum(shape))
            tensors[name] = rng.normal(0.0, std, shape).astype(np.float32)
        return cls(architecture, tensors)

    def astype(self, dtype: type) -> Network:
        """Return a copy cast to ``dtype``, in row-major order so that selecting units is cheap."""
        tensors = {
            name: tensor.astype(dtype, "C") for name, tensor in self.tensors.items()
        }
        return Network(self.architecture, tensors)

    def with_units_in(self, order: np.ndarray) -> Network:
        """Return an equivalent network with the units of the second ReLU layer permuted."""
        permuted = {name: self.tensors[name][:, order] for name in ("dense2", "bias2")}
        permuted["dense3"] = self.tensors["dense3"][order]
        return Network(self.architecture, self.tensors | permuted)

    def features(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's attention output, flattened by position, then dimension."""
        return self.attend(contexts).features

    def scores(self, contexts: np.ndarray) -> np.ndarray:
        """Return the unnormalized score (logit) for each context and token id."""
        return self.forward(contexts).scores

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        """Return the highest-scoring id for each context. Ties resolve to the lowest id."""
        return self.best_ids(self.features(contexts))

    def best_ids(self, features: np.ndarray) -> np.ndarray:
        """Return the same result as :meth:`predict` from precomputed features.

        Each unit's activation range over the batch bounds how much an id's score can gain on the
        top id at the midpoint of all ranges. Ids that cannot reach it are pruned before scoring.
        If the first layer outputs zeros for all contexts, one is scored and its result repeated.
        """
        hidden1 = self.layer(1, features)
        bias = self.tensors["bias3"][0]
        hidden2 = self.layer(2, hidden1 if hidden1.max() else hidden1[:1])
        hidden, weights = self._output_factors(
            hidden2, find_active_units(np.add.reduce(hidden2))
        )
        if len(hidden) == 1:
            return _affine(hidden, weights, bias).argmax(axis=1).repeat(len(hidden1))
        low, high = hidden.min(axis=0), hidden.max(axis=0)
        mid_scores = (low + high) / 2 @ weights + bias
        top_id = mid_scores.argmax()
        weight_diffs = weights - weights[:, top_id, None]
        max_gain = ((high - low) / 2 + ROUNDING_TOLERANCE * high) @ np.abs(
            weight_diffs, out=weight_diffs
        )
        tolerance = ROUNDING_TOLERANCE * (
            high @ np.abs(weights[:, top_id]) + np.abs(bias).max()
        )
        candidates = np.flatnonzero(
            ~(mid_scores + max_gain < mid_scores[top_id] - tolerance)
        )
        if 2 * len(candidates) > len(bias):
            return _affine(hidden, weights, bias).argmax(axis=1)
        return candidates[
            _affine(hidden, weights.take(candidates, axis=1), bias[candidates]).argmax(
                axis=1
            )
        ]

    def forward(
        self, contexts: np.ndarray, dropout: Callable[[tuple], np.ndarray] | None = None
    ) -> Activations:
        """Run the forward pass. ``dropout`` samples a mask for the input of each ReLU layer."""
        attended = self.attend(contexts)
        hidden = attended.features
        masks = []
        layer_inputs = []
        for layer in (1, 2):
            if dropout:
                masks.append(dropout(hidden.shape))
                hidden = hidden * masks[-1]
            layer_inputs.append(hidden)
            hidden = self.layer(layer, hidden)
        active_units = find_active_units(hidden.sum(axis=0))
        scores = _affine(
            *self._output_factors(hidden, active_units), self.tensors["bias3"]
        )
        return Activations(
            attended, masks, [*layer_inputs, hidden], active_units, scores
        )

    def backward(
        self, activations: Activations, grad_scores: np.ndarray
    ) -> dict[str, FactoredGradient]:
        """Backpropagate ``grad_scores`` and return the gradient of every trainable tensor."""
        _, hidden1, hidden2 = activations.layer_inputs
        active_hidden, weights = self._output_factors(hidden2, activations.used)
        grad_active = grad_scores @ weights.T
        grad_hidden2 = np.zeros_like(hidden2)
        grad_active *= active_hidden > 0
        grad_hidden2[:, activations.used] = grad_active
        grad_hidden1 = (
            grad_active @ self.tensors["dense2"].take(activations.used, axis=1).T
        )
        if activations.masks:
            grad_hidden1 *= activations.masks[1]
        grad_hidden1 *= hidden1 > 0
        gradients = {}
        ones = np.ones_like(grad_scores[:, :1])
        for layer, grad_output in enumerate(
            (grad_hidden1, grad_hidden2, grad_scores), start=1
        ):
            gradients[f"dense{layer}"] = FactoredGradient(
                activations.layer_inputs[layer - 1], grad_output
            )
            gradients[f"bias{layer}"] = FactoredGradient(ones, grad_output)
        if self.architecture.learned_attention:
            grad_features = grad_hidden1 @ self.tensors["dense1"].T
            if activations.masks:
                grad_features *= activations.masks[0]
            gradients |= self.projection_gradients(activations.attended, grad_features)
        return gradients

    def layer(self, layer_no: int, inputs: np.ndarray) -> np.ndarray:
        """Compute the activations of the first or second ReLU layer."""
        outputs = _affine(
            inputs, self.tensors[f"dense{layer_no}"], self.tensors[f"bias{layer_no}"]
        )
        return np.maximum(outputs, 0, out=outputs)

    def _output_factors(self, hidden: np.ndarray, active_units: np.ndarray) -> tuple:
        """Select the activations and output-layer weights of the active units."""
        return hidden.take(active_units, axis=1), self.tensors["dense3"].take(
            active_units, axis=0
        )

    def attend(self, contexts: np.ndarray) -> AttentionOutputs:
        """Embed each context and apply self-attention."""
        token_mask = contexts != PAD_ID
        has_padding = not token_mask.all()
        encodings = (
            self._positions[token_mask.cumsum(axis=1) - 1]
            if has_padding
            else self._positions
        )
        embedded = self.tensors["embedding"].take(contexts, axis=0) + encodings
        query, key, value = projected = project_qkv(self.tensors, embedded)
        if self.architecture.window_size == 1:
            # A single position can only attend to itself.
            return AttentionOutputs(
                embedded, projected, token_mask[:, :, None], value[:, 0] * token_mask
            )
        logits = (
            query @ key.swapaxes(1, 2) / math.sqrt(self.architecture.embedding_size)
        )
        if has_padding:
            logits = np.where(
                token_mask[:, None, :], logits, np.finfo(logits.dtype).min / 2
            )
        # Fortran order makes the short last axis outermost, so NumPy vectorizes across contexts.
        attention = np.ascontiguousarray(softmax(np.asfortranarray(logits)))
        if has_padding:
            attention *= token_mask[:, :, None]
        features = (attention @ value).reshape(len(contexts), -1)
        return AttentionOutputs(embedded, projected, attention, features)

    def projection_gradients(
        self, attended: AttentionOutputs, grad_features: np.ndarray
    ) -> dict[str, FactoredGradient]:
        """Backpropagate ``grad_features`` to the query, key and value matrices."""
        size = self.architecture.embedding_size
        grad_output = grad_features.reshape(attended.embedded.shape)
        query, key, value = attended.projected
        grad_attention = grad_output @ value.swapaxes(1, 2)
        grad_attention -= (grad_attention * attended.attention).sum(
            axis=-1, keepdims=True
        )
        grad_logits = attended.attention * grad_attention / math.sqrt(size)
        grad_projections = (
            grad_logits @ key,
            grad_logits.swapaxes(1, 2) @ query,
            attended.attention.swapaxes(1, 2) @ grad_output,
        )
        return {
            name: FactoredGradient(
                attended.embedded.reshape(-1, size), grad.reshape(-1, size)
            )
            for name, grad in zip(PROJECTIONS, grad_projections)
        }


def _affine(inputs: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    outputs = inputs @ weights
    outputs += bias
    return outputs


def find_active_units(activation_sums: np.ndarray) -> np.ndarray:
    """Return the units whose activations, summed over all rows, are nonzero.

    Other units do not affect the output. If fewer than two are active, the first two units are
    included as well, because NumPy does not use BLAS to multiply narrower matrices.
    """
    (active,) = activation_sums.nonzero()
    return (
        active
        if len(active) > 1
        else np.array(sorted({*active.tolist(), *range(len(activation_sums))[:2]}))
    )
