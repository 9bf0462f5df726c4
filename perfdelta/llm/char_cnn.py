"""A small character-level CNN in NumPy that classifies a string using its content and surrounding context.

Characters are embedded jointly with their segment (before, within or after the string). The embedding feeds
one convolution with ReLU, max and mean pooling per segment, a dense layer and a single output logit.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BEFORE, WITHIN, AFTER = 24, 64, 12
"""Length of each input segment, in characters. Longer strings are split across multiple inputs."""

EMBEDDING, KERNEL, FILTERS, HIDDEN = 12, 5, 32, 32

_SEGMENT_SLICES = [
    slice(*bounds)
    for bounds in pairwise(accumulate((BEFORE, WITHIN, AFTER), initial=0))
]
_ALPHABET_SIZE = 129
_SEGMENT_OFFSETS = np.repeat(
    np.arange(len(_SEGMENT_SLICES)) * _ALPHABET_SIZE, (BEFORE, WITHIN, AFTER)
)
_PAD_CHAR = "\0"
_TRAINING_BATCH, _SCORING_BATCH = 64, 512
_LEARNING_RATE = 0.01
_MOMENTUM = 0.9
_SMOOTHING = 0.99


class _ForwardPass(NamedTuple):
    windows: np.ndarray
    filtered: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


def encode_inputs(
    examples: Sequence[tuple[str, str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode (before, string, after) examples, returning the model inputs and each input's example index.

    All non-ASCII characters map to a single symbol.
    """
    rows, example_indices = [], []
    for i, (before, string, after) in enumerate(examples):
        left = before[-BEFORE:].rjust(BEFORE, _PAD_CHAR)
        right = after[:AFTER].ljust(AFTER, _PAD_CHAR)
        last_start = max(len(string) - WITHIN, 0)
        for start in [*range(0, last_start, WITHIN // 2), last_start]:
            rows.append(
                left + string[start : start + WITHIN].ljust(WITHIN, _PAD_CHAR) + right
            )
            example_indices.append(i)
    code_points = np.frombuffer("".join(rows).encode("utf-32-le"), np.uint32).reshape(
        -1, len(_SEGMENT_OFFSETS)
    )
    return (np.minimum(code_points, _ALPHABET_SIZE - 1) + _SEGMENT_OFFSETS).astype(
        np.int16
    ), np.array(example_indices, np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass
class CharCnn:
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharCnn":
        pooled_dim = 2 * len(_SEGMENT_SLICES) * FILTERS
        layer_shapes = {
            "filters": (KERNEL * EMBEDDING, FILTERS),
            "dense": (pooled_dim, HIDDEN),
            "out": (HIDDEN, 1),
        }
        weights = {
            "embedding": rng.normal(
                0, 0.1, (len(_SEGMENT_SLICES) * _ALPHABET_SIZE, EMBEDDING)
            )
        }
        for name, (fan_in, fan_out) in layer_shapes.items():
            weights[name] = rng.normal(0, np.sqrt(2 / fan_in), (fan_in, fan_out))
            weights[f"{name}_bias"] = np.zeros(fan_out)
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, steps: int = 600, seed: int = 0
    ) -> "CharCnn":
        """Minimize cross-entropy with Adam on random mini-batches, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        first_moments = dict.fromkeys(model.weights, 0.0)
        second_moments = dict.fromkeys(model.weights, 0.0)
        for step in range(1, steps + 1 if len(inputs) else 0):
            batch_indices = rng.integers(len(inputs), size=_TRAINING_BATCH)
            step_size = (
                _LEARNING_RATE
                * (1 - step / steps)
                * (1 - _SMOOTHING**step) ** 0.5
                / (1 - _MOMENTUM**step)
            )
            for name, grad in model.gradients(
                inputs[batch_indices], labels[batch_indices]
            ).items():
                first_moments[name] = (
                    _MOMENTUM * first_moments[name] + (1 - _MOMENTUM) * grad
                )
                second_moments[name] = (
                    _SMOOTHING * second_moments[name] + (1 - _SMOOTHING) * grad**2
                )
                model.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )
        return model

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        batches = np.split(inputs, range(_SCORING_BATCH, len(inputs), _SCORING_BATCH))
        return np.concatenate([self._forward(batch).logits for batch in batches])

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        weights = self.weights
        activations = self._forward(inputs)
        grads = {}

        def backprop_linear(
            layer: str, layer_input: np.ndarray, grad_output: np.ndarray
        ) -> np.ndarray:
            grads[layer], grads[f"{layer}_bias"] = (
                layer_input.T @ grad_output,
                grad_output.sum(axis=0),
            )
            return grad_output @ weights[layer].T

        grad_logits = ((sigmoid(activations.logits) - labels) / len(inputs)).astype(
            activations.logits.dtype
        )[:, None]
        grad_hidden = backprop_linear("out", activations.hidden, grad_logits) * (
            activations.hidden > 0
        )
        grad_pooled = backprop_linear("dense", activations.pooled, grad_hidden).reshape(
            len(inputs), len(_SEGMENT_SLICES), 2, 1, FILTERS
        )
        grad_conv = np.empty_like(activations.filtered)
        for i, segment in enumerate(_SEGMENT_SLICES):
            length = segment.stop - segment.start
            is_argmax = np.arange(length)[:, None] == activations.filtered[
                :, segment
            ].argmax(axis=1, keepdims=True)
            grad_conv[:, segment] = (
                is_argmax * grad_pooled[:, i, 0] + grad_pooled[:, i, 1] / length
            )
        grad_conv *= activations.filtered > 0
        grad_windows = backprop_linear(
            "filters", activations.windows, grad_conv.reshape(-1, FILTERS)
        )
        grad_windows = grad_windows.reshape(*inputs.shape, KERNEL, EMBEDDING)
        padded = _pad_inputs(inputs)
        grad_embedded = np.zeros((*padded.shape, EMBEDDING), grad_windows.dtype)
        for offset in range(KERNEL):
            grad_embedded[:, offset : offset + inputs.shape[1]] += grad_windows[
                :, :, offset
            ]
        grads_by_dim = grad_embedded.reshape(-1, EMBEDDING).T
        grad_sums = [
            np.bincount(padded.ravel(), dim_grads, len(weights["embedding"]))
            for dim_grads in grads_by_dim
        ]
        return grads | {"embedding": np.column_stack(grad_sums)}

    def _forward(self, inputs: np.ndarray) -> _ForwardPass:
        def apply_linear(layer: str, layer_input: np.ndarray) -> np.ndarray:
            return layer_input @ self.weights[layer] + self.weights[f"{layer}_bias"]

        char_windows = sliding_window_view(_pad_inputs(inputs), KERNEL, axis=1)
        windows = (
            self.weights["embedding"]
            .take(char_windows, axis=0)
            .reshape(-1, KERNEL * EMBEDDING)
        )
        conv = np.maximum(apply_linear("filters", windows), 0).reshape(
            *inputs.shape, FILTERS
        )
        pooled = np.hstack(
            [
                pool(conv[:, segment], axis=1)
                for segment in _SEGMENT_SLICES
                for pool in (np.max, np.mean)
            ]
        )
        hidden = np.maximum(apply_linear("dense", pooled), 0)
        return _ForwardPass(
            windows, conv, pooled, hidden, apply_linear("out", hidden)[:, 0]
        )


def _pad_inputs(inputs: np.ndarray) -> np.ndarray:
    return np.pad(inputs, ((0, 0), (KERNEL // 2, KERNEL // 2)))
