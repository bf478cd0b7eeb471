"""A small convolutional network that classifies fixed-length byte windows (based on Kim, 2014).

Convolutions of several widths are followed by global max pooling and a softmax layer. With one-hot
bytes, a filter is one lookup table per position, so convolution reduces to summing lookups, and
gradients flow only to the bytes in the receptive field of each filter's maximum activation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Windows per prediction batch, small enough for the activations to fit in the CPU cache.
_PREDICTION_BATCH = 48
_TRAINING_BATCH = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteCNN:
    """Byte-level CNN with ``filters[position, byte, filter]`` per width, ``dense[filter, class]`` and ``bias[class]``."""

    filters: tuple[np.ndarray, ...]
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, num_classes: int, widths: Sequence[int], num_filters: int, seed: int = 0
    ) -> ByteCNN:
        """Initialise a network with small random weights and ``num_filters`` filters per width."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        kernels = tuple(init_weights(width, 256, num_filters) for width in widths)
        return cls(
            kernels,
            init_weights(len(widths) * num_filters, num_classes),
            np.zeros(num_classes, np.float32),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable parameters, in the same order as ``gradients``."""
        return [*self.filters, self.dense, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.dense)), self.dense.dtype)
        for start in range(0, len(windows), _PREDICTION_BATCH):
            batch = slice(start, start + _PREDICTION_BATCH)
            inputs = np.ascontiguousarray(windows[batch].T, np.intp)
            pooled[batch] = np.hstack(
                [_convolve(kernel, inputs).max(axis=0) for kernel in self.filters]
            )
        return self._softmax(pooled)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each of the ``parameters``."""
        inputs = np.ascontiguousarray(windows.T, np.intp)
        activations = [_convolve(kernel, inputs) for kernel in self.filters]
        pooled = np.hstack([activation.max(axis=0) for activation in activations])
        d_logits = self._softmax(pooled)
        d_logits[np.arange(len(windows)), labels] -= 1
        d_logits /= len(windows)

        d_kernels = []
        for kernel, activation, d_pooled in zip(
            self.filters,
            activations,
            np.hsplit(d_logits @ self.dense.T, len(self.filters)),
        ):
            width, _, num_filters = kernel.shape
            positions = np.arange(width)[:, None, None]
            argmax_bytes = inputs[
                activation.argmax(axis=0) + positions, np.arange(len(windows))[:, None]
            ]
            flat_idx = (positions * 256 + argmax_bytes) * num_filters + np.arange(
                num_filters
            )
            d_kernels.append(
                np.bincount(
                    flat_idx.ravel(), np.tile(d_pooled.ravel(), width), kernel.size
                ).reshape(kernel.shape)
            )
        return [*d_kernels, pooled.T @ d_logits, d_logits.sum(axis=0)]

    def train(
        self, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int = 0
    ) -> None:
        """Train in place with ``steps`` Adam updates on random mini-batches and linear learning rate decay."""
        rng = np.random.default_rng(seed)
        first_moments = [np.zeros_like(weights) for weights in self.parameters]
        second_moments = [np.zeros_like(weights) for weights in self.parameters]
        for step in range(1, steps + 1):
            batch = rng.integers(len(windows), size=_TRAINING_BATCH)
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = self.gradients(windows[batch], labels[batch])
            for weights, gradient, first_moment, second_moment in zip(
                self.parameters, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(kernel: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Convolve ``inputs[position, window]`` with filters of one width to get ``activations[position, window, filter]``."""
    output_length = len(inputs) - len(kernel) + 1
    activations = kernel[0].take(inputs[:output_length], axis=0)
    for position in range(1, len(kernel)):
        activations += kernel[position].take(
            inputs[position : position + output_length], axis=0
        )
    return activations
