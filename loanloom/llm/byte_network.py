"""A small convolutional network that classifies fixed-length byte windows.

The network consists of a byte embedding, convolution filters of several widths, global max pooling, and a
softmax output layer. All filters share one weight matrix, with the narrower ones zero-padded, so the whole
convolution is a single matrix multiplication.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

FILTER_WIDTHS = (2, 3, 4)
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

_EMBEDDING_SIZE = 8
# Small enough for the filter activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 32

# Adam learning rate and decay rates for the first and second moment estimates.
_LEARNING_RATE = 0.02
_ADAM_BETAS = (0.9, 0.99)


class ByteNetwork(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> "ByteNetwork":
        mask = _filter_mask(filters_per_width)
        params = (
            rng.normal(0, 0.5, (256, _EMBEDDING_SIZE)),
            rng.normal(0, 1, mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            rng.normal(0, 0.1, (mask.shape[1], num_classes)),
            np.zeros(num_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            self._convolve(_extract_patches(windows[batch])).max(
                axis=0, out=pooled[batch]
            )
        return self._classify(np.maximum(pooled + self.filter_bias, 0))

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy. Only patches selected by max pooling contribute."""
        row_indices = np.arange(len(windows))
        patches = _extract_patches(windows)
        activations = self._convolve(patches)
        max_patches = patches[activations.argmax(axis=0), row_indices[:, None]]
        hidden = np.maximum(activations.max(axis=0) + self.filter_bias, 0)

        grad_logits = self._classify(hidden)
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T * (hidden > 0))[:, :, None]
        grad_filters = (
            (self.embedding[max_patches].reshape(*hidden.shape, -1) * grad_pooled)
            .sum(axis=0)
            .T
        )
        flat_indices = max_patches[..., None].astype(
            np.intp
        ) * _EMBEDDING_SIZE + np.arange(_EMBEDDING_SIZE)
        grad_embedding = np.bincount(
            flat_indices.ravel(),
            (grad_pooled * self.filters.T).ravel(),
            self.embedding.size,
        )
        return ByteNetwork(
            grad_embedding.reshape(self.embedding.shape),
            grad_filters * _filter_mask(len(self.filter_bias) // len(FILTER_WIDTHS)),
            grad_pooled.sum(axis=(0, 2)),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train in place on (windows, labels) batches using Adam, decaying the learning rate linearly to zero."""
        moments = [np.zeros((2, *param.shape)) for param in self]
        for step, (windows, labels) in zip(range(1, steps + 1), batches):
            for param, grad, (exp_avg, exp_avg_sq) in zip(
                self, self.gradient(windows, labels), moments
            ):
                exp_avg += (1 - _ADAM_BETAS[0]) * (grad - exp_avg)
                exp_avg_sq += (1 - _ADAM_BETAS[1]) * (grad**2 - exp_avg_sq)
                scale = np.sqrt(exp_avg_sq / (1 - _ADAM_BETAS[1] ** step)) + 1e-8
                param -= (
                    _LEARNING_RATE
                    * (1 - step / steps)
                    * exp_avg
                    / (1 - _ADAM_BETAS[0] ** step)
                    / scale
                )

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return sliding patches of ``MAX_FILTER_WIDTH`` bytes, indexed by (position, window) for fast pooling."""
    return sliding_window_view(windows, MAX_FILTER_WIDTH, axis=1).transpose(1, 0, 2)


def _filter_mask(filters_per_width: int) -> np.ndarray:
    return np.arange(MAX_FILTER_WIDTH).repeat(_EMBEDDING_SIZE)[:, None] < np.repeat(
        FILTER_WIDTHS, filters_per_width
    )
