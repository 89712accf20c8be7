"""A small convolutional classifier for byte windows, implemented in NumPy (based on Kim, 2014).

The network consists of a byte embedding, convolution filters of several widths, max-over-time
pooling and a softmax output layer.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Pads a window past the end of its text. This byte never occurs in UTF-8.
PADDING = 0xFF
_WINDOW_BATCH_SIZE = 32
_TRAINABLE_PARAMS = ("embedding", "filters", "filter_bias", "output", "output_bias")


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN and its weights.

    Filters are padded to the maximum width and stored as columns of one matrix, so a single matrix
    multiplication applies them all. The ``in_width`` mask keeps the padded weights at 0.
    """

    embedding: np.ndarray
    filters: np.ndarray
    in_width: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls,
        num_classes: int,
        widths: Sequence[int],
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> Self:
        """Create a randomly initialized network with one filter per entry in ``widths``."""
        fan_in = embedding_dim * np.array(widths)
        width_mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = (
            rng.normal(size=(256, embedding_dim)),
            rng.normal(size=width_mask.shape) * width_mask / np.sqrt(fan_in),
            width_mask,
            np.zeros(len(widths)),
            rng.normal(size=(len(widths), num_classes)) / len(widths),
            np.zeros(num_classes),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def width(self) -> int:
        """The maximum filter width, in bytes."""
        return len(self.filters) // self.embedding.shape[1]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of a byte matrix."""
        windows = self._padded(windows)
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[batch] = self._responses(windows[batch]).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients, which flow only through each filter's argmax."""
        windows = self._padded(windows)
        feature_maps = self._responses(windows)
        max_positions = feature_maps.argmax(axis=0)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)

        patch_indices = max_positions[:, :, None] + np.arange(self.width)
        patch_bytes = np.take_along_axis(windows[:, None, :], patch_indices, axis=2)
        patches = self.embedding[patch_bytes].reshape(*max_positions.shape, -1)
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            patch_bytes.size, -1
        )
        grad_embed = [
            np.bincount(patch_bytes.ravel(), column, 256) for column in grad_patches.T
        ]
        return {
            "embedding": np.column_stack(grad_embed),
            "filters": np.einsum("wfi,wf->if", patches, grad_pooled) * self.in_width,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def train(
        self,
        next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        steps: int,
        lr: float,
    ) -> None:
        """Update the weights in place with Adam, decaying the learning rate linearly toward 0."""
        exp_avg = dict.fromkeys(_TRAINABLE_PARAMS, 0.0)
        exp_avg_sq = dict.fromkeys(_TRAINABLE_PARAMS, 0.0)
        for step in range(1, steps + 1):
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*next_batch()).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                getattr(self, name)[...] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )

    def _padded(self, windows: np.ndarray) -> np.ndarray:
        """Right-pad the windows so that the filters can start at every byte."""
        return np.pad(windows, ((0, 0), (0, self.width - 1)), constant_values=PADDING)

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, with shape (positions, windows, filters)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)
        return patches[:, :: self.embedding.shape[1]].swapaxes(0, 1) @ self.filters

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
