"""A small byte-level CNN with filters of several widths, max pooling and softmax.

The input is one-hot encoded, so convolution reduces to a sum of table lookups, one per byte in the
receptive field. Windows are stored as matrix columns, so pooling is a reduction over whole rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)

# Adjacent windows overlap so that every filter-width byte n-gram is fully contained in a window.
STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1

_PADDING = 256
_FILTERS_PER_WIDTH = 16
_BATCH_WINDOWS = 64
_MIN_CROP_BYTES = 6
_LEARNING_RATE = 0.02


def extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return one column of bytes per window, padded past the end of its text."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < stops, data.take(positions, mode="clip"), np.int64(_PADDING)
    )


@dataclass(frozen=True)
class ByteCnn:
    """A CNN classifier. ``filters`` has one array per width, indexed by offset, byte and filter."""

    filters: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> "ByteCnn":
        """Initialize a network with small random weights."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        filters = [
            init_weights(width, _PADDING + 1, _FILTERS_PER_WIDTH)
            for width in FILTER_WIDTHS
        ]
        return cls(
            filters,
            init_weights(len(filters) * _FILTERS_PER_WIDTH, n_classes),
            init_weights(n_classes),
        )

    @classmethod
    def train(
        cls, windows: np.ndarray, labels: np.ndarray, steps: int, seed: int
    ) -> "ByteCnn":
        """Minimize cross-entropy with Adam, using class-balanced sampling. Labels are 0-based.

        Half of the windows in each batch are cropped so that the model also handles short texts.
        """
        rng = np.random.default_rng(seed)
        class_counts = np.bincount(labels)
        network = cls.untrained(len(class_counts), rng)
        moments = [
            np.zeros((2, *parameter.shape), np.float32)
            for parameter in network.parameters
        ]
        sample_probs = 1 / (class_counts[labels] * len(class_counts))
        batches = rng.choice(len(labels), (steps, _BATCH_WINDOWS), p=sample_probs)
        for step, batch_indices in enumerate(batches, 1):
            lengths = rng.integers(_MIN_CROP_BYTES, WINDOW_BYTES // 2, _BATCH_WINDOWS)
            lengths[::2] = WINDOW_BYTES
            crop_mask = np.arange(WINDOW_BYTES)[:, None] < lengths
            batch = np.where(crop_mask, windows[:, batch_indices], _PADDING)
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            learning_rate *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            gradients = network.gradients(batch, labels[batch_indices])
            for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
                network.parameters, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                parameter -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        return network

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable parameters."""
        return [*self.filters, self.weights, self.biases]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities, one row per window."""
        return self._softmax(
            np.hstack(
                [feature_map.max(axis=0) for feature_map in self._responses(windows)]
            )
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of ``parameters``."""
        feature_maps = list(self._responses(windows))
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        sample_indices = np.arange(len(labels))
        logit_grads = self._softmax(pooled)
        logit_grads[sample_indices, labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(
            (logit_grads @ self.weights.T) * (pooled > 0), len(feature_maps)
        )
        filter_grads = [np.zeros_like(table) for table in self.filters]
        for filter_grad, feature_map, pooled_grad in zip(
            filter_grads, feature_maps, pooled_grads
        ):
            # Max pooling propagates the gradient only to the bytes at each filter's argmax.
            max_positions = feature_map.argmax(axis=0)
            for offset, table in enumerate(filter_grad):
                input_bytes = windows[max_positions + offset, sample_indices[:, None]]
                np.add.at(
                    table, (input_bytes, np.arange(_FILTERS_PER_WIDTH)), pooled_grad
                )
        return [
            *filter_grads,
            np.maximum(pooled, 0).T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for tables in self.filters:
            n_positions = len(windows) - len(tables) + 1
            feature_map = tables[0].take(windows[:n_positions], axis=0)
            for offset in range(1, len(tables)):
                feature_map += tables[offset].take(
                    windows[offset : offset + n_positions], axis=0
                )
            yield feature_map

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this keeps the summation order independent of the batch size.
        logits = (np.maximum(pooled, 0)[:, :, None] * self.weights).sum(
            axis=1
        ) + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
