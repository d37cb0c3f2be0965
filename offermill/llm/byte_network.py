"""A convolutional classifier for fixed-length byte windows.

Filters of several widths are convolved over one-hot encoded bytes and max-pooled. A softmax layer
maps the pooled activations to class probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from offermill.llm.adam import minimise
from offermill.llm.texts import utf8_bytes

# Sized so that a batch's activations fit in the CPU cache.
_WINDOWS_PER_BATCH = 512
_TRAIN_BATCH_SIZE = 128
_TRUNCATED_FRACTION = 0.25
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters."""

    widths: Sequence[int] = (2, 3, 4)
    filters_per_width: int = 16
    window_bytes: int = 64
    steps: int = 400
    seed: int = 0


@dataclass
class ByteNetwork:
    """Byte-level CNN. ``filters[offset, byte, filter]`` is zero beyond each filter's width."""

    filters: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray
    window_bytes: int

    @classmethod
    def train(
        cls, texts: pa.StringArray, labels: np.ndarray, settings: NetworkSettings
    ) -> "ByteNetwork":
        """Minimize cross-entropy on random windows of non-empty texts. Labels are zero-based.

        Classes are sampled in proportion to the square root of their size, so a rare, noisy label
        does not get equal weight. Some windows are truncated to simulate the end of a text.
        """
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        width_mask = (np.arange(widths.max())[:, None] < widths)[:, None, :]
        class_sizes = np.bincount(labels)
        network = cls(
            0.05
            * rng.standard_normal((widths.max(), 256, len(widths)), "f")
            * width_mask,
            0.1 * rng.standard_normal((len(widths), len(class_sizes)), "f"),
            np.zeros(len(class_sizes), "f"),
            settings.window_bytes,
        )
        content, offsets = network._content(texts)
        sample_probs = class_sizes[labels] ** -0.5 / np.sqrt(class_sizes).sum()

        def compute_batch_gradients() -> list[np.ndarray]:
            indices = rng.choice(len(labels), _TRAIN_BATCH_SIZE, p=sample_probs)
            text_starts = offsets[indices]
            text_ends = offsets[indices + 1]
            truncated_lengths = rng.integers(2, settings.window_bytes, len(indices))
            is_truncated = rng.random(len(indices)) < _TRUNCATED_FRACTION
            lengths = np.minimum(
                np.where(is_truncated, truncated_lengths, settings.window_bytes),
                text_ends - text_starts,
            )
            starts = rng.integers(text_starts, text_ends - lengths + 1)
            windows = network._windows(content, starts, lengths)
            grad_filters, *other_grads = network.gradients(windows, labels[indices])
            return [grad_filters * width_mask, *other_grads]

        params = [network.filters, network.class_weights, network.class_bias]
        minimise(params, compute_batch_gradients, settings.steps, _LEARNING_RATE)
        return network

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients for the filters, class weights and class bias."""
        max_width, _, num_filters = self.filters.shape
        num_positions = self.window_bytes - max_width + 1
        activations = sum(
            self.filters[i][windows[:, i : i + num_positions]] for i in range(max_width)
        )
        max_indices = activations.argmax(axis=1)
        pooled = np.take_along_axis(activations, max_indices[:, None], axis=1)[
            :, 0
        ].clip(min=0)
        grad_logits = self._softmax(pooled)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        # Max pooling backpropagates only to the bytes at each filter's maximum activation.
        grad_pooled = (grad_logits @ self.class_weights.T) * (pooled > 0)
        grad_filters = np.zeros_like(self.filters)
        for i in range(max_width):
            input_bytes = np.take_along_axis(windows, max_indices + i, axis=1)
            np.add.at(
                grad_filters[i], (input_bytes, np.arange(num_filters)), grad_pooled
            )
        return [grad_filters, pooled.T @ grad_logits, grad_logits.sum(axis=0)]

    def class_shares(self, texts: pa.StringArray) -> np.ndarray:
        """Return each text's class probabilities, averaged over windows covering all its bytes."""
        content, offsets = self._content(texts)
        sizes = np.diff(offsets)
        stride = self.window_bytes - len(self.filters) + 1
        num_windows = -(-sizes // stride)
        text_indices = np.repeat(np.arange(len(texts)), num_windows)
        window_indices = (
            np.arange(len(text_indices))
            - (np.cumsum(num_windows) - num_windows)[text_indices]
        )
        starts = offsets[text_indices] + stride * window_indices
        lengths = offsets[text_indices + 1] - starts
        weighted_sums = np.zeros((len(texts), len(self.class_bias)))
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            probs = self.classify(self._windows(content, starts[batch], lengths[batch]))
            np.add.at(
                weighted_sums,
                text_indices[batch],
                probs * lengths[batch, None].clip(max=stride),
            )
        return weighted_sums / sizes.clip(min=1)[:, None]

    def classify(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for a batch of windows."""
        columns = np.zeros((self.window_bytes + 1, len(windows)), np.intp)
        columns[:-1] = windows.T
        pairs = columns[:-1] * 256 + columns[1:]
        first_table, *remaining_tables = self._pair_tables
        pooled = np.zeros((len(windows), self.filters.shape[2]), self.filters.dtype)
        for position in range(self.window_bytes - len(self.filters) + 1):
            activation = first_table.take(pairs[position], axis=0)
            for i, table in enumerate(remaining_tables, start=1):
                activation += table.take(pairs[position + 2 * i], axis=0)
            np.maximum(pooled, activation, out=pooled)
        return self._softmax(pooled)

    @cached_property
    def _pair_tables(self) -> list[np.ndarray]:
        """Precompute filter activations for every byte pair, halving lookups per convolution."""
        odd_offset_weights = [*self.filters[1::2], np.zeros_like(self.filters[0])]
        return [
            (first[:, None] + second[None]).reshape(256 * 256, -1)
            for first, second in zip(self.filters[::2], odd_offset_weights)
        ]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.class_weights + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _content(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = utf8_bytes(pc.ascii_lower(texts))
        return np.pad(content, (0, self.window_bytes)), offsets

    def _windows(
        self, content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return one row per window, zero-padded beyond its length."""
        length_mask = np.arange(self.window_bytes) < lengths[:, None]
        return sliding_window_view(content, self.window_bytes)[starts] * length_mask
