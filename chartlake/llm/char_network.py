"""A small character-level CNN over a value and its surrounding context.

Character embeddings pass through a width-5 convolution and a ReLU. The left context, the value
and the right context are each max-pooled and mean-pooled, and a linear layer outputs a single
logit. Parts can have any length and are neither truncated nor padded to a fixed size.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chartlake.llm.arrays import RaggedArray, lengths_to_offsets, runs
from chartlake.llm.calibration import sigmoid

# (left context, value, right context)
Example = tuple[str, str, str]

_PARTS = 3
_WIDTH = 5
_DIMENSIONS = 10
_FILTERS = 24
_VOCAB_SIZE = 129
_BATCH, _STEPS, _LEARNING_RATE = 48, 400, 0.01
_CONTEXT_DROPOUT = 0.6

# Activations are computed for this many characters at a time.
TILE_CHARACTERS = 32_768

# Embeddings are initialized by character class, so rare characters behave like others in their class.
_CLASSES = (
    string.digits,
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.hexdigits,
    "aeiouAEIOU",
    string.whitespace,
    string.punctuation,
)


@dataclass(frozen=True)
class CharNetwork:
    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharNetwork:
        embeddings = rng.normal(0, 0.1, (_VOCAB_SIZE, _DIMENSIONS))
        for dimension, chars in enumerate(_CLASSES):
            embeddings[list(chars.encode()), dimension] += 1
        kernels = rng.normal(0, 0.2, (_WIDTH * _DIMENSIONS, _FILTERS))
        weights = rng.normal(0, 0.05, 2 * _PARTS * _FILTERS)
        params = embeddings, kernels, np.zeros(_FILTERS), weights, np.zeros(1)
        return cls(*(param.astype(np.float32) for param in params))

    @classmethod
    def fit(
        cls, negatives: Sequence[Example], positives: Sequence[Example]
    ) -> CharNetwork:
        """Train with Adam on class-balanced batches.

        Context is dropped from most examples. Otherwise, on a small sample, the network overfits
        to the words that happen to surround the values.
        """
        rng = np.random.default_rng(0)
        network = cls.untrained(rng)
        labels = np.repeat([0.0, 1.0], _BATCH // 2)
        moments = [
            np.zeros((2, *param.shape), np.float32) for param in network.parameters
        ]
        for step in range(1, _STEPS + 1):
            batch = [
                examples[index]
                for examples in (negatives, positives)
                for index in rng.integers(len(examples), size=_BATCH // 2)
            ]
            drop_context = rng.random(_BATCH) < _CONTEXT_DROPOUT
            for index in np.flatnonzero(drop_context):
                batch[index] = "", batch[index][1], ""
            step_size = (
                _LEARNING_RATE
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
                * (1 - step / _STEPS)
            )
            gradients = network.gradients(batch, labels)
            updates = zip(network.parameters, gradients, moments, strict=True)
            for param, gradient, (first_moment, second_moment) in updates:
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    @property
    def parameters(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def logits(self, examples: Sequence[Example]) -> np.ndarray:
        parts = _symbols(examples)
        part_ids = parts.owners
        maxima, sums = np.zeros((2, len(parts.lengths), _FILTERS), self.kernels.dtype)
        for start in range(0, len(part_ids), TILE_CHARACTERS):
            tile = part_ids[start : start + TILE_CHARACTERS]
            _, activations = self._convolve(
                parts.values[start : start + len(tile) + _WIDTH - 1]
            )
            part_starts, _ = runs(tile)
            rows = tile[part_starts]
            maxima[rows] = np.maximum(
                maxima[rows], np.maximum.reduceat(activations, part_starts)
            )
            sums[rows] += np.add.reduceat(activations, part_starts)
        return _pool_features(maxima, sums, parts) @ self.weights + self.bias

    def gradients(
        self, examples: Sequence[Example], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean log loss, in the same order as ``parameters``."""
        parts = _symbols(examples)
        part_ids = parts.owners
        part_starts = parts.offsets[:-1]
        windows, activations = self._convolve(parts.values)
        maxima = np.maximum.reduceat(activations, part_starts)
        pooled = _pool_features(
            maxima, np.add.reduceat(activations, part_starts), parts
        )
        grad_logits = (sigmoid(pooled @ self.weights + self.bias) - labels) / len(
            labels
        )
        grad_logits = grad_logits.astype(activations.dtype)

        grad_max, grad_mean = np.hsplit(
            np.outer(grad_logits, self.weights).reshape(-1, 2 * _FILTERS), 2
        )
        is_max = (activations == maxima[part_ids]).astype(activations.dtype)
        grad_activations = (
            is_max * (grad_max / np.add.reduceat(is_max, part_starts))[part_ids]
        )
        grad_activations += (
            grad_mean / parts.lengths[:, None].astype(activations.dtype)
        )[part_ids]
        grad_activations *= activations > 0

        grad_windows = (grad_activations @ self.kernels.T).reshape(
            -1, _WIDTH, _DIMENSIONS
        )
        grad_chars = np.zeros((len(parts.values), _DIMENSIONS), activations.dtype)
        for offset in range(_WIDTH):
            grad_chars[offset : offset + len(part_ids)] += grad_windows[:, offset]
        grad_embeddings = [
            np.bincount(parts.values, column, _VOCAB_SIZE) for column in grad_chars.T
        ]
        return [
            np.transpose(grad_embeddings),
            windows.T @ grad_activations,
            grad_activations.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]

    def _convolve(self, char_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows = self.embeddings.take(sliding_window_view(char_ids, _WIDTH), axis=0)
        windows = windows.reshape(-1, _WIDTH * _DIMENSIONS)
        return windows, np.maximum(windows @ self.kernels + self.kernel_biases, 0)


def _symbols(examples: Sequence[Example]) -> RaggedArray:
    """Encode all parts as character ids, left-padding each so that no window spans two parts.

    All non-ASCII characters share a single id.
    """
    padding = "\0" * (_WIDTH - 1)
    parts = [padding + part for example in examples for part in example]
    code_points = np.frombuffer("".join([*parts, padding]).encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    return RaggedArray(
        lengths_to_offsets(lengths),
        np.minimum(code_points, _VOCAB_SIZE - 1).astype(np.intp),
    )


def _pool_features(
    maxima: np.ndarray, sums: np.ndarray, parts: RaggedArray
) -> np.ndarray:
    means = sums / parts.lengths[:, None].astype(sums.dtype)
    return np.hstack([maxima, means]).reshape(-1, 2 * _PARTS * _FILTERS)
