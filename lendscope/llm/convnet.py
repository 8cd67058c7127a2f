"""A small character-level convolutional network that classifies a string given its context.

Characters are embedded, convolved and pooled separately over the text before the string, the string
and the text after it; one hidden layer then produces a logit. A long string is split into several
windows, whose logits are averaged.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lendscope.llm.calibration import sigmoid

BEFORE, AFTER = 32, 8

# The text before a string, the string, and the text after it.
Example = tuple[str, str, str]

_VALUE_CHARS = 64
_WINDOW_SIZE = BEFORE + _VALUE_CHARS + AFTER
_WINDOW_REGIONS = (slice(0, BEFORE), slice(BEFORE, -AFTER), slice(-AFTER, None))

# Code 0 is padding, and all non-ASCII characters map to 127.
_ALPHABET_SIZE = 128
_EMBEDDING = 10
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 24
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01


class CharConvNet:
    """A character-level CNN classifier, initialised with seeded random weights."""

    def __init__(self, seed: int = 0) -> None:
        self._random = np.random.default_rng(seed)
        shapes = {
            "filters": (_EMBEDDING * _KERNEL, _FILTERS),
            "hidden": (_FILTERS * (len(_WINDOW_REGIONS) + 1), _HIDDEN),
            "output": (_HIDDEN, 1),
        }
        self.weights = {"embedding": self._normal((_ALPHABET_SIZE, _EMBEDDING), 0.3)}
        for name, shape in shapes.items():
            self.weights[name] = self._normal(shape, (2 / shape[0]) ** 0.5)
            self.weights[f"{name}_bias"] = np.zeros(shape[1], np.float32)

    def logits(self, examples: Sequence[Example]) -> np.ndarray:
        """Return one logit per example, averaged over its windows."""
        codes, example_indices = encode_windows(examples)
        logits = np.zeros(len(codes))
        for start in range(0, len(codes), _BATCH_SIZE):
            logits[start : start + _BATCH_SIZE] = self._forward(
                codes[start : start + _BATCH_SIZE]
            )[-1]
        return np.bincount(example_indices, logits) / np.bincount(example_indices)

    def fit(
        self, examples: Sequence[Example], labels: Sequence[bool], epochs: int
    ) -> None:
        """Minimise the logistic loss with Adam, decaying the learning rate linearly to zero."""
        codes, example_indices = encode_windows(examples)
        targets = np.array(labels, np.float32)[example_indices]
        order = np.concatenate(
            [self._random.permutation(len(codes)) for _ in range(epochs)]
        )
        exp_avg = dict.fromkeys(self.weights, 0.0)
        exp_avg_sq = dict.fromkeys(self.weights, 0.0)
        for step, start in enumerate(range(0, len(order), _BATCH_SIZE), 1):
            batch = order[start : start + _BATCH_SIZE]
            lr = _LEARNING_RATE * (1 - start / len(order))
            for name, gradient in self.gradients(codes[batch], targets[batch]).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                denominator = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= lr * exp_avg[name] / (1 - 0.9**step) / denominator

    def gradients(
        self, codes: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each weight's gradient of the mean logistic loss over a batch of windows."""
        patches, feature_maps, pooled, hidden, logits = self._forward(codes)
        d_logits = ((sigmoid(logits) - targets) / len(codes))[:, None]
        d_hidden = d_logits @ self.weights["output"].T * (hidden > 0)
        *d_maxima, d_mean = np.split(
            d_hidden @ self.weights["hidden"].T, len(_WINDOW_REGIONS) + 1, axis=1
        )
        d_feature_maps = np.zeros_like(feature_maps)
        for region, d_maximum in zip(_WINDOW_REGIONS, d_maxima):
            max_indices = feature_maps[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                d_feature_maps[:, region], max_indices, d_maximum[:, None], axis=1
            )
        d_feature_maps[:, _WINDOW_REGIONS[1]] += d_mean[:, None] / _VALUE_CHARS
        d_feature_maps = (d_feature_maps * (feature_maps > 0)).reshape(-1, _FILTERS)

        d_patches = (d_feature_maps @ self.weights["filters"].T).reshape(-1, _EMBEDDING)
        patch_codes = _extract_patches(codes).ravel()
        d_embedding = [
            np.bincount(patch_codes, column, _ALPHABET_SIZE) for column in d_patches.T
        ]
        gradients = {"embedding": np.array(d_embedding, d_patches.dtype).T}
        for name, inputs, d_outputs in (
            ("filters", patches, d_feature_maps),
            ("hidden", pooled, d_hidden),
            ("output", hidden, d_logits),
        ):
            gradients[name], gradients[f"{name}_bias"] = (
                inputs.T @ d_outputs,
                d_outputs.sum(axis=0),
            )
        return gradients

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        patches = self.weights["embedding"].take(_extract_patches(codes), axis=0)
        patches = patches.reshape(-1, _KERNEL * _EMBEDDING)
        feature_maps = np.maximum(self._layer("filters", patches), 0).reshape(
            len(codes), _WINDOW_SIZE, _FILTERS
        )
        maxima = (feature_maps[:, region].max(axis=1) for region in _WINDOW_REGIONS)
        pooled = np.hstack([*maxima, feature_maps[:, _WINDOW_REGIONS[1]].mean(axis=1)])
        hidden = np.maximum(self._layer("hidden", pooled), 0)
        return (
            patches,
            feature_maps,
            pooled,
            hidden,
            self._layer("output", hidden)[:, 0],
        )

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name}_bias"]

    def _normal(self, shape: tuple[int, int], std: float) -> np.ndarray:
        return self._random.normal(0, std, shape).astype(np.float32)


def encode_windows(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return character-code windows covering each whole string, and each window's example index."""
    windows, example_indices = [], []
    for example_index, (before, value, after) in enumerate(examples):
        before = before[-BEFORE:].rjust(BEFORE, "\0")
        after = after[:AFTER].ljust(AFTER, "\0")
        last_start = max(0, len(value) - _VALUE_CHARS)
        for start in (*range(0, last_start, _VALUE_CHARS), last_start):
            windows.append(
                before
                + value[start : start + _VALUE_CHARS].ljust(_VALUE_CHARS, "\0")
                + after
            )
            example_indices.append(example_index)
    codes = np.frombuffer("".join(windows).encode("utf-32-le"), "<u4")
    codes = np.minimum(codes, _ALPHABET_SIZE - 1).astype(np.uint8)
    return codes.reshape(-1, _WINDOW_SIZE), np.array(example_indices, int)


def _extract_patches(codes: np.ndarray) -> np.ndarray:
    """Return the kernel-sized patch of codes at each position of each zero-padded window."""
    padding = _KERNEL // 2
    return sliding_window_view(
        np.pad(codes, ((0, 0), (padding, padding))), _KERNEL, axis=1
    )
