"""A small character-level convolutional network that classifies a string within its context.

A window has `BEFORE` characters of left context, up to `VALUE` of the string and `AFTER` of right
context. Characters are embedded and passed through one convolutional layer. Activations are
max-pooled per segment and mean-pooled over the string, then fed to a hidden layer and the output.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from epitally.llm.fitting import sigmoid

BEFORE, VALUE, AFTER = 32, 48, 12

_WINDOW_SLICES = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + VALUE),
    slice(BEFORE + VALUE, None),
)
_EMBEDDING = 10
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 24
_BATCH = 32
_STEPS = 900
_LEARNING_RATE = 0.01
_DECAY = 0.01


class Network(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        def init_layer(fan_in: int, fan_out: int) -> tuple[np.ndarray, np.ndarray]:
            return rng.normal(0, fan_in**-0.5, (fan_in, fan_out)), np.zeros(fan_out)

        params = (
            rng.normal(0, 0.3, (128, _EMBEDDING)),
            *init_layer(_EMBEDDING * _WIDTH, _FILTERS),
            *init_layer((len(_WINDOW_SLICES) + 1) * _FILTERS, _HIDDEN),
            *init_layer(_HIDDEN, 1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def logits(self, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(windows, len(windows) // (8 * _BATCH) + 1)
        return np.concatenate([self._forward(batch)[-1] for batch in batches]).astype(
            np.float64
        )

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss by backpropagation."""
        patches, activations, pooled, hidden, logits = self._forward(windows)
        d_logits = ((sigmoid(logits) - targets) / len(windows))[:, None]
        d_hidden = d_logits @ self.output.T * (hidden > 0)
        *d_max_pools, d_mean_pool = np.split(
            d_hidden @ self.hidden.T, len(_WINDOW_SLICES) + 1, axis=1
        )

        d_activations = np.zeros_like(activations)
        for segment, d_max_pool in zip(_WINDOW_SLICES, d_max_pools):
            max_indices = activations[:, segment].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                d_activations[:, segment], max_indices, d_max_pool[:, None], axis=1
            )
        d_activations[:, _WINDOW_SLICES[1]] += d_mean_pool[:, None] / VALUE
        d_activations *= activations > 0

        d_patches = (d_activations @ self.filters.T).reshape(-1, _EMBEDDING)
        char_ids = _extract_receptive_fields(windows).ravel()
        d_embedding = [
            np.bincount(char_ids, d_channel, len(self.embedding))
            for d_channel in d_patches.T
        ]
        return Network(
            np.stack(d_embedding, axis=1).astype(self.embedding.dtype),
            (patches.swapaxes(1, 2) @ d_activations).sum(axis=0),
            d_activations.sum(axis=(0, 1)),
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        # Per-window matrix products stay single-threaded; one large one would cause CPU contention.
        patches = self.embedding.take(_extract_receptive_fields(windows), axis=0)
        patches = patches.reshape(*windows.shape, _WIDTH * _EMBEDDING)
        activations = np.maximum(patches @ self.filters + self.filter_bias, 0)
        max_pools = [activations[:, segment].max(axis=1) for segment in _WINDOW_SLICES]
        pooled = np.concatenate(
            [*max_pools, activations[:, _WINDOW_SLICES[1]].mean(axis=1)], axis=1
        )
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return (
            patches,
            activations,
            pooled,
            hidden,
            (hidden @ self.output + self.output_bias)[:, 0],
        )


def encode(samples: Iterable[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Encode (before, value, after) samples, returning the windows and each one's sample index.

    A long value is split across multiple windows, all with the same context.
    """
    windows, sample_indices = [], []
    for index, (before, value, after) in enumerate(samples):
        last_start = max(len(value) - VALUE, 0)
        for start in (*range(0, last_start, VALUE), last_start):
            windows.append(before[-BEFORE:].rjust(BEFORE, "\0"))
            windows.append(value[start : start + VALUE].ljust(VALUE, "\0"))
            windows.append(after[:AFTER].ljust(AFTER, "\0"))
            sample_indices.append(index)
    char_ids = np.frombuffer("".join(windows).encode("ascii", "replace"), np.uint8)
    return char_ids.reshape(-1, BEFORE + VALUE + AFTER), np.array(
        sample_indices, np.int64
    )


def train(windows: np.ndarray, targets: np.ndarray, seed: int = 0) -> Network:
    """Train a network with Adam on random mini-batches. Deterministic for a given input and seed."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(rng)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network]
    for step in range(1, _STEPS + 1 if len(windows) else 1):
        batch = rng.integers(len(windows), size=_BATCH)
        grads = network.gradient(windows[batch], targets[batch].astype(np.float32))
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / _STEPS)
        for param, grad, (exp_avg, exp_avg_sq) in zip(network, grads, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            param -= learning_rate * (update + _DECAY * param)
    return network


def _extract_receptive_fields(windows: np.ndarray) -> np.ndarray:
    """Return the characters in a filter's receptive field at each position of each window."""
    padded = np.pad(windows, ((0, 0), (_WIDTH // 2, _WIDTH // 2)))
    return sliding_window_view(padded, _WIDTH, axis=1)
