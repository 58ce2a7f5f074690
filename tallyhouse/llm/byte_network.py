"""A small convolutional network over bytes: embedding, filters of several widths, max pooling and softmax."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)

_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap just enough for every filter's receptive field to fit entirely within one of them.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
# Narrow filters are zero-padded to the maximum width, so one matrix multiplication applies all filters.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH).repeat(_EMBEDDING_SIZE)
    < np.repeat(FILTER_WIDTHS, _FILTERS_PER_WIDTH)[:, None]
)
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


class Network(NamedTuple):
    """Network weights, stored as 32-bit floats."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def split_into_windows(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sliding windows over the texts, each window's text index, and its byte count excluding overlap.

    The last window of a text is padded with spaces. An empty text produces no windows.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    window_counts = -(-lengths // _STRIDE)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    offsets = (
        np.arange(len(text_indices))
        - (np.cumsum(window_counts) - window_counts)[text_indices]
    ) * _STRIDE
    data = np.frombuffer(
        (b" " * WINDOW_BYTES).join([*texts, b"", b""]).lower(), np.uint8
    )
    text_starts = np.cumsum(lengths + WINDOW_BYTES) - lengths - WINDOW_BYTES
    windows = sliding_window_view(data, WINDOW_BYTES)[
        text_starts[text_indices] + offsets
    ]
    return windows, text_indices, np.minimum(lengths[text_indices] - offsets, _STRIDE)


def predict_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return one row of class probabilities per window."""
    pooled = np.empty((len(windows), len(network.filters)), np.float32)
    for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
        pooled[start : start + _INFERENCE_BATCH_SIZE] = _convolve_and_max_pool(
            network, windows[start : start + _INFERENCE_BATCH_SIZE]
        )
    return _classify(network, pooled)[1]


def train(
    windows: np.ndarray, labels: np.ndarray, classes: int, steps: int, seed: int = 0
) -> Network:
    """Train a network with Adam on cross-entropy loss, using class-balanced sampling."""
    rng = np.random.default_rng(seed)
    network = Network(
        embedding=rng.standard_normal((256, _EMBEDDING_SIZE), np.float32) * 0.5,
        filters=rng.standard_normal(_FILTER_MASK.shape, np.float32)
        * 0.2
        * _FILTER_MASK,
        filter_bias=np.zeros(len(_FILTER_MASK), np.float32),
        output=rng.standard_normal((len(_FILTER_MASK), classes), np.float32) * 0.05,
        output_bias=np.zeros(classes, np.float32),
    )
    sample_weights = 1 / np.bincount(labels)[labels]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in enumerate(
        rng.choice(
            len(labels),
            (steps, _TRAINING_BATCH_SIZE),
            p=sample_weights / sample_weights.sum(),
        ),
        1,
    ):
        step_size = (
            _LEARNING_RATE
            * min(1, 2 * (1 - (step - 1) / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = compute_gradients(network, windows[batch], labels[batch])
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute weight gradients of the mean cross-entropy. They flow only through each filter's argmax position."""
    embedded = network.embedding[windows].reshape(len(windows), -1)
    patches = np.ascontiguousarray(
        sliding_window_view(embedded, _MAX_FILTER_WIDTH * _EMBEDDING_SIZE, 1)[
            :, ::_EMBEDDING_SIZE
        ]
    )
    activations = network.filters @ patches.transpose(0, 2, 1)
    row_indices = np.arange(len(windows))[:, None]
    max_positions = activations.argmax(2)
    features, grad_logits = _classify(
        network, np.take_along_axis(activations, max_positions[:, :, None], 2)[:, :, 0]
    )
    grad_logits[row_indices[:, 0], labels] -= 1
    grad_logits /= len(windows)
    grad_pooled = (grad_logits @ network.output.T) * (features > 0)
    grad_patches = (grad_pooled[:, :, None] * network.filters).reshape(
        -1, _EMBEDDING_SIZE
    )
    patch_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, 1)[
        row_indices, max_positions
    ].ravel()
    return Network(
        embedding=np.stack(
            [
                np.bincount(patch_bytes, grad_column, 256)
                for grad_column in grad_patches.T
            ],
            1,
        ),
        filters=np.einsum(
            "wf,wfp->fp", grad_pooled, patches[row_indices, max_positions]
        )
        * _FILTER_MASK,
        filter_bias=grad_pooled.sum(0),
        output=features.T @ grad_logits,
        output_bias=grad_logits.sum(0),
    )


def _convolve_and_max_pool(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return each filter's maximum activation. Iterating over positions avoids copying overlapping patches."""
    embedded = network.embedding.take(windows, axis=0).reshape(len(windows), -1)
    filters = np.ascontiguousarray(network.filters.T)
    pooled = np.full((len(windows), len(network.filters)), -np.inf, np.float32)
    activations = np.empty_like(pooled)
    for start in range(0, _STRIDE * _EMBEDDING_SIZE, _EMBEDDING_SIZE):
        np.matmul(embedded[:, start : start + len(filters)], filters, out=activations)
        np.maximum(pooled, activations, out=pooled)
    return pooled


def _classify(network: Network, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + network.filter_bias, 0)
    logits = features @ network.output + network.output_bias
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return features, exp_logits / exp_logits.sum(1, keepdims=True)
