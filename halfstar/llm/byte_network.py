"""A convolutional classifier over byte windows, implemented in NumPy.

Bytes are embedded and convolved with filters of several widths, followed by max pooling over the
window, ReLU and a softmax layer. All filters share one weight matrix sized for the widest filter.
The unused weights of narrower filters stay zero, so each batch needs one matrix multiplication.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Small enough for all filter activations to fit in the CPU cache.
WINDOWS_PER_BATCH = 32
# This byte never occurs in UTF-8. Its embedding is fixed at zero.
PADDING = 0xFF


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. Use more filters for more classes."""

    window_bytes: int = 128
    widths: Sequence[int] = (2, 3, 4, 5)
    filters_per_width: int = 8
    embedding_size: int = 8
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """The weights of a network that classifies windows of `window_bytes` bytes."""

    window_bytes: int
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def classify(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's class probabilities as a byte-weighted mean over all its windows."""
        size = self.window_bytes
        lengths = np.array([max(1, len(text)) for text in texts])
        counts = -(-lengths // size)
        padded = (
            text.ljust(n * size, bytes([PADDING]))
            for text, n in zip(texts, counts.tolist())
        )
        windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, size)
        pooled = [
            self._convolve(windows[start : start + WINDOWS_PER_BATCH])[1].max(axis=0)
            for start in range(0, len(windows), WINDOWS_PER_BATCH)
        ]
        weights = np.full(len(windows), size)
        weights[counts.cumsum() - 1] -= counts * size - lengths
        weighted_probs = (
            self._softmax(self._rectify(np.concatenate(pooled))) * weights[:, None]
        )
        return (
            np.add.reduceat(weighted_probs, counts.cumsum() - counts) / lengths[:, None]
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the batch's mean cross-entropy loss for each weight array."""
        patches, activations = self._convolve(windows)
        features = self._rectify(activations.max(axis=0))
        d_logits = self._softmax(features)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_pooled = (d_logits @ self.output.T) * (features > 0)

        # Max pooling passes the gradient only to each filter's argmax patch.
        max_positions = activations.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        d_patches = d_pooled[:, :, None] * self.filters.T
        d_embedding = np.zeros_like(self.embedding)
        patch_bytes = self._taps(windows)[max_positions, rows].ravel()
        np.add.at(d_embedding, patch_bytes, d_patches.reshape(len(patch_bytes), -1))
        d_embedding[PADDING] = 0
        d_filters = np.einsum("bfp,bf->pf", patches[max_positions, rows], d_pooled)
        return {
            "embedding": d_embedding,
            "filters": d_filters * (self.filters != 0),
            "filter_bias": d_pooled.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _taps(self, windows: np.ndarray) -> np.ndarray:
        """Return the widest filter's input bytes, indexed by (position, window, tap)."""
        max_width = len(self.filters) // self.embedding.shape[1]
        padded = np.full(
            (self.window_bytes + max_width - 1, len(windows)), PADDING, np.intp
        )
        padded[: self.window_bytes] = windows.T
        return sliding_window_view(padded, max_width, axis=0)

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and filter activations, indexed by (position, window)."""
        shape = (self.window_bytes, len(windows), -1)
        patches = self.embedding.take(self._taps(windows), axis=0).reshape(
            -1, len(self.filters)
        )
        return patches.reshape(shape), (patches @ self.filters).reshape(shape)

    def _rectify(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_bias, 0)

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    texts: Sequence[bytes], labels: Sequence[int], settings: NetworkSettings
) -> ByteNetwork:
    """Train a network with Adam on random windows of `texts`, using class-balanced sampling.

    Labels are zero-based. Some windows are truncated to mimic the final window of a text.
    """
    rng = np.random.default_rng(settings.seed)
    size = settings.window_bytes
    labels, class_counts = np.array(labels), np.bincount(labels)
    sample_probs = 1 / (class_counts[labels] * len(class_counts))
    network = init_network(len(class_counts), settings, rng)
    moments = {}
    for step in range(1, settings.steps + 1):
        indices = rng.choice(len(texts), settings.batch_size, p=sample_probs)
        windows = np.full((len(indices), size), PADDING, np.uint8)
        for window, i, (pos_frac, len_frac) in zip(
            windows, indices, rng.random((len(indices), 2))
        ):
            start = int(pos_frac * (max(0, len(texts[i]) - size) + 1))
            excerpt = texts[i][start : start + min(size, 8 + int(3 * len_frac * size))]
            window[: len(excerpt)] = np.frombuffer(excerpt, np.uint8)
        lr = settings.learning_rate * (1 - (step - 1) / settings.steps)
        for name, gradient in network.gradients(windows, labels[indices]).items():
            m, v = moments.get(name, (0, 0))
            m = 0.9 * m + 0.1 * gradient
            v = 0.99 * v + 0.01 * gradient**2
            moments[name] = m, v
            weights = getattr(network, name)
            weights -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return network


def init_network(
    n_classes: int, settings: NetworkSettings, rng: np.random.Generator
) -> ByteNetwork:
    """Initialize a network with random weights."""

    def sample_normal(n_rows: int, n_cols: int, std: float) -> np.ndarray:
        return rng.normal(0, std, (n_rows, n_cols)).astype(np.float32)

    fan_ins = (
        np.repeat(settings.widths, settings.filters_per_width) * settings.embedding_size
    )
    embedding = sample_normal(256, settings.embedding_size, 0.3)
    embedding[PADDING] = 0
    filter_mask = np.arange(fan_ins.max())[:, None] < fan_ins
    return ByteNetwork(
        window_bytes=settings.window_bytes,
        embedding=embedding,
        filters=sample_normal(fan_ins.max(), len(fan_ins), fan_ins.mean() ** -0.5)
        * filter_mask,
        filter_bias=np.zeros(len(fan_ins), np.float32),
        output=sample_normal(len(fan_ins), n_classes, len(fan_ins) ** -0.5),
        output_bias=np.zeros(n_classes, np.float32),
    )
