"""A convolutional classifier for fixed-length windows of symbols, based on Kim (EMNLP 2014).

The network consists of an embedding layer, convolutional filters of several widths, max-over-time
pooling, and a softmax output layer.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hemwise.llm.learning.descent import Weights, run_gradient_descent, softmax

# Keep batches small enough for the filter activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 16


@dataclass(frozen=True)
class ConvSettings:
    """Network architecture and training hyperparameters."""

    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 12
    embedding_size: int = 8
    steps: int = 800
    batch_size: int = 64
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ConvNet:
    """A 1D convolutional network. Filters share one matrix; narrow ones have trailing zeros."""

    weights: Weights
    taps: np.ndarray

    @classmethod
    def untrained(
        cls, vocab_size: int, n_classes: int, settings: ConvSettings
    ) -> "ConvNet":
        """Create a randomly initialized network for symbols from 0 to ``vocab_size - 1``."""
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        positions = np.repeat(np.arange(widths.max()), settings.embedding_size)
        taps = (positions[:, None] < widths).astype(np.float32)
        weights = {
            "embedding": rng.normal(0, 0.3, (vocab_size, settings.embedding_size)),
            "filters": rng.normal(0, 1, taps.shape) * taps / np.sqrt(taps.sum(axis=0)),
            "filter_bias": np.zeros(len(widths)),
            "output": rng.normal(0, len(widths) ** -0.5, (len(widths), n_classes)),
            "output_bias": np.zeros(n_classes),
        }
        return cls(
            {name: weight.astype(np.float32) for name, weight in weights.items()}, taps
        )

    def train(
        self, windows: np.ndarray, labels: np.ndarray, settings: ConvSettings
    ) -> None:
        """Minimize cross-entropy on labelled windows using class-balanced mini-batch sampling."""
        rng = np.random.default_rng(settings.seed)
        sample_weights = 1 / np.bincount(labels)[labels]
        shape = settings.steps, settings.batch_size
        batches = iter(
            rng.choice(len(labels), shape, p=sample_weights / sample_weights.sum())
        )

        def compute_batch_gradients() -> Weights:
            batch = next(batches)
            return self.gradients(windows[batch], labels[batch])

        run_gradient_descent(
            self.weights, compute_batch_gradients, settings.steps, settings.rate
        )

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Compute the class logits for each window."""
        pooled = np.empty(
            (len(windows), self.taps.shape[1]), self.weights["filters"].dtype
        )
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            pooled[batch] = self._responses(
                self._patches(self._stretches(windows[batch]))
            ).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute mean cross-entropy gradients, which flow only through each filter's maximum."""
        ngrams = self._stretches(windows)
        patches = self._patches(ngrams)
        activations = self._responses(patches)
        max_idx = activations.argmax(axis=0), np.arange(len(windows))[:, None]
        features, logits = self._classify(activations.max(axis=0))
        grad_logits = softmax(logits)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.weights["output"].T) * (features > 0)
        symbols = ngrams[max_idx].ravel()
        vocab_size = len(self.weights["embedding"])
        grad_embedded = (grad_pooled[:, :, None] * self.weights["filters"].T).reshape(
            len(symbols), -1
        )
        return {
            "embedding": np.stack(
                [np.bincount(symbols, grad, vocab_size) for grad in grad_embedded.T], 1
            ),
            "filters": np.einsum("wfp,wf->pf", patches[max_idx], grad_pooled)
            * self.taps,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    @property
    def reach(self) -> int:
        """The width of the widest filter."""
        return len(self.taps) // self.weights["embedding"].shape[1]

    def _stretches(self, windows: np.ndarray) -> np.ndarray:
        """Return the n-grams covered by the widest filter, indexed by position and window."""
        return sliding_window_view(windows.T, self.reach, axis=0)

    def _patches(self, ngrams: np.ndarray) -> np.ndarray:
        embedded = self.weights["embedding"].take(ngrams, axis=0)
        return embedded.reshape(*ngrams.shape[:2], -1)

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        activations = patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]
        return activations.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, features @ self.weights["output"] + self.weights["output_bias"]
