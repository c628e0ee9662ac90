"""Activation functions and the Adam optimizer (Kingma and Ba, 2015)."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def run_gradient_descent(
    weights: Weights, gradient_fn: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Update ``weights`` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = {name: np.zeros_like(weight) for name, weight in weights.items()}
    second_moments = {name: np.zeros_like(weight) for name, weight in weights.items()}
    for step in range(1, steps + 1):
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = rate * bias_correction * (1 - (step - 1) / steps)
        for name, gradient in gradient_fn().items():
            first_moments[name] += (1 - _MEAN_DECAY) * (gradient - first_moments[name])
            second_moments[name] += (1 - _SQUARE_DECAY) * (
                gradient * gradient - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
