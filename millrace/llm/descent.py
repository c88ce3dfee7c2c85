"""Gradient descent for the small models of this package."""

from collections.abc import Callable, Sequence

import numpy as np


def optimize_adam(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update ``weights`` in place with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly over the second half of the steps.
    """
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, steps + 1):
        step_size = learning_rate * min(1.0, 2 * (steps - step + 1) / steps)
        for param, grad, m, v in zip(
            weights, compute_gradients(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            param -= step_size * m / (1 - 0.9**step) / denominator
