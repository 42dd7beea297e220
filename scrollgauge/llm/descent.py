"""Gradient descent for small models trained on bounded samples."""

from collections.abc import Callable

import numpy as np


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    rate: float,
) -> np.ndarray:
    """Run Adam from ``initial_weights``, with a learning rate that decays linearly to zero."""
    weights = initial_weights.copy()
    first_moment = np.zeros_like(initial_weights)
    second_moment = np.zeros_like(initial_weights)
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient * gradient - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= rate * (1 - (step - 1) / num_steps) * direction
    return weights
