"""Numerical helpers for fitting small models on aggregates or samples of bounded size."""

from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    lower_bound: np.ndarray | float = -np.inf,
    num_steps: int = 300,
) -> np.ndarray:
    """Minimize a function from its gradient using Adam with linear learning rate decay, clipping at ``lower_bound``."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params = np.maximum(
            params - 0.3 * (1 - step / num_steps) * direction, lower_bound
        )
    return params
