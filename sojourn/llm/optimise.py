"""Limited-memory BFGS (L-BFGS) optimiser for fitting the small models in this package."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8
_MIN_DECREASE = 1e-4
_TOLERANCE = 1e-7


def _compute_search_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton step by two-loop recursion over past steps and gradient deltas."""
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iterations: int = 80,
) -> np.ndarray:
    """Find a local minimum of a smooth ``objective`` that returns its value and gradient."""
    params = initial_params
    history = deque(maxlen=_HISTORY_SIZE)
    value, gradient = objective(params)
    for _ in range(max_iterations):
        step = _compute_search_direction(gradient, history)
        if -(step @ gradient) <= _TOLERANCE * max(1.0, abs(value)):
            break
        while (trial := objective(params + step))[
            0
        ] > value + _MIN_DECREASE * step @ gradient:
            step = step / 2
        # Only record steps with positive curvature; others give no information about a minimum.
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        params, (value, gradient) = params + step, trial
    return params
