"""L-BFGS optimiser for the smooth, convex losses of the small classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_BACKTRACKS = 30


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 80,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Find the minimiser of ``loss_fn``, which returns ``(loss, gradient)``, by L-BFGS with backtracking line search."""
    x = x0
    loss, gradient = loss_fn(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_times_inverse_hessian(gradient, history)
        for _ in range(_MAX_BACKTRACKS):
            new_loss, new_gradient = loss_fn(x + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        converged = loss - new_loss <= tolerance * abs(loss)
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if converged:
            break
    return x


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _times_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - (grad_diff @ direction) / (step @ grad_diff)) * step
    return direction
