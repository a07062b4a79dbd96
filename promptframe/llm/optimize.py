"""L-BFGS optimiser for fitting small convex models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

HISTORY_SIZE = 20
MAX_ITERATIONS = 10_000


def minimize(
    objective: Objective, n_weights: int, penalty: float, tolerance: float = 1e-4
) -> np.ndarray:
    """Minimise ``loss + penalty / 2 * ||weights||^2`` with L-BFGS, starting from zero weights.

    ``objective`` returns the loss and its gradient. Stops when no gradient component exceeds
    ``tolerance`` in absolute value. Raises ``RuntimeError`` if the fit does not converge.
    """

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(weights)
        return loss + penalty * weights @ weights / 2, gradient + penalty * weights

    weights, history = np.zeros(n_weights), deque(maxlen=HISTORY_SIZE)
    loss, gradient = evaluate(weights)
    for _ in range(MAX_ITERATIONS):
        if np.abs(gradient).max(initial=0) <= tolerance:
            return weights
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := evaluate(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    raise RuntimeError(f"The fit has not converged after {MAX_ITERATIONS} steps")


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
