"""Fit small models (a few dozen weights) to statistics aggregated by Spark."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    x = x0.astype(float)
    value, gradient = objective(x)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        improvement = value - trial[0]
        grad_diff = trial[1] - gradient
        x, (value, gradient) = x + step, trial
        if improvement <= 1e-8 * (1 + abs(value)):
            break
        history.append((step, grad_diff))
    return x


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit a logistic regression to targets in [0, 1], using ``counts`` as sample weights.

    ``pull`` is the strength of the L2 regularization towards ``prior``.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        deviation = weights - prior
        loss = (
            counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + pull * (deviation @ deviation) / 2
        )
        return (
            loss,
            (counts * (sigmoid(log_odds) - targets)) @ features + pull * deviation,
        )

    return minimize(objective, prior)


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
