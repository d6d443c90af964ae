"""Numerical optimisation for the small classifiers."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 6
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 100,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise a convex function with L-BFGS. `objective` returns the loss and its gradient."""
    x, (loss, gradient) = x0, objective(x0)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_lbfgs_direction(gradient, history)
        new_loss, new_gradient = objective(x + step)
        while new_loss > loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step /= 2
            new_loss, new_gradient = objective(x + step)
        grad_diff = new_gradient - gradient
        improvement = loss - new_loss
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(1.0, abs(loss)):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return x


def fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    l2: float,
) -> np.ndarray:
    """Fit one coefficient per column of `features`, with L2 regularisation towards `prior`."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        deviation = coefficients - prior
        loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        gradient = features.T @ (sample_weights * (sigmoid(logits) - targets))
        return loss + l2 / 2 * (deviation @ deviation), gradient + l2 * deviation

    return minimise(objective, prior)


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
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
