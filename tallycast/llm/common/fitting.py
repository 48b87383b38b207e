"""Convex optimisation helpers for fitting small models on size-limited samples."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A sparse (COO) matrix with ones at ``(rows, columns)``, for matrix-vector products."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def __rmatmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, weights[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the cross-entropy for hard or soft targets and its gradient w.r.t. the logits."""
    return np.sum(np.logaddexp(0, logits) - targets * logits), sigmoid(logits) - targets


def minimise(
    objective: Objective, n_params: int, ridge: float, max_iter: int = 120
) -> np.ndarray:
    """Return the parameters that minimise a loss plus a ridge penalty, using L-BFGS from zero.

    ``objective`` returns the loss and its gradient.
    """

    def penalised_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grad = objective(params)
        return loss + ridge / 2 * (params @ params), grad + ridge * params

    params, history = np.zeros(n_params), deque(maxlen=8)
    loss, grad = penalised_loss(params)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(grad, history)
        while (trial := penalised_loss(params + step))[0] > loss + 1e-4 * (
            grad @ step
        ) + 1e-9:
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - grad
        params, (loss, grad) = params + step, trial
        if improvement <= 1e-6 * (1 + abs(loss)) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(1.0, np.linalg.norm(grad))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ grad / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    grad = grad * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        grad = grad + (alpha - grad_diff @ grad / (step @ grad_diff)) * step
    return grad


def fit_logistic(features: np.ndarray, targets: np.ndarray, ridge: float) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = log_loss(features @ weights, targets)
        return loss, residuals @ features

    return minimise(objective, features.shape[1], ridge)
