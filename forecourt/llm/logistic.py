"""Logistic regression on a sparse feature matrix held in a single task."""

import numpy as np

_NEWTON_STEPS = 30
_GRADIENT_STEPS = 40


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on extreme values."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    penalty: float,
) -> np.ndarray:
    """Fit ``num_features`` weights and a bias by truncated Newton, minimising log loss plus an L2 ``penalty``."""

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], len(labels)) + weights[-1]

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * vector[rows], num_features), vector.sum()
        )

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * matvec(weights)).sum()
            + penalty * weights @ weights / 2
        )

    def solve_newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Approximately solve Hessian @ step = gradient with the conjugate gradient method."""
        step = np.zeros_like(gradient)
        residual = gradient
        direction = gradient
        for _ in range(_GRADIENT_STEPS):
            residual_norm_sq = residual @ residual
            if residual_norm_sq <= 1e-2 * (gradient @ gradient):
                break
            hessian_product = (
                rmatvec(curvature * matvec(direction)) + penalty * direction
            )
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / residual_norm_sq * direction
        return step

    weights = np.zeros(num_features + 1)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(matvec(weights))
        gradient = rmatvec(probabilities - labels) + penalty * weights
        step, current_loss = solve_newton_step(
            gradient, probabilities * (1 - probabilities)
        ), loss(weights)
        if gradient @ step < 1e-4 * current_loss:
            break
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
