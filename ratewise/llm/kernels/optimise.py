"""Optimisation helpers for fitting small convex models in a single process."""

from collections.abc import Callable

import numpy as np


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex ``objective`` returning ``(value, gradient)``."""
    (value, gradient), history = objective(x), []
    for _ in range(steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (1, 1 + np.linalg.norm(gradient))
        direction = direction * np.dot(step, grad_diff) / np.dot(grad_diff, grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        while -(slope := gradient @ direction) > 1e-6 * (1 + abs(value)):
            new_value, new_gradient = objective(x + direction)
            if new_value <= value + 1e-4 * slope:
                break
            direction = direction / 2
        else:
            return x
        history = [*history[-9:], (direction, new_gradient - gradient)]
        x = x + direction
        value = new_value
        gradient = new_gradient
    return x


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
