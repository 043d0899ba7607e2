"""Slow but simple reference solvers for verifying the library's optimizers."""

from itertools import combinations

import numpy as np


def huber_loss(gain: float, irradiance, actual) -> float:
    residual = np.abs(np.asarray(actual) - gain * np.asarray(irradiance))
    return np.where(residual <= 100, residual**2 / 2, 100 * (residual - 50)).mean()


def min_huber_loss(irradiance, actual) -> float:
    """Find the minimum Huber loss by ternary search, since the loss is convex in the gain."""
    low, high = -1e6, 1e6
    for _ in range(200):
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        if huber_loss(left, irradiance, actual) < huber_loss(right, irradiance, actual):
            high = right
        else:
            low = left
    return huber_loss(low, irradiance, actual)


def min_blend_error(errors: np.ndarray) -> float:
    """Find the minimum blend error by solving the Lagrange equations for every column subset."""
    norms = []
    for size in range(1, errors.shape[1] + 1):
        for subset in combinations(errors.T, size):
            subset_errors = np.array(subset).T
            ones = np.ones((size, 1))
            gram = subset_errors.T @ subset_errors
            system = np.block([[gram / max(gram.max(), 1), ones], [ones.T, 0]])
            weights = (np.linalg.pinv(system) @ np.eye(size + 1)[-1])[:-1]
            if (weights >= 0).all():
                norms.append(np.linalg.norm(subset_errors @ weights / weights.sum()))
    return min(norms)
