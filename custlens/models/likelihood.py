"""The likelihood specification used for fitting, and numerical helpers shared by both models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# (log-likelihood, gradient, Hessian), each summed over a set of customers.
Derivatives = tuple[float, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Likelihood:
    """Specification for fitting a model with positive parameters.

    ``derivatives(parameters, weights, *features)`` sums over a batch of customers. ``cells`` are
    low-cardinality SQL expressions that bin similar customers. ``starts`` are the optimiser's
    initial points. ``time_scale`` names a time-valued parameter and the feature whose maximum
    scales it in the penalty and in ``starts``, making the fit independent of the time unit.
    """

    parameters: tuple[str, ...]
    features: tuple[str, ...]
    derivatives: Callable[..., Derivatives]
    cells: tuple[str, ...]
    starts: tuple[tuple[float, ...], ...]
    time_scale: tuple[str, str] | None = None


def log_gamma_with_derivatives(z: np.ndarray | float) -> np.ndarray:
    """Return ln Gamma(z), digamma(z) and trigamma(z), stacked along a new first axis.

    Neither Spark nor NumPy provides them. Stirling's series is evaluated at ``z + 10``, where it
    is accurate to 1e-13, then shifted back to ``z`` with the recurrence Gamma(z + 1) = z Gamma(z).
    """
    z = np.atleast_1d(z)
    factors = z + np.arange(10.0)[:, None]
    y = z + 10.0
    w = 1 / (y * y)
    log_y = np.log(y)
    log_gamma = (y - 0.5) * log_y - y + 0.5 * np.log(2 * np.pi)
    log_gamma += np.polyval([1 / 1188, -1 / 1680, 1 / 1260, -1 / 360, 1 / 12], w) / y
    digamma = (
        log_y
        - 0.5 / y
        - np.polyval([1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12], w) * w
    )
    trigamma = (
        0.5 / y + np.polyval([5 / 66, -1 / 30, 1 / 42, -1 / 30, 1 / 6, 1], w)
    ) / y
    reciprocals = 1 / factors
    return np.stack(
        [
            log_gamma - np.log(factors.prod(axis=0)),
            digamma - reciprocals.sum(axis=0),
            trigamma + (reciprocals * reciprocals).sum(axis=0),
        ]
    )


def symmetric_from_upper(upper: list[list[float]]) -> np.ndarray:
    """Build a symmetric matrix from the rows of its upper triangle, including the diagonal."""
    matrix = np.zeros((len(upper), len(upper)))
    for index, row in enumerate(upper):
        matrix[index, index:] = matrix[index:, index] = row
    return matrix
