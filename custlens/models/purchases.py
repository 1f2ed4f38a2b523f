"""The BG/NBD model of purchase rate and dropout (Fader, Hardie and Lee, Marketing Science, 2005).

While active, a customer buys at a steady rate of their own, drawn from a gamma distribution with
shape ``r`` and rate ``alpha``. After each purchase they leave for good with a chance of their own,
drawn from a beta distribution with shapes ``a`` and ``b``. A history is summarised by ``frequency``
(x), ``recency_weeks`` (tx, first to last purchase) and ``tenure_weeks`` (T, first purchase to now).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from custlens.models.likelihood import (
    Derivatives,
    Likelihood,
    log_gamma_with_derivatives,
    symmetric_from_upper,
)

_SERIES_TOLERANCE = 1e-16
_MAX_TERMS = 5_000_000


@dataclass(frozen=True)
class PurchaseModel:
    """BG/NBD parameters, with ``alpha`` in weeks, and the columns that they predict."""

    r: float
    alpha: float
    a: float
    b: float

    def __post_init__(self) -> None:
        if not all(0 < value < np.inf for value in vars(self).values()):
            raise ValueError(f"Parameters must be positive and finite: {self}")

    def chance_alive(self) -> Column:
        """The chance that a customer has not left. Odds too large for a double just give 0."""
        silence = (
            f"log1p((tenure_weeks - recency_weeks) / ({self.alpha}D + recency_weeks))"
        )
        odds = f"{self.a}D / (frequency - 1 + {self.b}D) * exp(({self.r}D + frequency) * {silence})"
        return F.expr(f"IF(frequency = 0, 1D, 1 / (1 + {odds}))")

    def purchases_if_alive(self, weeks: Sequence[float]) -> Column:
        """An array of the purchases that a still active customer is expected to make in ``weeks``.

        Multiplied by :meth:`chance_alive` it gives the forecast. The series behind it has no
        built-in equivalent, so it is summed by NumPy over Arrow batches.
        """

        @F.arrow_udf("array<double>")
        def purchases_if_alive(frequency: pa.Array, tenure: pa.Array) -> pa.Array:
            expected = self._expected(
                np.tile(weeks, len(frequency)),
                np.repeat(frequency.to_numpy(zero_copy_only=False), len(weeks)),
                np.repeat(tenure.to_numpy(zero_copy_only=False), len(weeks)),
            )
            offsets = np.arange(0, expected.size + 1, len(weeks), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, expected)

        return purchases_if_alive(
            F.col("frequency").cast("double"), F.col("tenure_weeks")
        )

    def _expected(
        self, horizon: np.ndarray, x: np.ndarray, tenure: np.ndarray
    ) -> np.ndarray:
        """``c / (a - 1) * (1 - (1 - z)**(a - 1) * 2F1(u, a - 1; c; z))``, for u and c as below.

        This is Euler's transformation of the published formula, whose terms would overflow for
        large x. Both ``a - 1`` and ``c`` are cancelled into the series, so either may be 0.
        """
        u = self.a + self.b - 1 - self.r
        c = x - 1 + (self.a + self.b)
        z = horizon / (self.alpha + tenure + horizon)
        growth = np.log1p(horizon / (self.alpha + tenure))
        power = (1 - self.a) * growth
        leading = growth if self.a == 1 else np.expm1(power) / (1 - self.a)

        series = u * z
        rows, term = np.arange(x.size), series.copy()
        for j in range(1, _MAX_TERMS):
            rising = x[rows] + (j - 1 + self.a + self.b)
            term = term * z[rows] * ((u + j) * (j - 1 + self.a) / (j + 1)) / rising
            series[rows] = sums = series[rows] + term
            unsettled = np.abs(term) > _SERIES_TOLERANCE * np.abs(sums)
            rows, term = rows[unsettled], term[unsettled]
            if not rows.size:
                return c * leading - np.exp(power) * series
        raise ArithmeticError(
            f"{self} has too small an alpha to forecast brand-new customers"
        )

    def steady_count_chance(self, count: int) -> Column:
        """The chance of ``count`` purchases within a customer's tenure, had they never left."""
        ways = np.prod([(self.r + i) / (i + 1) for i in range(count)])
        observed = f"(tenure_weeks / ({self.alpha}D + tenure_weeks))"
        return F.expr(
            f"{ways}D * pow(1 - {observed}, {self.r}D) * pow({observed}, {count})"
        )

    def staying_chance(self, count: int) -> float:
        """The chance that a customer is still there after ``count`` purchases."""
        return float(
            np.prod([(self.b + i) / (self.a + self.b + i) for i in range(count)])
        )


def _derivatives(
    parameters: np.ndarray,
    weights: np.ndarray,
    x: np.ndarray,
    tx: np.ndarray,
    tenure: np.ndarray,
) -> Derivatives:
    """The likelihood of being active throughout, times one plus the odds of having left."""
    r, alpha, a, b = parameters
    rate = log_gamma_with_derivatives(r + x) - log_gamma_with_derivatives(r)
    stay = log_gamma_with_derivatives(b + x) - log_gamma_with_derivatives(b)
    both = log_gamma_with_derivatives(a + b + x) - log_gamma_with_derivatives(a + b)
    now, then = 1 / (alpha + tenure), 1 / (alpha + tx)
    earlier = np.maximum(x - 1, 0) + b
    silence = np.log1p((tenure - tx) * then)
    log_odds = np.where(x > 0, np.log(a / earlier) + (r + x) * silence, -np.inf)
    log_total = np.logaddexp(0, log_odds)
    left = np.exp(log_odds - log_total)
    alive = np.exp(-log_total)
    inverse_span = alive * now + left * then

    value = (
        rate[0]
        + stay[0]
        - both[0]
        + r * np.log(alpha)
        + (r + x) * np.log(now)
        + log_total
    )
    gradient = [
        rate[1] + np.log(alpha * now) + left * silence,
        r / alpha - (r + x) * inverse_span,
        left / a - both[1],
        stay[1] - both[1] - left / earlier,
    ]
    rr, r_alpha, alpha_alpha, aa, ab, bb = np.dot(
        [
            rate[2],
            1 / alpha - inverse_span,
            (r + x) * (alive * now**2 + left * then**2) - r / alpha**2,
            -left / a**2 - both[2],
            -both[2],
            stay[2] - both[2] + left / earlier**2,
        ],
        weights,
    )
    hessian = symmetric_from_upper(
        [[rr, r_alpha, 0, 0], [alpha_alpha, 0, 0], [aa, ab], [bb]]
    )
    odds_slope = np.stack(
        [silence, (r + x) * (now - then), np.full_like(x, 1 / a), -1 / earlier]
    )
    hessian += (odds_slope * (weights * left * alive)) @ odds_slope.T
    return value @ weights, np.dot(gradient, weights), hessian


PURCHASE_LIKELIHOOD = Likelihood(
    parameters=("r", "alpha", "a", "b"),
    features=("frequency", "recency_weeks", "tenure_weeks"),
    derivatives=_derivatives,
    cells=(
        "ceil(4 * log1p(frequency))",
        "ceil(4 * log1p(recency_weeks))",
        "ceil(4 * log1p(tenure_weeks - recency_weeks))",
    ),
    # Moderate, rare and frequent dropout. A small population can have an optimum near each.
    starts=((1.0, 0.1, 0.3, 1.0), (1.0, 0.1, 0.001, 0.1), (1.0, 0.02, 1.0, 2.0)),
    time_scale=("alpha", "tenure_weeks"),
)
