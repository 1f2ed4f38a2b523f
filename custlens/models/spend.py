"""The Gamma-Gamma model of spend per purchase (Fader, Hardie and Lee, J. Marketing Research, 2005).

A customer's purchase values follow a gamma distribution with shape ``p`` and an individual rate,
itself drawn from a gamma distribution with shape ``q`` and rate ``v``. Features are
``frequency`` (x) and ``monetary_avg`` (m, the mean purchase value).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from custlens.models.likelihood import (
    Derivatives,
    Likelihood,
    log_gamma_with_derivatives,
    symmetric_from_upper,
)


@dataclass(frozen=True)
class SpendModel:
    """Gamma-Gamma parameters. The population mean spend is finite only if ``q > 1``."""

    p: float
    q: float
    v: float

    def __post_init__(self) -> None:
        if not all(0 < value < np.inf for value in vars(self).values()):
            raise ValueError(f"Parameters must be positive and finite: {self}")

    def expected_order_value(self) -> Column:
        """Return the expected value of a customer's next purchase, or null where undefined."""
        denominator = f"({self.p}D * frequency + {self.q}D - 1)"
        numerator = f"{self.p}D * ({self.v}D + frequency * monetary_avg)"
        return F.expr(f"IF({denominator} > 0, {numerator} / {denominator}, NULL)")


def _derivatives(
    parameters: np.ndarray, weights: np.ndarray, x: np.ndarray, m: np.ndarray
) -> Derivatives:
    p, q, v = parameters
    lgamma_pxq = log_gamma_with_derivatives(p * x + q)
    lgamma_px = log_gamma_with_derivatives(p * x)
    lgamma_q = log_gamma_with_derivatives(q)
    total_spend = x * m
    log_spend_ratio = -np.log1p(v / total_spend)
    log_prior_ratio = -np.log1p(total_spend / v)
    inv_posterior_rate = 1 / (v + total_spend)

    log_likelihood = (
        lgamma_pxq[0]
        - lgamma_px[0]
        - lgamma_q[0]
        + p * x * log_spend_ratio
        + q * log_prior_ratio
        - np.log(m)
    )
    gradient = [
        x * (lgamma_pxq[1] - lgamma_px[1] + log_spend_ratio),
        lgamma_pxq[1] - lgamma_q[1] + log_prior_ratio,
        q / v - (p * x + q) * inv_posterior_rate,
    ]
    pp, pq, pv, qq, qv, vv = np.dot(
        [
            x * x * (lgamma_pxq[2] - lgamma_px[2]),
            x * lgamma_pxq[2],
            -x * inv_posterior_rate,
            lgamma_pxq[2] - lgamma_q[2],
            1 / v - inv_posterior_rate,
            (p * x + q) * inv_posterior_rate**2 - q / v**2,
        ],
        weights,
    )
    return (
        log_likelihood @ weights,
        np.dot(gradient, weights),
        symmetric_from_upper([[pp, pq, pv], [qq, qv], [vv]]),
    )


SPEND_LIKELIHOOD = Likelihood(
    parameters=("p", "q", "v"),
    features=("frequency", "monetary_avg"),
    derivatives=_derivatives,
    cells=("ceil(4 * log1p(frequency))", "ceil(8 * ln(monetary_avg))"),
    starts=((1.0, 1.0, 1.0),),
)
