"""Distributed penalised maximum likelihood estimation, for one population or per group.

The objective is ``penalty * sum(parameter**2) - mean(log-likelihood)``. Each Newton step is one
pass over all customers, in which tasks sum the likelihood's derivatives and only the partial sums
are shuffled. To reduce the number of passes, the optimiser is warm-started from a fit on weighted
bins of similar customers. It then usually converges in two or three full passes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from custlens.models.likelihood import Derivatives, Likelihood
from custlens.runtime import create_local_dataframe, materialize

DEFAULT_PENALTY = 0.01
ALLOW_UNCONVERGED_SETTING = "spark.custlens.allowUnconverged"

# The optimiser has converged when the next step's predicted decrease in the objective is below this.
_TOLERANCE = 1e-12
_NOISE = 1e-6
_MAX_EVALUATIONS = 200
_MAX_LOG_STEP = 2.0
_MAX_LOG_PARAMETER = 70.0
_GROUPS_AT_ONCE = 10_000

log = logging.getLogger(__name__)


class ConvergenceError(RuntimeError):
    """Raised when a fit did not converge and must not be used to score customers."""


def require_converged(spark: SparkSession, converged: bool, name: str) -> None:
    """Raise ``ConvergenceError`` for an unconverged fit, unless the session config allows it."""
    if (
        not converged
        and spark.conf.get(ALLOW_UNCONVERGED_SETTING, "false").lower() != "true"
    ):
        raise ConvergenceError(
            f"The {name} did not converge, so nobody was scored with it. "
            f"To use it all the same, set {ALLOW_UNCONVERGED_SETTING}=true."
        )


@dataclass(frozen=True)
class FitResult:
    """Fitted parameters, goodness-of-fit metrics and convergence status."""

    n_customers: int
    parameters: Mapping[str, float]
    mean_log_likelihood: float
    objective: float
    converged: bool
    n_passes: int

    def as_row(self) -> tuple:
        """Return the result as a tuple matching the schema of :func:`fit_to_dataframe`."""
        metrics = (
            self.mean_log_likelihood,
            self.objective,
            self.converged,
            self.n_passes,
        )
        return self.n_customers, *self.parameters.values(), *metrics


def _fit_result_schema(likelihood: Likelihood) -> str:
    parameter_fields = ", ".join(f"{name} double" for name in likelihood.parameters)
    metric_fields = (
        "mean_log_likelihood double, objective double, converged boolean, n_passes int"
    )
    return f"n_customers bigint, {parameter_fields}, {metric_fields}"


def fit_to_dataframe(
    spark: SparkSession, likelihood: Likelihood, result: FitResult | None
) -> DataFrame:
    """Convert a fit to a one-row DataFrame for reporting or saving; empty if ``result`` is None."""
    return create_local_dataframe(
        spark, [result.as_row()] if result else [], _fit_result_schema(likelihood)
    )


def fit(
    features: DataFrame, likelihood: Likelihood, penalty: float = DEFAULT_PENALTY
) -> FitResult | None:
    """Fit one model to all rows, or return None if empty. Scans ``features`` several times."""
    keyed = _select_keyed_features(features, likelihood, "0")
    starts = _compute_initial_estimates(keyed, likelihood, penalty).collect()
    return _refine_estimates(keyed, likelihood, penalty, starts).get(0)


def fit_by_group(
    features: DataFrame,
    likelihood: Likelihood,
    by: str,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit one model per value of ``by``, returning a :func:`fit_to_dataframe` row for each.

    Groups are fitted in batches of 10,000 that share each scan of ``features``. A group's
    customers are never collected onto a single node.
    """
    spark = features.sparkSession
    keyed = _select_keyed_features(features.dropna(subset=by), likelihood, by)
    schema = f"{by} {dict(features.dtypes)[by]}, {_fit_result_schema(likelihood)}"
    result_dfs = [create_local_dataframe(spark, [], schema)]
    starts = _compute_initial_estimates(keyed, likelihood, penalty).toLocalIterator()
    for batch in batched(starts, _GROUPS_AT_ONCE):
        fits = _refine_estimates(keyed, likelihood, penalty, batch)
        rows = [(key, *result.as_row()) for key, result in fits.items()]
        result_dfs.append(
            materialize(create_local_dataframe(spark, rows, schema).coalesce(1))
        )
    return reduce(DataFrame.unionByName, result_dfs)


def _select_keyed_features(
    features: DataFrame, likelihood: Likelihood, key: str
) -> DataFrame:
    feature_exprs = [f"double({name}) AS {name}" for name in likelihood.features]
    return features.selectExpr(f"{key} AS key", *feature_exprs)


class _NewtonOptimizer:
    """Damped Newton optimiser in log-parameter space. The caller supplies each evaluation."""

    def __init__(
        self, start: Sequence[float], units: Sequence[float], n: int, penalty: float
    ):
        self.n = n
        self.penalties = penalty / np.square(units)
        self.trial = self.best = np.array(start, float)
        self.step = np.zeros_like(self.best)
        self.objective = np.inf
        self.mean_log_likelihood = -np.inf
        self.evaluations = 0
        self.converged = False

    @property
    def finished(self) -> bool:
        """Whether the optimiser has converged, diverged or reached the evaluation limit."""
        diverged = (
            np.abs(np.log(self.best)).max() > _MAX_LOG_PARAMETER
            and self.evaluations > 0
        )
        return self.converged or diverged or self.evaluations >= _MAX_EVALUATIONS

    def observe(self, sums: Derivatives) -> None:
        """Update the state from the log-likelihood and derivatives at ``trial``, then advance it."""
        self.evaluations += 1
        mean_ll, ll_gradient, ll_hessian = (total / self.n for total in sums)
        l2_terms = self.penalties * self.trial**2
        objective = l2_terms.sum() - mean_ll
        # Near the optimum, a real improvement can be smaller than the rounding error in the sums.
        if objective <= self.objective + _NOISE + _TOLERANCE * abs(self.objective):
            self.best, self.objective, self.mean_log_likelihood = (
                self.trial,
                objective,
                mean_ll,
            )
            gradient = 2 * l2_terms - self.best * ll_gradient
            hessian = (
                np.diag(gradient + 2 * l2_terms)
                - np.outer(self.best, self.best) * ll_hessian
            )
            # Absolute eigenvalues ensure a descent direction where the objective is not convex.
            eigvals, eigvecs = np.linalg.eigh(hessian)
            step = -eigvecs @ (
                eigvecs.T @ gradient / np.maximum(np.abs(eigvals), _TOLERANCE / 10)
            )
            self.converged = bool(-gradient @ step < _TOLERANCE)
            self.step = step / max(1.0, np.abs(step).max() / _MAX_LOG_STEP)
        else:
            self.step = self.step / 4
        self.trial = self.best * np.exp(self.step)


def _compute_initial_estimates(
    keyed: DataFrame, likelihood: Likelihood, penalty: float
) -> DataFrame:
    """Return each group's size, penalty units and initial estimates.

    Customers are aggregated into bins first, so only the bins are sent to Python workers.
    """
    feature_names = likelihood.features
    time_parameter, time_feature = likelihood.time_scale or (None, "1D")
    bins = keyed.groupBy("key", *map(F.expr, likelihood.cells)).agg(
        F.count("*").alias("weight"),
        F.expr(f"max({time_feature}) AS longest"),
        *[F.avg(name).alias(name) for name in feature_names],
    )

    def fit_bins(summary: pa.Table) -> pa.Table:
        weights = summary["weight"].to_numpy()
        columns = [summary[name].to_numpy() for name in feature_names]
        max_duration = float(summary["longest"].to_numpy().max()) or 1.0
        units = np.array(
            [
                max_duration if p == time_parameter else 1.0
                for p in likelihood.parameters
            ]
        )
        n = int(weights.sum())
        optimizers = [
            _NewtonOptimizer(units * start, units, n, penalty)
            for start in likelihood.starts
        ]
        for optimizer in optimizers:
            while not optimizer.finished:
                optimizer.observe(
                    likelihood.derivatives(optimizer.trial, weights * 1.0, *columns)
                )
        best = min(optimizers, key=lambda opt: (not opt.converged, opt.objective)).best
        return pa.table(
            {"key": summary["key"][:1], "n": [n], "units": [units], "start": [best]}
        )

    schema = (
        f"key {keyed.dtypes[0][1]}, n bigint, units array<double>, start array<double>"
    )
    summaries = bins.select("key", "weight", "longest", *feature_names)
    return summaries.groupBy("key").applyInArrow(fit_bins, schema)


def _refine_estimates(
    keyed: DataFrame, likelihood: Likelihood, penalty: float, starts: Sequence[Row]
) -> dict[Any, FitResult]:
    """Refine the initial estimates on the full data, with one scan per Newton step."""
    optimizers = {
        row.key: _NewtonOptimizer(row.start, row.units, row.n, penalty)
        for row in starts
    }
    while trial_points := {
        key: opt.trial for key, opt in optimizers.items() if not opt.finished
    }:
        sums = _sum_derivatives(keyed, likelihood, trial_points)
        for key in trial_points:
            optimizers[key].observe(sums[key])
    if n_unconverged := sum(
        not optimizer.converged for optimizer in optimizers.values()
    ):
        log.warning("%d of %d fits did not converge", n_unconverged, len(optimizers))
    return {
        key: FitResult(
            n_customers=optimizer.n,
            parameters=dict(zip(likelihood.parameters, optimizer.best.tolist())),
            mean_log_likelihood=float(optimizer.mean_log_likelihood),
            objective=float(optimizer.objective),
            converged=optimizer.converged,
            n_passes=optimizer.evaluations,
        )
        for key, optimizer in optimizers.items()
    }


def _sum_derivatives(
    keyed: DataFrame, likelihood: Likelihood, trial_points: Mapping[Any, np.ndarray]
) -> dict[Any, Derivatives]:
    """Sum the log-likelihood, gradient and Hessian at each group's trial point in one scan."""
    k = len(likelihood.parameters)
    sum_columns = [f"sum_{index}" for index in range(1 + k + k * k)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, key_type = {}, None
        for batch in batches:
            keys = batch["key"].dictionary_encode()
            key_type = batch["key"].type
            columns = [batch[name].to_numpy() for name in likelihood.features]
            for index, key in enumerate(keys.dictionary.to_pylist()):
                if key in trial_points:
                    rows = np.flatnonzero(keys.indices.to_numpy() == index)
                    group_features = [column[rows] for column in columns]
                    derivatives = likelihood.derivatives(
                        trial_points[key], np.ones(rows.size), *group_features
                    )
                    sums[key] = sums.get(key, 0) + np.concatenate(
                        derivatives, axis=None
                    )
        if sums:
            arrays = [pa.array(list(sums), key_type), *np.array(list(sums.values())).T]
            yield pa.record_batch(arrays, ["key", *sum_columns])

    schema = ", ".join(
        [f"key {keyed.dtypes[0][1]}", *[f"{name} double" for name in sum_columns]]
    )
    totals = keyed.mapInArrow(sum_partition, schema).groupBy("key").sum(*sum_columns)
    return {
        key: (
            log_likelihood,
            np.array(derivatives[:k]),
            np.reshape(derivatives[k:], (k, k)),
        )
        for key, log_likelihood, *derivatives in totals.collect()
    }
