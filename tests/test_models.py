"""Tests for the likelihoods, forecasts and fitting of the purchase and spend models."""

from __future__ import annotations

import math
from dataclasses import astuple

import numpy as np
import pytest

from custlens.models import fitting
from custlens.models.likelihood import log_gamma_with_derivatives
from custlens.models.purchases import PURCHASE_LIKELIHOOD, PurchaseModel
from custlens.models.spend import SPEND_LIKELIHOOD, SpendModel
from custlens.operators import forecast
from custlens.queries.standard import STORED_PURCHASE_MODEL, STORED_SPEND_MODEL
from custlens.runtime import create_local_dataframe
from tests import brute_force
from tests.brute_force import Customer

EXAMPLE_CUSTOMER = Customer(x=2, tx=30.43, tenure=38.86, idle=8.43, mean_spend=22.35)
SAMPLE_CUSTOMERS = [
    EXAMPLE_CUSTOMER,
    Customer(0, 0, 9, 9, 5),
    Customer(1, 0, 0, 0, 800),
    Customer(40, 95, 99, 4, 0.5),
]


def features(spark, customers, groups=None):
    return create_local_dataframe(
        spark,
        [
            (i, groups[i] if groups else "", *customer)
            for i, customer in enumerate(customers)
        ],
        """customer_id bigint, country string, frequency bigint, recency_weeks double,
           tenure_weeks double, idle_weeks double, monetary_avg double""",
    )


def simulate_customers(n, purchase_model, spend_model, seed):
    """Sample `n` synthetic customers from the given purchase and spend models."""
    rng, customers = np.random.default_rng(seed), []
    for _ in range(n):
        tenure = rng.uniform(30, 100)
        rate = rng.gamma(purchase_model.r, 1 / purchase_model.alpha)
        purchases_until_churn = rng.geometric(
            max(rng.beta(purchase_model.a, purchase_model.b), 1e-9)
        )
        purchase_times = np.sort(rng.uniform(0, tenure, rng.poisson(rate * tenure)))[
            :purchases_until_churn
        ]
        scale = 1 / rng.gamma(spend_model.q, 1 / spend_model.v)
        mean_spend = rng.gamma(spend_model.p, scale, max(purchase_times.size, 1)).mean()
        customers.append(
            Customer(
                purchase_times.size,
                purchase_times.max(initial=0),
                tenure,
                0,
                mean_spend,
            )
        )
    return customers


def test_log_gamma_and_derivatives_match_reference_values():
    points = np.array([1e-18, 1e-6, 0.5, 1, 7.25, 1e3, 1e9])
    assert log_gamma_with_derivatives(points)[0] == pytest.approx(
        [math.lgamma(z) for z in points], 1e-13, 1e-13
    )
    assert log_gamma_with_derivatives(1.0)[1:, 0] == pytest.approx(
        [-np.euler_gamma, np.pi**2 / 6], rel=1e-12
    )


@pytest.mark.parametrize(
    ("likelihood", "direct", "parameters", "customers", "columns"),
    [
        (
            PURCHASE_LIKELIHOOD,
            brute_force.purchase_log_likelihood,
            [0.4, 4, 0.8, 2.4],
            SAMPLE_CUSTOMERS,
            [0, 1, 2],
        ),
        (
            SPEND_LIKELIHOOD,
            brute_force.spend_log_likelihood,
            [6, 0.7, 15],
            SAMPLE_CUSTOMERS[2:],
            [0, 4],
        ),
    ],
    ids=["purchases", "spend"],
)
def test_derivatives_match_finite_differences(
    likelihood, direct, parameters, customers, columns
):
    weights = np.arange(1.0, len(customers) + 1)

    def evaluate_at(point):
        return likelihood.derivatives(
            point, weights, *np.array(customers, float).T[columns]
        )

    value, gradient, hessian = evaluate_at(np.array(parameters))
    assert value == pytest.approx(
        weights @ [direct(parameters, c) for c in customers], rel=1e-12
    )
    for index, step in enumerate(np.eye(len(parameters)) * 1e-5):
        forward = evaluate_at(parameters + step)
        backward = evaluate_at(parameters - step)
        assert gradient[index] == pytest.approx(
            (forward[0] - backward[0]) / 2e-5, rel=1e-6
        )
        assert hessian[index] == pytest.approx(
            (forward[1] - backward[1]) / 2e-5, rel=1e-5
        )


def test_models_reproduce_worked_example(spark):
    purchase_loglik = brute_force.purchase_log_likelihood(
        astuple(STORED_PURCHASE_MODEL), EXAMPLE_CUSTOMER
    )
    spend_loglik = brute_force.spend_log_likelihood(
        astuple(STORED_SPEND_MODEL), EXAMPLE_CUSTOMER
    )
    assert (purchase_loglik, spend_loglik) == pytest.approx((-9.458606, -3.551317))
    df = features(spark, [EXAMPLE_CUSTOMER])
    forecast_row = forecast.purchase_forecast(
        df, STORED_PURCHASE_MODEL, [4, 12, 39]
    ).first()
    assert forecast_row[1:] == pytest.approx((0.147334, 0.424116, 1.226028), abs=1e-6)
    clv_row = forecast.with_lifetime_value(
        df, STORED_PURCHASE_MODEL, STORED_SPEND_MODEL
    ).first()
    assert (clv_row.expected_average_profit, clv_row.clv_6) == pytest.approx(
        (24.663714, 20.600636)
    )


@pytest.mark.parametrize(
    "parameters",
    [
        (0.243, 4.414, 0.793, 2.426),
        (3, 0.5, 6, 9),
        (2, 8, 1, 3),
        (2, 8, 0.25, 0.75),
        (2, 8, 0.1, 0.2),
    ],
    ids=["stored", "slow series", "a is 1", "a + b is 1", "a + b is below 1"],
)
def test_forecasts_match_published_formula_including_at_singularities(
    spark, parameters
):
    r, alpha, a, b = parameters
    scored = forecast.purchase_forecast(
        features(spark, SAMPLE_CUSTOMERS), PurchaseModel(*parameters), [48]
    )
    for customer_id, purchases in scored.collect():
        perturbed_forecasts = [
            brute_force.expected_purchases(
                (r, alpha, a + delta, b), SAMPLE_CUSTOMERS[customer_id], 48
            )
            for delta in (-1e-5, 1e-5)
        ]
        assert purchases == pytest.approx(np.mean(perturbed_forecasts), rel=1e-7)


def test_forecasts_stay_finite_for_millions_of_invoices(spark):
    df = features(
        spark, [Customer(5_000_000, 100, 100, 0, 9), Customer(5_000_000, 99, 100, 1, 9)]
    )
    clv_df = forecast.with_lifetime_value(df, STORED_PURCHASE_MODEL, STORED_SPEND_MODEL)
    active, churned = clv_df.orderBy("customer_id").collect()
    assert active.clv_1 == pytest.approx(9 * 4.345 * 5e6 / 104.414 / 1.01, rel=0.02)
    assert active.clv_1 < active.clv_6 < active.clv_12 < math.inf
    assert (churned.clv_1, churned.clv_12) == (0, 0)


def test_expected_order_value_is_null_when_model_mean_is_undefined(spark):
    model = SpendModel(p=0.1, q=0.5, v=1)
    clv_df = forecast.with_lifetime_value(
        features(spark, [EXAMPLE_CUSTOMER]), STORED_PURCHASE_MODEL, model
    )
    assert clv_df.select("expected_average_profit", "clv_6").first() == (None, None)


def test_parameters_must_be_positive():
    with pytest.raises(ValueError):
        PurchaseModel(1, 1, 0, 1)
    with pytest.raises(ValueError):
        SpendModel(1, math.nan, 1)


def test_fit_recovers_true_parameters_from_simulated_data(spark):
    purchase_model = PurchaseModel(0.8, 5, 0.7, 2.5)
    spend_model = SpendModel(4, 3.5, 20)
    df = features(
        spark, simulate_customers(20_000, purchase_model, spend_model, seed=0)
    )
    for true_model, likelihood, training_df in [
        (purchase_model, PURCHASE_LIKELIHOOD, df),
        (spend_model, SPEND_LIKELIHOOD, df.filter("frequency > 0")),
    ]:
        result = fitting.fit(training_df, likelihood, penalty=0)
        assert result.converged and result.n_passes <= 6
        assert list(result.parameters.values()) == pytest.approx(
            astuple(true_model), rel=0.1
        )


@pytest.mark.parametrize(
    "customers",
    [
        [EXAMPLE_CUSTOMER],
        [EXAMPLE_CUSTOMER] * 3,
        [EXAMPLE_CUSTOMER, SAMPLE_CUSTOMERS[-1], Customer(3_000_000, 99, 99, 0, 40)],
    ],
    ids=["one customer", "identical customers", "millions of invoices"],
)
def test_fit_converges_on_degenerate_inputs(spark, customers):
    for likelihood in (PURCHASE_LIKELIHOOD, SPEND_LIKELIHOOD):
        result = fitting.fit(features(spark, customers), likelihood)
        assert result.converged and math.isfinite(result.objective)
        assert all(0 < value < math.inf for value in result.parameters.values())


@pytest.mark.parametrize(
    "customers",
    [
        [Customer(2, 0, 1, 1, 5)] * 3,
        [*SAMPLE_CUSTOMERS[2:], Customer(3_000_000, 99, 99, 0, 40)],
    ],
    ids=["everyone", "one in three"],
)
def test_fit_without_optimum_stops_early_and_reports_non_convergence(spark, customers):
    """With repeat purchases at time zero, the likelihood keeps increasing as alpha approaches 0."""
    result = fitting.fit(features(spark, customers), PURCHASE_LIKELIHOOD)
    assert (
        not result.converged
        and result.n_passes <= 3
        and math.isfinite(result.objective)
    )
    assert all(0 < value < math.inf for value in result.parameters.values())


def test_fit_converges_despite_numerical_noise_from_extreme_outlier(spark):
    typical_customers = [
        c
        for c in simulate_customers(150, STORED_PURCHASE_MODEL, STORED_SPEND_MODEL, 0)
        if c.x
    ]
    markets = [
        [*typical_customers, Customer(multiplier * 10**8, 99, 99, 0, 40)]
        for multiplier in range(1, 21)
    ]
    group_keys = [str(index) for index, market in enumerate(markets) for _ in market]
    df = features(
        spark, [customer for market in markets for customer in market], group_keys
    )
    fits = fitting.fit_by_group(df, SPEND_LIKELIHOOD, "country").collect()
    assert len(fits) == 20 and all(row.converged and row.n_passes <= 4 for row in fits)


def test_fit_by_group_fits_each_group_independently(spark, monkeypatch):
    monkeypatch.setattr(fitting, "_GROUPS_AT_ONCE", 2)
    markets = {
        name: simulate_customers(
            80, PurchaseModel(r, 5, 0.7, 2.5), STORED_SPEND_MODEL, seed=r
        )
        for r, name in enumerate(["", "b", "c"], start=1)
    }
    all_customers = [customer for members in markets.values() for customer in members]
    df = features(spark, all_customers, [name for name in markets for _ in range(80)])
    fits = fitting.fit_by_group(df, PURCHASE_LIKELIHOOD, "country").collect()
    assert sorted(row.country for row in fits) == list(markets)
    for row in fits:
        objective = brute_force.purchase_objective(markets[row.country])
        assert row.converged and row.n_customers == 80
        assert row.objective == pytest.approx(
            objective((row.r, row.alpha, row.a, row.b)), rel=1e-11
        )
        assert row.objective <= objective(brute_force.minimise(objective, 4)) + 1e-9
