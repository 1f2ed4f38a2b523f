"""Compare the model-fitting jobs with brute-force reference fits on raw edge-case invoice lines."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from itertools import product
from math import ceil, lgamma, log
from statistics import fmean, quantiles, stdev

import pytest
from custlens.plans import model_fits, predicted_value, recommendations, value_backtests
from custlens.queries import predicted_value as queries
from custlens.queries.historical_value import CLTV_HISTORICAL_TIERS_SQL
from custlens.queries.standard import AS_OF, HOLDOUT_CUTOFF, SIX_MONTHS_EARLIER
from custlens.sources.outputs import read_report
from tests import brute_force, sample_data, support
from tests.support import collect_as_dict, collect_rows

LINES = brute_force.prepare_lines(sample_data.edge_case_lines())
CUSTOMERS = brute_force.repeat_customers(LINES, AS_OF)
FIT_REPORTS = ("purchase_fit", "spend_fit")


def approx(expected):
    return pytest.approx(expected, rel=1e-3, abs=1e-5)


def column(rows, column_name):
    return {row.customer_id: row[column_name] for row in rows}


@pytest.fixture(scope="module")
def purchases():
    return brute_force.minimise(brute_force.purchase_objective(CUSTOMERS.values()), 4)


@pytest.fixture(scope="module")
def spend():
    return brute_force.minimise(brute_force.spend_objective(CUSTOMERS.values()), 3)


@pytest.fixture(scope="module")
def values(purchases, spend):
    return {
        key: brute_force.lifetime_value(purchases, spend, c, 6)
        for key, c in CUSTOMERS.items()
    }


def test_saved_models_are_optimal_and_reusable_for_scoring(
    spark, awkward_lines, output, purchases, spend, values
):
    saved_fit = model_fits.run_purchase_fit(spark, awkward_lines, output, AS_OF).first()
    assert saved_fit.converged and saved_fit[:5] == approx((len(CUSTOMERS), *purchases))
    log_likelihood = fmean(
        brute_force.purchase_log_likelihood(saved_fit[1:5], c)
        for c in CUSTOMERS.values()
    )
    assert saved_fit.mean_log_likelihood == pytest.approx(log_likelihood, rel=1e-10)

    saved_fit = model_fits.run_spend_fit(spark, awkward_lines, output, AS_OF).first()
    assert saved_fit.converged and saved_fit[1:4] == approx(spend)
    assert saved_fit.has_finite_mean == (spend[1] > 1)
    objective = brute_force.spend_objective(CUSTOMERS.values())(saved_fit[1:4])
    assert saved_fit.objective == pytest.approx(objective, rel=1e-10)

    scores_df = predicted_value.run_scoring(spark, awkward_lines, output, output, AS_OF)
    assert collect_as_dict(scores_df, "customer_id", "clv_6") == approx(values)


def test_predicted_tiers(spark, awkward_dir, purchases, spend, values):
    result = queries.cltv_predicted_tiers(spark, awkward_dir).collect()
    assert column(result, "clv_6") == approx(values)
    assert column(result, "cltv_p_segment") == brute_force.assign_tiers(
        column(result, "clv_6"), "CBA"
    )
    min_clv = min(values.values())
    max_clv = max(values.values())
    for row in result:
        customer = CUSTOMERS[row.customer_id]
        assert (row.recency_weekly_cltv_p, row.tenure_weekly) == (
            customer.tx,
            customer.tenure,
        )
        assert row.exp_sales_1_month == approx(
            brute_force.expected_purchases(purchases, customer, 4)
        )
        assert row.exp_sales_3_month == approx(
            brute_force.expected_purchases(purchases, customer, 12)
        )
        assert row.expected_average_profit == approx(
            brute_force.expected_order_value(spend, customer)
        )
        assert row.cltv_p == approx(
            1 + 99 * (row.clv_6 - min_clv) / (max_clv - min_clv)
        )


def test_no_dropout_forecast_is_linear_in_horizon(spark, awkward_dir):
    max_tenure = max(c.tenure for c in CUSTOMERS.values())

    def objective(parameters):
        r, alpha = parameters
        terms = (
            lgamma(r + c.x) - (r + c.x) * log(alpha + c.tenure)
            for c in CUSTOMERS.values()
        )
        return (
            0.01 * (r**2 + (alpha / max_tenure) ** 2)
            - fmean(terms)
            + lgamma(r)
            - r * log(alpha)
        )

    r, alpha = brute_force.minimise(objective, 2)
    result = (
        queries.customer_360_no_dropout(spark, awkward_dir)
        .filter("frequency > 1")
        .collect()
    )
    assert column(result, "recency_cltv_p") == column(result, "tenure")
    for name, weeks in [("exp_sales_1_month", 4), ("exp_sales_3_month", 12)]:
        expected = {
            key: weeks * (r + c.x) / (alpha + c.tenure) for key, c in CUSTOMERS.items()
        }
        assert column(result, name) == approx(expected)


def test_total_forecast(spark, awkward_dir, purchases):
    totals = collect_rows(queries.total_purchase_forecast(spark, awkward_dir))
    assert [weeks for weeks, *_ in totals] == [1, 4, 12, 24, 48]
    for weeks, n_customers, total in totals:
        forecasts = [
            brute_force.expected_purchases(purchases, c, weeks)
            for c in CUSTOMERS.values()
        ]
        assert (n_customers, total) == approx((len(forecasts), sum(forecasts)))


def test_frequency_calibration(spark, awkward_dir, purchases):
    expected = [
        sum(
            brute_force.purchase_count_probability(purchases, c.tenure, k)
            for c in CUSTOMERS.values()
        )
        for k in range(7)
    ]
    frequencies, observed, modelled = zip(
        *collect_rows(queries.frequency_calibration(spark, awkward_dir))
    )
    assert frequencies == tuple(range(8))
    assert observed == tuple(
        sum(min(c.x, 7) == k for c in CUSTOMERS.values()) for k in frequencies
    )
    assert modelled == approx([*expected, len(CUSTOMERS) - sum(expected)])


def test_purchase_holdout(spark, awkward_dir):
    train_customers = brute_force.repeat_customers(LINES, HOLDOUT_CUTOFF)
    model = brute_force.minimise(
        brute_force.purchase_objective(train_customers.values()), 4
    )
    holdout_lines = [
        line for line in LINES if HOLDOUT_CUTOFF < line.invoice_ts <= AS_OF
    ]
    groups = defaultdict(list)
    for key, customer in train_customers.items():
        actual = len(
            {line.invoice for line in holdout_lines if line.customer_id == key}
        )
        predicted = brute_force.expected_purchases(model, customer, 12)
        groups[min(customer.x, 7)].append((actual, predicted, abs(actual - predicted)))
    result = collect_rows(queries.purchase_holdout_check(spark, awkward_dir))
    assert [group for group, *_ in result] == sorted(groups)
    for group, *metrics in result:
        assert metrics == approx([len(groups[group]), *map(fmean, zip(*groups[group]))])


def test_forecast_includes_one_time_buyers(spark, awkward_dir):
    all_customers = {
        key: c._replace(x=c.x - 1, tx=c.tx if c.x > 1 else 0)
        for key, c in brute_force.paying_customers(LINES, AS_OF).items()
    }
    model = brute_force.minimise(
        brute_force.purchase_objective(all_customers.values()), 4
    )
    result = queries.forecast_all_customers(spark, awkward_dir).collect()
    assert column(result, "repeat_purchases") == {
        key: c.x for key, c in all_customers.items()
    }
    for row in result:
        customer = all_customers[row.customer_id]
        assert row.p_alive == approx(
            1 / (1 + brute_force.dropout_odds(model, customer))
        )
        assert row.expected_12_weeks == approx(
            brute_force.expected_purchases(model, customer, 12)
        )


def test_fits_models_per_country_meeting_min_customers(spark, awkward_lines, output):
    markets = {
        name: brute_force.repeat_customers(
            [line for line in LINES if line.country == name], AS_OF
        )
        for name in {line.country for line in LINES}
    }
    min_customers = len(markets["Germany"])
    fits = model_fits.run_country_fits(
        spark, awkward_lines, output, AS_OF, min_customers
    ).collect()
    excluded = collect_as_dict(
        read_report(spark, output, "countries_left_out"), "country", "n_customers"
    )
    assert excluded == {
        name: len(market)
        for name, market in markets.items()
        if len(market) < min_customers
    }
    assert sorted(row.country for row in fits) == ["Germany", "United Kingdom"]
    for row in fits:
        customers = markets[row.country].values()
        assert (
            row.purchase_converged
            and row.spend_converged
            and row.n_customers == len(customers)
        )
        for objective, parameters, reported in [
            (
                brute_force.purchase_objective(customers),
                row[2:6],
                row.purchase_objective,
            ),
            (brute_force.spend_objective(customers), row[6:9], row.spend_objective),
        ]:
            assert reported == pytest.approx(objective(parameters), rel=1e-10)
            assert (
                reported
                <= objective(brute_force.minimise(objective, len(parameters))) + 1e-9
            )


def test_country_forecast(spark, awkward_lines, awkward_dir, output):
    lines = [line for line in LINES if line.country == "United Kingdom"]
    as_of = max(line.invoice_ts for line in lines) + timedelta(days=2)
    customers = {
        k: c._replace(tx=c.idle)
        for k, c in brute_force.repeat_customers(lines, as_of).items()
    }
    purchases = brute_force.minimise(
        brute_force.purchase_objective(customers.values(), 0.001), 4
    )
    spend = brute_force.minimise(brute_force.spend_objective(customers.values()), 3)

    result = predicted_value.run_country_forecast(
        spark, awkward_lines, output
    ).collect()
    for months in (1, 6, 12):
        clv = {
            k: brute_force.lifetime_value(purchases, spend, c, months)
            for k, c in customers.items()
        }
        assert column(result, f"clv_{months}") == approx(clv)
    limit = brute_force.upper_outlier_limit([row.clv_6 for row in result])
    capped = column(result, "clv_6_capped")
    assert capped == approx({row.customer_id: min(row.clv_6, limit) for row in result})
    assert column(result, "tier") == brute_force.assign_tiers(capped, "DCBA")
    top_ids = sorted(capped, key=lambda key: (-capped[key], key))[: len(capped) // 5]
    assert column(result, "top_flag") == {key: int(key in top_ids) for key in capped}

    top_value = sum(capped[key] for key in top_ids)
    total = sum(capped.values())
    share = queries.top_customer_share(spark, awkward_dir).first()
    assert tuple(share) == approx(
        (len(capped), len(top_ids), top_value, total, 100 * top_value / total)
    )

    assert spark.read.parquet(f"{output}/purchase_model").first()[1:5] == approx(
        purchases
    )
    assert spark.read.parquet(f"{output}/spend_model").first()[1:4] == approx(spend)
    forecast_4w = {
        k: brute_force.expected_purchases(purchases, c, 4) for k, c in customers.items()
    }
    forecasts_df = read_report(spark, output, "purchase_forecast")
    assert collect_as_dict(forecasts_df, "customer_id", "weeks_4") == approx(
        forecast_4w
    )
    assert read_report(spark, output, "total_purchases").first()[2] == approx(
        sum(forecast_4w.values())
    )
    assert read_report(spark, output, "frequency_calibration").count() == 8
    top_customers = collect_as_dict(
        read_report(spark, output, "top_customers"), "place", "customer_id"
    )
    assert top_customers == dict(
        enumerate(sorted(clv, key=clv.get, reverse=True)[:20], start=1)
    )

    forecast_1w = {
        k: brute_force.expected_purchases(purchases, c, 1) for k, c in customers.items()
    }
    top_buyers = collect_rows(queries.top_expected_buyers(spark, awkward_dir))
    assert [row[1] for row in top_buyers] == sorted(
        forecast_1w, key=lambda key: (-forecast_1w[key], key)
    )[:10]
    assert [row[-1] for row in top_buyers] == approx(
        [forecast_1w[row[1]] for row in top_buyers]
    )

    groups = defaultdict(list)
    for row in result:
        for group_key in product([row.tier, "all"], [str(row.top_flag), "all"]):
            groups[group_key].append(row.clv_6_capped)
    distribution = collect_rows(queries.predicted_value_spread(spark, awkward_dir))
    assert [row[:2] for row in distribution] == sorted(groups)
    for tier, flag, *stats in distribution:
        group_values = groups[tier, flag]
        n = len(group_values)
        mean = fmean(group_values)
        std = stdev(group_values)
        q1, median, q3 = quantiles(group_values, method="inclusive")
        inliers = [
            x for x in group_values if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)
        ]
        confidence_interval = mean - 1.96 * std / n**0.5, mean + 1.96 * std / n**0.5
        boxplot_stats = q1, median, q3, min(inliers), max(inliers), n - len(inliers)
        assert stats == approx([n, mean, std, *confidence_interval, *boxplot_stats])


def test_recommendations(spark, awkward_lines, output, values):
    tiers = brute_force.assign_tiers(values, "CBA")
    product_by_tier = {
        tier: brute_force.top_recommended_product(
            line for line in LINES if tiers.get(line.customer_id) == tier
        )
        for tier in "ABC"
    }
    germany_ids = {line.customer_id for line in LINES if line.country == "Germany"}
    recommendations_df = recommendations.run_recommendations(
        spark, awkward_lines, output, AS_OF
    )
    assert collect_rows(recommendations_df.drop("cltv_p")) == sorted(
        (
            key,
            tier,
            key in germany_ids,
            product_by_tier[tier] if key in germany_ids else "",
        )
        for key, tier in tiers.items()
    )
    chosen_products_df = read_report(spark, output, "chosen_products").filter(
        "description IS NOT NULL"
    )
    assert (
        collect_as_dict(chosen_products_df, "cltv_p_segment", "stock_code")
        == product_by_tier
    )
    assert read_report(spark, output, "top_rules").count() == 15
    tier_sizes = collect_as_dict(
        read_report(spark, output, "tier_summary"), "cltv_p_segment", "n_customers"
    )
    assert sum(tier_sizes.values()) == len(tiers)
    assert all(
        read_report(spark, output, name).first().converged for name in FIT_REPORTS
    )


def test_spend_holdout(spark, awkward_dir):
    train_customers = brute_force.repeat_customers(LINES, HOLDOUT_CUTOFF)
    model = brute_force.minimise(
        brute_force.spend_objective(train_customers.values()), 3
    )
    holdout_lines = [
        line for line in LINES if HOLDOUT_CUTOFF < line.invoice_ts <= AS_OF
    ]
    groups = defaultdict(list)
    for key, customer in train_customers.items():
        if customer_lines := [
            line for line in holdout_lines if line.customer_id == key
        ]:
            actual = sum(x.quantity * x.price for x in customer_lines) / len(
                {x.invoice for x in customer_lines}
            )
            predicted = brute_force.expected_order_value(model, customer)
            errors = abs(predicted - actual), abs(customer[-1] - actual)
            groups[min(customer.x, 7)].append((actual, predicted, *errors))
    result = collect_rows(queries.spend_holdout_check(spark, awkward_dir))
    assert sum(n_customers for _, n_customers, *_ in result) == len(train_customers)
    for group, _, *metrics in result:
        assert metrics == approx([len(groups[group]), *map(fmean, zip(*groups[group]))])


def test_value_backtest(spark, awkward_lines, output):
    cutoff = SIX_MONTHS_EARLIER
    train_customers = brute_force.repeat_customers(LINES, cutoff)
    purchases = brute_force.minimise(
        brute_force.purchase_objective(train_customers.values()), 4
    )
    spend = brute_force.minimise(
        brute_force.spend_objective(train_customers.values()), 3
    )
    predicted = {
        k: brute_force.lifetime_value(purchases, spend, c, 6)
        for k, c in train_customers.items()
    }
    realised = defaultdict(float)
    invoices = defaultdict(set)
    for line in LINES:
        if (
            1
            <= (month := ceil((line.invoice_ts - cutoff).total_seconds() / 2_627_856))
            <= 6
        ):
            realised[line.customer_id] += line.quantity * line.price / 1.01**month
            invoices[line.customer_id].add(line.invoice)

    result = value_backtests.run_value_backtest(
        spark, awkward_lines, output, cutoff
    ).collect()
    all_customers = brute_force.paying_customers(LINES, cutoff)
    assert column([row for row in result if row.clv_6 is not None], "clv_6") == approx(
        predicted
    )
    assert column(result, "realised_6") == pytest.approx(
        {key: realised[key] for key in all_customers}
    )
    assert column(result, "later_invoices") == {
        key: len(invoices[key]) for key in all_customers
    }

    errors = [abs(predicted[key] - realised[key]) for key in train_customers]
    totals = sum(predicted.values()), sum(realised[key] for key in train_customers)
    accuracy = read_report(spark, output, "value_accuracy").first()
    assert tuple(accuracy) == approx((len(train_customers), *totals, fmean(errors)))
    grouped_outcomes = read_report(spark, output, "segment_outcomes").groupBy(
        "segmentation"
    )
    sizes = dict(grouped_outcomes.sum("n_customers").collect())
    assert [sizes[s] for s in value_backtests.SEGMENTATIONS] == [
        len(all_customers)
    ] * 2 + [len(train_customers)]
