"""Queries that fit the purchase (BG/NBD) and spend (Gamma-Gamma) models before predicting.

Fitted results have no SQL equivalent, so the tests compare these queries with a brute-force fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlens.operators import forecast
from custlens.plans import model_fits, value_backtests
from custlens.plans import predicted_value as plans
from custlens.plans.customer_table import run_customer_360
from custlens.queries.scoring import lifetime_features
from custlens.queries.standard import (
    AS_OF,
    HOLDOUT_CUTOFF,
    HOME_MARKET,
    SIX_MONTHS_EARLIER,
    load_capped_customer_base,
)
from custlens.runtime import new_scratch_path
from custlens.sources.tables import read_lines

_SEARCH_DETAILS = ("converged", "n_passes")


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each customer's RFM segment, historical tier and predicted tier."""
    output_path = new_scratch_path(spark, "customer-360")
    return run_customer_360(spark, read_lines(spark, data_dir), output_path, AS_OF)


def customer_360_no_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the customer 360 table, assuming no customer has churned."""
    output_path = new_scratch_path(spark, "customer-360-no-dropout")
    return run_customer_360(
        spark, read_lines(spark, data_dir), output_path, AS_OF, recency="tenure"
    )


def bgnbd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the purchase model on all repeat customers, then save and return its parameters."""
    lines = read_lines(spark, data_dir)
    output_path = new_scratch_path(spark, "purchase-fit")
    return model_fits.run_purchase_fit(spark, lines, output_path, AS_OF).drop(
        *_SEARCH_DETAILS
    )


def gamma_gamma_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the spend model on all repeat customers, then save and return its parameters."""
    lines = read_lines(spark, data_dir)
    output_path = new_scratch_path(spark, "spend-fit")
    return model_fits.run_spend_fit(spark, lines, output_path, AS_OF).drop(
        *_SEARCH_DETAILS
    )


def country_model_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' parameters for each country with at least 50 repeat customers."""
    lines = read_lines(spark, data_dir)
    output_path = new_scratch_path(spark, "country-fits")
    models = model_fits.run_country_fits(spark, lines, output_path, AS_OF)
    return models.drop("purchase_converged", "spend_converged")


def cltv_predicted_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repeat customer's purchases, order value, 6-month CLTV and tertile."""
    return plans.predict_value_tiers(load_capped_customer_base(spark, data_dir))


def total_purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total purchases across all repeat customers over five horizons."""
    features = lifetime_features(spark, data_dir)
    return forecast.total_purchase_forecast(
        features, model_fits.fit_purchase_model(features)
    )


def frequency_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected customer counts for each purchase frequency."""
    features = lifetime_features(spark, data_dir)
    return forecast.frequency_calibration(
        features, model_fits.fit_purchase_model(features)
    )


def purchase_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual purchases over the 12-week holdout period."""
    return model_fits.evaluate_purchase_holdout(
        read_lines(spark, data_dir), HOLDOUT_CUTOFF
    )


def forecast_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paying customer's probability of being active and 12-week forecast."""
    return model_fits.forecast_paying_customers(read_lines(spark, data_dir), AS_OF)


def country_cltv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted CLTV, quartile and top-20% flag per home-market repeat customer."""
    output_path = new_scratch_path(spark, "country-forecast")
    return plans.run_country_forecast(
        spark, read_lines(spark, data_dir), output_path, HOME_MARKET
    )


def top_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of predicted 6-month CLTV from the top 20% of home-market customers."""
    return plans.top_customer_value_share(
        plans.country_forecast(read_lines(spark, data_dir), HOME_MARKET)
    )


def predicted_value_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics and means of home-market CLTV, by tier and top-20% flag."""
    output_path = new_scratch_path(spark, "predicted-spread")
    return plans.run_predicted_spread(
        spark, read_lines(spark, data_dir), output_path, HOME_MARKET
    )


def top_expected_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 home-market customers by expected purchases in the next week."""
    output_path = new_scratch_path(spark, "top-buyers")
    return plans.run_top_buyers(
        spark, read_lines(spark, data_dir), output_path, HOME_MARKET
    )


def spend_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual order values over the 12-week holdout period."""
    lines = read_lines(spark, data_dir)
    output_path = new_scratch_path(spark, "spend-holdout")
    return value_backtests.run_spend_holdout(spark, lines, output_path, HOLDOUT_CUTOFF)


def cltv_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's segments and predicted CLTV 6 months earlier with actual spend."""
    lines = read_lines(spark, data_dir)
    output_path = new_scratch_path(spark, "value-backtest")
    return value_backtests.run_value_backtest(
        spark, lines, output_path, SIX_MONTHS_EARLIER
    )
