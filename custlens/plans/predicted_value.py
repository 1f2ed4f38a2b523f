"""Predict purchases and lifetime value (CLV) for repeat customers, globally or for one country."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.binning import QUARTILES, TERTILES
from custlens.functions.money import total
from custlens.models import store
from custlens.models.purchases import PurchaseModel
from custlens.models.spend import SpendModel
from custlens.operators import forecast, profiling
from custlens.operators.cleaning import cap_outliers, clean_lines
from custlens.operators.customers import top_customers
from custlens.operators.value import flag_top_fraction, with_quantile_tiers
from custlens.plans.historical_value import segments_with_value
from custlens.plans.model_fits import (
    fit_both_models,
    fit_purchase_model,
    build_repeat_customer_features,
)
from custlens.plans.segmentation import CustomerBase, build_customer_base
from custlens.runtime import materialize
from custlens.sources.inputs import Source, load
from custlens.sources.outputs import SideOutputs, write_table

# The single-country purchase model uses weaker regularization than the global fit.
COUNTRY_PURCHASE_PENALTY = 0.001


def predict_value_tiers(
    base: CustomerBase, recency: str = "span", output: str | None = None
) -> DataFrame:
    """Fit both models, then predict purchases, CLV and value tier for each repeat customer.

    ``clv_6`` is the discounted six-month CLV, ``cltv_p`` is that value scaled to 1-100, and
    ``cltv_p_segment`` is its tertile. Purchase forecasts treat a month as four weeks.
    Fit reports are written to ``output`` if it is set.
    """
    features = forecast.lifetime_features(*base, recency)
    models = fit_both_models(features, output=output)
    horizons = {"exp_sales_1_month": 4, "exp_sales_3_month": 12}
    forecast_df = forecast.with_expected_purchases(features, models.purchases, horizons)
    clv_df = forecast.with_lifetime_value(
        forecast_df, models.purchases, models.spend, months=[6]
    )
    predictions = clv_df.selectExpr(
        "customer_id",
        "recency_days AS recency_cltv_p",
        "tenure_days AS tenure",
        "monetary_avg",
        "recency_weeks AS recency_weekly_cltv_p",
        "tenure_weeks AS tenure_weekly",
        *horizons,
        "expected_average_profit",
        "clv_6",
    )
    return with_quantile_tiers(
        materialize(predictions), "clv_6", TERTILES, "cltv_p_segment", scaled="cltv_p"
    )


def assign_tiers_from_models(
    features: DataFrame, purchase_model: PurchaseModel, spend_model: SpendModel
) -> DataFrame:
    """Compute each repeat customer's six-month CLV and tertile ``tier`` using the given models."""
    clv_df = forecast.with_lifetime_value(
        features, purchase_model, spend_model, months=[6]
    )
    predictions = materialize(clv_df.select("customer_id", "clv_6"))
    return with_quantile_tiers(predictions, "clv_6", TERTILES)


def run_scoring(
    spark: SparkSession,
    lines: Source,
    models: str,
    output: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Predict purchases and CLV for repeat customers with the fits in the ``models`` directory.

    Writes and returns the ``customer_scores`` table.
    """
    purchase_model = store.resolve_purchase_model(spark, models)
    spend_model = store.resolve_spend_model(spark, models)
    features = build_repeat_customer_features(load(spark, lines, output), as_of)
    horizons = {f"weeks_{weeks}": weeks for weeks in forecast.FORECAST_WEEKS}
    forecast_df = forecast.with_expected_purchases(features, purchase_model, horizons)
    scores = forecast.with_lifetime_value(forecast_df, purchase_model, spend_model)
    return write_table(scores, output, "customer_scores")


def future_value_by_segment(
    base: CustomerBase, purchase_model: PurchaseModel, spend_model: SpendModel
) -> DataFrame:
    """Aggregate historical spend and predicted six-month CLV by RFM segment and historical tier."""
    features = forecast.lifetime_features(*base)
    clv_df = forecast.with_lifetime_value(
        features, purchase_model, spend_model, months=[6]
    )
    return (
        segments_with_value(base)
        .join(clv_df.select("customer_id", "clv_6"), "customer_id", "left")
        .groupBy("rfm_segment", "cltv_c_segment")
        .agg(
            F.count("*").alias("n_customers"),
            F.count("clv_6").alias("n_predicted"),
            total("monetary").alias("monetary"),
            F.sum("clv_6").alias("total_clv_6"),
            F.avg("clv_6").alias("mean_clv_6"),
        )
    )


def country_forecast(
    lines: DataFrame, country: str, recency: str = "idle", output: str | None = None
) -> DataFrame:
    """Fit both models for one country and tier its repeat customers by predicted CLV.

    Tiers come from :func:`assign_capped_quartiles`. Line outliers are capped across all countries
    before filtering, and the as-of date is two days after the country's last sale. Fit reports are
    written to ``output`` if it is set.
    """
    features = _build_country_features(lines, country, recency)
    models = fit_both_models(features, COUNTRY_PURCHASE_PENALTY, output=output)
    return assign_capped_quartiles(features, models.purchases, models.spend)


def run_country_forecast(
    spark: SparkSession,
    lines: Source,
    output: str,
    country: str = "United Kingdom",
    recency: str = "idle",
) -> DataFrame:
    """Predict purchases, CLV and value tier for one country's repeat customers.

    Tables: ``country_forecast``, ``purchase_model`` and ``spend_model``. Reports: ``purchase_fit``,
    ``spend_fit``, ``purchase_forecast`` (per customer), ``total_purchases`` (next four weeks),
    ``frequency_calibration`` and ``top_customers`` (top 20 by 12-month CLV).
    """
    features = _build_country_features(load(spark, lines, output), country, recency)
    models = fit_both_models(features, COUNTRY_PURCHASE_PENALTY, output=output)
    purchase_model = models.purchases
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.run(
            lambda: store.save_purchase_fit(spark, models.purchase_fit, output)
        )
        side_outputs.run(lambda: store.save_spend_fit(spark, models.spend_fit, output))
        side_outputs.report(
            "purchase_forecast",
            lambda: forecast.purchase_forecast(features, purchase_model),
        )
        side_outputs.report(
            "total_purchases",
            lambda: forecast.total_purchase_forecast(features, purchase_model, [4]),
        )
        side_outputs.report(
            "frequency_calibration",
            lambda: forecast.frequency_calibration(features, purchase_model),
        )
        customers = assign_capped_quartiles(features, purchase_model, models.spend)
        side_outputs.report(
            "top_customers", lambda: top_customers(customers, "clv_12", 20)
        )
        return write_table(customers, output, "country_forecast")


def run_predicted_spread(
    spark: SparkSession, lines: Source, output: str, country: str = "United Kingdom"
) -> DataFrame:
    """Summarize the distribution of a country's capped six-month CLV by tier and top-20% flag.

    Table: ``predicted_value_spread``. Reports: ``purchase_fit`` and ``spend_fit``.
    """
    customers = country_forecast(load(spark, lines, output), country, output=output)
    group_cols = ["tier", "top_flag"]
    with_overall_df = profiling.with_overall_groups(customers, *group_cols)
    stats = profiling.distribution_stats(
        with_overall_df, group_cols, ["clv_6_capped"], fences=profiling.exact_fences
    )
    boxplot_cols = [*profiling.QUARTILE_COLUMNS, *profiling.WHISKER_COLUMNS]
    summary = stats.select(
        *group_cols, "n", "mean", "std", "ci_low", "ci_high", *boxplot_cols
    )
    return write_table(summary, output, "predicted_value_spread")


def run_top_buyers(
    spark: SparkSession,
    lines: Source,
    output: str,
    country: str = "United Kingdom",
    weeks: int = 1,
    count: int = 10,
) -> DataFrame:
    """List a country's top ``count`` customers by expected purchases over the next ``weeks``.

    Table: ``top_buyers``. Report: ``purchase_fit``.
    """
    features = _build_country_features(load(spark, lines, output), country, "idle")
    model = fit_purchase_model(features, COUNTRY_PURCHASE_PENALTY, output)
    forecast_df = forecast.with_expected_purchases(
        features, model, {"expected_purchases": weeks}
    )
    predictions = forecast_df.select(
        "customer_id", "frequency", "idle_days", "tenure_days", "expected_purchases"
    )
    return write_table(
        top_customers(predictions, "expected_purchases", count), output, "top_buyers"
    )


def _build_country_features(lines: DataFrame, country: str, recency: str) -> DataFrame:
    country_lines = clean_lines(lines).filter(F.col("country") == country)
    return forecast.lifetime_features(*build_customer_base(country_lines), recency)


def assign_capped_quartiles(
    features: DataFrame, purchase_model: PurchaseModel, spend_model: SpendModel
) -> DataFrame:
    """Predict 1-, 6- and 12-month CLV and cap outliers in the six-month value.

    The capped value determines the quartile ``tier`` and ``top_flag``, which marks the top 20%.
    """
    clv_df = materialize(
        forecast.with_lifetime_value(features, purchase_model, spend_model).select(
            "customer_id",
            "frequency",
            "idle_days",
            "tenure_days",
            "monetary_avg",
            "expected_average_profit",
            *[f"clv_{months}" for months in forecast.CLV_HORIZON_MONTHS],
        )
    )
    capped_df = cap_outliers(
        clv_df.withColumn("clv_6_capped", F.col("clv_6")), ["clv_6_capped"]
    )
    tiered_df = with_quantile_tiers(capped_df, "clv_6_capped", QUARTILES)
    return flag_top_fraction(tiered_df, "clv_6_capped", "customer_id")


def top_customer_value_share(
    flagged_df: DataFrame, value_col: str = "clv_6_capped"
) -> DataFrame:
    """Return one row with the share of total ``value_col`` from customers with ``top_flag`` 1."""
    return flagged_df.selectExpr(
        "count(*) AS n_customers",
        "count_if(top_flag = 1) AS n_top",
        f"coalesce(sum(top_flag * {value_col}), 0) AS top_value",
        f"coalesce(sum({value_col}), 0) AS total_value",
    ).withColumn("top_pct", 100 * F.try_divide("top_value", "total_value"))
