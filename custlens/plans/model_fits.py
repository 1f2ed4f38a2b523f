"""Fit the purchase and spend models, globally and per country, and evaluate their forecasts."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.models import store
from custlens.models.fitting import (
    DEFAULT_PENALTY,
    FitResult,
    fit,
    fit_by_group,
    fit_to_dataframe,
    require_converged,
)
from custlens.models.purchases import PURCHASE_LIKELIHOOD, PurchaseModel
from custlens.models.spend import SPEND_LIKELIHOOD, SpendModel
from custlens.operators import forecast
from custlens.operators.cleaning import clean_lines
from custlens.operators.customers import filter_lines_between
from custlens.operators.joins import lookup_join
from custlens.plans.segmentation import build_customer_base
from custlens.runtime import run_concurrently, materialize
from custlens.sources.inputs import Source, load
from custlens.sources.outputs import SideOutputs, write_report, write_table

MIN_COUNTRY_CUSTOMERS = 50

_LIKELIHOODS = {"purchase": PURCHASE_LIKELIHOOD, "spend": SPEND_LIKELIHOOD}


class FittedModels(NamedTuple):
    """Fit results for the purchase model, the spend model, or both.

    Empty input produces no fit and no customers to score. The model parameters then default to 1,
    so callers get an empty DataFrame with the usual schema without special-casing it.
    """

    purchase_fit: FitResult | None = None
    spend_fit: FitResult | None = None

    @property
    def purchases(self) -> PurchaseModel:
        result = self.purchase_fit
        return (
            PurchaseModel(**result.parameters) if result else PurchaseModel(1, 1, 1, 1)
        )

    @property
    def spend(self) -> SpendModel:
        result = self.spend_fit
        return SpendModel(**result.parameters) if result else SpendModel(1, 1, 1)


def build_repeat_customer_features(
    lines: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Clean and cap raw invoice lines, then build model features for all repeat customers."""
    return forecast.lifetime_features(*build_customer_base(clean_lines(lines), as_of))


def fit_purchase_model(
    features: DataFrame, penalty: float = DEFAULT_PENALTY, output: str | None = None
) -> PurchaseModel:
    """Fit only the purchase model. See :func:`fit_both_models` for errors and reports."""
    return FittedModels(
        purchase_fit=_fit_and_validate(features, "purchase", penalty, output)
    ).purchases


def fit_spend_model(
    features: DataFrame, penalty: float = DEFAULT_PENALTY, output: str | None = None
) -> SpendModel:
    """Fit only the spend model. See :func:`fit_both_models` for errors and reports."""
    return FittedModels(
        spend_fit=_fit_and_validate(features, "spend", penalty, output)
    ).spend


def fit_both_models(
    features: DataFrame,
    purchase_penalty: float = DEFAULT_PENALTY,
    spend_penalty: float = DEFAULT_PENALTY,
    output: str | None = None,
) -> FittedModels:
    """Fit both models concurrently, raising ``ConvergenceError`` if either fails to converge.

    If ``output`` is set, the ``purchase_fit`` and ``spend_fit`` reports are written there
    regardless of convergence.
    """
    fit_results = run_concurrently(
        features.sparkSession,
        lambda: _fit_and_validate(features, "purchase", purchase_penalty, output),
        lambda: _fit_and_validate(features, "spend", spend_penalty, output),
    )
    return FittedModels(*fit_results)


def _fit_and_validate(
    features: DataFrame, model_name: str, penalty: float, output: str | None
) -> FitResult | None:
    spark = features.sparkSession
    likelihood = _LIKELIHOODS[model_name]
    result = fit(features, likelihood, penalty)
    if output is not None:
        write_report(
            fit_to_dataframe(spark, likelihood, result), output, f"{model_name}_fit"
        )
    require_converged(spark, result is None or result.converged, f"{model_name} model")
    return result


def run_purchase_fit(
    spark: SparkSession,
    lines: Source,
    output: str,
    as_of: datetime | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit the purchase model on all repeat customers and save it as ``purchase_model``."""
    features = build_repeat_customer_features(load(spark, lines, output), as_of)
    return store.save_purchase_fit(
        spark, fit(features, PURCHASE_LIKELIHOOD, penalty), output
    )


def run_spend_fit(
    spark: SparkSession,
    lines: Source,
    output: str,
    as_of: datetime | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit the spend model on all repeat customers and save it as ``spend_model``."""
    features = build_repeat_customer_features(load(spark, lines, output), as_of)
    return store.save_spend_fit(spark, fit(features, SPEND_LIKELIHOOD, penalty), output)


def run_country_fits(
    spark: SparkSession,
    lines: Source,
    output: str,
    as_of: datetime | None = None,
    min_customers: int = MIN_COUNTRY_CUSTOMERS,
) -> DataFrame:
    """Fit both models for each country with at least ``min_customers`` repeat customers.

    A customer is included in every country they purchased in, using only that country's lines.
    Table: ``country_models``, including a convergence flag per fit. Report: ``countries_left_out``.
    """
    cleaned = clean_lines(load(spark, lines, output))
    base = build_customer_base(cleaned, as_of, by=["country"])
    features = forecast.lifetime_features(*base, keep=["country"])
    country_counts = materialize(
        features.select("country", "customer_id")
        .unionByName(base.totals.select("country"), allowMissingColumns=True)
        .groupBy("country")
        .agg(F.count("customer_id").alias("n_customers"))
    )
    is_eligible = F.col("n_customers") >= min_customers
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.report(
            "countries_left_out", lambda: country_counts.filter(~is_eligible)
        )
        eligible_features = materialize(
            lookup_join(
                features, country_counts.filter(is_eligible), ["country"], "left_semi"
            )
        )
        purchase_fits, spend_fits = run_concurrently(
            spark,
            lambda: fit_by_group(
                eligible_features, PURCHASE_LIKELIHOOD, "country"
            ).alias("purchase"),
            lambda: fit_by_group(eligible_features, SPEND_LIKELIHOOD, "country").alias(
                "spend"
            ),
        )
    country_models = purchase_fits.join(
        spend_fits, ["country", "n_customers"]
    ).selectExpr(
        "country",
        "n_customers",
        *PURCHASE_LIKELIHOOD.parameters,
        *SPEND_LIKELIHOOD.parameters,
        *[
            f"{model_name}.{metric} AS {model_name}_{metric}"
            for metric in ("objective", "converged")
            for model_name in ("purchase", "spend")
        ],
    )
    return write_table(country_models, output, "country_models")


def evaluate_purchase_holdout(
    lines: DataFrame, cutoff: datetime, weeks: int = 12
) -> DataFrame:
    """Fit the purchase model up to ``cutoff`` and evaluate it on the following ``weeks``."""
    cleaned = clean_lines(lines)
    features = forecast.lifetime_features(*build_customer_base(cleaned, cutoff))
    holdout_lines = filter_lines_between(
        cleaned, cutoff, cutoff + timedelta(weeks=weeks)
    )
    return forecast.holdout_errors(
        features, fit_purchase_model(features), holdout_lines, weeks
    )


def forecast_paying_customers(
    lines: DataFrame, as_of: datetime | None = None, weeks: int = 12
) -> DataFrame:
    """Predict each paying customer's probability of being active and expected purchase count.

    Follows the published formulation of the purchase model: it is fitted on repeat purchase
    counts, including customers with zero repeat purchases.
    """
    features = forecast.repeat_purchase_features(
        *build_customer_base(clean_lines(lines), as_of)
    )
    model = fit_purchase_model(features)
    forecast_col = f"expected_{weeks}_weeks"
    return forecast.with_expected_purchases(
        features, model, {forecast_col: weeks}
    ).select(
        "customer_id",
        F.col("frequency").alias("repeat_purchases"),
        model.chance_alive().alias("p_alive"),
        forecast_col,
    )
