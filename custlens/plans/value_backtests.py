"""Backtest the value models and segmentations against actual spend in a holdout period."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import forecast
from custlens.operators.cleaning import clean_lines
from custlens.operators.customers import filter_lines_between
from custlens.plans.customer_table import customer_360
from custlens.plans.model_fits import fit_spend_model
from custlens.plans.segmentation import build_customer_base
from custlens.sources.inputs import Source, load
from custlens.sources.outputs import SideOutputs, write_table

SEGMENTATIONS = ("rfm_segment", "cltv_c_segment", "cltv_p_segment")


def run_value_backtest(
    spark: SparkSession, lines: Source, output: str, cut: datetime
) -> DataFrame:
    """Segment customers and predict CLV as of ``cut``, then evaluate on the next six months.

    Table: ``value_backtest``. Reports: ``purchase_fit``, ``spend_fit``, ``segment_outcomes``
    (holdout spend per segment) and ``value_accuracy`` (predicted vs. realised value).
    """
    cleaned = clean_lines(load(spark, lines, output))
    customers_at_cutoff = customer_360(build_customer_base(cleaned, cut), output=output)
    backtest_df = (
        customers_at_cutoff.select("customer_id", *SEGMENTATIONS, "clv_6")
        .join(forecast.realised_value(cleaned, cut, months=6), "customer_id", "left")
        .fillna(0, ["later_invoices", "realised_6"])
        .withColumn("error", F.col("clv_6") - F.col("realised_6"))
    )
    customers = write_table(backtest_df, output, "value_backtest")
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.report(
            "segment_outcomes", lambda: _aggregate_segment_outcomes(customers)
        )
        side_outputs.report(
            "value_accuracy", lambda: _compute_prediction_accuracy(customers)
        )
    return customers


def run_spend_holdout(
    spark: SparkSession, lines: Source, output: str, cut: datetime, weeks: int = 12
) -> DataFrame:
    """Fit the spend model up to ``cut`` and evaluate it on order values in the following ``weeks``.

    Table: ``spend_holdout``, grouped by training-period invoice count. Report: ``spend_fit``.
    """
    cleaned = clean_lines(load(spark, lines, output))
    features = forecast.lifetime_features(*build_customer_base(cleaned, cut))
    model = fit_spend_model(features, output=output)
    holdout_lines = filter_lines_between(cleaned, cut, cut + timedelta(weeks=weeks))
    return write_table(
        forecast.spend_errors(features, model, holdout_lines), output, "spend_holdout"
    )


def _aggregate_segment_outcomes(customers: DataFrame) -> DataFrame:
    outcome_cols = ["later_invoices", "realised_6"]
    return (
        customers.unpivot(outcome_cols, list(SEGMENTATIONS), "segmentation", "segment")
        .dropna(subset="segment")
        .groupBy("segmentation", "segment")
        .agg(
            F.count("*").alias("n_customers"),
            F.expr("count_if(later_invoices > 0) / count(*) AS returning_share"),
            F.sum("realised_6").alias("total_realised"),
            F.avg("realised_6").alias("mean_realised"),
        )
    )


def _compute_prediction_accuracy(customers: DataFrame) -> DataFrame:
    return customers.dropna(subset="clv_6").selectExpr(
        "count(*) AS n_predicted",
        "sum(clv_6) AS total_predicted",
        "sum(realised_6) AS total_realised",
        "avg(abs(error)) AS mean_abs_error",
    )
