"""Save and load fitted models so that customers can be scored without refitting."""

from __future__ import annotations

from dataclasses import fields
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from custlens.models.fitting import FitResult, fit_to_dataframe, require_converged
from custlens.models.purchases import PURCHASE_LIKELIHOOD, PurchaseModel
from custlens.models.spend import SPEND_LIKELIHOOD, SpendModel
from custlens.sources.filesystem import join_path
from custlens.sources.outputs import write_table

PURCHASE_MODEL_TABLE = "purchase_model"
SPEND_MODEL_TABLE = "spend_model"

Model = TypeVar("Model", PurchaseModel, SpendModel)


def save_purchase_fit(
    spark: SparkSession, result: FitResult | None, output_dir: str
) -> DataFrame:
    """Save a purchase model fit with its metrics and convergence status, and return the table."""
    return write_table(
        fit_to_dataframe(spark, PURCHASE_LIKELIHOOD, result),
        output_dir,
        PURCHASE_MODEL_TABLE,
    )


def save_spend_fit(
    spark: SparkSession, result: FitResult | None, output_dir: str
) -> DataFrame:
    """Save a spend model fit with its metrics and convergence status, and return the table."""
    fit_df = fit_to_dataframe(spark, SPEND_LIKELIHOOD, result).selectExpr(
        "*", "q > 1 AS has_finite_mean"
    )
    return write_table(fit_df, output_dir, SPEND_MODEL_TABLE)


def resolve_purchase_model(
    spark: SparkSession, source: PurchaseModel | str
) -> PurchaseModel:
    """Return ``source`` if it is a model; otherwise load the model saved in that directory."""
    return _resolve_model(spark, source, PURCHASE_MODEL_TABLE, PurchaseModel)


def resolve_spend_model(spark: SparkSession, source: SpendModel | str) -> SpendModel:
    """Return ``source`` if it is a model; otherwise load the model saved in that directory."""
    return _resolve_model(spark, source, SPEND_MODEL_TABLE, SpendModel)


def _resolve_model(
    spark: SparkSession, source: Model | str, table_name: str, model_cls: type[Model]
) -> Model:
    if isinstance(source, model_cls):
        return source
    path = join_path(source, table_name)
    fit_row = spark.read.parquet(path).first()
    if fit_row is None:
        raise ValueError(f"The fit saved in {path} had no customers")
    require_converged(spark, fit_row.converged, f"fit saved in {path}")
    return model_cls(*[fit_row[field.name] for field in fields(model_cls)])
