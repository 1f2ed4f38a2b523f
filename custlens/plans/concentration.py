"""Pareto analysis of product revenue by RFM segment, and core products shared by key segments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.dates import time_literal
from custlens.operators import pareto
from custlens.operators.cleaning import MINIMAL, clean_lines
from custlens.plans.segmentation import (
    build_customer_base,
    label_lines,
    segment_by_lines,
)
from custlens.runtime import materialize
from custlens.sources.inputs import Source, load
from custlens.sources.outputs import SideOutputs, write_table

# Priority segments for retention, each mapped to its product revenue output column.
KEY_SEGMENTS = {
    "loyal_customers": "loyal_revenue",
    "need_attention": "need_attention_revenue",
    "at_risk": "at_risk_revenue",
}


def rank_segment_products(
    cleaned: DataFrame,
    segmented: DataFrame,
    as_of: datetime | None,
    n_lines: str | None = None,
) -> DataFrame:
    """Rank products by revenue per segment and overall (scope ``all``) in a single scan.

    Segments are a snapshot at ``as_of``, so later lines count only towards ``all``. ``n_lines``
    optionally names the column of ``segmented`` with each customer's line count up to ``as_of``.
    """
    # Null the join key after as_of, so later lines skip any shuffle and the rest need no timestamp.
    join_key = F.when(F.col("invoice_ts") <= time_literal(as_of), F.col("customer_id"))
    lines = cleaned.withColumn("customer_id", join_key)
    labelled = label_lines(lines, segmented, "rfm_segment", "left", n_lines)
    products = pareto.product_revenue(labelled, F.col("rfm_segment"))
    return pareto.compute_pareto_ranking(pareto.with_overall_scope(products))


def segment_products(lines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Run :func:`rank_segment_products` on raw lines, net of returns, without outlier capping."""
    cleaned = clean_lines(lines, MINIMAL)
    base = build_customer_base(cleaned, as_of, frequency="lines")
    return rank_segment_products(
        cleaned, segment_by_lines(base), base.as_of, n_lines="frequency"
    )


def run_shared_core(
    spark: SparkSession, lines: Source, output: str, as_of: datetime | None = None
) -> DataFrame:
    """Compute the revenue of products in the Pareto core both overall and in every key segment.

    Table: ``shared_core_revenue``. Export: their stock codes, as ``shared_core_products``.
    """
    ranked = segment_products(load(spark, lines, output), as_of)
    membership = materialize(pareto.core_membership(ranked, KEY_SEGMENTS))
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.export(
            "shared_core_products", lambda: pareto.common_core(membership)
        )
        return write_table(
            pareto.common_core_revenue(membership), output, "shared_core_revenue"
        )
