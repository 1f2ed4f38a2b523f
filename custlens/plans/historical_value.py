"""Historical customer lifetime value (CLTV), tiered by quantiles or fixed thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.binning import QUARTILES, TERTILES, bin_label
from custlens.operators import profiling
from custlens.operators.cleaning import BASIC, clean_lines
from custlens.operators.customers import (
    customer_totals,
    reconcile,
    summarize_segments,
    top_customers,
)
from custlens.operators.rfm import MEASURES
from custlens.operators.value import (
    DEFAULT_MARGIN,
    historical_value,
    with_quantile_tiers,
    with_min_max_scaled,
)
from custlens.plans.segmentation import CustomerBase, segment_by_invoices
from custlens.runtime import run_concurrently, materialize
from custlens.sources.inputs import Source, load
from custlens.sources.outputs import SideOutputs, write_csv, write_table

# Inclusive upper bounds on scaled CLTV for tiers C and B. CLTV is quadratic in spend, so nearly all
# customers score just above 1, and these thresholds separate out the few very large accounts.
FIXED_THRESHOLDS = (1.0009, 1.05)

TIER_MEASURES = (
    "total_transaction",
    "total_unit",
    "total_price",
    "cltv",
    "scaled_cltv",
)


def purchase_totals(lines: DataFrame) -> DataFrame:
    """Aggregate valid line count, units and uncapped spend per customer from raw lines."""
    return customer_totals(clean_lines(lines, BASIC)).selectExpr(
        "customer_id",
        "n_lines AS total_transaction",
        "units AS total_unit",
        "spend AS total_price",
    )


def valid_line_counts(lines: DataFrame) -> DataFrame:
    """Recount valid lines per customer from raw lines, for reconciling segmentations."""
    return materialize(
        customer_totals(clean_lines(lines, BASIC)).select("customer_id", "n_lines")
    )


def compute_customer_values(
    lines: DataFrame, margin: float = DEFAULT_MARGIN
) -> DataFrame:
    """Return :func:`purchase_totals` with historical CLTV, counting each line as a transaction."""
    totals = materialize(purchase_totals(lines))
    return historical_value(totals, "total_price", "total_transaction", margin)


def assign_value_quartiles(
    lines: DataFrame, margin: float = DEFAULT_MARGIN
) -> DataFrame:
    """Return :func:`compute_customer_values` with CLTV scaled to [1, 100] and tiers D to A."""
    customer_values = compute_customer_values(lines, margin)
    return with_quantile_tiers(customer_values, "cltv", QUARTILES, scaled="scaled_cltv")


def assign_fixed_tiers(
    lines: DataFrame,
    margin: float = DEFAULT_MARGIN,
    thresholds: Sequence[float] = FIXED_THRESHOLDS,
) -> DataFrame:
    """Scale each customer's CLTV to [1, 100] and bin it into tier C, B or A by ``thresholds``."""
    scaled = with_min_max_scaled(
        compute_customer_values(lines, margin), "cltv", "scaled_cltv"
    )
    tier = bin_label(F.col("scaled_cltv"), thresholds, TERTILES)
    return scaled.select(
        "customer_id", "total_price", "cltv", "scaled_cltv", tier.alias("tier")
    )


def segments_with_value(
    base: CustomerBase, margin: float = DEFAULT_MARGIN
) -> DataFrame:
    """Return paying customers with RFM segment, invoice-based CLTV, scaled CLTV and tertile."""
    customer_values = historical_value(
        segment_by_invoices(base), "monetary", "frequency", margin
    )
    selected = customer_values.select("customer_id", *MEASURES, "rfm_segment", "cltv")
    return with_quantile_tiers(
        selected, "cltv", TERTILES, "cltv_c_segment", scaled="cltv_c"
    )


def tier_summary(tiered: DataFrame) -> DataFrame:
    """Aggregate customer counts, sums and means per tier of :func:`assign_value_quartiles`."""
    return summarize_segments(tiered, "tier", TIER_MEASURES, sums=True)


def run_value_report(
    spark: SparkSession, lines: Source, output: str, margin: float = DEFAULT_MARGIN
) -> DataFrame:
    """Compute historical CLTV per customer and assign quartile tiers.

    Table: ``value_quartiles``. Export: ``tier_summary``. Reports: the five ``top_customers``, and
    a ``reconciliation`` of the tiers against total customer and line counts, which must match.
    """
    raw = load(spark, lines, output)
    tiered, line_counts = run_concurrently(
        spark,
        lambda: assign_value_quartiles(raw, margin),
        lambda: valid_line_counts(raw),
    )
    labels = tiered.selectExpr("customer_id", "tier AS label")
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.report(
            "reconciliation", lambda: reconcile(line_counts, {"value_tier": labels})
        )
        side_outputs.report("top_customers", lambda: top_customers(tiered, "cltv", 5))
        side_outputs.export("tier_summary", lambda: tier_summary(tiered))
        return write_table(tiered, output, "value_quartiles")


def run_tier_summary(
    spark: SparkSession, lines: Source, output: str, margin: float = DEFAULT_MARGIN
) -> DataFrame:
    """Export only the ``tier_summary`` of the CLTV quartiles, and return it as stored."""
    summary = tier_summary(assign_value_quartiles(load(spark, lines, output), margin))
    return write_csv(summary, output, "tier_summary")


def run_fixed_tiers(
    spark: SparkSession,
    lines: Source,
    output: str,
    margin: float = DEFAULT_MARGIN,
    thresholds: Sequence[float] = FIXED_THRESHOLDS,
) -> DataFrame:
    """Assign customers to tiers C, B and A using fixed thresholds on scaled historical CLTV.

    Table: ``fixed_tiers``. Report: ``tier_sizes``, the customer count and mean scaled CLTV by tier.
    """
    tiered = assign_fixed_tiers(load(spark, lines, output), margin, thresholds)
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.report(
            "tier_sizes", lambda: summarize_segments(tiered, "tier", ["scaled_cltv"])
        )
        return write_table(tiered, output, "fixed_tiers")


def run_scaled_spread(
    spark: SparkSession,
    lines: Source,
    output: str,
    thresholds: Sequence[float] = FIXED_THRESHOLDS,
) -> DataFrame:
    """Summarize the scaled CLTV distribution overall and per fixed tier, to assess the thresholds.

    Table: ``scaled_value_spread``. Report: ``value_histogram``, with customer counts in ten bins.
    """
    tiered = assign_fixed_tiers(load(spark, lines, output), thresholds=thresholds)
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.report(
            "value_histogram", lambda: profiling.histogram(tiered, "scaled_cltv")
        )
        # Use exact fences: values cluster just above 1, where any tolerance would hide outliers.
        stats = profiling.distribution_stats(
            profiling.with_overall_groups(tiered, "tier"),
            ["tier"],
            ["scaled_cltv"],
            fences=profiling.exact_fences,
        )
        boxplot_cols = [
            "min_value",
            *profiling.QUARTILE_COLUMNS,
            "max_value",
            *profiling.WHISKER_COLUMNS,
        ]
        summary = stats.select(
            "tier", "n", "mean", "std", "ci_low", "ci_high", *boxplot_cols
        )
        return write_table(summary, output, "scaled_value_spread")
