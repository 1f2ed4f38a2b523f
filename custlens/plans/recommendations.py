"""Select one product per predicted-value tier and recommend it to eligible customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.census import LineStatistics
from custlens.operators.customers import summarize_segments
from custlens.operators.joins import lookup_join
from custlens.operators.profiling import numeric_columns
from custlens.operators.rules import best_products
from custlens.operators.sales import product_descriptions
from custlens.operators.strongest_rules import strongest_rules
from custlens.plans.predicted_value import predict_value_tiers
from custlens.plans.segmentation import build_customer_base, label_lines
from custlens.runtime import materialize
from custlens.sources.inputs import Source, load
from custlens.sources.outputs import SideOutputs, write_table


def add_product_descriptions(products: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Add the description for each ``stock_code``. Evaluates ``products`` multiple times."""
    product_lines = lookup_join(
        cleaned, products.select("stock_code"), ["stock_code"], "left_semi"
    )
    descriptions = product_descriptions(product_lines).select(
        "stock_code", "description"
    )
    return products.join(descriptions, "stock_code")


def run_recommendations(
    spark: SparkSession,
    lines: Source,
    output: str,
    as_of: datetime | None = None,
    country: str = "Germany",
) -> DataFrame:
    """Tier repeat customers by predicted CLV and recommend the product from each tier's top rule.

    Association rules are mined across all countries, but only customers with a purchase in
    ``country`` get a recommendation; the rest get an empty string. Writes and returns the
    ``recommendations`` table. Reports: ``cleaned_profile``, ``purchase_fit``, ``spend_fit``,
    ``tier_summary``, ``top_rules`` (five per tier) and ``chosen_products``.
    """
    line_stats = LineStatistics(load(spark, lines, output))
    tier_col = "cltv_p_segment"
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.report("cleaned_profile", line_stats.cleaned_profile)
        tiered_df = predict_value_tiers(
            build_customer_base(line_stats.cleaned, as_of), output=output
        )
        metric_cols = numeric_columns(tiered_df.drop("customer_id"))
        side_outputs.report(
            "tier_summary", lambda: summarize_segments(tiered_df, tier_col, metric_cols)
        )

        # Reuse one scan and one join for all rule mining steps and to find in-market customers.
        is_local = (F.col("country") == country).alias("is_local")
        basket_lines = line_stats.cleaned.select(
            "customer_id", "invoice", "stock_code", "quantity", is_local
        )
        labelled_lines = materialize(label_lines(basket_lines, tiered_df, tier_col))
        top_rules = materialize(strongest_rules(labelled_lines, by=[tier_col]))
        tier_products = best_products(top_rules).select(tier_col, "stock_code")
        side_outputs.report("top_rules", lambda: top_rules)
        side_outputs.report(
            "chosen_products",
            lambda: add_product_descriptions(tier_products, line_stats.cleaned),
        )

        local_customers = (
            labelled_lines.filter("is_local")
            .select("customer_id", "is_local")
            .distinct()
        )
        # Safe to broadcast: at most one product for each of the three tiers.
        recommendations = (
            tiered_df.join(F.broadcast(tier_products), tier_col, "left")
            .join(local_customers, "customer_id", "left")
            .selectExpr(
                "customer_id",
                "cltv_p",
                tier_col,
                "is_local IS NOT NULL AS in_market",
                "coalesce(IF(is_local, stock_code, NULL), '') AS recommended_product",
            )
        )
        return write_table(recommendations, output, "recommendations")
