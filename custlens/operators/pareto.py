"""Pareto analysis of product revenue, overall and per segment."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.money import MONEY_TYPE, exact_sum, total
from custlens.operators.ranking import running_totals

OVERALL_SCOPE = "all"

# Core products are the top sellers whose cumulative share of revenue is at most 80%.
CORE_PERCENT = 80


def product_revenue(lines: DataFrame, scope: Column | None = None) -> DataFrame:
    """Aggregate line count, units and exact revenue by ``scope`` (default ``all``) and product."""
    scope = F.lit(OVERALL_SCOPE) if scope is None else scope
    return lines.groupBy(scope.alias("scope"), "stock_code").agg(
        F.count("*").alias("n_lines"),
        F.sum("quantity").alias("units"),
        exact_sum("line_total").alias("revenue"),
    )


def with_overall_scope(products: DataFrame) -> DataFrame:
    """Add ``all`` rollup rows to :func:`product_revenue`. Null scopes count only in the rollup."""
    scopes = F.array_compact(F.array("scope", F.lit(OVERALL_SCOPE)))
    return (
        products.withColumn("scope", F.explode(scopes))
        .groupBy("scope", "stock_code")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("units").alias("units"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        )
    )


def compute_pareto_ranking(
    products: DataFrame, core_percent: float = CORE_PERCENT
) -> DataFrame:
    """Rank products by revenue within each scope, with individual and cumulative revenue shares.

    Ties are broken by ascending stock code and accumulated row by row. ``in_core`` compares the
    cumulative share with ``core_percent`` exactly, so the product that exceeds the threshold is
    excluded. A scope with non-positive revenue has null shares and no core products.
    """
    ranked = running_totals(
        products,
        ["scope"],
        [F.desc("revenue"), F.asc("stock_code")],
        products=F.lit(1).cast("long"),
        revenue=F.col("revenue"),
    )
    threshold = Fraction(str(core_percent)) / 100

    def percent_of_total(amount: str) -> str:
        return f"IF(total_revenue > 0, double({amount}) / double(total_revenue) * 100, NULL)"

    return ranked.selectExpr(
        "scope",
        "stock_code",
        "n_lines",
        "units",
        "double(revenue) AS revenue",
        "running_products AS revenue_rank",
        f"{percent_of_total('revenue')} AS revenue_pct",
        f"{percent_of_total('running_revenue')} AS cumulative_pct",
        f"""total_revenue > 0
            AND running_revenue * {threshold.denominator} <= total_revenue * {threshold.numerator}
            AS in_core""",
    )


def core_summary(ranked: DataFrame) -> DataFrame:
    """Summarize core product count and revenue per scope of :func:`compute_pareto_ranking`."""
    n_products = F.count("*")
    n_core = F.count_if("in_core")
    return (
        ranked.withColumn("core_revenue", F.when(F.col("in_core"), F.col("revenue")))
        .groupBy("scope")
        .agg(
            n_products.alias("n_products"),
            n_core.alias("n_core"),
            (n_core / n_products).alias("core_share"),
            total("core_revenue").alias("core_revenue"),
            total("revenue").alias("total_revenue"),
        )
    )


def core_membership(ranked: DataFrame, segments: Mapping[str, str]) -> DataFrame:
    """Return one row per product, flagging whether it is core overall and in all ``segments``.

    ``segments`` maps each segment to the name of its output revenue column.
    """

    def scope_revenue(scope: str) -> Column:
        return F.max(F.when(F.col("scope") == scope, F.col("revenue")))

    def count_core_scopes(*scopes: str) -> Column:
        return F.count_if(F.col("in_core") & F.col("scope").isin(*scopes))

    return ranked.groupBy("stock_code").agg(
        *[scope_revenue(segment).alias(name) for segment, name in segments.items()],
        (count_core_scopes(OVERALL_SCOPE) == 1).alias("in_overall_core"),
        (count_core_scopes(*segments) == len(segments)).alias("in_shared_core"),
        scope_revenue(OVERALL_SCOPE).alias("overall_revenue"),
    )


def common_core(membership: DataFrame) -> DataFrame:
    """Return stock codes from :func:`core_membership` that are core overall and in all segments."""
    return membership.filter("in_shared_core AND in_overall_core").select("stock_code")


def common_core_revenue(membership: DataFrame) -> DataFrame:
    """Return one row with the shared and overall core sizes and their overlap's size and revenue."""
    in_both = F.col("in_shared_core") & F.col("in_overall_core")
    revenue = total("common_revenue")
    total_revenue = total("overall_revenue")
    return membership.withColumn(
        "common_revenue", F.when(in_both, F.col("overall_revenue"))
    ).agg(
        F.count_if("in_shared_core").alias("n_shared"),
        F.count_if("in_overall_core").alias("n_overall_core"),
        F.count_if(in_both).alias("n_both"),
        revenue.alias("revenue"),
        F.when(total_revenue > 0, revenue / total_revenue * 100).alias("revenue_pct"),
    )
