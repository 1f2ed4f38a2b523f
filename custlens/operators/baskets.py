"""Build and summarise market baskets, the sets of products on each invoice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_items(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per invoice and product with a positive net quantity."""
    return (
        lines.groupBy(*by, "invoice", "stock_code")
        .agg(F.sum("quantity").alias("quantity"))
        .filter("quantity > 0 AND invoice IS NOT NULL AND stock_code IS NOT NULL")
        .drop("quantity")
    )


def build_baskets(lines: DataFrame) -> DataFrame:
    """Return one row per invoice with its products in ascending order and the product count."""
    return (
        basket_items(lines)
        .groupBy("invoice")
        .agg(F.sort_array(F.collect_list("stock_code")).alias("products"))
        .withColumn("n_products", F.size("products"))
    )


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Count the distinct products on each invoice."""
    return basket_items(lines).groupBy("invoice").agg(F.count("*").alias("n_products"))


def product_basket_counts(lines: DataFrame) -> DataFrame:
    """Return the count and fraction of baskets containing each product, plus a grand total row.

    In the total row, ``per_basket`` is the mean basket size.
    """
    items = basket_items(lines)
    n_baskets = items.select(F.count_distinct("invoice")).scalar()
    counts = items.groupBy("stock_code").agg(F.count("*").alias("n_baskets"))
    totals = counts.select(F.coalesce(F.sum("n_baskets"), F.lit(0)).alias("n_baskets"))
    return counts.unionByName(totals, allowMissingColumns=True).select(
        F.col("stock_code").isNull().alias("is_total"),
        "stock_code",
        "n_baskets",
        F.try_divide("n_baskets", n_baskets).alias("per_basket"),
    )
