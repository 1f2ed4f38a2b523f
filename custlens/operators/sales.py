"""Sales reports over cleaned invoice lines: overall, and by product, country, day and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.functions.dates import month_start
from custlens.functions.money import exact_sum, total
from custlens.operators.customers import AS_OF_OFFSET
from custlens.operators.ranking import with_rank

_DISTINCT_COUNT_COLUMNS = {
    "n_customers": "customer_id",
    "n_invoices": "invoice",
    "n_products": "stock_code",
}


def _distinct_count_exprs(*names: str) -> list[Column]:
    return [
        F.count_distinct(_DISTINCT_COUNT_COLUMNS[name]).alias(name) for name in names
    ]


def distinct_counts(lines: DataFrame) -> DataFrame:
    """Return one row with exact distinct counts of customers, invoices and products."""
    return lines.agg(*_distinct_count_exprs(*_DISTINCT_COUNT_COLUMNS))


def global_totals(lines: DataFrame) -> DataFrame:
    """Return one row of summary metrics. For empty input, counts are 0 and the rest are null."""
    revenue = exact_sum("line_total").cast("double")
    return lines.agg(
        F.count("*").alias("n_lines"),
        *_distinct_count_exprs(*_DISTINCT_COUNT_COLUMNS),
        F.count_distinct(F.to_date("invoice_ts")).alias("n_days"),
        F.max("invoice_ts").alias("last_ts"),
        (F.max("invoice_ts") + F.lit(AS_OF_OFFSET)).alias("as_of"),
        F.sum("quantity").alias("units"),
        revenue.alias("revenue"),
        F.try_divide(revenue, F.count("line_total")).alias("mean_line_total"),
    )


def product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate line count, units, revenue and summed unit prices per product, ranked by units."""
    products = (
        lines.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("n_lines"),
            total("quantity").alias("units"),
            total("line_total").alias("revenue"),
            total("price").alias("price_sum"),
        )
    )
    return with_rank(products, [F.desc("units"), F.asc("stock_code")], "sales_rank")


def country_summary(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and counts of customers, invoices, products and priced lines by country."""
    return (
        lines.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            *_distinct_count_exprs(*_DISTINCT_COUNT_COLUMNS),
            F.count("line_total").alias("n_lines"),
            total("line_total").alias("revenue"),
        )
        .withColumn("mean_line_total", F.try_divide("revenue", "n_lines"))
    )


def daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate invoice and product counts, units and revenue for each day with sales."""
    return _aggregate_sales_by_period(lines, F.to_date("invoice_ts").alias("sale_date"))


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate invoice and product counts, units and revenue per calendar month with sales."""
    return _aggregate_sales_by_period(
        lines, month_start("invoice_ts").alias("sale_month")
    )


def _aggregate_sales_by_period(lines: DataFrame, period: Column) -> DataFrame:
    return (
        lines.filter(F.col("invoice_ts").isNotNull())
        .groupBy(period)
        .agg(
            *_distinct_count_exprs("n_invoices", "n_products"),
            F.sum("quantity").alias("units"),
            total("line_total").alias("revenue"),
        )
    )


def approximate_distinct_counts(
    lines: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct customers, invoices and products per country and month, with all subtotals.

    HyperLogLog sketches are built once per country and month, then merged for subtotals (null
    keys), so customer and invoice IDs are never shuffled. The default standard error is 0.8%.
    """

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, precision_bits)

    sketches = (
        lines.filter("country IS NOT NULL AND invoice_ts IS NOT NULL")
        .groupBy("country", month_start("invoice_ts").alias("sale_month"))
        .agg(
            F.count("*").alias("n_lines"),
            *[
                build_sketch(column).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ],
        )
    )
    merge_exprs = [
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ],
    ]
    grouping_sets = [["country", "sale_month"], ["country"], ["sale_month"]]
    subtotals = sketches.groupingSets(grouping_sets, "country", "sale_month").agg(
        *merge_exprs
    )
    return subtotals.unionByName(sketches.agg(*merge_exprs), allowMissingColumns=True)


def collapse_lines(lines: DataFrame) -> DataFrame:
    """Aggregate duplicate lines with the same invoice, product and line total into one row."""
    return lines.groupBy("invoice", "stock_code", "line_total").agg(
        F.max("quantity").alias("max_quantity"),
        F.sum("price").alias("sum_price"),
        F.count("*").alias("n_lines"),
    )


def product_descriptions(lines: DataFrame) -> DataFrame:
    """Return each product's earliest description and its number of distinct descriptions.

    Timestamp ties are broken by the lexicographically smallest description.
    """
    return (
        lines.groupBy("stock_code", "description")
        .agg(F.min("invoice_ts").alias("first_ts"))
        .groupBy("stock_code")
        .agg(
            F.min(F.struct("first_ts", "description")).alias("earliest"),
            F.count("*").alias("n_descriptions"),
        )
        .select(
            "stock_code", "earliest.description", "earliest.first_ts", "n_descriptions"
        )
    )
