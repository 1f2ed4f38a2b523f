"""Sales and customer activity reporting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.money import exact_mean, exact_sum
from custlens.operators import customers, profiling, sales
from custlens.operators.cleaning import BASIC, CAPPED, KEYED, clean_lines
from custlens.queries import sql
from custlens.runtime import materialize
from custlens.sources.tables import read_lines

_REVENUE = "coalesce(sum(amount), 0)::DOUBLE AS revenue"
_INVOICES_AND_PRODUCTS = """count(DISTINCT invoice) AS n_invoices,
    count(DISTINCT stock_code) AS n_products"""


def _load_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(read_lines(spark, data_dir), KEYED)


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the full sales history."""
    return sales.global_totals(_load_keyed_lines(spark, data_dir))


GLOBAL_TOTALS_SQL = f"""
SELECT count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers, {_INVOICES_AND_PRODUCTS},
       count(DISTINCT invoice_ts::DATE) AS n_days, max(invoice_ts) AS last_ts,
       last_ts + INTERVAL 48 HOUR AS as_of, sum(quantity) AS units,
       sum(amount)::DOUBLE AS revenue, avg(amount) AS mean_line_total
FROM {sql.KEYED_LINES}
"""


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices, distinct products, lines and units per customer."""
    return customers.customer_activity(_load_keyed_lines(spark, data_dir))


CUSTOMER_ACTIVITY_SQL = f"""
SELECT customer_id, {_INVOICES_AND_PRODUCTS}, count(*) AS n_lines, sum(quantity) AS units
FROM {sql.KEYED_LINES} GROUP BY customer_id
"""


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines, units and revenue per product, ranked by units sold."""
    return sales.product_sales(_load_keyed_lines(spark, data_dir))


PRODUCT_SALES_SQL = f"""
SELECT stock_code, count(*) AS n_lines, sum(quantity) AS units, {_REVENUE},
       coalesce(sum(price::DECIMAL(19, 8)), 0)::DOUBLE AS price_sum,
       row_number() OVER (ORDER BY units DESC, stock_code) AS sales_rank
FROM {sql.KEYED_LINES} WHERE stock_code IS NOT NULL GROUP BY stock_code
"""


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, invoices, products, lines and revenue per country."""
    return sales.country_summary(_load_keyed_lines(spark, data_dir))


COUNTRY_SUMMARY_SQL = f"""
SELECT country, count(DISTINCT customer_id) AS n_customers, {_INVOICES_AND_PRODUCTS},
       count(price) AS n_lines, {_REVENUE}, avg(amount) AS mean_line_total
FROM {sql.KEYED_LINES} WHERE country IS NOT NULL GROUP BY country
"""


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices, products, units and revenue per day with sales."""
    return sales.daily_sales(_load_keyed_lines(spark, data_dir))


DAILY_SALES_SQL = f"""
SELECT invoice_ts::DATE AS sale_date, {_INVOICES_AND_PRODUCTS}, sum(quantity) AS units, {_REVENUE}
FROM {sql.KEYED_LINES} WHERE invoice_ts IS NOT NULL GROUP BY sale_date
"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices, products, units and revenue per calendar month."""
    return sales.monthly_sales(_load_keyed_lines(spark, data_dir))


MONTHLY_SALES_SQL = f"""
SELECT {sql.month("invoice_ts")} AS sale_month, {_INVOICES_AND_PRODUCTS}, sum(quantity) AS units,
       {_REVENUE}
FROM {sql.KEYED_LINES} WHERE invoice_ts IS NOT NULL GROUP BY sale_month
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, invoices and products per country and month, with subtotals."""
    return sales.approximate_distinct_counts(_load_keyed_lines(spark, data_dir))


def country_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean quantity and line total per country, with 95% confidence intervals."""
    measures = ["quantity", "line_total"]
    return profiling.mean_intervals(
        _load_keyed_lines(spark, data_dir), ["country"], measures
    )


_LINE_VALUES = f"SELECT *, quantity * price AS line_total FROM {sql.KEYED_LINES}"
COUNTRY_MEAN_INTERVAL_SQL = sql.mean_intervals(
    sql.unpivot_measures(_LINE_VALUES, "country", "quantity", "line_total"), "country"
)


def repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of repeat customers, by invoice count and by line count."""
    valid_lines = clean_lines(read_lines(spark, data_dir), BASIC)
    return customers.repeat_rates(customers.customer_totals(valid_lines))


REPEAT_RATE_SQL = " UNION ALL ".join(
    f"""
SELECT '{basis}' AS basis, count(*) AS n_customers, count(*) FILTER (frequency > 1) AS n_repeat,
       n_repeat / nullif(n_customers, 0) AS repeat_rate, 1 - repeat_rate AS churn_rate
FROM (SELECT count({count_expr}) AS frequency FROM {sql.VALID_LINES} GROUP BY customer_id)"""
    for basis, count_expr in [("invoices", "DISTINCT invoice"), ("lines", "*")]
)


def collapse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge cleaned, capped lines that share an invoice, stock code and line total."""
    return sales.collapse_lines(clean_lines(read_lines(spark, data_dir), CAPPED))


COLLAPSE_LINES_SQL = f"""
SELECT invoice, stock_code, amount::DOUBLE AS line_total, max(quantity) AS max_quantity,
       sum(price) AS sum_price, count(*) AS n_lines
FROM {sql.CAPPED_LINES} GROUP BY invoice, stock_code, amount
"""


def order_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by mean value per valid line, using 10 and 50 equal-width bins."""
    valid_lines = clean_lines(read_lines(spark, data_dir), BASIC)
    order_value = exact_mean(exact_sum("line_total"), F.count("*")).alias("order_value")
    values_df = materialize(
        valid_lines.groupBy("customer_id").agg(order_value).select("order_value")
    )
    histogram_df = profiling.histogram(values_df, "order_value", [10, 50])
    return histogram_df.withColumnRenamed("n", "n_customers")


ORDER_VALUE_HISTOGRAM_SQL = sql.histogram(
    f"(SELECT sum(amount)::DOUBLE / count(*) AS x FROM {sql.VALID_LINES} GROUP BY customer_id)",
    "[10, 50]",
)


def product_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest description for each stock code."""
    return sales.product_descriptions(clean_lines(read_lines(spark, data_dir), BASIC))


PRODUCT_DESCRIPTION_SQL = f"""
SELECT stock_code, first(description ORDER BY invoice_ts, description) AS description,
       min(invoice_ts) AS first_ts, count(DISTINCT description) AS n_descriptions
FROM {sql.VALID_LINES} GROUP BY stock_code
"""
