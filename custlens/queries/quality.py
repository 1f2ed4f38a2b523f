"""Queries that clean and profile the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import census, cleaning, profiling
from custlens.operators.cleaning import BASIC, CAPPED, COMPLETE, clean_lines
from custlens.plans.ingest import run_profile
from custlens.queries import sql
from custlens.runtime import new_scratch_path
from custlens.sources.tables import read_lines


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, non-cancelled, positive lines with outliers capped and a line total."""
    return clean_lines(read_lines(spark, data_dir), CAPPED)


PREPARE_TRANSACTIONS_SQL = f"""
SELECT * EXCLUDE (amount), amount::DOUBLE AS line_total FROM {sql.CAPPED_LINES}
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows dropped and retained by each of the five cleaning recipes."""
    return cleaning.audit_recipes(read_lines(spark, data_dir))


def _audit_row_sql(
    recipe: str, not_null: str, not_cancelled: str, is_positive: str
) -> str:
    return f"""
    SELECT '{recipe}' AS recipe, count(*) FILTER (NOT a) AS n_missing,
           count(*) FILTER (a AND NOT b) AS n_cancelled,
           count(*) FILTER (a AND b AND NOT c) AS n_nonpositive,
           count(*) FILTER (a AND b AND c) AS n_kept, 0::BIGINT AS n_capped,
           count(DISTINCT customer_id) FILTER (a AND b AND c) AS n_customers,
           coalesce(sum({sql.AMOUNT}) FILTER (a AND b AND c), 0)::DOUBLE AS revenue
    FROM (SELECT *, {not_null} AS a, {not_cancelled} AS b, coalesce({is_positive}, false) AS c
          FROM invoice_lines)"""


CLEANING_AUDIT_SQL = f"""
WITH basic AS ({_audit_row_sql("basic", sql.IS_COMPLETE, sql.NOT_CANCELLED, "quantity > 0")}),
capped AS {sql.CAPPED_LINES}
{_audit_row_sql("raw", "true", "true", "true")}
UNION ALL {_audit_row_sql("minimal", sql.IS_COMPLETE, sql.NOT_CANCELLED, "true")}
UNION ALL {_audit_row_sql("keyed", "customer_id IS NOT NULL", sql.NOT_CANCELLED, "quantity > 0")}
UNION ALL SELECT * FROM basic
UNION ALL SELECT * REPLACE (
    'capped' AS recipe,
    (SELECT count(*) FROM {sql.VALID_LINES}
     WHERE quantity > (SELECT max(quantity) FROM capped)
        OR price > (SELECT max(price) FROM capped)) AS n_capped,
    (SELECT coalesce(sum(amount), 0)::DOUBLE FROM capped) AS revenue
) FROM basic
"""


def outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact outlier limits for quantity and price, and count valid lines outside them."""
    return cleaning.outlier_report(clean_lines(read_lines(spark, data_dir), BASIC))


OUTLIER_LIMITS_SQL = " UNION ALL ".join(f"""
SELECT *, (SELECT count(*) FROM {sql.VALID_LINES} WHERE {column} < low_limit) AS n_below,
          (SELECT count(*) FROM {sql.VALID_LINES} WHERE {column} > up_limit) AS n_above
FROM (
    SELECT '{column}' AS column_name, count(*) AS n,
           quantile_cont({column}, 0.01) AS p01, quantile_cont({column}, 0.99) AS p99,
           round(p01 - 1.5 * (p99 - p01), 8) AS low_limit,
           round(p99 + 1.5 * (p99 - p01), 8) AS up_limit
    FROM {sql.VALID_LINES}
)""" for column in ("quantity", "price"))


def approx_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the outlier limits for quantity, price and line total in a single scan."""
    valid_lines = clean_lines(read_lines(spark, data_dir), BASIC)
    unrounded_lines = valid_lines.withColumn(
        "line_total", F.col("quantity") * F.col("price")
    )
    return cleaning.approximate_outlier_limits(
        unrounded_lines, ["quantity", "price", "line_total"]
    )


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and percentiles of each raw invoice line column."""
    return run_profile(
        spark, read_lines(spark, data_dir), new_scratch_path(spark, "profile")
    )


def _percentiles_sql(value: str, aliases: str) -> str:
    return ", ".join(
        f"quantile_cont({value}::DOUBLE, {int(alias[1:]) / 100}) AS {alias}"
        for alias in aliases.split()
    )


PROFILE_TABLE_SQL = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, '{dtype}' AS data_type, count(*) AS n_rows,
       count(*) - count({column}) AS n_null,
       {_percentiles_sql(column if dtype in ("double", "bigint") else "NULL", "p0 p05 p50 p95 p99 p100")}
FROM invoice_lines"""
    for column, dtype in [
        ("invoice", "string"),
        ("stock_code", "string"),
        ("description", "string"),
        ("quantity", "double"),
        ("invoice_ts", "timestamp_ntz"),
        ("price", "double"),
        ("customer_id", "bigint"),
        ("country", "string"),
    ]
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each numeric column, using only lines without nulls."""
    complete_lines = clean_lines(read_lines(spark, data_dir), COMPLETE)
    return profiling.describe_numeric(complete_lines.drop("line_total"))


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, count(*) AS n, avg({column}) AS mean,
       stddev_samp({column}) AS std, min({column})::DOUBLE AS min_value,
       {_percentiles_sql(column, "p05 p10 p25 p50 p75 p90 p95 p99")},
       max({column})::DOUBLE AS max_value
FROM invoice_lines WHERE {sql.IS_COMPLETE}"""
    for column in ("quantity", "price", "customer_id")
)


def capping_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary and box plot statistics for quantity and price before and after capping."""
    return census.capping_effect(read_lines(spark, data_dir))


_STAGED_AMOUNTS = f"""(UNPIVOT (
    SELECT 'before' AS stage, quantity, price FROM {sql.VALID_LINES}
    UNION ALL SELECT 'after', quantity, price FROM {sql.CAPPED_LINES}
) ON quantity, price INTO NAME column_name VALUE x)"""
CAPPING_EFFECT_SQL = f"""
SELECT * EXCLUDE (ci_low, ci_high)
       REPLACE (coalesce(n, 0) AS n, coalesce(n_outliers, 0) AS n_outliers)
FROM (VALUES ('quantity', 'before'), ('quantity', 'after'), ('price', 'before'), ('price', 'after'))
     AS cases (column_name, stage)
LEFT JOIN ({sql.distribution_stats(_STAGED_AMOUNTS, "column_name, stage", "round({}, 8)")})
USING (column_name, stage)
"""
