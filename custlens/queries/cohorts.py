"""Queries for monthly customer acquisition cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlens.operators import cohorts
from custlens.plans.retention import run_cohort_retention
from custlens.plans.segmentation import segment_by_invoices
from custlens.queries import sql
from custlens.queries.ingest import CONFORM_TRANSACTIONS_SQL
from custlens.queries.rfm import RFM_SEGMENTS_SQL
from custlens.queries.standard import load_capped_customer_base
from custlens.runtime import materialize, new_scratch_path
from custlens.sources.tables import read_lines, read_table


def _retention_sql(lines: str) -> str:
    return f"""
SELECT cohort, order_month, date_diff('month', cohort, order_month)::INT AS period_number,
       count(DISTINCT customer_id) AS n_customers,
       first(n_customers) OVER (PARTITION BY cohort ORDER BY order_month) AS cohort_size,
       n_customers / cohort_size AS retention
FROM (
    SELECT customer_id, {sql.month("invoice_ts")} AS order_month,
           min(order_month) OVER (PARTITION BY customer_id) AS cohort
    FROM {lines} WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL
)
GROUP BY cohort, order_month
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's monthly retention rate from the invoice export."""
    export = read_table(spark, data_dir, "invoice_export")
    return run_cohort_retention(spark, export, new_scratch_path(spark, "retention"))


COHORT_RETENTION_SQL = _retention_sql(f"({CONFORM_TRANSACTIONS_SQL})")


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active customers and retention per cohort and month over the full sales history."""
    return cohorts.compute_retention(
        cohorts.cohort_activity(read_lines(spark, data_dir))
    )


COHORT_ACTIVITY_SQL = _retention_sql("invoice_lines")


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new customers acquired each month."""
    return cohorts.cohort_sizes(read_lines(spark, data_dir))


COHORT_SIZES_SQL = f"SELECT DISTINCT cohort, cohort_size FROM ({COHORT_ACTIVITY_SQL})"


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's size, with active customers and retention as arrays by period."""
    return cohorts.retention_matrix(materialize(cohort_activity(spark, data_dir)))


COHORT_MATRIX_SQL = f"""
WITH cells AS ({COHORT_ACTIVITY_SQL}),
grid AS (
    SELECT cohort, unnest(range((SELECT max(period_number) + 1 FROM cells))) AS period_number
    FROM cells WHERE cohort = order_month
)
SELECT cohort, max(cohort_size) AS cohort_size, list(n_customers ORDER BY period_number) AS active,
       list(retention ORDER BY period_number) AS retention
FROM grid LEFT JOIN cells USING (cohort, period_number) GROUP BY cohort
"""


def cohort_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the order month, customer cohort and months since acquisition to each raw line."""
    return cohorts.assign_cohorts(read_lines(spark, data_dir))


COHORT_ASSIGN_SQL = f"""
SELECT *, {sql.month("invoice_ts")} AS order_month,
       IF(customer_id IS NULL, NULL, min(invoice_ts) OVER (PARTITION BY customer_id)) AS first_ts,
       {sql.month("first_ts")} AS cohort,
       date_diff('month', cohort, order_month)::INT AS period_number
FROM invoice_lines
"""


def cohort_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each cohort's customers and spend by current RFM segment."""
    segmented = segment_by_invoices(
        load_capped_customer_base(spark, data_dir), keep=["first_ts"]
    )
    return cohorts.cohort_segment_mix(segmented)


COHORT_SEGMENT_MIX_SQL = f"""
SELECT cohort, rfm_segment, count(*) AS n_customers,
       n_customers / sum(n_customers) OVER (PARTITION BY cohort) AS share,
       sum(monetary) AS monetary, avg(frequency) AS mean_frequency
FROM ({RFM_SEGMENTS_SQL})
JOIN (SELECT customer_id, {sql.month("min(invoice_ts)")} AS cohort
      FROM {sql.CAPPED_LINES} GROUP BY customer_id) USING (customer_id)
GROUP BY cohort, rfm_segment
"""
