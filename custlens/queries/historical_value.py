"""Queries for historical customer lifetime value (CLTV)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlens.operators import profiling
from custlens.operators.customers import reconcile
from custlens.plans import historical_value as plans
from custlens.queries import sql
from custlens.queries.rfm import RFM_SEGMENTS_SQL, rfm_segments
from custlens.queries.standard import load_capped_customer_base
from custlens.runtime import run_concurrently, new_scratch_path
from custlens.sources.tables import read_lines

_TOTALS = ("total_transaction", "total_unit", "total_price")


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's valid line count, total units and uncapped spend."""
    return plans.purchase_totals(read_lines(spark, data_dir))


CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, count(*) AS total_transaction, sum(quantity) AS total_unit,
       sum(amount)::DOUBLE AS total_price
FROM {sql.VALID_LINES} GROUP BY customer_id
"""


def cltv_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's historical CLTV and its component metrics."""
    return plans.compute_customer_values(read_lines(spark, data_dir))


CLTV_HISTORICAL_SQL = f"""
SELECT *, total_price / total_transaction AS avg_order_value,
       total_transaction / count(*) OVER () AS purchase_frequency,
       0.05 * total_price AS profit_margin, total_price / count(*) OVER () AS customer_value,
       customer_value * profit_margin / nullif(avg((total_transaction = 1)::INT) OVER (), 0) AS cltv
FROM ({CUSTOMER_TOTALS_SQL})
"""


def cltv_historical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the value report job and return each customer's CLTV, scaled CLTV and quartile."""
    output = new_scratch_path(spark, "value-report")
    return plans.run_value_report(spark, read_lines(spark, data_dir), output)


CLTV_HISTORICAL_REPORT_SQL = f"""
SELECT *, {sql.min_max_scaled("cltv")} AS scaled_cltv, {sql.tier("cltv", "DCBA")} AS tier
FROM ({CLTV_HISTORICAL_SQL})
"""


def cltv_fixed_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign three tiers using fixed scaled-CLTV thresholds that isolate the largest accounts."""
    output = new_scratch_path(spark, "fixed-tiers")
    return plans.run_fixed_tiers(spark, read_lines(spark, data_dir), output)


CLTV_FIXED_TIERS_SQL = f"""
SELECT customer_id, total_price, cltv, scaled_cltv,
       CASE WHEN scaled_cltv <= 1.0009 THEN 'C' WHEN scaled_cltv <= 1.05 THEN 'B'
            WHEN scaled_cltv > 1.05 THEN 'A' END AS tier
FROM ({CLTV_HISTORICAL_REPORT_SQL})
"""


def cltv_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and read back customer counts, sums and means per historical CLTV quartile."""
    output = new_scratch_path(spark, "tier-summary")
    return plans.run_tier_summary(spark, read_lines(spark, data_dir), output)


CLTV_TIER_SUMMARY_SQL = f"""
SELECT tier, count(*) AS n_customers,
       sum(total_transaction)::BIGINT AS sum_total_transaction,
       avg(total_transaction) AS mean_total_transaction,
       sum(total_unit) AS sum_total_unit, avg(total_unit) AS mean_total_unit,
       sum(total_price) AS sum_total_price, avg(total_price) AS mean_total_price,
       sum(cltv) AS sum_cltv, avg(cltv) AS mean_cltv,
       sum(scaled_cltv) AS sum_scaled_cltv, avg(scaled_cltv) AS mean_scaled_cltv
FROM ({CLTV_HISTORICAL_REPORT_SQL}) WHERE tier IS NOT NULL GROUP BY tier
"""


def value_tier_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for line count, units and spend per CLTV quartile."""
    tiered_customers = plans.assign_value_quartiles(read_lines(spark, data_dir))
    return profiling.box_stats(tiered_customers, ["tier"], _TOTALS)


_TIER_TOTALS = sql.unpivot_measures(CLTV_HISTORICAL_REPORT_SQL, "tier", *_TOTALS)
VALUE_TIER_BOX_STATS_SQL = sql.box_stats(_TIER_TOTALS, "tier, measure")


def value_tier_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean line count, units and spend per CLTV quartile, with 95% confidence intervals."""
    tiered_customers = plans.assign_value_quartiles(read_lines(spark, data_dir))
    return profiling.mean_intervals(tiered_customers, ["tier"], _TOTALS)


VALUE_TIER_MEAN_INTERVAL_SQL = sql.mean_intervals(_TIER_TOTALS, "tier")


def cltv_historical_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM customer table with invoice-based historical CLTV, scaled CLTV and tertile."""
    return plans.segments_with_value(load_capped_customer_base(spark, data_dir))


CLTV_HISTORICAL_TIERS_SQL = f"""
SELECT *, {sql.min_max_scaled("cltv")} AS cltv_c, {sql.tier("cltv", "CBA")} AS cltv_c_segment
FROM (
    SELECT customer_id, recency, frequency, monetary, rfm_segment,
           0.05 * monetary * monetary / nullif(count(*) FILTER (frequency = 1) OVER (), 0) AS cltv
    FROM ({RFM_SEGMENTS_SQL})
)
"""


def reconcile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and lines per value tier and RFM segment; fail unless totals reconcile."""
    lines = read_lines(spark, data_dir)
    totals, tiers, segments = run_concurrently(
        spark,
        lambda: plans.valid_line_counts(lines),
        lambda: plans.assign_value_quartiles(lines).selectExpr(
            "customer_id", "tier AS label"
        ),
        lambda: rfm_segments(spark, data_dir).selectExpr(
            "customer_id", "rfm_segment AS label"
        ),
    )
    return reconcile(totals, {"value_tier": tiers, "rfm": segments})


RECONCILE_SEGMENTS_SQL = " UNION ALL ".join(
    f"""(
WITH labelled AS (
    SELECT customer_id, {label} AS label
    FROM {sql.VALID_LINES} LEFT JOIN ({customers}) USING (customer_id)
)
SELECT '{scheme}' AS scheme, label, count(DISTINCT customer_id) AS n_customers, count(*) AS n_lines
FROM labelled WHERE label IS NOT NULL GROUP BY label
UNION ALL SELECT '{scheme}', 'unassigned', count(DISTINCT customer_id), count(*)
FROM labelled WHERE label IS NULL
UNION ALL SELECT '{scheme}', 'total', count(DISTINCT customer_id), count(*) FROM {sql.VALID_LINES}
)"""
    for scheme, label, customers in [
        ("value_tier", "tier", CLTV_HISTORICAL_REPORT_SQL),
        ("rfm", "rfm_segment", RFM_SEGMENTS_SQL),
    ]
)


def scaled_value_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of scaled historical CLTV, overall and per fixed tier."""
    output = new_scratch_path(spark, "scaled-spread")
    return plans.run_scaled_spread(spark, read_lines(spark, data_dir), output)


SCALED_VALUE_SPREAD_SQL = sql.distribution_stats(
    f"(SELECT unnest([tier, 'all']) AS tier, scaled_cltv AS x FROM ({CLTV_FIXED_TIERS_SQL}))",
    "tier",
)
