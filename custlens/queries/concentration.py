"""Queries for Pareto analysis of revenue concentration by product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import pareto
from custlens.operators.cleaning import BASIC, MINIMAL, clean_lines
from custlens.plans.concentration import KEY_SEGMENTS, run_shared_core, segment_products
from custlens.plans.historical_value import assign_value_quartiles
from custlens.plans.segmentation import label_lines
from custlens.queries import sql
from custlens.queries.historical_value import CLTV_HISTORICAL_REPORT_SQL
from custlens.queries.rfm import RFM_SCORES_SQL
from custlens.queries.standard import AS_OF
from custlens.runtime import new_scratch_path
from custlens.sources.tables import read_lines


def _ranked_products_sql(scope: str, lines: str) -> str:
    return f"""
SELECT scope, stock_code, n_lines, units, amount::DOUBLE AS revenue, revenue_rank,
       IF(whole > 0, 100 * amount::DOUBLE / whole, NULL) AS revenue_pct,
       IF(whole > 0, 100 * so_far::DOUBLE / whole, NULL) AS cumulative_pct,
       whole > 0 AND 5 * so_far <= 4 * whole AS in_core
FROM (
    SELECT *, row_number() OVER in_turn AS revenue_rank, sum(amount) OVER in_turn AS so_far,
           sum(amount) OVER (PARTITION BY scope) AS whole
    FROM (SELECT {scope} AS scope, stock_code, count(*) AS n_lines, sum(quantity) AS units,
                 sum(amount) AS amount
          FROM {lines} GROUP BY ALL)
    WINDOW in_turn AS (PARTITION BY scope ORDER BY amount DESC, stock_code)
)"""


_OVERALL = _ranked_products_sql("'all'", sql.MINIMAL_LINES)
_BY_SEGMENT = _ranked_products_sql(
    "rfm_segment",
    f"""{sql.MINIMAL_LINES} JOIN ({RFM_SCORES_SQL}) USING (customer_id)
        WHERE invoice_ts <= {sql.AS_OF}""",
)
_BY_TIER = _ranked_products_sql(
    "tier",
    f"""{sql.VALID_LINES} JOIN ({CLTV_HISTORICAL_REPORT_SQL}) USING (customer_id)
        WHERE tier IS NOT NULL""",
)


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with their share and cumulative share of the total."""
    lines = clean_lines(read_lines(spark, data_dir), MINIMAL)
    return pareto.compute_pareto_ranking(pareto.product_revenue(lines)).drop(
        "scope", "in_core"
    )


PRODUCT_PARETO_SQL = f"SELECT * EXCLUDE (scope, in_core) FROM ({_OVERALL})"


def segment_product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue within each RFM segment, with share and cumulative share."""
    ranked = segment_products(read_lines(spark, data_dir), AS_OF)
    segment_rankings = ranked.filter(F.col("scope") != pareto.OVERALL_SCOPE)
    return segment_rankings.withColumnRenamed("scope", "rfm_segment").drop("in_core")


SEGMENT_PRODUCT_PARETO_SQL = f"""
SELECT scope AS rfm_segment, * EXCLUDE (scope, in_core) FROM ({_BY_SEGMENT})
"""


def value_tier_product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue per historical CLTV quartile, with share and cumulative share."""
    lines = read_lines(spark, data_dir)
    tiered_lines = label_lines(
        clean_lines(lines, BASIC), assign_value_quartiles(lines), "tier"
    )
    ranked = pareto.compute_pareto_ranking(
        pareto.product_revenue(tiered_lines, F.col("tier"))
    )
    return ranked.withColumnRenamed("scope", "tier").drop("in_core")


VALUE_TIER_PRODUCT_PARETO_SQL = f"""
SELECT scope AS tier, * EXCLUDE (scope, in_core) FROM ({_BY_TIER})
"""


def pareto_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the core products (top 80% of revenue) in each RFM segment and overall."""
    return pareto.core_summary(segment_products(read_lines(spark, data_dir), AS_OF))


PARETO_CORE_SQL = f"""
SELECT scope, count(*) AS n_products, count(*) FILTER (in_core) AS n_core,
       n_core / n_products AS core_share,
       coalesce(sum(revenue) FILTER (in_core), 0) AS core_revenue, sum(revenue) AS total_revenue
FROM ({_OVERALL} UNION ALL {_BY_SEGMENT}) GROUP BY scope
"""


def shared_core_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core products common to the loyal, need-attention and at-risk segments."""
    ranked = segment_products(read_lines(spark, data_dir), AS_OF)
    shared_core = pareto.core_membership(ranked, KEY_SEGMENTS).filter("in_shared_core")
    return shared_core.select("stock_code", *KEY_SEGMENTS.values(), "in_overall_core")


SHARED_CORE_PRODUCTS_SQL = f"""
WITH cores AS (SELECT scope, stock_code, revenue FROM ({_BY_SEGMENT}) WHERE in_core)
SELECT stock_code, a.revenue AS loyal_revenue, b.revenue AS need_attention_revenue,
       c.revenue AS at_risk_revenue,
       stock_code IN (SELECT stock_code FROM ({_OVERALL}) WHERE in_core) AS in_overall_core
FROM cores AS a JOIN cores AS b USING (stock_code) JOIN cores AS c USING (stock_code)
WHERE a.scope = 'loyal_customers' AND b.scope = 'need_attention' AND c.scope = 'at_risk'
"""


def shared_core_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of products that are core overall and in every key segment."""
    output = new_scratch_path(spark, "shared-core")
    return run_shared_core(spark, read_lines(spark, data_dir), output, AS_OF)


SHARED_CORE_REVENUE_SQL = f"""
SELECT count(in_overall_core) AS n_shared, count(*) FILTER (in_core) AS n_overall_core,
       count(*) FILTER (in_overall_core) AS n_both,
       coalesce(sum(revenue) FILTER (in_overall_core), 0) AS revenue,
       sum(coalesce(in_overall_core, false)::INT * revenue_pct) AS revenue_pct
FROM ({_OVERALL}) LEFT JOIN ({SHARED_CORE_PRODUCTS_SQL}) USING (stock_code)
"""
