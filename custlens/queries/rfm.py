"""RFM segmentation queries.

Queries based on :func:`rfm_segments` count invoices on capped lines and score frequency by rank.
Queries based on :func:`rfm_scores` count uncapped lines and score all three metrics by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import profiling, rfm
from custlens.operators.cleaning import MINIMAL, clean_lines
from custlens.operators.customers import filter_lines_until, summarize_segments
from custlens.operators.rfm_history import segment_migration
from custlens.plans import rfm_reports, segmentation
from custlens.plans.snapshots import run_snapshot_backfill
from custlens.queries import sql
from custlens.queries.standard import (
    AS_OF,
    CAMPAIGN_SEGMENTS,
    THREE_MONTHS_EARLIER,
    load_capped_customer_base,
)
from custlens.runtime import new_scratch_path
from custlens.sources.tables import read_lines, read_table

_SEGMENT = """
CASE WHEN r_score <= 2 AND f_score <= 2 THEN 'hibernating'
     WHEN r_score <= 2 AND f_score <= 4 THEN 'at_risk'
     WHEN r_score <= 2 THEN 'cant_loose'
     WHEN r_score = 3 AND f_score <= 2 THEN 'about_to_sleep'
     WHEN r_score = 3 AND f_score = 3 THEN 'need_attention'
     WHEN r_score <= 4 AND f_score >= 4 THEN 'loyal_customers'
     WHEN f_score >= 4 THEN 'champions'
     WHEN f_score >= 2 THEN 'potential_loyalists'
     WHEN r_score = 4 THEN 'promising'
     ELSE 'new_customers' END AS rfm_segment"""


def _metrics_sql(as_of: str) -> str:
    return f"""
SELECT customer_id, {sql.days("max(invoice_ts)", as_of)} AS recency,
       count(DISTINCT invoice) AS frequency, sum(amount)::DOUBLE AS monetary
FROM {sql.CAPPED_LINES} WHERE invoice_ts <= {as_of} GROUP BY customer_id HAVING monetary > 0
"""


def _rank_scored_sql(metrics_sql: str, partition_by: str = "") -> str:
    return f"""
SELECT *, {_SEGMENT} FROM (
    SELECT *, 6 - {sql.quantile_bin("recency", 5, partition_by)} AS r_score,
           {sql.quantile_bin("frequency_rank", 5, partition_by)} AS f_score
    FROM (SELECT *, row_number() OVER ({partition_by} ORDER BY frequency, customer_id) frequency_rank
          FROM ({metrics_sql}))
)"""


def _value_scored_sql(metrics_sql: str) -> str:
    return f"""
SELECT *, concat(r_score, f_score, m_score) AS rfm_code, {_SEGMENT} FROM (
    SELECT *, 6 - {sql.quantile_bin("recency", 5)} AS r_score,
           {sql.quantile_bin("frequency", 5)} AS f_score,
           {sql.quantile_bin("monetary", 5)} AS m_score
    FROM ({metrics_sql})
)"""


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days since last purchase, invoice count and capped spend per paying customer."""
    return rfm.rfm_metrics(*load_capped_customer_base(spark, data_dir).paying())


RFM_METRICS_SQL = _metrics_sql(sql.AS_OF)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment paying customers by quintiles of recency and ranked invoice frequency."""
    return segmentation.segment_by_invoices(
        load_capped_customer_base(spark, data_dir), show_rank=True
    )


RFM_SEGMENTS_SQL = _rank_scored_sql(RFM_METRICS_SQL)


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and spend statistics for each segment."""
    return rfm.segment_spend(
        segmentation.segment_by_invoices(load_capped_customer_base(spark, data_dir))
    )


RFM_SEGMENT_SUMMARY_SQL = f"""
SELECT rfm_segment, count(*) AS n_customers, avg(recency) AS mean_recency,
       avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary,
       median(monetary) AS median_monetary, sum(monetary) AS total_monetary
FROM ({RFM_SEGMENTS_SQL}) GROUP BY rfm_segment
"""


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and spend per segment transition over the last 3 months."""
    return segment_migration(
        clean_lines(read_lines(spark, data_dir)), THREE_MONTHS_EARLIER, AS_OF
    )


RFM_SEGMENT_MIGRATION_SQL = f"""
SELECT coalesce(earlier.rfm_segment, 'none') AS from_segment,
       coalesce(later.rfm_segment, 'none') AS to_segment,
       count(*) AS n_customers, coalesce(sum(spend), 0)::DOUBLE AS spend_between
FROM ({_rank_scored_sql(_metrics_sql("TIMESTAMP '2011-09-11'"))}) AS earlier
FULL JOIN ({RFM_SEGMENTS_SQL}) AS later USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(amount) AS spend FROM {sql.CAPPED_LINES}
    WHERE invoice_ts > TIMESTAMP '2011-09-11' AND invoice_ts <= {sql.AS_OF} GROUP BY customer_id
) USING (customer_id)
GROUP BY from_segment, to_segment
"""


def rfm_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end snapshots and return their customer count and spend per segment."""
    output_path = new_scratch_path(spark, "snapshots")
    return run_snapshot_backfill(spark, read_lines(spark, data_dir), output_path)


_MONTH_END_METRICS = f"""
WITH lines AS {sql.CAPPED_LINES},
dates AS (SELECT DISTINCT ({sql.month("invoice_ts")} + INTERVAL 1 MONTH)::DATE AS as_of FROM lines)
SELECT as_of, customer_id, {sql.days("max(invoice_ts)", "as_of::TIMESTAMP")} AS recency,
       count(DISTINCT invoice) AS frequency, sum(amount) AS monetary
FROM dates JOIN lines ON invoice_ts < as_of GROUP BY as_of, customer_id HAVING monetary > 0
"""
RFM_SNAPSHOT_BACKFILL_SQL = f"""
SELECT as_of, rfm_segment, count(*) AS n_customers, sum(monetary)::DOUBLE AS monetary
FROM ({_rank_scored_sql(_MONTH_END_METRICS, "PARTITION BY as_of")}) GROUP BY as_of, rfm_segment
"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM scores, code and segment, using line count as frequency."""
    return rfm_reports.score_customers(read_lines(spark, data_dir), AS_OF)


RFM_SCORES_SQL = _value_scored_sql(f"""
SELECT customer_id, {sql.days("max(invoice_ts)", sql.AS_OF)} AS recency, count(*) AS frequency,
       sum(amount)::DOUBLE AS monetary
FROM {sql.MINIMAL_LINES} WHERE invoice_ts <= {sql.AS_OF} GROUP BY customer_id
""")


def rfm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marketing lists and return each customer's RFM scores and segment."""
    output_path = new_scratch_path(spark, "rfm-report")
    return rfm_reports.run_rfm_report(
        spark, read_lines(spark, data_dir), output_path, AS_OF
    )


RFM_REPORT_SQL = RFM_SCORES_SQL


def rfm_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, mean scores and mean metrics as of 2 days after the last sale."""
    output_path = new_scratch_path(spark, "segment-profile")
    return rfm_reports.run_segment_profile(
        spark, read_lines(spark, data_dir), output_path
    )


_LATEST_METRICS = f"""
WITH lines AS (SELECT *, max(invoice_ts) OVER () + INTERVAL 48 HOUR AS as_of FROM {sql.KEYED_LINES})
SELECT {sql.days("max(invoice_ts)", "max(as_of)")} AS recency, count(*) AS frequency,
       sum(amount)::DOUBLE AS monetary
FROM lines GROUP BY customer_id HAVING monetary > 0 AND recency IS NOT NULL
"""
RFM_SEGMENT_PROFILE_SQL = f"""
SELECT rfm_segment, count(*) AS n_customers, round_even(avg(r_score), 0)::INT AS r_score,
       round_even(avg(f_score), 0)::INT AS f_score, round_even(avg(m_score), 0)::INT AS m_score,
       avg(recency) AS mean_recency, avg(frequency) AS mean_frequency,
       avg(monetary) AS mean_monetary
FROM ({_value_scored_sql(_LATEST_METRICS)}) GROUP BY rfm_segment
"""


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and each metric's sum and mean per :func:`rfm_scores` segment."""
    customers = rfm_scores(spark, data_dir)
    return summarize_segments(customers, "rfm_segment", rfm.MEASURES, sums=True)


SEGMENT_SUMMARY_SQL = f"""
SELECT rfm_segment, count(*) AS n_customers,
       sum(recency)::BIGINT AS sum_recency, avg(recency) AS mean_recency,
       sum(frequency)::BIGINT AS sum_frequency, avg(frequency) AS mean_frequency,
       sum(monetary) AS sum_monetary, avg(monetary) AS mean_monetary
FROM ({RFM_SCORES_SQL}) GROUP BY rfm_segment
"""


def segment_members(
    spark: SparkSession, data_dir: str, segment: str = "loyal_customers"
) -> DataFrame:
    """Return the customer IDs and RFM codes in ``segment`` (loyal customers by default)."""
    members = rfm.segment_members(rfm_scores(spark, data_dir), segment)
    return members.select("customer_id", "rfm_code")


SEGMENT_MEMBERS_SQL = f"""
SELECT customer_id, rfm_code FROM ({RFM_SCORES_SQL}) WHERE rfm_segment = 'loyal_customers'
"""


def export_segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each segment's members to a separate directory and read them back."""
    output_path = new_scratch_path(spark, "members")
    return rfm_reports.run_member_export(
        spark, read_lines(spark, data_dir), output_path, AS_OF
    )


EXPORT_SEGMENT_MEMBERS_SQL = f"""
SELECT customer_id, rfm_segment, rfm_code, recency, frequency, monetary FROM ({RFM_SCORES_SQL})
"""


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments using approximate quintile boundaries."""
    lines = read_lines(spark, data_dir)
    output_path = new_scratch_path(spark, "estimated-scores")
    return rfm_reports.run_estimated_scoring(spark, lines, output_path, AS_OF).drop(
        "rfm_code"
    )


def rfm_score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and mean spend for each RF, RM and FM score pair."""
    return rfm.score_grids(rfm_scores(spark, data_dir))


RFM_SCORE_GRID_SQL = " UNION ALL ".join(f"""
SELECT '{first}{second}' AS grid, {first}_score AS first_score, {second}_score AS second_score,
       count(*) AS n_customers, avg(monetary) AS mean_monetary
FROM ({RFM_SCORES_SQL}) GROUP BY ALL""" for first, second in ("RF", "RM", "FM"))


def rfm_custom_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by matching RFM codes against a user-defined pattern table."""
    rfm_codes = rfm_scores(spark, data_dir).select("customer_id", "rfm_code")
    return rfm.apply_code_patterns(
        rfm_codes, read_table(spark, data_dir, "segment_patterns")
    )


RFM_CUSTOM_SEGMENTS_SQL = rf"""
WITH patterns AS (
    SELECT *, regexp_extract_all(code_pattern, '\d|\[\d-\d\]') AS parts FROM segment_patterns
    WHERE regexp_full_match(code_pattern, '(\d|\[\d-\d\]){{3}}')
),
ranges AS (
    SELECT *, [trim(p, '[]')[1] FOR p IN parts] AS low, [trim(p, '[]')[-1] FOR p IN parts] AS high
    FROM patterns
)
SELECT customer_id, rfm_code, min(rule_id) AS rule_id, arg_min(segment_name, rule_id) segment_name
FROM ({RFM_SCORES_SQL})
LEFT JOIN ranges ON rfm_code[1] BETWEEN low[1] AND high[1]
    AND rfm_code[2] BETWEEN low[2] AND high[2] AND rfm_code[3] BETWEEN low[3] AND high[3]
GROUP BY customer_id, rfm_code
"""


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles, whiskers and outlier counts for each RFM metric per segment."""
    return profiling.box_stats(
        rfm_scores(spark, data_dir), ["rfm_segment"], rfm.MEASURES
    )


SEGMENT_BOX_STATS_SQL = sql.box_stats(
    sql.unpivot_measures(
        RFM_SCORES_SQL, "rfm_segment", "recency", "frequency", "monetary"
    ),
    "rfm_segment, measure",
)


def segment_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines of customers in the campaign segments, labelled by segment."""
    lines = filter_lines_until(clean_lines(read_lines(spark, data_dir), MINIMAL), AS_OF)
    customer_base = segmentation.build_customer_base(lines, AS_OF, frequency="lines")
    campaign_customers = segmentation.segment_by_lines(customer_base).filter(
        F.col("rfm_segment").isin(*CAMPAIGN_SEGMENTS)
    )
    return segmentation.label_lines(lines, campaign_customers, "rfm_segment")


SEGMENT_TRANSACTIONS_SQL = f"""
SELECT lines.* EXCLUDE (amount), amount::DOUBLE AS line_total, rfm_segment
FROM {sql.MINIMAL_LINES} AS lines JOIN ({RFM_SCORES_SQL}) USING (customer_id)
WHERE invoice_ts <= {sql.AS_OF}
  AND rfm_segment IN ('loyal_customers', 'at_risk', 'cant_loose', 'need_attention')
"""
