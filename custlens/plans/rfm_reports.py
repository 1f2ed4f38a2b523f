"""RFM segmentation and reporting jobs that use invoice line count as frequency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from custlens.operators import pareto, rfm, sales
from custlens.operators.cleaning import KEYED, MINIMAL, clean_lines
from custlens.operators.customers import summarize_segments
from custlens.operators.profiling import null_counts
from custlens.plans.concentration import KEY_SEGMENTS, rank_segment_products
from custlens.plans.segmentation import build_customer_base, segment_by_lines
from custlens.runtime import create_local_dataframe
from custlens.sources.inputs import Source, load
from custlens.sources.outputs import SideOutputs, write_csv, write_table


def score_customers(lines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute each customer's RFM scores, code and segment, net of returns and without capping."""
    return segment_by_lines(
        build_customer_base(clean_lines(lines, MINIMAL), as_of, frequency="lines")
    )


def run_rfm_report(
    spark: SparkSession, lines: Source, output: str, as_of: datetime | None = None
) -> DataFrame:
    """Score and segment all customers and write the marketing exports.

    Table: ``rfm_scores``. Exports: ``loyal_customers``, ``segment_summary`` and
    ``shared_core_products``. Report: ``null_counts`` of the input.
    """
    raw = load(spark, lines, output)
    cleaned = clean_lines(raw, MINIMAL)
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.report("null_counts", lambda: null_counts(raw))
        base = build_customer_base(cleaned, as_of, frequency="lines")
        customers = segment_by_lines(base)

        def find_shared_core_products() -> DataFrame:
            ranked_products = rank_segment_products(cleaned, customers, base.as_of)
            return pareto.common_core(
                pareto.core_membership(ranked_products, KEY_SEGMENTS)
            )

        side_outputs.export("shared_core_products", find_shared_core_products)
        side_outputs.export(
            "loyal_customers",
            lambda: rfm.segment_members(customers, "loyal_customers").select(
                "customer_id"
            ),
        )
        side_outputs.export(
            "segment_summary",
            lambda: summarize_segments(customers, "rfm_segment", rfm.MEASURES),
        )
        return write_table(customers, output, "rfm_scores")


def run_segment_profile(spark: SparkSession, lines: Source, output: str) -> DataFrame:
    """Segment paying customers as of two days after the last sale, and profile each segment.

    Lines must have a customer ID; other columns may be null. Table: ``segment_profile``. Reports:
    ``null_counts`` after cleaning, ``country_sales``, ``daily_sales``, ``monthly_sales``,
    ``best_customers`` (code 555) and ``worst_customers`` (code 111).
    """
    cleaned = clean_lines(load(spark, lines, output), KEYED)
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.report("null_counts", lambda: null_counts(cleaned))
        side_outputs.report("country_sales", lambda: sales.country_summary(cleaned))
        side_outputs.report("daily_sales", lambda: sales.daily_sales(cleaned))
        side_outputs.report("monthly_sales", lambda: sales.monthly_sales(cleaned))
        customers = segment_by_lines(
            build_customer_base(cleaned, frequency="lines").paying()
        )
        side_outputs.report(
            "best_customers", lambda: rfm.segment_members(customers, code="555")
        )
        side_outputs.report(
            "worst_customers", lambda: rfm.segment_members(customers, code="111")
        )
        return write_table(rfm.segment_profile(customers), output, "segment_profile")


def run_member_export(
    spark: SparkSession,
    lines: Source,
    output: str,
    as_of: datetime | None = None,
    segment: str | None = None,
    code: str | None = None,
) -> DataFrame:
    """Export ``segment_members`` as CSV partitioned by segment, and return the written data.

    Pass ``segment`` or ``code`` to export only the matching customers.
    """
    customers = score_customers(load(spark, lines, output), as_of)
    members = rfm.segment_members(customers, segment, code)
    export_df = members.select("customer_id", "rfm_segment", "rfm_code", *rfm.MEASURES)
    return write_csv(export_df, output, "segment_members", partition_by=["rfm_segment"])


def run_estimated_scoring(
    spark: SparkSession,
    lines: Source,
    output: str,
    as_of: datetime | None = None,
    rank_error: float = 0.001,
) -> DataFrame:
    """Score and segment all customers using approximate quintile edges computed in a single pass.

    Table: ``estimated_rfm_scores``. Report: ``score_edges``, the bin edges used for scoring.
    """
    base = build_customer_base(
        clean_lines(load(spark, lines, output), MINIMAL), as_of, frequency="lines"
    )
    metrics = rfm.rfm_metrics(base.totals, base.as_of, "lines")
    edges = rfm.estimated_quintile_edges(metrics, rank_error)
    edges_df = create_local_dataframe(
        spark, edges.items(), "measure string, edges array<double>"
    )
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.report("score_edges", lambda: edges_df)
        customers = rfm.assign_segments(rfm.score_by_value(metrics, edges))
        return write_table(customers, output, "estimated_rfm_scores")
