"""Point-in-time snapshots of RFM segments, computed from a single scan of the invoice lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.dates import elapsed_full_days, time_literal
from custlens.functions.money import exact_sum
from custlens.operators.joins import lookup_join
from custlens.operators.rfm import (
    SCORES,
    frequency_cut_points,
    assign_segments,
    rank_quintile,
    score_by_cut_points,
)
from custlens.runtime import run_concurrently, create_local_dataframe, materialize

NO_SEGMENT = "none"


def metrics_history(
    lines: DataFrame, snapshot_times: Sequence[datetime], inclusive: bool = True
) -> DataFrame:
    """Compute recency, distinct invoices and spend to date per customer and snapshot (``as_of``).

    ``inclusive`` controls whether a snapshot includes lines with exactly its timestamp.
    ``new_spend`` is the exact spend since the previous snapshot. Lines are aggregated to one row
    per customer and period between snapshots, then materialized before being exploded per snapshot.
    """
    cutoffs = [
        f"TIMESTAMP_NTZ '{ts.isoformat()}'" for ts in sorted(set(snapshot_times))
    ]
    operator = "<=" if inclusive else "<"
    cases = (
        f"WHEN invoice_ts {operator} {cutoff} THEN {i}"
        for i, cutoff in enumerate(cutoffs)
    )
    invoice_periods = (
        lines.filter(f"invoice_ts {operator} {cutoffs[-1]}")
        .groupBy(
            "customer_id", "invoice", F.expr(f"CASE {' '.join(cases)} END AS period")
        )
        .agg(
            F.max("invoice_ts").alias("last_ts"), exact_sum("line_total").alias("spend")
        )
    )
    # An invoice whose lines span multiple periods is counted only in the first.
    first_period = F.min("period").over(Window.partitionBy("customer_id", "invoice"))
    customer_periods = (
        invoice_periods.withColumn("is_new", F.col("period") == first_period)
        .groupBy("customer_id", "period")
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.count_if("is_new").alias("new_invoices"),
            F.sum("spend").alias("spend"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    cumulative = customer_periods.withColumns(
        {
            "frequency": F.sum("new_invoices").over(customer_window),
            "monetary": F.sum("spend").over(customer_window).cast("double"),
            "next_period": F.lead("period", default=len(cutoffs)).over(customer_window),
        }
    )
    return (
        materialize(cumulative)
        .withColumn("moment", F.expr("explode(sequence(period, next_period - 1))"))
        .withColumn("as_of", F.expr(f"array({', '.join(cutoffs)})[moment]"))
        .select(
            "as_of",
            "customer_id",
            elapsed_full_days(F.col("last_ts"), F.col("as_of")).alias("recency"),
            "frequency",
            "monetary",
            F.expr("IF(moment = period, double(spend), 0) AS new_spend"),
        )
    )


def segment_history(history: DataFrame) -> DataFrame:
    """Score and segment paying customers within each snapshot, scoring frequency by rank.

    Both scores are derived from counts to avoid sorting customers. Scans ``history`` several times.
    """
    spark = history.sparkSession
    paying_customers = history.filter("monetary > 0")
    r_scores, cut_points = run_concurrently(
        spark,
        lambda: materialize(_compute_recency_scores(paying_customers)),
        lambda: frequency_cut_points(paying_customers, "as_of"),
    )
    cut_points_df = create_local_dataframe(
        spark, cut_points.items(), "as_of timestamp_ntz, cuts array<array<long>>"
    )
    with_cut_points = paying_customers.join(F.broadcast(cut_points_df), "as_of")
    scored = lookup_join(with_cut_points, r_scores, ["as_of", "recency"])
    cut_point_exprs = [
        (f"cuts[{i}][0]", f"cuts[{i}][1]") for i in range(len(SCORES) - 1)
    ]
    f_score = score_by_cut_points(cut_point_exprs).alias("f_score")
    return assign_segments(scored.select(*history.columns, "r_score", f_score))


def _compute_recency_scores(paying_customers: DataFrame) -> DataFrame:
    """Return the score for each distinct recency value in each snapshot.

    Window partitions are small because a snapshot has at most one row per day of history.
    """
    snapshot_window = Window.partitionBy("as_of")
    recency_counts = paying_customers.groupBy("as_of", "recency").agg(
        F.count("*").alias("tied")
    )
    cumulative = recency_counts.withColumns(
        {
            "more_recent": F.sum("tied").over(snapshot_window.orderBy("recency"))
            - F.col("tied"),
            "moment_size": F.sum("tied").over(snapshot_window),
        }
    )
    # Customers tied on recency all get the quintile of their minimum rank.
    r_score = (len(SCORES) + 1 - rank_quintile("more_recent + 1", "moment_size")).alias(
        "r_score"
    )
    return cumulative.select("as_of", "recency", r_score)


def segment_migration(lines: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return customer count and spend between two snapshots for each segment transition.

    A customer without positive spend at one of the snapshots gets segment ``none`` for it.
    """
    if start >= end:
        raise ValueError(f"{start} is not before {end}")
    history = metrics_history(lines, [start, end])
    segments = segment_history(history).select("as_of", "customer_id", "rfm_segment")
    spend = history.select("as_of", "customer_id", "new_spend")
    is_end = F.col("as_of") == time_literal(end)
    transitions = (
        segments.unionByName(spend, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max(F.when(~is_end, F.col("rfm_segment"))).alias("from_segment"),
            F.max(F.when(is_end, F.col("rfm_segment"))).alias("to_segment"),
            F.max(F.when(is_end, F.col("new_spend"))).alias("new_spend"),
        )
    )
    segment_columns = ["from_segment", "to_segment"]
    return (
        transitions.dropna(how="all", subset=segment_columns)
        .fillna(NO_SEGMENT, segment_columns)
        .groupBy(*segment_columns)
        .agg(
            F.count("*").alias("n_customers"),
            exact_sum("new_spend").cast("double").alias("spend_between"),
        )
    )
