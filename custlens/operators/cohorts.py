"""Customer retention analysis by monthly acquisition cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.functions.dates import month_start, calendar_months_between
from custlens.functions.money import total
from custlens.operators.joins import partial_broadcast_join
from custlens.runtime import materialize

_HAS_CUSTOMER_AND_TIMESTAMP = "customer_id IS NOT NULL AND invoice_ts IS NOT NULL"


def assign_cohorts(lines: DataFrame) -> DataFrame:
    """Add the order month, first purchase timestamp, cohort and period number to each line.

    Lines without a customer ID are retained with a null cohort.
    """
    first_purchases = materialize(
        lines.filter(_HAS_CUSTOMER_AND_TIMESTAMP)
        .groupBy("customer_id")
        .agg(F.min("invoice_ts").alias("first_ts"))
    )
    order_month = month_start("invoice_ts")
    cohort = month_start("first_ts")
    return partial_broadcast_join(lines, first_purchases, "customer_id", "left").select(
        *lines.columns,
        order_month.alias("order_month"),
        "first_ts",
        cohort.alias("cohort"),
        calendar_months_between(cohort, order_month).alias("period_number"),
    )


def customer_months(lines: DataFrame) -> DataFrame:
    """Select customer ID and order month where both are non-null. Any line counts as activity."""
    return lines.filter(_HAS_CUSTOMER_AND_TIMESTAMP).select(
        "customer_id", month_start("invoice_ts").alias("order_month")
    )


def cohort_activity(lines: DataFrame) -> DataFrame:
    """Count active customers per cohort and month.

    Lines are first deduplicated by customer and month, so each window partition is bounded by
    the number of months regardless of purchase volume.
    """
    return (
        customer_months(lines)
        .distinct()
        .withColumn(
            "cohort", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "order_month")
        .agg(F.count("*").alias("n_customers"))
    )


def compute_retention(activity: DataFrame) -> DataFrame:
    """Add period number, cohort size and retention rate to the output of :func:`cohort_activity`."""
    cohort_size = F.first("n_customers").over(
        Window.partitionBy("cohort").orderBy("order_month")
    )
    return activity.select(
        "cohort",
        "order_month",
        calendar_months_between("cohort", "order_month").alias("period_number"),
        "n_customers",
        cohort_size.alias("cohort_size"),
        (F.col("n_customers") / cohort_size).alias("retention"),
    )


def cohort_sizes(lines: DataFrame) -> DataFrame:
    """Count new customers per month."""
    return (
        customer_months(lines)
        .groupBy("customer_id")
        .agg(F.min("order_month").alias("cohort"))
        .groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
    )


def retention_matrix(retention_df: DataFrame) -> DataFrame:
    """Collect :func:`compute_retention` output into per-cohort count and rate arrays indexed by period.

    Periods with no active customers are null rather than 0. Scans ``retention_df`` twice.
    """
    (last_period,) = retention_df.select(F.max("period_number")).first()
    periods = f"sequence(0, {last_period or 0})"
    return (
        retention_df.groupBy("cohort", "cohort_size")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(period_number, n_customers))) AS counts"
            )
        )
        .withColumn(
            "active", F.expr(f"transform({periods}, p -> try_element_at(counts, p))")
        )
        .withColumn("retention", F.expr("transform(active, n -> n / cohort_size)"))
        .drop("counts")
    )


def retention_pivot(retention_df: DataFrame, measure: str = "retention") -> DataFrame:
    """Pivot ``measure`` for spreadsheets, with a row per cohort and a ``period_<n>`` per observed period."""
    (observed_periods,) = retention_df.select(F.collect_set("period_number")).first()
    periods = sorted({0, *observed_periods})
    pivoted = (
        retention_df.groupBy("cohort", "cohort_size")
        .pivot("period_number", periods)
        .max(measure)
    )
    return pivoted.toDF(
        "cohort", "cohort_size", *[f"period_{period}" for period in periods]
    )


def cohort_segment_mix(segmented: DataFrame) -> DataFrame:
    """Compute the RFM segment distribution and spend of each cohort (the month of ``first_ts``)."""
    segment_stats = segmented.groupBy(
        month_start("first_ts").alias("cohort"), "rfm_segment"
    ).agg(
        F.count("*").alias("n_customers"),
        total("monetary").alias("monetary"),
        F.avg("frequency").alias("mean_frequency"),
    )
    share = F.col("n_customers") / F.sum("n_customers").over(
        Window.partitionBy("cohort")
    )
    return segment_stats.select(
        "cohort",
        "rfm_segment",
        "n_customers",
        share.alias("share"),
        "monetary",
        "mean_frequency",
    )
