"""Compute cohort retention from the shop's raw invoice export, where all columns are strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import cohorts
from custlens.operators.customers import repeat_rates
from custlens.operators.sales import distinct_counts
from custlens.runtime import materialize
from custlens.sources.inputs import Source, load_export
from custlens.sources.outputs import SideOutputs, write_table


def run_cohort_retention(spark: SparkSession, export: Source, output: str) -> DataFrame:
    """Compute the share of each monthly acquisition cohort that was active in each later month.

    Lines are cast to their column types but not cleaned, so cancellations count as activity.
    Table: ``retention``. Export: ``retention_matrix``, with one column per period. Reports:
    ``distinct_counts`` and ``repeat_rate``.
    """
    typed_lines = load_export(spark, export, output)
    lines = materialize(
        typed_lines.select("invoice", "stock_code", "invoice_ts", "customer_id")
    )
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.report("distinct_counts", lambda: distinct_counts(lines))
        side_outputs.report("repeat_rate", lambda: _compute_repeat_rate(lines))
        retention_df = write_table(
            cohorts.compute_retention(cohorts.cohort_activity(lines)),
            output,
            "retention",
        )
        side_outputs.export(
            "retention_matrix",
            lambda: cohorts.retention_pivot(retention_df).orderBy("cohort"),
        )
    return retention_df


def _compute_repeat_rate(lines: DataFrame) -> DataFrame:
    customer_lines = lines.filter(F.col("customer_id").isNotNull())
    invoice_counts = customer_lines.groupBy("customer_id").agg(
        F.count_distinct("invoice").alias("n_invoices")
    )
    return repeat_rates(invoice_counts, ["invoices"])
