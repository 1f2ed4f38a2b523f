"""Streaming cohort retention, handling late lines that move a customer to an earlier cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custlens.operators.cohorts import customer_months, compute_retention
from custlens.schemas import INVOICE_LINES, require_schema
from custlens.sources.filesystem import join_path
from custlens.sources.versioned import VersionedTable
from custlens.streaming.common import deduplicate_stream, start_update_stream

TABLE = "cohort_retention"
_CELL = ["cohort", "order_month"]


def _table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, join_path(output, TABLE), _CELL)


def start(
    lines: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Overwrite the small retention table after each micro-batch. Cost scales with batch size.

    Each customer's active months are kept in streaming state. When a month is added, the customer
    is retracted from their previous (cohort, month) cells and added to the new ones. Cells with
    no remaining customers are dropped.
    """
    table = _table(lines.sparkSession, output)

    def apply_deltas(deltas: DataFrame, batch_id: int) -> None:
        if (existing := table.read(before=batch_id)) is not None:
            deltas = deltas.unionByName(existing.select(*deltas.columns))
        counts = deltas.groupBy(*_CELL).agg(F.sum("n_customers").alias("n_customers"))
        table.replace(compute_retention(counts.filter("n_customers > 0")), batch_id)

    return [
        start_update_stream(
            _compute_cohort_deltas(lines), apply_deltas, output, TABLE, interval
        )
    ]


def _compute_cohort_deltas(lines: DataFrame) -> DataFrame:
    """Return -1 and +1 customer count deltas per cohort and month.

    In a stream, ``current_timestamp`` is constant within a micro-batch, including on replay, so it
    distinguishes the months added by this batch from those already in state.
    """
    activity = (
        deduplicate_stream(customer_months(require_schema(lines, INVOICE_LINES)))
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("order_month", "seen_at")).alias("active"))
    )
    previous_months = "filter(active, month -> month.seen_at != current_timestamp())"
    return activity.selectExpr(
        f"""stack(2, -1L, {previous_months}.order_month, 1L, active.order_month)
            AS (n_customers, months)"""
    ).selectExpr(
        "array_min(months) AS cohort", "explode(months) AS order_month", "n_customers"
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the current active customers, cohort size and retention per cohort and month."""
    return _table(spark, output).require()
