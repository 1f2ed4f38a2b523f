"""Customer-level aggregations of cleaned invoice lines, and segment summaries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.functions.dates import time_literal
from custlens.functions.money import total
from custlens.operators.ranking import top_n_rows
from custlens.runtime import materialize

# The default as-of date is two days after the last sale.
AS_OF_OFFSET = timedelta(days=2)

# Maps each frequency basis to its count column in customer_totals.
FREQUENCY_COLUMNS = {"invoices": "n_invoices", "lines": "n_lines"}


class ReconciliationError(RuntimeError):
    """Raised when a segmentation has missing, unknown or duplicate customers or lines."""


def filter_lines_until(lines: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return lines up to and including ``as_of``, or all lines if it is None."""
    return (
        lines
        if as_of is None
        else lines.filter(F.col("invoice_ts") <= time_literal(as_of))
    )


def filter_lines_between(lines: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return lines between ``start`` (exclusive) and ``end`` (inclusive)."""
    return filter_lines_until(lines, end).filter(
        F.col("invoice_ts") > time_literal(start)
    )


def customer_totals(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate first and last purchase, distinct invoices, lines, units and exact spend per customer.

    Lines are partially aggregated before each shuffle, and the distinct count shuffles by customer
    and invoice, so very large customers or invoices do not cause task skew.
    """
    return lines.groupBy(*by, "customer_id").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.count_distinct("invoice").alias("n_invoices"),
        F.count("*").alias("n_lines"),
        F.sum("quantity").alias("units"),
        total("line_total").alias("spend"),
    )


def default_as_of(totals: DataFrame) -> datetime | None:
    """Return the latest purchase timestamp plus two days, or None if there are no purchases."""
    (last_ts,) = totals.select(F.max("last_ts")).first()
    return None if last_ts is None else last_ts + AS_OF_OFFSET


def customer_activity(lines: DataFrame) -> DataFrame:
    """Count distinct invoices, distinct products, lines and units per customer."""
    return lines.groupBy("customer_id").agg(
        F.count_distinct("invoice").alias("n_invoices"),
        F.count_distinct("stock_code").alias("n_products"),
        F.count("*").alias("n_lines"),
        F.sum("quantity").alias("units"),
    )


def repeat_rates(
    totals: DataFrame, bases: Sequence[str] = ("invoices", "lines")
) -> DataFrame:
    """Compute the repeat purchase rate and its complement, churn rate, for each frequency basis."""
    rows = ", ".join(
        f"""struct('{basis}' AS basis, count(*) AS n_customers,
                   count_if({FREQUENCY_COLUMNS[basis]} > 1) AS n_repeat)"""
        for basis in bases
    )
    return (
        totals.selectExpr(f"array({rows}) AS rows")
        .selectExpr("inline(rows)")
        .withColumn("repeat_rate", F.try_divide("n_repeat", "n_customers"))
        .withColumn("churn_rate", 1 - F.col("repeat_rate"))
    )


def summarize_segments(
    customers: DataFrame,
    label_col: str,
    measures: Sequence[str] = (),
    sums: bool = False,
) -> DataFrame:
    """Count customers per non-null label, with ``mean_<measure>`` and optionally ``sum_<measure>``."""
    agg_funcs = {"sum": F.sum, "mean": F.avg} if sums else {"mean": F.avg}
    return (
        customers.dropna(subset=label_col)
        .groupBy(label_col)
        .agg(
            F.count("*").alias("n_customers"),
            *[
                agg_func(measure).alias(f"{prefix}_{measure}")
                for measure in measures
                for prefix, agg_func in agg_funcs.items()
            ],
        )
    )


def top_customers(customers: DataFrame, value_col: str, n: int) -> DataFrame:
    """Return the top ``n`` customers by ``value_col``, ranked in ``place``. Lower IDs win ties."""
    return top_n_rows(customers, [F.desc(value_col), "customer_id"], n)


def reconcile(totals: DataFrame, schemes: Mapping[str, DataFrame]) -> DataFrame:
    """Count customers and lines per scheme and label, and validate the counts against ``totals``.

    Each scheme is a DataFrame of ``customer_id`` and ``label``. Unlabelled customers are counted
    as ``unassigned``, and a ``total`` row is computed independently from ``totals``. Raises
    :class:`ReconciliationError` if a scheme contains duplicate or unknown customers.
    """
    all_customers = totals.select("customer_id", "n_lines")
    summary_rows = all_customers.selectExpr(
        "count(*) AS n", "coalesce(sum(n_lines), 0) AS m"
    ).selectExpr(
        "stack(2, 'total', n, m, 'unassigned', 0L, 0L) AS (label, n_customers, n_lines)"
    )

    def build_scheme_rows(name: str, labels: DataFrame) -> DataFrame:
        labelled = all_customers.join(labels, "customer_id", "full").selectExpr(
            "coalesce(label, 'unassigned') AS label", "1L AS n_customers", "n_lines"
        )
        return labelled.unionByName(summary_rows).withColumn("scheme", F.lit(name))

    counts = materialize(
        reduce(
            DataFrame.unionByName,
            [build_scheme_rows(*scheme) for scheme in schemes.items()],
        )
        .groupBy("scheme", "label")
        .agg(
            F.sum("n_customers").alias("n_customers"), F.sum("n_lines").alias("n_lines")
        )
    )
    sign = F.when(F.col("label") == "total", -1).otherwise(1)
    mismatch = (
        counts.groupBy("scheme")
        .agg(
            *[
                F.sum(sign * F.col(name)).alias(name)
                for name in ("n_customers", "n_lines")
            ]
        )
        .filter("n_customers != 0 OR n_lines != 0")
        .first()
    )
    if mismatch is not None:
        raise ReconciliationError(
            f"The labels of scheme {mismatch.scheme} differ from the totals by "
            f"{mismatch.n_customers:+} customers and {mismatch.n_lines:+} lines"
        )
    return counts
