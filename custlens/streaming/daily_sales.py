"""Streaming sales totals per day and country. Late-arriving lines update earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custlens.functions.money import total
from custlens.operators.cleaning import KEYED, clean_lines
from custlens.sources.filesystem import join_path
from custlens.sources.versioned import VersionedTable
from custlens.streaming.common import deduplicate_stream, start_update_stream

TABLE = "daily_sales"
_KEYS = ["sale_date", "country"]


def _table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, join_path(output, TABLE), _KEYS)


def start(
    lines: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert the daily totals changed by each micro-batch.

    Streaming aggregations do not support distinct counts, so invoices are deduplicated per day and
    country, unioned in as extra rows, and counted.
    """
    sales = (
        clean_lines(lines, KEYED)
        .withColumn("sale_date", F.to_date("invoice_ts"))
        .dropna(subset=_KEYS)
    )
    new_invoices = deduplicate_stream(sales.select(*_KEYS, "invoice"))
    daily_totals = (
        sales.select(*_KEYS, "quantity", "line_total")
        .unionByName(new_invoices, allowMissingColumns=True)
        .groupBy(*_KEYS)
        .agg(
            F.count("quantity").alias("n_lines"),
            F.count("invoice").alias("n_invoices"),
            F.sum("quantity").alias("units"),
            total("line_total").alias("revenue"),
        )
    )
    return [
        start_update_stream(
            daily_totals,
            _table(lines.sparkSession, output).upsert,
            output,
            TABLE,
            interval,
        )
    ]


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the current line count, invoice count, units and revenue per day and country."""
    return _table(spark, output).require()
