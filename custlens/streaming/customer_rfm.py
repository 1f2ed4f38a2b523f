"""Streaming recency, frequency and monetary (RFM) metrics per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custlens.functions.dates import elapsed_full_days, time_literal
from custlens.functions.money import total
from custlens.operators.cleaning import BASIC, clean_lines
from custlens.operators.customers import default_as_of
from custlens.sources.filesystem import join_path
from custlens.sources.versioned import VersionedTable
from custlens.streaming.common import deduplicate_stream, start_update_stream

TABLE = "customer_rfm"


def _table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, join_path(output, TABLE), ["customer_id"])


def start(
    lines: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert the customers changed by each micro-batch, counting each invoice when first seen."""
    valid_lines = clean_lines(lines, BASIC)
    new_invoices = deduplicate_stream(valid_lines.select("customer_id", "invoice"))
    customers = (
        valid_lines.select("customer_id", "invoice_ts", "line_total")
        .unionByName(new_invoices, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.min("invoice_ts").alias("first_ts"),
            F.max("invoice_ts").alias("last_ts"),
            F.count("invoice").alias("frequency"),
            total("line_total").alias("monetary"),
        )
    )
    upsert = _table(lines.sparkSession, output).upsert
    return [start_update_stream(customers, upsert, output, TABLE, interval)]


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the RFM metrics as of two days after the latest sale.

    Recency is computed at read time because a new sale can change it for every customer.
    """
    customers = _table(spark, output).require()
    recency = elapsed_full_days(
        F.col("last_ts"), time_literal(default_as_of(customers))
    )
    return customers.select(
        "customer_id",
        "first_ts",
        "last_ts",
        recency.alias("recency"),
        "frequency",
        "monetary",
    )
