"""Incrementally update stored customer totals from batches of invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.money import MONEY_TYPE, exact_sum
from custlens.operators.cleaning import BASIC, clean_lines
from custlens.runtime import materialize
from custlens.sources.filesystem import join_path
from custlens.sources.inputs import Source, load
from custlens.sources.versioned import VersionedTable


def _table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, join_path(output, "customer_totals"), ["customer_id"])


def list_applied_batches(spark: SparkSession, output: str) -> list[str]:
    """Return the names of the batches in the stored totals, in the order they were applied."""
    return [version.label for version in _table(spark, output).versions()]


def apply_batch(spark: SparkSession, lines: Source, output: str, delivery: str) -> bool:
    """Merge the batch named ``delivery`` into the totals; return ``False`` if already applied.

    Earlier batches are not reprocessed, and only customers in this batch are upserted. The new
    version is labelled with the batch name, so applying and recording the batch is atomic.
    """
    table = _table(spark, output)
    if table.includes(delivery):
        return False
    updates = materialize(
        _aggregate_batch_totals(clean_lines(load(spark, lines, output), BASIC))
    )
    if (existing_totals := table.read(only=updates)) is not None:
        updates = _merge_totals(existing_totals.unionByName(updates))
    table.upsert(updates, table.next_number(), delivery)
    return True


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read each customer's valid line count, units, spend, and first and last purchase times."""
    double_cols = {
        name: F.col(name).cast("double") for name in ("total_unit", "total_price")
    }
    return _table(spark, output).require().withColumns(double_cols)


def run_totals_refresh(
    spark: SparkSession, lines: Source, output: str, delivery: str
) -> DataFrame:
    """Apply one batch to the ``customer_totals`` table and return the updated totals."""
    apply_batch(spark, lines, output, delivery)
    return read_totals(spark, output)


def _aggregate_batch_totals(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("customer_id").agg(
        F.count("*").alias("total_transaction"),
        exact_sum("quantity").alias("total_unit"),
        exact_sum("line_total").alias("total_price"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("customer_id").agg(
        F.sum("total_transaction").alias("total_transaction"),
        F.sum("total_unit").cast(MONEY_TYPE).alias("total_unit"),
        F.sum("total_price").cast(MONEY_TYPE).alias("total_price"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
