"""Streaming count of the baskets that contain each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custlens.operators.cleaning import BASIC, clean_lines
from custlens.sources.filesystem import join_path
from custlens.sources.versioned import VersionedTable
from custlens.streaming.common import deduplicate_stream, start_update_stream

TABLE = "product_baskets"


def _table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, join_path(output, TABLE), ["stock_code"])


def start(
    lines: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert the product basket counts changed by each micro-batch.

    Every basket is also counted under a null ``stock_code``. That sentinel row holds the total
    basket count and is committed in the same version as the per-product counts.
    """
    items = clean_lines(lines, BASIC).selectExpr(
        "invoice", "explode(array(stock_code, NULL)) AS stock_code"
    )
    counts = (
        deduplicate_stream(items)
        .groupBy("stock_code")
        .agg(F.count("*").alias("n_baskets"))
    )
    return [
        start_update_stream(
            counts, _table(lines.sparkSession, output).upsert, output, TABLE, interval
        )
    ]


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return each product's current basket count and support, with the total basket count."""
    counts = _table(spark, output).require()
    total_baskets = (
        counts.filter("stock_code IS NULL").select(F.max("n_baskets")).scalar()
    )
    products = counts.filter("stock_code IS NOT NULL").withColumn(
        "total_baskets", total_baskets
    )
    return products.withColumn("support", F.col("n_baskets") / F.col("total_baskets"))
