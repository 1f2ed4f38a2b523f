"""Read input tables from Parquet and validate them against their declared schemas.

Each table is stored in the data folder as ``<name>.parquet``, either a file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from custlens import schemas
from custlens.sources.filesystem import join_path

TABLE_SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES,
    "invoice_export": schemas.INVOICE_EXPORT,
    "shop_workbooks": schemas.BINARY_FILES,
    "app_users": schemas.USERS,
    "app_purchases": schemas.PURCHASES,
    "app_signups": schemas.USERS,
    "purchase_files": schemas.TEXT_FILES,
    "segment_patterns": schemas.SEGMENT_PATTERNS,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and validate it against ``schema``.

    The schema is not passed to the reader, which would silently fill missing columns with nulls.
    """
    return schemas.require_schema(spark.read.parquet(path), schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables from a data folder."""
    return read_parquet(
        spark, join_path(data_dir, f"{name}.parquet"), TABLE_SCHEMAS[name]
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines from a data folder."""
    return read_table(spark, data_dir, "invoice_lines")
