"""Validate streaming invoice lines and route them to a clean table or a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from custlens.operators.cleaning import with_status
from custlens.schemas import INVOICE_LINES
from custlens.sources.filesystem import join_path
from custlens.streaming.common import start_append_stream

CLEAN_TABLE = "clean_lines"
QUARANTINE_TABLE = "quarantined_lines"

_LAYOUT = (
    StructType([*INVOICE_LINES]).add("status", "string").add("line_total", "double")
)


def start(
    lines: DataFrame, output: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Start one query per output table. Both are stateless and need no shuffle."""
    validated = with_status(lines)
    return [
        start_append_stream(
            validated.filter("status = 'ok'"), output, CLEAN_TABLE, interval
        ),
        start_append_stream(
            validated.filter("status != 'ok'"), output, QUARANTINE_TABLE, interval
        ),
    ]


def read(spark: SparkSession, output: str) -> DataFrame:
    """Return the union of the clean and quarantined lines, each with its ``status``."""
    clean, quarantined = (
        spark.read.schema(_LAYOUT).parquet(join_path(output, table))
        for table in (CLEAN_TABLE, QUARANTINE_TABLE)
    )
    return clean.unionByName(quarantined)
