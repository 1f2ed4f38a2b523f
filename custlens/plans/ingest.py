"""Ingest raw files into typed Parquet tables, quarantining input that cannot be parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from custlens.operators.profiling import profile_table
from custlens.runtime import materialize, repartition_for_parallelism
from custlens.schemas import INVOICE_LINES, PURCHASES
from custlens.sources import csv_files, headed_csv, invoice_export, workbooks
from custlens.sources.inputs import Source, load
from custlens.sources.outputs import SideOutputs, write_table

LINES_TABLE = "invoice_lines"
SAMPLE_ROWS = 3


def run_workbook_ingest(
    spark: SparkSession, files: DataFrame | str, output: str, sheet: str
) -> DataFrame:
    """Ingest one sheet per workbook into ``invoice_lines``, listing failures in ``rejected_files``.

    ``files`` is a directory of workbooks, or a DataFrame with ``file_name`` and ``file_bytes``.
    """
    sheets = materialize(
        workbooks.read_sheets(workbooks.read_workbook_files(spark, files), [sheet])
    )
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.table("rejected_files", lambda: workbooks.rejected_sheets(sheets))
        return write_table(workbooks.sheet_lines(sheets), output, LINES_TABLE)


def run_export_ingest(spark: SparkSession, export: Source, output: str) -> DataFrame:
    """Ingest the string-typed invoice export into ``invoice_lines`` with the standard schema.

    No rows are dropped. Rows with an unparseable value are also copied, in raw form, to
    ``quarantine``.
    """
    raw = repartition_for_parallelism(load(spark, export, output, "invoice_export"))
    conformed = write_table(invoice_export.conform(raw), output, LINES_TABLE)
    write_table(invoice_export.unparseable_rows(conformed), output, "quarantine")
    return conformed.drop("received")


def run_csv_ingest(
    spark: SparkSession,
    files: DataFrame | str,
    output: str,
    schema: StructType = PURCHASES,
    table: str = "purchases",
) -> DataFrame:
    """Ingest CSV files with a header row into ``table``, sending malformed lines to ``quarantine``.

    ``files`` is a directory, or a DataFrame with ``file_name`` and ``file_text``. Returns valid and
    malformed rows together: each row has either its parsed fields or a ``bad_line``.
    """
    if isinstance(files, DataFrame):
        lines = csv_files.split_text_lines(files)
    else:
        lines = csv_files.read_folder_lines(spark, files)
    parsed = materialize(csv_files.parse_lines(lines, schema))
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.table(table, lambda: csv_files.valid_rows(parsed))
        side_outputs.table("quarantine", lambda: csv_files.malformed_lines(parsed))
    return parsed


def run_headed_csv_ingest(
    spark: SparkSession,
    files: str,
    output: str,
    schema: StructType = INVOICE_LINES,
    table: str = LINES_TABLE,
) -> DataFrame:
    """Ingest CSV exports into ``table``, matching each file's columns by header name.

    Multiline fields are supported. Files with a missing column and malformed records are written
    to ``quarantine`` with a rejection reason.
    """
    records = materialize(headed_csv.read_records(spark, files, schema))
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.table("quarantine", lambda: headed_csv.rejected_records(records))
        return write_table(headed_csv.valid_records(records), output, table)


def run_profile(spark: SparkSession, table: DataFrame | str, output: str) -> DataFrame:
    """Write and return the ``profile`` of any table, and report three rows as ``sample_rows``."""
    df = table if isinstance(table, DataFrame) else spark.read.parquet(table)
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.report("sample_rows", lambda: df.limit(SAMPLE_ROWS))
        return write_table(profile_table(df), output, "profile")
