"""Input source types accepted by jobs, and functions to load them."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from custlens.runtime import materialize, repartition_for_parallelism
from custlens.schemas import INVOICE_LINES, SchemaError, require_schema
from custlens.sources import headed_csv, workbooks
from custlens.sources.invoice_export import conform
from custlens.sources.jdbc import Database
from custlens.sources.outputs import write_report
from custlens.sources.tables import TABLE_SCHEMAS, read_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WorkbookSheet:
    """A named sheet of invoice lines in one workbook, or in every workbook in a folder."""

    path: str
    sheet: str
    headers: tuple[str, ...] = workbooks.HEADERS


@dataclass(frozen=True)
class CsvFiles:
    """A CSV file, or a folder of CSV files, whose columns are resolved by header name."""

    path: str


@dataclass(frozen=True)
class DatabaseQuery:
    """A SQL query whose result is read in parallel over JDBC; see ``Database.read_query``."""

    database: Database
    query: str
    divide_by: str | tuple[str, ...] = ()


# A plain string is the path of a Parquet table.
Source = DataFrame | str | WorkbookSheet | CsvFiles | DatabaseQuery


def load(
    spark: SparkSession, source: Source, output_dir: str, table: str = "invoice_lines"
) -> DataFrame:
    """Load a source and validate it against the declared schema of ``table``.

    Jobs scan their input more than once, so workbook, CSV and JDBC sources are materialized first.
    Rejected workbooks and CSV records are written, with their reasons, to the report
    ``rejected_<table>`` under ``output_dir``. An invalid CSV header raises ``SchemaError``.
    """
    schema = TABLE_SCHEMAS[table]
    match source:
        case WorkbookSheet(path, sheet, headers):
            files = workbooks.read_workbook_files(spark, path)
            sheets = materialize(workbooks.read_sheets(files, [sheet], headers))
            _report_rejected(workbooks.rejected_sheets(sheets), output_dir, table)
            df = workbooks.sheet_lines(sheets)
        case CsvFiles(path):
            records = materialize(headed_csv.read_records(spark, path, schema))
            rejected = _report_rejected(
                headed_csv.rejected_records(records), output_dir, table
            )
            if bad_file := rejected.filter("record IS NULL").first():
                raise SchemaError(
                    f"Unexpected input in {bad_file.file_name}: {bad_file.reason}"
                )
            df = headed_csv.valid_records(records)
        case DatabaseQuery(database, query, divide_by):
            return materialize(
                database.read_query(spark, query, divide_by, schema=schema)
            )
        case str():
            return read_parquet(spark, source, schema)
        case _:
            df = source
    return require_schema(df, schema)


def load_export(spark: SparkSession, source: Source, output_dir: str) -> DataFrame:
    """Load invoice lines in the export format and conform them to the standard schema."""
    if isinstance(source, WorkbookSheet):
        return load(
            spark, replace(source, headers=workbooks.EXPORT_HEADERS), output_dir
        )
    export = load(spark, source, output_dir, "invoice_export")
    return conform(repartition_for_parallelism(export)).select(*INVOICE_LINES.names)


def _report_rejected(rejected: DataFrame, output_dir: str, table: str) -> DataFrame:
    report = write_report(rejected, output_dir, f"rejected_{table}")
    if count := report.count():
        log.warning(
            "Left out %d files or records; see the report rejected_%s", count, table
        )
    return report
