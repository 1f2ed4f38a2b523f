"""Parse invoice lines from Excel workbooks in parallel and cast them to typed columns."""

from __future__ import annotations

import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from custlens.schemas import BINARY_FILES, INVOICE_LINES, require_schema
from custlens.sources.filesystem import relative_name
from custlens.sources.sheets import SheetError, Workbook

# Sheet headers for the retailer's two layouts, in ``INVOICE_LINES`` column order.
HEADERS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)
EXPORT_HEADERS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# Excel serial dates count days from 1899-12-30. These bounds cover the years 1 to 9999.
_EPOCH = "1899-12-30"
_FIRST_DAY = -693_593
_LAST_DAY = 2_958_465

_EXTENSION = "*.[xX][lL][sS][xXmM]"
_BATCH_ROWS = 10_000
_RAW_ROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "sheet_name": pa.string(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.struct({"text": pa.string(), "is_number": pa.bool_()})),
        "problem": pa.string(),
    }
)

# Exceptions raised by truncated, corrupted, encrypted or otherwise malformed archives and XML.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    TypeError,
    ValueError,
)


def read_workbook_files(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Load ``file_name`` and ``file_bytes`` from a workbook, a folder or a DataFrame of files."""
    if isinstance(source, DataFrame):
        return require_schema(source, BINARY_FILES)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", _EXTENSION)
        .load(source)
    )
    file_name = relative_name(spark, source, files.path)
    return files.select(file_name, "content").toDF(*BINARY_FILES.names)


def read_sheets(
    files: DataFrame, sheet_names: Sequence[str], headers: Sequence[str] = HEADERS
) -> DataFrame:
    """Read the named sheets of every file.

    Split the result with :func:`sheet_lines` and :func:`rejected_sheets`. Each sheet yields either
    all its lines or a single error row with ``problem`` set, so a corrupt file never fails the job.
    Each file is parsed by a single task because zip archives are not splittable.
    """

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["file_bytes"]):
                yield from _iter_raw_batches(
                    file_name.as_py(), content.as_py(), sheet_names, headers
                )

    # A small table may have all its files in one row group. Large tables have enough partitions.
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() <= parallelism:
        files = files.repartition(parallelism, "file_name")
    raw_df = files.mapInArrow(parse_workbooks, from_arrow_schema(_RAW_ROW_SCHEMA))
    cast_exprs = [
        f"{_cast_cell_sql(f'cells[{index}]', field.dataType.typeName())} AS {field.name}"
        for index, field in enumerate(INVOICE_LINES)
    ]
    return raw_df.selectExpr(
        "file_name", "sheet_name", "sheet_row", *cast_exprs, "problem"
    )


def sheet_lines(sheets: DataFrame) -> DataFrame:
    """Return the invoice lines from :func:`read_sheets`, with their source file, sheet and row."""
    return sheets.where("problem IS NULL").drop("problem")


def rejected_sheets(sheets: DataFrame) -> DataFrame:
    """Return the files and sheets that :func:`read_sheets` rejected, with the ``reason``."""
    rejected = sheets.where("problem IS NOT NULL")
    return rejected.selectExpr("file_name", "sheet_name", "problem AS reason")


def _iter_raw_batches(
    file_name: str, content: bytes, sheet_names: Sequence[str], headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield compact Arrow batches, buffering each sheet until it has been parsed in full."""
    workbook = None
    for sheet in sheet_names:
        try:
            workbook = workbook or Workbook(content)
            rows = (
                (file_name, sheet, *record, None)
                for record in workbook.records(sheet, headers)
            )
            batches = [_to_record_batch(chunk) for chunk in batched(rows, _BATCH_ROWS)]
        except SheetError as error:
            batches = [_to_record_batch([(file_name, sheet, None, None, str(error))])]
        except _CORRUPT_FILE_ERRORS as error:
            batches = [
                _to_record_batch(
                    [(file_name, sheet, None, None, f"unreadable: {error}")]
                )
            ]
        yield from batches


def _to_record_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=_RAW_ROW_SCHEMA
    )


def _cast_cell_sql(cell: str, type_name: str) -> str:
    """Build SQL to cast a raw cell to the given type. Text in a numeric field becomes null."""
    numeric_text = f"IF({cell}.is_number, {cell}.text, NULL)"
    number = f"try_cast({numeric_text} AS DOUBLE)"
    integer = f"IF({number} = rint({number}), try_cast({numeric_text} AS DECIMAL(38, 0)), NULL)"
    seconds = f"bigint(floor({number} * 86400 + 0.5))"
    return {
        "string": f"coalesce(string({integer}), {cell}.text)",
        "double": f"IF(abs({number}) < double('Infinity'), {number}, NULL)",
        "long": f"try_cast({integer} AS BIGINT)",
        "timestamp_ntz": f"""IF({number} BETWEEN {_FIRST_DAY} AND {_LAST_DAY},
            TIMESTAMP_NTZ '{_EPOCH}' + {seconds} * INTERVAL 1 SECOND, NULL)""",
    }[type_name]
