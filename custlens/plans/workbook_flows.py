"""Jobs that build a merged sales history and customer segments from branch workbooks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators.cleaning import clean_lines
from custlens.operators.joins import lookup_join
from custlens.plans.historical_value import segments_with_value
from custlens.plans.ingest import LINES_TABLE, run_workbook_ingest
from custlens.plans.segmentation import build_customer_base
from custlens.runtime import materialize
from custlens.sources import filesystem, workbooks
from custlens.sources.outputs import SideOutputs, write_table
from custlens.sources.versioned import VersionedTable

_INVOICE = ["file_name", "invoice"]


def history_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the versioned table of merged invoice lines under the output directory."""
    path = filesystem.join_path(output, "history")
    return VersionedTable(spark, path, ["file_name", "sheet_name", "sheet_row"])


def merge_by_invoice(stored: DataFrame, later: DataFrame) -> DataFrame:
    """Upsert ``later`` into ``stored``, replacing all lines with the same file name and invoice.

    Stored lines from the same file and sheet are also dropped. This keeps the merge idempotent:
    lines with a null invoice number never match the join key and would otherwise be duplicated.
    """
    for join_keys in (["file_name", "sheet_name"], _INVOICE):
        stored = lookup_join(
            stored, later.select(*join_keys).distinct(), join_keys, "left_anti"
        )
    return later.unionByName(stored)


def merge_summary(stored: DataFrame, later: DataFrame) -> DataFrame:
    """Return one row with the number of invoices that ``later`` adds and replaces."""
    incoming = later.select(*_INVOICE).dropna().distinct()
    existing = stored.select(*_INVOICE, F.lit(True).alias("known")).distinct()
    return incoming.join(existing, _INVOICE, "left").selectExpr(
        "count_if(known IS NULL) AS invoices_added", "count(known) AS invoices_replaced"
    )


def run_history_merge(
    spark: SparkSession, files: DataFrame | str, output: str, sheets: Sequence[str]
) -> DataFrame:
    """Merge overlapping ``sheets``, oldest first, into the ``history`` table and return it.

    Each sheet is committed atomically and the merge is idempotent, so an interrupted job can
    safely be rerun. Also writes ``rejected_sheets``, and a ``merge_<position>`` report for each
    sheet merged into an existing table.
    """
    parsed = materialize(
        workbooks.read_sheets(workbooks.read_workbook_files(spark, files), sheets)
    )
    history = history_table(spark, output)
    with SideOutputs(spark, output) as side_outputs:
        side_outputs.table("rejected_sheets", lambda: workbooks.rejected_sheets(parsed))
        for position, sheet in enumerate(sheets, start=1):
            lines = workbooks.sheet_lines(parsed).filter(F.col("sheet_name") == sheet)
            if (stored := history.read()) is not None:
                side_outputs.report(
                    f"merge_{position}", partial(merge_summary, stored, lines)
                )
                lines = merge_by_invoice(stored, lines)
            history.replace(lines, history.next_number())
    return history.require()


def run_workbook_segments(
    spark: SparkSession,
    files: DataFrame | str,
    output: str,
    sheet: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Ingest workbook lines, then overwrite ``customer_segments`` with segments and value tiers.

    Parsing the workbooks is the slow step, so a rerun skips it if a completed ingest has the same
    fingerprint of sheet name and files. Any change to the files triggers a full re-ingest.
    """
    files = workbooks.read_workbook_files(spark, files)
    lines_path = filesystem.join_path(output, LINES_TABLE)
    marker_path = filesystem.join_path(
        lines_path, f"_landed_{_compute_fingerprint(files, sheet)}"
    )
    if filesystem.exists(spark, marker_path) and filesystem.is_complete(
        spark, lines_path
    ):
        lines = spark.read.parquet(lines_path)
    else:
        lines = run_workbook_ingest(spark, files, output, sheet)
        filesystem.create_marker(spark, marker_path)
    customers = segments_with_value(
        build_customer_base(clean_lines(lines), as_of)
    ).drop("cltv")
    return write_table(customers, output, "customer_segments")


def _compute_fingerprint(files: DataFrame, sheet: str) -> str:
    (digest,) = files.select(
        F.bit_xor(F.xxhash64(F.lit(sheet), *files.columns))
    ).first()
    return f"{(digest or 0) % 2**64:016x}"
