"""Queries that ingest workbooks, CSV files and the all-string invoice export into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlens.plans import ingest, workbook_flows
from custlens.queries.standard import AS_OF, EARLIER_SHEET, LATER_SHEET
from custlens.runtime import new_scratch_path
from custlens.sources.tables import read_table


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest typed invoice lines from the later yearly sheet of every readable workbook."""
    files = read_table(spark, data_dir, "shop_workbooks")
    output = new_scratch_path(spark, "sheets")
    return ingest.run_workbook_ingest(spark, files, output, LATER_SHEET).drop(
        "sheet_name"
    )


def workbook_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both yearly sheets into one history, keeping the latest version of each invoice."""
    files = read_table(spark, data_dir, "shop_workbooks")
    output = new_scratch_path(spark, "history")
    return workbook_flows.run_history_merge(
        spark, files, output, [EARLIER_SHEET, LATER_SHEET]
    )


def workbooks_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM segments and historical value tiers for the customers in the workbooks."""
    files = read_table(spark, data_dir, "shop_workbooks")
    output = new_scratch_path(spark, "segments")
    return workbook_flows.run_workbook_segments(
        spark, files, output, LATER_SHEET, AS_OF
    )


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the invoice export to the standard schema, counting unparseable values per row."""
    export = read_table(spark, data_dir, "invoice_export")
    return ingest.run_export_ingest(spark, export, new_scratch_path(spark, "conformed"))


CONFORM_TRANSACTIONS_SQL = r"""
WITH trimmed AS (
    SELECT invoiceno, stockcode, description, country, trim(quantity, ' ') AS q,
           trim(invoicedate, ' ') AS t, trim(unitprice, ' ') AS p, trim(customerid, ' ') AS c
    FROM invoice_export
)
SELECT invoiceno AS invoice, stockcode AS stock_code, description,
       IF(regexp_full_match(q, '-?\d+(\.\d+)?'), try_cast(q AS DOUBLE), NULL) AS quantity,
       CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(t, '%m/%d/%Y %H:%M') END AS invoice_ts,
       IF(regexp_full_match(p, '-?\d+(\.\d+)?'), try_cast(p AS DOUBLE), NULL) AS price,
       IF(regexp_full_match(c, '\d+(\.0+)?'), try_cast(split_part(c, '.', 1) AS BIGINT), NULL)
           AS customer_id,
       country,
       (len([text FOR text IN [q, t, p, c] IF lower(text) NOT IN ('', 'nan')])
        - list_count([quantity, epoch(invoice_ts), price, customer_id]))::INT AS n_unreadable
FROM trimmed
"""


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse purchases from CSV files with headers, keeping the raw text of malformed lines."""
    files = read_table(spark, data_dir, "purchase_files")
    return ingest.run_csv_ingest(spark, files, new_scratch_path(spark, "purchases"))


SCAN_CSV_SQL = r"""
WITH lines AS (
    SELECT file_name,
           regexp_replace(unnest(string_split(file_text, chr(10))[2:]), '\r$', '') AS line
    FROM purchase_files
),
split AS (
    SELECT *, [regexp_replace(x, '^"(.*)"$', '\1') FOR x IN string_split(line, ',')] AS f
    FROM lines WHERE line != ''
),
typed AS (
    SELECT *, IF(regexp_full_match(f[1], '\d{4}-\d\d-\d\d'), try_cast(f[1] AS DATE), NULL) AS d,
           IF(regexp_full_match(f[2], '[+-]?\d+'), try_cast(f[2] AS BIGINT), NULL) AS u,
           IF(regexp_full_match(f[3], '[+-]?[\d.]+'), try_cast(f[3] AS DOUBLE), NULL) AS p,
           len(f) = 3 AND (f[1] = '' OR d NOT NULL) AND (f[2] = '' OR u NOT NULL)
               AND (f[3] = '' OR p NOT NULL) AS good
    FROM split
)
SELECT file_name, IF(good, d, NULL) AS purchase_date, IF(good, u, NULL) AS uid,
       IF(good, p, NULL) AS price, IF(good, NULL, line) AS bad_line
FROM typed
"""
