"""Test ingestion of workbooks, CSV files and the invoice export. All corrupt data is synthetic."""

from __future__ import annotations

import gzip
import random
import re
from datetime import date, datetime
from itertools import batched

import pytest

from custlens.plans import ingest
from custlens.runtime import create_local_dataframe
from custlens.schemas import (
    BINARY_FILES,
    INVOICE_EXPORT,
    INVOICE_LINES,
    PURCHASES,
    TEXT_FILES,
    SchemaError,
)
from custlens.sources import headed_csv, workbooks
from custlens.sources.inputs import CsvFiles, WorkbookSheet, load
from custlens.sources.outputs import read_report, write_csv
from custlens.sources.workbooks import HEADERS
from tests.sample_data import edge_case_lines, make_workbook
from tests.support import (
    collect_as_dict,
    sort_rows,
    make_line,
    make_lines,
    collect_rows,
    watching_plans,
)

SHEET_NAME = "Sales"


def read(spark, *contents):
    files = [(str(index), content) for index, content in enumerate(contents)]
    return workbooks.read_sheets(
        create_local_dataframe(spark, files, BINARY_FILES.toDDL()), [SHEET_NAME]
    )


@pytest.mark.parametrize("shared", [True, False], ids=["shared texts", "inline texts"])
def test_workbook_round_trip_preserves_lines_in_any_column_order(spark, shared):
    lines = edge_case_lines()
    sheets = {
        SHEET_NAME: [record[::-1] for record in [HEADERS, *lines]],
        "Notes": [["unrelated"]],
    }
    parsed_df = workbooks.sheet_lines(read(spark, make_workbook(sheets, shared)))
    expected = [
        (row_number, *record) for row_number, record in enumerate(lines, start=2)
    ]
    assert collect_rows(parsed_df, "sheet_row", *INVOICE_LINES.names) == expected


def test_cells_are_parsed_by_column_type(spark):
    sheet = [
        [*HEADERS, "Remark"],
        [536365, 85123.0, 1.5, 6, 40544.9999999, 2, 17850.0, ""],
        [],
        ["007", 1e21, " a\n", "6", "yesterday", "free", 17850.5, None],
        [None, None, None, None, 1e300, None, 2**62 + 1, None],
        [*[None] * 8, "only a remark"],
    ]
    parsed_df = workbooks.sheet_lines(read(spark, make_workbook({SHEET_NAME: sheet})))
    assert collect_rows(parsed_df, "sheet_row", *INVOICE_LINES.names) == [
        (2, "536365", "85123", "1.5", 6.0, datetime(2011, 1, 2), 2.0, 17850, ""),
        (4, "007", "1" + "0" * 21, " a\n", None, None, None, None, None),
        (5, None, None, None, None, None, None, 2**62 + 1, None),
        (6, *[None] * 8),
    ]


def test_parses_rich_text_formulas_and_cells_without_references(spark):
    header_xml = "".join(
        f'<c t="inlineStr"><is><t>{header}</t></is></c>' for header in HEADERS
    )
    cells_xml = """<c t="str"><f>A1</f><v>A7</v></c><c s="1"/>
        <c t="inlineStr"><is><r><t>red </t></r><r><t>mug</t></r><rPh><t>x</t></rPh></is></c>
        <c t="e"><v>#DIV/0!</v></c><c r="F2"><v>1.5E-1</v></c><c r="AA2"><v>9</v></c>"""
    parsed_df = read(
        spark,
        make_workbook({SHEET_NAME: f"<row>{header_xml}</row><row>{cells_xml}</row>"}),
    )
    assert collect_rows(parsed_df, "sheet_row", *INVOICE_LINES.names) == [
        (2, "A7", None, "red mug", None, None, 0.15, None, None)
    ]


def test_corrupt_workbook_yields_all_lines_or_one_error_row(spark):
    rng = random.Random(0)
    valid_workbook = make_workbook({SHEET_NAME: [HEADERS, *[make_line()] * 3]})
    corrupt_workbooks = [bytearray(valid_workbook) for _ in range(400)]
    for content in corrupt_workbooks:
        content[rng.randrange(len(content))] ^= rng.randrange(1, 256)
    status_df = read(spark, *map(bytes, corrupt_workbooks)).selectExpr(
        "file_name", "problem IS NULL AS ok"
    )
    status_counts = collect_rows(
        status_df.groupBy("file_name", "ok").count(), "ok", "count"
    )
    assert len(status_counts) == 400 and set(status_counts) == {(True, 3), (False, 1)}


def test_workbook_ingest_reports_rejected_files_and_is_idempotent(
    spark, tmp_path, output
):
    valid_workbook = make_workbook({SHEET_NAME: [HEADERS, make_line(), make_line()]})
    files = {
        "good one.xlsx": valid_workbook,
        "short.xlsx": valid_workbook[:-30],
        "other.xlsx": make_workbook({"Notes": [HEADERS, make_line()]}),
        "narrow.XLSX": make_workbook({SHEET_NAME: [HEADERS[:-1], make_line()]}),
        "late.xlsx": make_workbook({SHEET_NAME: [[], HEADERS, make_line()]}),
        "readme.txt": b"not a workbook",
    }
    (input_dir := tmp_path / "books").mkdir()
    for name, content in files.items():
        (input_dir / name).write_bytes(content)
    for _ in range(2):
        ingested_df = ingest.run_workbook_ingest(
            spark, str(input_dir), output, SHEET_NAME
        )
    assert collect_rows(ingested_df, "file_name", "sheet_row") == [
        ("good one.xlsx", 2),
        ("good one.xlsx", 3),
    ]
    assert collect_as_dict(
        spark.read.parquet(f"{output}/rejected_files"), "file_name", "reason"
    ) == {
        "short.xlsx": "unreadable: File is not a zip file",
        "other.xlsx": "missing sheet",
        "narrow.XLSX": "missing header: Country",
        "late.xlsx": "missing header: " + ", ".join(HEADERS),
    }


def test_export_ingest_casts_columns_and_quarantines_malformed_rows(spark, output):
    raw_rows = [
        ("1", "a ", "", " 6.0 ", " 3/7/2011 9:05", "-3.49", " 7042.00 ", "UK"),
        ("2", None, None, "", None, " nAn ", "NaN", None),
        ("3", None, None, "+6", "2011-02-30 09:00:00", "3,49", "7042.5", None),
        ("4", None, None, "6.", "2011-03-13 02:30:00", "\t1", str(2**63), None),
    ]
    export_df = create_local_dataframe(spark, raw_rows, INVOICE_EXPORT.toDDL())
    assert collect_rows(ingest.run_export_ingest(spark, export_df, output)) == [
        ("1", "a ", "", 6.0, datetime(2011, 3, 7, 9, 5), -3.49, 7042, "UK", 0),
        ("2", *[None] * 7, 0),
        ("3", *[None] * 7, 4),
        ("4", None, None, None, datetime(2011, 3, 13, 2, 30), None, None, None, 3),
    ]
    assert collect_rows(spark.read.parquet(f"{output}/quarantine")) == raw_rows[2:]
    with pytest.raises(SchemaError, match="unitprice is missing"):
        ingest.run_export_ingest(spark, export_df.drop("unitprice"), output)


@pytest.mark.parametrize("form", ["folder", "table"])
def test_csv_line_is_fully_parsed_or_quarantined_verbatim(
    spark, tmp_path, output, form
):
    bad_lines = [
        "date,uid,price",
        "2011-02-30,1,9",
        "2011-03-07,1",
        "2011-03-07,1,9,promo",
        " ",
    ]
    bad_lines += [
        '2011-03-07,1,"1,200.5"',
        "2011-03-07,u1,9",
        "2011-03-07,1,NaN",
        '"2011-03-07,1,9',
        ",,9\r9",
    ]
    valid_file = "march 100%+.csv"
    day = date(2011, 3, 7)
    files = {
        valid_file: '\ufeffdate,uid,price\r\n2011-03-07,1,-8.5\r\n\r\n"2011-03-07","","9"\r\n,,\r\n,,',
        "bad.csv": "\n".join(["date,uid,price", *bad_lines, "", ""]),
        "header.csv": "date,uid,price\n",
    }
    if form == "table":
        source = create_local_dataframe(spark, files.items(), TEXT_FILES.toDDL())
    else:
        (input_dir := tmp_path / "csv").mkdir()
        for file_name, text in files.items():
            (input_dir / file_name).write_bytes(text.encode())
        source = str(input_dir)
    parsed_df = ingest.run_csv_ingest(spark, source, output)

    valid_rows = [
        (valid_file, day, 1, -8.5),
        (valid_file, day, None, 9.0),
        *[(valid_file, None, None, None)] * 2,
    ]
    assert collect_rows(spark.read.parquet(f"{output}/purchases")) == sort_rows(
        valid_rows
    )
    assert collect_rows(spark.read.parquet(f"{output}/quarantine")) == [
        ("bad.csv", line) for line in sorted(bad_lines)
    ]
    all_rows = [(*row, None) for row in valid_rows] + [
        ("bad.csv", None, None, None, line) for line in bad_lines
    ]
    assert collect_rows(parsed_df) == sort_rows(all_rows)


def test_csv_split_across_partitions_drops_only_the_header(
    spark, tmp_path, output, configure
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    path = tmp_path / "large.csv"
    path.write_text(
        "date,uid,price\n" + "".join(f"2011-03-07,{uid},9\n" for uid in range(1000))
    )
    parsed_df = ingest.run_csv_ingest(spark, str(path), output)
    assert collect_rows(parsed_df, "uid") == [(uid,) for uid in range(1000)]


def test_csv_round_trip_preserves_lines(spark, tmp_path, output):
    rng = random.Random(0)
    tokens = [
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "NULL",
        "é",
        "e\u0301",
        "\0",
    ]
    strings = ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(3000)]
    lines = [
        *edge_case_lines(),
        make_line(price=1e-7),
        make_line(description="long " * 9000),
        (None,) * 8,
    ]
    lines += [
        make_line(invoice=a, description=b, country=c)
        for a, b, c in batched(strings, 3)
    ]
    write_csv(make_lines(spark, lines), str(tmp_path), "export")
    assert collect_rows(
        load(spark, CsvFiles(str(tmp_path / "export")), output)
    ) == sort_rows(lines)
    assert read_report(spark, output, "rejected_invoice_lines").isEmpty()


def test_headed_csv_ingest_accepts_mixed_layouts_and_quarantines_invalid_input(
    spark, tmp_path, output
):
    files = {
        "a/1 + 1.csv": '\ufeff"price",note,date,uid\r\n9,"two\r\nlines",2011-03-07,1\r\n,,,\r\n',
        "b/1 + 1.csv": "uid,purchase_date,price\n2,,1E2\n3\n4,,1,extra\n5,March,free\n",
        "narrow.csv": "uid,date\n6,\n",
        "twice.csv": "uid,uid,date,price\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (path := tmp_path / "csv" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    for _ in range(2):
        ingested_df = ingest.run_headed_csv_ingest(
            spark, str(tmp_path / "csv"), output, PURCHASES
        )
    assert collect_rows(ingested_df) == [
        (None, None, None),
        (None, 2, 100),
        (date(2011, 3, 7), 1, 9),
    ]
    assert collect_rows(spark.read.parquet(f"{output}/quarantine")) == [
        (
            "b/1 + 1.csv",
            "unreadable purchase_date; unreadable price",
            '["5","March","free"]',
        ),
        ("b/1 + 1.csv", "wrong number of fields", "3"),
        ("b/1 + 1.csv", "wrong number of fields", "4,,1,extra"),
        ("narrow.csv", "column price is missing", None),
        ("twice.csv", "column uid is named twice", None),
    ]


def test_headed_csv_files_with_different_column_counts_are_each_scanned_once(
    spark, tmp_path
):
    for num_columns in (4, 5, 6):
        header = ",".join(["date", "uid", "price", "a", "b", "c"][:num_columns])
        record = ",".join(["2011-03-07", "1", "9", "note " * 200, "", ""][:num_columns])
        (tmp_path / f"{num_columns} wide+.csv").write_text(
            "\n".join([header, *[record] * 2000])
        )
    total_bytes = sum(path.stat().st_size for path in tmp_path.iterdir())

    def get_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    bytes_before = get_bytes_read()
    records = headed_csv.read_records(spark, str(tmp_path), PURCHASES)
    assert (
        collect_rows(headed_csv.valid_records(records))
        == [(date(2011, 3, 7), 1, 9)] * 6000
    )
    assert total_bytes <= get_bytes_read() - bytes_before < 1.2 * total_bytes


@pytest.mark.parametrize("listed_files", [0, 3, 100])
def test_edge_case_headers_parse_identically_via_direct_read_or_scan(
    spark, tmp_path, monkeypatch, configure, listed_files
):
    monkeypatch.setattr(headed_csv, "_MAX_LISTED_FILES", listed_files, raising=False)
    configure("spark.sql.files.maxPartitionBytes", 2000)
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    files = {
        "100% é+.csv": b"\xef\xbb\xbfuid,date,price\r\n1,,\r\n1,,\r\n,,\r\n",
        "returns.csv": b"uid,date,price\r2,,\r",
        "packed.csv.gz": gzip.compress(b"price,date,uid\n,,3\n"),
        "long.csv": b"x" * 5000 + b",uid,date,price\n,4,,\n",
        "latin.csv": b"caf\xe9,uid,date,price\n,5,,\n",
        "late.csv": b"\nuid,date,price\n6,,\n",
        "unended.csv": b"uid,date",
        "mark.csv": b"\xef\xbb\xbf",
        "empty.csv": b"",
        "damaged.csv.gz": b"uid,date,price\n7,,\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records = headed_csv.read_records(spark, str(tmp_path), PURCHASES)
    assert collect_rows(headed_csv.valid_records(records), "uid") == [
        (n,) for n in (None, 1, 1, 2, 3, 4, 5)
    ]
    assert collect_rows(headed_csv.rejected_records(records)) == [
        (
            "late.csv",
            "; ".join(f"column {name} is missing" for name in PURCHASES.names),
            None,
        ),
        ("unended.csv", "column price is missing", None),
    ]


def test_headed_csv_read_avoids_sort_and_stays_within_jit_method_limit(
    spark, shop, output, configure, capsys
):
    configure("spark.sql.adaptive.enabled", "false")
    write_csv(shop, output, "lines")
    plans = []
    with watching_plans(spark, plans.append):
        records = headed_csv.read_records(spark, output, INVOICE_LINES)
        assert collect_rows(headed_csv.valid_records(records)) == collect_rows(shop)
    assert not any("Sort" in plan for plan in plans)
    records.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert max(map(int, method_sizes)) <= 8000


def test_load_reports_rejected_workbooks(spark, tmp_path, output):
    (tmp_path / "good.xlsx").write_bytes(
        make_workbook({SHEET_NAME: [HEADERS, make_line()]})
    )
    (tmp_path / "other.xlsx").write_bytes(
        make_workbook({"Notes": [HEADERS, make_line()]})
    )
    assert collect_rows(
        load(spark, WorkbookSheet(str(tmp_path / "*.xlsx"), SHEET_NAME), output)
    ) == [make_line()]
    rejected_df = read_report(spark, output, "rejected_invoice_lines")
    assert collect_rows(rejected_df) == [("other.xlsx", SHEET_NAME, "missing sheet")]
