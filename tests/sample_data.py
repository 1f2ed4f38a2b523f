"""Small input tables and workbooks for tests. All data, including invalid values, is synthetic."""

from __future__ import annotations

import io
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custlens.sources.tables import TABLE_SCHEMAS
from custlens.sources.workbooks import HEADERS
from tests.support import make_line

RESELLER_ID = 7
STOCK_CODES = ["10", "10 ", "10a", "10A", "9", "é", "Ａ", "\U0001f375", "", "SHIP"]
STOCK_CODES += [f"P{number}" for number in range(25)]
COUNTRIES = ["United Kingdom"] * 6 + ["Germany"] * 4 + ["germany", "", "Côte d'Ivoire"]


def write_rows(path: Path, records: Sequence[tuple], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    pq.write_table(pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), path)


def write_data_dir(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def _inject_nulls(
    records: Sequence[tuple], rng: random.Random, keep_first: bool = False
) -> list[tuple]:
    """Replace about 1.5% of values with null, skipping the first column if ``keep_first``."""
    return [
        tuple(
            v if (keep_first and i == 0) or rng.random() > 0.015 else None
            for i, v in enumerate(r)
        )
        for r in records
    ]


def edge_case_lines() -> list[tuple]:
    """Generate invoice lines with ties, nulls, duplicates, cancellations, outliers and key skew.

    One customer accounts for about a third of the lines.
    """
    rng, lines = random.Random(1), []
    for customer_id in [RESELLER_ID, -3, 2**40, *range(100, 290)]:
        invoice_ts = datetime(2011, 1, 1) + timedelta(hours=rng.randrange(8000))
        country = rng.choice(COUNTRIES)
        mean_gap_hours = rng.uniform(200, 1500)
        n_invoices = 1 + int(rng.expovariate(0.25))
        if customer_id == RESELLER_ID:
            invoice_ts = datetime(2011, 1, 1)
            mean_gap_hours = 27
            n_invoices = 300
        for _ in range(n_invoices):
            invoice = rng.choice([""] * 30 + ["C", "c", "A"]) + str(rng.randrange(9000))
            codes = rng.choices(
                STOCK_CODES, range(len(STOCK_CODES), 0, -1), k=rng.randint(1, 3)
            )
            for code in codes + STOCK_CODES[5:8] * (rng.random() < 0.04):
                quantity = rng.choice(
                    [1.0, 1.0, 1.0, 2.0, 3.0, 3.0, 6.0, 12.0, 0.5, 0.0, -2.0]
                )
                price = rng.choice(
                    [0.1, 0.2, 0.3, 0.3, 1.255, 4.95, 4.95, 12.5, 0.0, -0.3]
                )
                line_ts = invoice_ts + timedelta(minutes=rng.choice([0, 0, 0, 1, 900]))
                description = rng.choice(["mug", "Mug ", "", 'say "when"\n'])
                lines.append(
                    (
                        invoice,
                        code,
                        description,
                        quantity,
                        line_ts,
                        price,
                        customer_id,
                        country,
                    )
                )
            invoice_ts += timedelta(hours=int(rng.expovariate(1 / mean_gap_hours)))
            if invoice_ts > datetime(2011, 12, 20):
                break
    special_cases = [
        make_line(customer_id=1, quantity=90_000.0),
        make_line(customer_id=2, price=7_000.125),
        make_line(customer_id=3, price=-7_000.125),
        *[make_line(customer_id=4, price=price) for price in (0.1, 0.2, -0.3)],
        *[
            make_line(customer_id=5, invoice=invoice, invoice_ts=line_ts)
            for invoice, line_ts in [
                ("S1", datetime(2011, 3, 13, 2, 30)),
                ("S2", datetime(2011, 5, 31, 23, 59)),
                ("S2", datetime(2011, 6, 1)),
                ("S3", datetime(2011, 9, 11)),
                ("S4", datetime(2011, 9, 18)),
                ("S5", datetime(2011, 12, 11)),
            ]
        ],
        make_line(customer_id=6, invoice_ts=datetime(2011, 12, 11, 0, 1)),
        make_line(customer_id=8, invoice_ts=None),
        make_line(customer_id=9, price=None, country="Priceless"),
        make_line(customer_id=10, invoice="12C4"),
    ]
    lines = _inject_nulls(lines, rng) + special_cases
    return lines + rng.sample(lines, 60)


def edge_case_users(first_uid: int, count: int) -> list[tuple]:
    rng = random.Random(first_uid)
    users = [
        (
            uid,
            datetime(2011, 3, 13, 2, 30),
            rng.choice(["and", "and", "iOS", "ios", "and "]),
            rng.choice(["F", "F", "M", "f"]),
            rng.choice(["TUR", "TUR", "USA", "tur"]),
            rng.choice([-1, 0, 1, 17, 18, 19, 24, 25, 27, 30, 31, 51, 52, 999]),
        )
        for uid in range(first_uid, first_uid + count)
    ]
    return _inject_nulls(users, rng, keep_first=True)


def edge_case_purchases() -> list[tuple]:
    rng = random.Random(2)
    purchases = [
        (
            date(2011, 1, 1) + timedelta(days=rng.randrange(300)),
            rng.choice([5, rng.randrange(220), rng.randrange(220)]),
            rng.choice([89.9, 350.0, 400.0, 450.0, 949.0, 0.0, -89.9, 11_388.0]),
        )
        for _ in range(600)
    ]
    return _inject_nulls(purchases, rng)


def _to_export_row(record: tuple, rng: random.Random) -> tuple:
    fields = [None if value is None else str(value) for value in record]
    if (ts := record[4]) and rng.random() < 0.3:
        fields[4] = f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02}"
    if rng.random() < 0.3:
        index = rng.randrange(3, 7)
        fields[index] = rng.choice(
            [
                f" {fields[index]} ",
                f"{fields[index]}.0",
                "",
                " nAn",
                "3,49",
                "Infinity",
                "7.5",
            ]
        )
    return tuple(fields)


def edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(3)
    lines = edge_case_lines()
    signups = edge_case_users(190, 60)
    return {
        "invoice_lines": lines,
        "invoice_export": [_to_export_row(record, rng) for record in lines],
        "shop_workbooks": [
            ("north.xlsx", make_workbook({"Year 2010-2011": [HEADERS, *lines[::2]]})),
            (
                "south.xlsx",
                make_workbook(
                    {"Year 2010-2011": [HEADERS, *lines[1::2]]}, shared=False
                ),
            ),
            (
                "torn.xlsx",
                make_workbook({"Year 2010-2011": [HEADERS, *lines[:9]]})[:-40],
            ),
        ],
        "app_users": edge_case_users(0, 200),
        "app_purchases": edge_case_purchases(),
        "app_signups": signups + signups[::7],
        "purchase_files": [
            (
                "a.csv",
                '\ufeffdate,uid,price\r\n2011-03-07,1,-8.5\r\n\r\n"2011-03-08",,"9"\r\n,,',
            ),
            (
                "b.csv",
                'date,uid,price\n2011-02-30,1,9\ndate,uid,price\n2011-03-07,1,"1,200"\n \n',
            ),
            ("c.csv", ""),
        ],
        "segment_patterns": [
            (30, "[1-5][1-5][4-5]", "big"),
            (20, "[4-5]55", "best"),
            (10, "5[4-5]", "too_short"),
            (5, "[5-1]11", "descending"),
            (4, "...", "wildcards"),
            (3, "111\n", "line_break"),
            (40, "[0-2]1[1-9]", "big"),
        ],
    }


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], shared: bool = True
) -> bytes:
    """Build a minimal xlsx-like archive. Each sheet is a list of rows or their raw XML."""
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, datetime):
            value = round((value - datetime(1899, 12, 30)) / timedelta(days=1), 10)
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = [
            render_cell(f"{chr(ord('A') + i)}{row_number}", value)
            for i, value in enumerate(values)
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    members, sheets_xml, rels_xml = {}, "", ""
    # Number the sheets in reverse so a reader cannot infer the ZIP member name from sheet order.
    for sheet_id, (name, content) in zip(range(len(sheets), 0, -1), sheets.items()):
        if not isinstance(content, str):
            content = "".join(
                render_row(*indexed_row) for indexed_row in enumerate(content, start=1)
            )
        members[f"worksheets/sheet{sheet_id}.xml"] = (
            "worksheet",
            f"<sheetData>{content}</sheetData>",
        )
        sheets_xml += (
            f'<sheet name="{name}" sheetId="{sheet_id}" r:id="link{sheet_id}"/>'
        )
        rels_xml += f'<Relationship Id="link{sheet_id}" Target="worksheets/sheet{sheet_id}.xml"/>'
    members["workbook.xml"] = "workbook", f"<sheets>{sheets_xml}</sheets>"
    members["_rels/workbook.xml.rels"] = "Relationships", rels_xml
    if shared:
        members["sharedStrings.xml"] = "sst", "".join(shared_strings)

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, (root, body) in members.items():
            archive.writestr(
                f"xl/{member}", f'<{root} xmlns="urn:a" xmlns:r="urn:b">{body}</{root}>'
            )
    return buffer.getvalue()
