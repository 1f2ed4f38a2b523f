"""Extract the raw cells of a named sheet from an xlsx archive, inside a Spark task.

Elements are matched by local name, so any XML namespace is accepted. Each cell is returned as its
raw text and a flag indicating whether it is stored as a number. Type conversion happens in Spark.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from xml.etree.ElementTree import Element, iterparse


class SheetError(Exception):
    """Raised when a readable workbook is missing the requested sheet or a required header."""


class Cell(NamedTuple):
    text: str
    is_number: bool


class Workbook:
    """An open xlsx archive with its sheet names and shared strings table."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        targets = {
            rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[
                1:
            ]
            for rel in self._elements("xl/_rels/workbook.xml.rels", "Relationship")
        }
        self._members = {
            sheet.get("name"): targets.get(rel_id)
            for sheet in self._elements("xl/workbook.xml", "sheet")
            for attribute, rel_id in sheet.items()
            if _local_name(attribute) == "id"
        }
        strings_path = "xl/sharedStrings.xml"
        items = (
            self._elements(strings_path, "si")
            if strings_path in self._archive.namelist()
            else ()
        )
        self._shared_texts = [_parse_rich_text(item) for item in items]

    def records(
        self, sheet: str, headers: Sequence[str]
    ) -> Iterator[tuple[int, list[Cell | None]]]:
        """Yield the row number and the cells under ``headers`` for each non-empty row after row 1."""
        if sheet not in self._members:
            raise SheetError("missing sheet")
        rows = self._rows(self._members[sheet])
        row_number, header_cells = next(rows, (0, {}))
        columns = {
            cell.text: column
            for column, cell in sorted(header_cells.items(), reverse=True)
        }
        if missing := [
            header for header in headers if row_number != 1 or header not in columns
        ]:
            raise SheetError(f"missing header: {', '.join(missing)}")
        for row_number, cells in rows:
            yield row_number, [cells.get(columns[header]) for header in headers]

    def _rows(self, member: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield non-empty rows. A row or cell with no ``r`` attribute follows the previous one."""
        row_number = 0
        for row in self._elements(member, "row"):
            namespace = row.tag.removesuffix("row")
            row_number = int(row.get("r", row_number + 1))
            column = 0
            cells = {}
            for element in row.findall(f"{namespace}c"):
                column = _column_number(element.get("r", "")) or column + 1
                if (cell := self._cell(element, namespace)) is not None:
                    cells[column] = cell
            if cells:
                yield row_number, cells

    def _cell(self, element: Element, namespace: str) -> Cell | None:
        cell_type = element.get("t", "n")
        if cell_type == "inlineStr":
            inline = element.find(f"{namespace}is")
            return None if inline is None else Cell(_parse_rich_text(inline), False)
        value = element.findtext(f"{namespace}v")
        if value is None or (not value and cell_type != "str"):
            return None
        return Cell(
            self._shared_texts[int(value)] if cell_type == "s" else value,
            cell_type == "n",
        )

    def _elements(self, member: str, tag: str) -> Iterator[Element]:
        tag_suffix = "}" + tag
        with self._archive.open(member) as stream:
            for _, element in iterparse(stream):
                if element.tag.endswith(tag_suffix) or element.tag == tag:
                    yield element
                    element.clear()


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _parse_rich_text(element: Element) -> str:
    """Extract a plain string or concatenate rich text runs, ignoring phonetic runs."""
    match _local_name(element.tag):
        case "t":
            return element.text or ""
        case "si" | "is" | "r":
            return "".join(map(_parse_rich_text, element))
    return ""


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
