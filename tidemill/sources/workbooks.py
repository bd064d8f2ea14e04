"""Read named sheets from many .xlsx workbooks in parallel.

Only cell values are read: strings, numbers, booleans and cached formula results. Number formats are
not applied.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from functools import partial, reduce
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame

from tidemill.sources.grids import Sheet, read_blocks

# Errors raised when reading a truncated, encrypted or corrupt workbook.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    LookupError,
    ElementTree.ParseError,
)


def read_workbook_blocks(
    files_df: DataFrame, sheet_names: Collection[str]
) -> DataFrame:
    """Split the named sheets of each workbook into blocks. Row 1 is the header, and missing cells are null."""
    return read_blocks(files_df, partial(_read_workbook, wanted=frozenset(sheet_names)))


def _read_workbook(content: bytes, wanted: frozenset[str]) -> list[Sheet]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheets = list(_read_sheets(archive, wanted))
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise ValueError(f"not a whole workbook ({error})") from error
    # Return an unnamed, empty placeholder if the workbook is valid but has none of the requested sheets.
    return sheets or [(None, [], [])]


def _read_sheets(archive: zipfile.ZipFile, wanted: frozenset[str]) -> Iterator[Sheet]:
    def read_part(target: str) -> Element:
        return ElementTree.fromstring(
            archive.read(posixpath.normpath(posixpath.join("/xl", target)).lstrip("/"))
        )

    relationships = read_part("_rels/workbook.xml.rels")
    targets = {rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships}
    string_parts = [
        rel.attrib["Target"]
        for rel in relationships
        if rel.attrib["Type"].endswith("/sharedStrings")
    ]
    shared_strings = [
        _extract_text(item)
        for target in string_parts
        for item in read_part(target).iterfind("{*}si")
    ]
    for entry in read_part("workbook.xml").iterfind("{*}sheets/{*}sheet"):
        attributes = {name.rpartition("}")[2]: value for name, value in entry.items()}
        if attributes["name"] in wanted:
            rows = dict(_rows(read_part(targets[attributes["id"]]), shared_strings))
            header = rows.pop(1, {})
            records = [
                (row_no, [cells.get(col_no) for col_no in header])
                for row_no, cells in rows.items()
            ]
            yield attributes["name"], list(header.values()), records


def _rows(
    sheet: Element, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Yield each row's number and its cells by column. A row or cell without a reference follows the previous one."""
    row_no = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_no = int(row.get("r", row_no + 1))
        col_no = 0
        cells = {}
        for cell in row.iterfind("{*}c"):
            col_letters = cell.get("r", "").rstrip("0123456789")
            col_no = (
                reduce(
                    lambda acc, letter: 26 * acc + ord(letter) - ord("@"),
                    col_letters,
                    0,
                )
                or col_no + 1
            )
            cells[col_no] = _parse_cell_value(cell, shared_strings)
        yield row_no, cells


def _parse_cell_value(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return next(map(_extract_text, cell.iterfind("{*}is")), None)
    if not value:
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    if cell_type == "n" and not value.lstrip("-").isdigit():
        return format(float(value), ".15g")
    return value


def _extract_text(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    text = "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in item.iterfind(path)
    )
    # Characters that are invalid in XML are escaped as _xHHHH_.
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
