"""Helpers for building small .xlsx workbooks in tests."""

import io
import zipfile
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_sheet_xml(*rows):
    """Serialize rows of numbers and strings to worksheet XML."""

    def build_cell_xml(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows)


def build_workbook(sheets, shared_strings=""):
    """Build .xlsx bytes from a mapping of sheet names to XML and optional shared strings XML."""
    entries = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    relationships = "".join(
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/part{n}.xml"/>'
        for n in range(len(sheets))
    )
    relationships += f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="strings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<book {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{entries}</sheets></book>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr("xl/strings.xml", f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>")
        for n, rows in enumerate(sheets.values()):
            archive.writestr(
                f"xl/part{n}.xml",
                f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
            )
    return buffer.getvalue()
