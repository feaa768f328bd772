"""Build small xlsx files for tests."""

import io
import re
import zipfile
from datetime import date
from string import ascii_uppercase
from xml.sax.saxutils import escape

from planledger.schema import SHEET_COLUMNS

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
)
_RELATIONSHIP_TYPE_BASE_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_COLUMN_LETTERS = [*ascii_uppercase, *(f"A{letter}" for letter in ascii_uppercase)]

HEADERS = [name.upper() for name in SHEET_COLUMNS]


class RawCellXml(str):
    """Raw XML for a cell's attributes and content, written without escaping."""


def _render_cell(
    address: str, value, shared_strings: list[str] | None, is_1904: bool
) -> str:
    if isinstance(value, RawCellXml):
        return f'<c r="{address}" {value}</c>'
    if isinstance(value, date):
        value = (value - (date(1904, 1, 1) if is_1904 else date(1899, 12, 30))).days
    if not isinstance(value, str):
        return f'<c r="{address}"><v>{value}</v></c>'
    text_xml = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
    if shared_strings is None:
        return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
    shared_strings.append(text_xml)
    return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'


def _render_relationships(*relationships: tuple[str, str]) -> str:
    elements = (
        f'<Relationship Id="r{i}" Type="{_RELATIONSHIP_TYPE_BASE_URI}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships {_RELATIONSHIPS_XMLNS}>{''.join(elements)}</Relationships>"


def build_workbook(
    rows,
    *,
    headers=HEADERS,
    sheet="base",
    inline=False,
    is_1904=False,
    addresses=True,
    cut_short=False,
    respell=str,
) -> bytes:
    """Build an xlsx workbook whose second sheet contains `rows`, given as dicts keyed by lowercase header.

    `respell` is an optional function that transforms the row XML before it is written.
    """
    shared_strings = None if inline else []
    sheet_rows = [
        headers,
        *([record.get(header.lower()) for header in headers] for record in rows),
    ]
    rows_xml = "".join(
        f'<row r="{row_number}">'
        + "".join(
            _render_cell(f"{letter}{row_number}", value, shared_strings, is_1904)
            for letter, value in zip(_COLUMN_LETTERS, cells)
            if value is not None
        )
        + "</row>"
        for row_number, cells in enumerate(sheet_rows, start=1)
    )
    if not addresses:
        rows_xml = re.sub(r' r="\w+"', "", rows_xml)
    relationships = [
        ("worksheet", "worksheets/cover.xml"),
        ("worksheet", "/xl/worksheets/data.xml"),
    ]
    parts = {
        "_rels/.rels": _render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIP_TYPE_BASE_URI}"><workbookPr date1904="{int(is_1904)}"/><sheets>'
        f'<sheet name="capa" sheetId="1" r:id="r0"/><sheet name="{sheet}" sheetId="2" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _render_relationships(
            *relationships, *([] if inline else [("sharedStrings", "strings.xml")])
        ),
        "xl/worksheets/cover.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/data.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{respell(rows_xml)}"
        + ("" if cut_short else "</sheetData></worksheet>"),
        "xl/strings.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(f'<si>{text_xml}</si>' for text_xml in shared_strings or ())}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, part_xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), part_xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
