"""The two workbook ingestion steps that have no built-in Spark equivalent. Both run on executors.

`cut_sheets` unzips each large workbook and splits its sheet into chunks of complete rows, which is fast. A small
workbook stays zipped as a single chunk. `read_pieces` parses chunks into cell text, which is slow, so the chunks
are repartitioned between the steps. Neither step casts values; `sources.workbooks` does that with Spark expressions.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, islice, pairwise, zip_longest
from string import digits
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa

from planledger.sources.files import HIDDEN_NAME

UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"
MISSING_COLUMN = "missing_column"

_MAX_ROW_NUMBER = 2**31 - 1
_CHUNKS_PER_BATCH = 32
_RECORDS_PER_BATCH = 10_000

# Exceptions raised when reading a truncated, encrypted or malformed file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    expat.ExpatError,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
    OSError,
)

_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class SheetChunk(NamedTuple):
    """A self-contained range of sheet rows, a small `zipped` workbook, or a file-level error (`fault`)."""

    arquivo: str
    fault: str | None = None
    xml: bytes = b""
    rows_before: int = 0
    is_last: bool = True
    is_1904: bool = False
    shared_strings: Sequence[tuple[int, str]] = ()
    zipped: bytes | None = None


CHUNK_SCHEMA = pa.schema(
    {
        "arquivo": pa.string(),
        "fault": pa.string(),
        "xml": pa.binary(),
        "rows_before": pa.int64(),
        "is_last": pa.bool_(),
        "is_1904": pa.bool_(),
        "shared_strings": pa.map_(pa.int32(), pa.string()),
        "zipped": pa.binary(),
    }
)


def record_schema(headers: Sequence[str]) -> pa.Schema:
    """Return the Arrow schema for parsed records.

    Each chunk produces one record per data row, then a status record with a null `linha` and its `fault`, if any.
    `numeric` is a bitmask in which bit i is set if the cell under header i is a number.
    """
    metadata_fields = {
        "arquivo": pa.string(),
        "fault": pa.string(),
        "linha": pa.int32(),
        "is_1904": pa.bool_(),
    }
    return pa.schema(
        metadata_fields
        | {"numeric": pa.int32()}
        | {f"{header}_cell": pa.string() for header in headers}
    )


def _to_record_batches(
    records: Iterator[tuple], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches, padding missing trailing fields with nulls."""
    while batch := list(islice(records, batch_size)):
        yield pa.RecordBatch.from_pydict(
            {name: values for name, *values in zip_longest(schema.names, *batch)},
            schema,
        )


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the plain text and rich-text runs of a string item, ignoring phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += _ESCAPED_CHARACTER.sub(
                lambda match: chr(int(match[1], 16)), child.text or ""
            )
        elif child.tag.endswith("}r"):
            text += _extract_text(child)
    return text


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the package parts referenced by `part`, keyed by both relationship id and relationship type."""
    folder, name = posixpath.split(part)
    relationships = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            posixpath.basename(rel.attrib["Type"])
        ] = target
    return relationships


def _read_shared_strings(stream: BinaryIO) -> list[str]:
    """Read the workbook's shared string table, discarding each parsed XML element to limit memory use."""
    strings = []
    events = ElementTree.iterparse(stream, ("start", "end"))
    _, root = next(events)
    for event, element in events:
        if event == "end" and element.tag.endswith("}si"):
            strings.append(_extract_text(element))
            root.clear()
    return strings


def _row_number(attributes: dict[str, str], previous: int) -> int:
    number = int(attributes.get("r", previous + 1))
    if not 1 <= number <= _MAX_ROW_NUMBER:
        raise ValueError(f"no sheet has a row {number}")
    return number


class _RowStart(NamedTuple):
    """A row's byte offset in the sheet XML, the preceding row number, and the row's shared string indexes."""

    offset: int
    rows_before: int
    indexes: list[str]


class _RowFinder:
    """Scans sheet XML and records row boundaries in `rows`, without building an element tree."""

    def __init__(self):
        self.rows: list[_RowStart] = []
        self.parser = expat.ParserCreate(namespace_separator="}")
        self.parser.StartElementHandler = self._start
        self._row_tag = None
        self._number = 0
        self._is_shared = False

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag.endswith("}v"):
            if self._is_shared and self.rows:
                self.rows[-1].indexes.append("")
                self.parser.CharacterDataHandler, self.parser.EndElementHandler = (
                    self._digits,
                    self._end_value,
                )
        elif tag.endswith("}c"):
            self._is_shared = attributes.get("t") == "s"
        elif tag.endswith("}row") and self._row_tag in (None, tag):
            self.rows.append(_RowStart(self.parser.CurrentByteIndex, self._number, []))
            self._row_tag, self._number = tag, _row_number(attributes, self._number)

    def _digits(self, text: str) -> None:
        self.rows[-1].indexes[-1] += text

    def _end_value(self, _: str) -> None:
        self.parser.CharacterDataHandler = self.parser.EndElementHandler = None


def _iter_row_ranges(
    sheet: BinaryIO, piece_bytes: int
) -> Iterator[tuple[bytes, int, set[int]]]:
    """Yield ranges of complete rows, each prefixed with the sheet's opening XML and header row.

    Each item holds the XML, the preceding row number, and the shared string indexes that the range references.
    """
    finder = _RowFinder()
    header_xml = b""
    buffer = b""
    buffer_offset = 0
    rows_before = 0

    def collect_string_indexes(rows: list[_RowStart]) -> set[int]:
        return {int(index) for row in rows for index in row.indexes if index}

    while block := sheet.read(piece_bytes):
        finder.parser.Parse(block)
        buffer += block
        if len(finder.rows) > 2:
            *complete_rows, partial_row = finder.rows
            range_xml = buffer[: partial_row.offset - buffer_offset]
            buffer = buffer[partial_row.offset - buffer_offset :]
            yield header_xml + range_xml, rows_before, collect_string_indexes(
                complete_rows
            )
            header_xml = header_xml or range_xml[: complete_rows[1].offset]
            buffer_offset = partial_row.offset
            rows_before = partial_row.rows_before
            del finder.rows[1:-1]
    finder.parser.Parse(b"", True)
    yield header_xml + buffer, rows_before, collect_string_indexes(finder.rows)


def _iter_chunks(
    file_name: str, content: bytes, sheet_name: str, piece_bytes: int
) -> Iterator[SheetChunk]:
    package = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(package, "")["officeDocument"]
    workbook = ElementTree.fromstring(package.read(workbook_part))
    relationships = _read_relationships(package, workbook_part)
    sheets = [
        sheet
        for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        if sheet.get("name") == sheet_name
    ]
    if not sheets:
        yield SheetChunk(file_name, NO_SHEET)
        return

    (sheet_rel_id,) = (value for key, value in sheets[0].items() if key.endswith("}id"))
    is_1904 = any(
        settings.get("date1904") in ("1", "true")
        for settings in workbook.iterfind("{*}workbookPr")
    )
    shared_strings = (
        _read_shared_strings(package.open(relationships["sharedStrings"]))
        if "sharedStrings" in relationships
        else []
    )
    sheet = package.getinfo(relationships[sheet_rel_id])
    if sheet.file_size <= piece_bytes:
        row_ranges = [(package.read(sheet), 0, range(len(shared_strings)))]
    else:
        row_ranges = _iter_row_ranges(package.open(sheet), piece_bytes)
    for (xml, rows_before, indexes), next_range in pairwise(chain(row_ranges, [None])):
        chunk_strings = [
            (index, shared_strings[index])
            for index in indexes
            if 0 <= index < len(shared_strings)
        ]
        yield SheetChunk(
            file_name,
            None,
            xml,
            rows_before,
            next_range is None,
            is_1904,
            chunk_strings,
        )


def _split_workbook(
    file_name: str, content: bytes, sheet_name: str, piece_bytes: int
) -> Iterator[SheetChunk]:
    try:
        yield from _iter_chunks(file_name, content, sheet_name, piece_bytes)
    except _CORRUPT_FILE_ERRORS:
        yield SheetChunk(file_name, UNREADABLE)


def cut_sheets(
    files: Iterator[pa.RecordBatch], sheet_name: str, piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches of (file name, content) into batches of chunks, with at least one chunk per file."""

    def generate_chunks() -> Iterator[SheetChunk]:
        for file in chain.from_iterable(zip(*batch.columns) for batch in files):
            file_name, content = (value.as_py() for value in file)
            if content is None:
                yield SheetChunk(file_name, HIDDEN_NAME)
            elif len(content) <= piece_bytes:
                yield SheetChunk(file_name, zipped=content)
            else:
                yield from _split_workbook(file_name, content, sheet_name, piece_bytes)

    return _to_record_batches(generate_chunks(), CHUNK_SCHEMA, _CHUNKS_PER_BATCH)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cells(
    row: ElementTree.Element, shared_strings: dict[int, str]
) -> dict[int, tuple[str, bool]]:
    """Map the column number of each populated cell to its raw text and whether it is numeric."""
    cells, column = {}, 0
    for cell in row:
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        column = _column_number(address.rstrip(digits)) if address else column + 1
        for child in cell:
            if child.tag.endswith("}v") and child.text:
                cells[column] = (
                    shared_strings[int(child.text)] if cell_type == "s" else child.text,
                    cell_type == "n",
                )
            elif child.tag.endswith("}is"):
                cells[column] = (_extract_text(child), False)
    return cells


def _iter_rows(chunk: SheetChunk) -> Iterator[tuple[int, dict[int, tuple[str, bool]]]]:
    """Yield the row number and cells of each row in a chunk, starting with the sheet's first row."""
    parser = ElementTree.XMLPullParser()
    parser.feed(chunk.xml)
    if chunk.is_last:
        parser.close()
    row_number = 0
    shared_strings = dict(chunk.shared_strings)
    rows = (
        element for _, element in parser.read_events() if element.tag.endswith("}row")
    )
    for position, row in enumerate(rows):
        row_number = _row_number(
            row.attrib,
            chunk.rows_before if position == 1 and chunk.rows_before else row_number,
        )
        yield row_number, _parse_cells(row, shared_strings)


def _iter_records(chunk: SheetChunk, headers: Sequence[str]) -> Iterator[tuple]:
    columns = None
    for position, (row_number, cells) in enumerate(_iter_rows(chunk)):
        if position == 0 and row_number == 1:
            column_by_header = {
                text.lower(): column for column, (text, _) in reversed(cells.items())
            }
            columns = (
                [column_by_header[header] for header in headers]
                if column_by_header.keys() >= set(headers)
                else None
            )
        elif columns:
            texts, numeric_flags = zip(
                *(cells.get(column, (None, False)) for column in columns)
            )
            if any(texts):
                numeric_mask = sum(
                    flag << index for index, flag in enumerate(numeric_flags)
                )
                yield chunk.arquivo, None, row_number, chunk.is_1904, numeric_mask, *texts
    yield chunk.arquivo, None if columns else MISSING_COLUMN


def read_pieces(
    pieces: Iterator[pa.RecordBatch],
    sheet_name: str,
    piece_bytes: int,
    headers: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Parse batches of chunks into batches of records with the cells under `headers`, ignoring the sheet's header case."""

    def iter_unzipped_chunks() -> Iterator[SheetChunk]:
        for chunk in (
            SheetChunk(**fields.as_py())
            for batch in pieces
            for fields in batch.to_struct_array()
        ):
            yield from (
                [chunk]
                if chunk.zipped is None
                else _split_workbook(
                    chunk.arquivo, chunk.zipped, sheet_name, piece_bytes
                )
            )

    def generate_records() -> Iterator[tuple]:
        for chunk in iter_unzipped_chunks():
            try:
                yield from (
                    [(chunk.arquivo, chunk.fault)]
                    if chunk.fault
                    else _iter_records(chunk, headers)
                )
            except _CORRUPT_FILE_ERRORS:
                yield chunk.arquivo, UNREADABLE

    return _to_record_batches(
        generate_records(), record_schema(headers), _RECORDS_PER_BATCH
    )
