"""Executor-side parser for the first sheet of an OpenDocument spreadsheet.

Spark's XML reader is unsuitable because it loses the relative order of plain and merged cells.
Repeated rows and cells stay run-length encoded, so cost scales with file size, not repeat counts.
"""

import io
from collections.abc import Iterator
from itertools import chain
from xml.etree import ElementTree
from zipfile import ZipFile

_OFFICE = "{urn:oasis:names:tc:opendocument:xmlns:office:1.0}"
_TABLE = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
_TEXT = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"

# These value types use a type-specific attribute instead of office:value.
_VALUE_ATTRIBUTES = {
    value_type: f"{_OFFICE}{value_type}-value"
    for value_type in ("boolean", "date", "time")
}
_VALUE = _OFFICE + "value"
_VALUE_TYPE = _OFFICE + "value-type"
_SHEET = _TABLE + "table"
_ROW = _TABLE + "table-row"
_CELL = _TABLE + "table-cell"
_ROW_REPEATS = _TABLE + "number-rows-repeated"
_CELL_REPEATS = _TABLE + "number-columns-repeated"
_ANNOTATION = _OFFICE + "annotation"
_SPACES = _TEXT + "s"
_SPACE_COUNT = _TEXT + "c"

# The maximum value of a Spark int, and the maximum size of a Spark string in bytes.
_MAX_INT = (1 << 31) - 1

# Read block size. Documents this size or larger are never loaded as a full element tree.
_BLOCK_BYTES = 1 << 20

# A run of identical cells: (first column, last column, text), with both ends inclusive.
CellRun = tuple[int, int, str]


class WorkbookDecodeError(Exception):
    """Raised when a file cannot be decoded. Its arguments are the error kind and a message."""


def iter_row_runs(content: bytes) -> Iterator[tuple[int, int, list[CellRun]]]:
    """Yield (first row, last row, cells) for each run of identical non-empty rows.

    Rows of tables nested in a cell or drawing are not treated as sheet rows.
    """
    archive, tree = _open_and_validate(content)
    n_rows = 0
    for row in _find_direct_rows(tree) or _stream_rows(archive):
        first_row = n_rows + 1
        n_rows = n_rows + _parse_repeat_count(row, _ROW_REPEATS)
        if cells := _parse_cell_runs(row):
            yield first_row, _check_int_range(n_rows, "rows"), cells


def _find_direct_rows(
    tree: ElementTree.Element | None,
) -> list[ElementTree.Element] | None:
    """Return the first sheet's rows if all of them are direct children, otherwise None."""
    sheet = None if tree is None else next(tree.iter(_SHEET), None)
    if sheet is None:
        return None
    rows = sheet.findall(_ROW)
    return rows if rows == list(sheet.iter(_ROW)) else None


def _stream_rows(archive: ZipFile) -> Iterator[ElementTree.Element]:
    depth = 0
    with archive.open("content.xml") as document:
        for event, element in ElementTree.iterparse(document, ("start", "end")):
            if element.tag == _SHEET:
                depth += 1 if event == "start" else -1
                if not depth:
                    return
            elif element.tag == _ROW and event == "end" and depth == 1:
                yield element
                element.clear()


def _open_and_validate(content: bytes) -> tuple[ZipFile, ElementTree.Element | None]:
    """Validate all sheets and return the archive, plus the element tree if the document is small."""
    if not content:
        raise WorkbookDecodeError("no_bytes", "the file has no bytes")
    try:
        archive = ZipFile(io.BytesIO(content))
        with archive.open("content.xml") as document:
            tree, parse_error = _parse_xml_blocks(
                iter(lambda: document.read(_BLOCK_BYTES), b"")
            )
    except KeyError as error:
        raise WorkbookDecodeError("no_content", _format_error(error)) from error
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives raise many exception types, and none should block the other files.
        raise WorkbookDecodeError("bad_archive", _format_error(error)) from error
    if parse_error:
        raise WorkbookDecodeError("bad_xml", _format_error(parse_error))
    return archive, tree


def _parse_xml_blocks(
    blocks: Iterator[bytes],
) -> tuple[ElementTree.Element | None, Exception | None]:
    """Parse XML and return (tree, parse error). The tree is only built for small documents.

    Always consumes all ``blocks``, so a corrupt archive is not misreported as malformed XML.
    """
    first_block = next(blocks, b"")
    is_small = len(first_block) < _BLOCK_BYTES
    parser = ElementTree.XMLParser(
        target=ElementTree.TreeBuilder() if is_small else object()
    )
    try:
        for block in chain([first_block], blocks):
            parser.feed(block)
        return parser.close(), None
    except (ElementTree.ParseError, LookupError, ValueError) as error:
        for _ in blocks:
            pass
        return None, error


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _parse_cell_runs(row: ElementTree.Element) -> list[CellRun]:
    cells, n_columns = [], 0
    for cell in row:
        value_type = cell.get(_VALUE_TYPE) if cell.tag == _CELL else None
        if value_type == "string":
            text = "".join(map(_extract_text, cell))
        else:
            text = value_type and cell.get(_VALUE_ATTRIBUTES.get(value_type, _VALUE))
        first_column = n_columns + 1
        n_columns = n_columns + _parse_repeat_count(cell, _CELL_REPEATS)
        if text:
            _check_int_range(len(text), "characters")
            cells.append((first_column, _check_int_range(n_columns, "columns"), text))
    return cells


def _extract_text(paragraph: ElementTree.Element) -> str:
    if not len(paragraph) and paragraph.tag not in (_SPACES, _ANNOTATION):
        return paragraph.text or ""
    fragments, stack = [], [paragraph]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            fragments.append(item)
        elif item.tag == _SPACES:
            fragments.append(
                " "
                * _check_int_range(
                    _parse_repeat_count(item, _SPACE_COUNT, least=0), "spaces"
                )
            )
        elif item.tag != _ANNOTATION:
            fragments.append(item.text or "")
            for child in reversed(item):
                stack += child.tail or "", child
    return "".join(fragments)


def _parse_repeat_count(
    element: ElementTree.Element, attribute: str, least: int = 1
) -> int:
    """Parse a repeat count, defaulting to 1 if it is missing or malformed.

    Counts are capped at ``_MAX_INT + 1``, which is enough to detect overflow.
    """
    count = element.get(attribute)
    if not (count and count.isdecimal()):
        return 1
    return max(least, int(min(float(count), _MAX_INT + 1)))


def _check_int_range(count: int, unit: str) -> int:
    if count > _MAX_INT:
        raise WorkbookDecodeError(
            "too_large", f"the sheet has more than {_MAX_INT} {unit}"
        )
    return count
