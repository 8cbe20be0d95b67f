"""Executor-side helpers that flatten workbooks into size-limited record batches.

Each file produces records for the runs below its header, followed by one file-level record with a
null ``first_row``. The full header row, which can be arbitrarily wide, is never stored in a record.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa

from indicator_mart.functions.text import NA_VALUES
from indicator_mart.sources.filesystem import make_filesystem_resolver
from indicator_mart.sources.opendocument import (
    CellRun,
    WorkbookDecodeError,
    iter_row_runs,
)

BATCH_BYTES = 4 << 20

_RECORD_BYTES = 512
_BLANKS = frozenset(NA_VALUES)

RowRuns = Iterator[tuple[int, int, list[CellRun]]]

# Takes a file's row runs and its input columns, and yields (text size, record) pairs.
Extractor = Callable[[RowRuns, dict], Iterator[tuple[int, dict]]]


def decode_batches(
    extract: Extractor, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode workbooks into record batches, reading each from its ``content`` or ``location``."""
    resolve = make_filesystem_resolver()
    buffer = []
    n_bytes = 0
    for batch in batches:
        for index in range(len(batch)):
            [file] = batch.slice(index, 1).to_pylist()
            passthrough = {
                name: value for name, value in file.items() if name in schema.names
            }
            for size, record in _read_records(extract, file, resolve):
                buffer.append(passthrough | record)
                n_bytes += size + _RECORD_BYTES
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def extract_selected_cells(runs: RowRuns, file: dict) -> Iterator[tuple[int, dict]]:
    """Yield one record per row run with the ``cells`` for the ``wanted`` headers, in that order.

    If all selected cells are blank, another non-blank cell from the row is appended so the row is
    not treated as empty. The final record's ``header`` lists the wanted headers in order, with None
    for any that are missing from the sheet.
    """
    selected_headers = file["wanted"]
    columns = [0] * len(selected_headers)
    for row_range, cells in _iter_header_and_data_rows(runs, file):
        if not row_range:
            column_by_header = _map_headers_to_columns(cells)
            columns = [column_by_header.get(header, 0) for header in selected_headers]
            continue
        texts = _get_cell_texts(columns, cells)
        if _BLANKS.issuperset(filter(None, texts)):
            texts.append(
                next((text for *_, text in cells if text not in _BLANKS), None)
            )
        yield sum(map(len, filter(None, texts))), row_range | {"cells": texts}
    yield 0, {
        "header": [
            header if column else None
            for header, column in zip(selected_headers, columns)
        ]
    }


def extract_all_cells(runs: RowRuns, file: dict) -> Iterator[tuple[int, dict]]:
    """Yield blocks of identical non-blank cells, split so that each has a single ``header``."""
    header_by_column, columns = {}, []
    for row_range, cells in _iter_header_and_data_rows(runs, file):
        if not row_range:
            header_by_column = {
                column: header
                for header, column in _map_headers_to_columns(cells).items()
            }
            columns = sorted(header_by_column)
            continue
        for first, last, text in cells:
            if text in _BLANKS:
                continue
            named_columns = columns[
                bisect_left(columns, first) : bisect_right(columns, last)
            ]
            boundaries = sorted(
                {
                    first,
                    last + 1,
                    *named_columns,
                    *(column + 1 for column in named_columns),
                }
            )
            for start, stop in zip(boundaries, boundaries[1:]):
                header = header_by_column.get(start)
                block = {
                    "first_column": start,
                    "n_columns": stop - start,
                    "header": header,
                }
                yield len(text) + len(header or ""), row_range | block | {
                    "cell_text": text
                }
    yield 0, {}


def _read_records(
    extract: Extractor, file: dict, resolve
) -> Iterator[tuple[int, dict]]:
    try:
        if "content" not in file:
            file_system, path = resolve(file["location"])
            with file_system.open_input_file(path) as source:
                file["content"] = source.read()
        yield from extract(iter_row_runs(file["content"]), file)
    except (FileNotFoundError, PermissionError) as error:
        yield 0, {
            "error_kind": "not_opened",
            "error": f"{type(error).__name__}: {error}",
        }
    except WorkbookDecodeError as error:
        yield 0, dict(zip(["error_kind", "error"], error.args))


def _iter_header_and_data_rows(
    runs: RowRuns, file: dict
) -> Iterator[tuple[dict | None, list[CellRun]]]:
    """Yield (None, cells) for the header row, then (row range, cells) for each run of data rows."""
    header_row = file["skiprows"] + 1
    for first, last, cells in runs:
        if first <= header_row <= last:
            yield None, cells
        if last > header_row:
            first = max(first, header_row + 1)
            yield {"first_row": first, "n_rows": last - first + 1}, cells


def _map_headers_to_columns(header_row: list[CellRun]) -> dict[str, int]:
    """Map each non-blank header to the leftmost column it appears in."""
    return {
        text: first for first, _, text in reversed(header_row) if text not in _BLANKS
    }


def _get_cell_texts(columns: list[int], cells: list[CellRun]) -> list[str | None]:
    run_starts = [first for first, _, _ in cells]
    candidate_runs = (cells[bisect_right(run_starts, column) - 1] for column in columns)
    return [
        text if first <= column <= last else None
        for column, (first, last, text) in zip(columns, candidate_runs)
    ]
