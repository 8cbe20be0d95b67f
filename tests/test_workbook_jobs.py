"""Tests that compare workbook jobs with reference SQL run on text exports of the same sheets.

SQL cannot read spreadsheets, so the sample files are first decoded by a simple reference parser,
and the synthetic edge-case sheets are encoded as workbooks.
"""

import io
import shutil
from collections import defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq
import pytest

from indicator_mart.plans import (
    loading,
    loading_sql,
    spreadsheets,
    spreadsheets_sql,
    streams,
)
from indicator_mart.schema import (
    MART_TABLES,
    SERVICE_CATALOG,
    SHEET_FILES,
    SHEET_ROWS,
    WORKBOOKS,
)
from tests.builders import (
    make_arrow_table,
    make_document_xml,
    make_row_xml,
    write_tables,
    make_zip,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql
from tests.odd_tables import make_edge_case_tables


def extract_visible_text(node) -> str:
    if node.nodeType == node.TEXT_NODE:
        return node.data
    if node.tagName == "text:s":
        return " " * int(node.getAttribute("text:c") or 1)
    return (
        ""
        if node.tagName == "office:annotation"
        else "".join(map(extract_visible_text, node.childNodes))
    )


def cell_text(cell) -> str | None:
    value_type = cell.getAttribute("office:value-type")
    if cell.tagName != "table:table-cell" or not value_type:
        return None
    if value_type == "string":
        return extract_visible_text(cell)
    return cell.getAttribute(
        "office:date-value" if value_type == "date" else "office:value"
    )


def parse_reference_rows(content: bytes) -> list[tuple[int, list]]:
    document = minidom.parseString(ZipFile(io.BytesIO(content)).read("content.xml"))
    rows, row_number = [], 1
    first_sheet = document.getElementsByTagName("table:table")[0]
    for row in first_sheet.getElementsByTagName("table:table-row"):
        cells = []
        for cell in row.childNodes:
            column_repeats = int(
                cell.getAttribute("table:number-columns-repeated") or 1
            )
            cells += [cell_text(cell)] * column_repeats
        row_repeats = int(row.getAttribute("table:number-rows-repeated") or 1)
        if any(cells):
            rows += [(row_number + offset, cells) for offset in range(row_repeats)]
        row_number += row_repeats
    return rows


@pytest.fixture(scope="module")
def as_exports(sample_dir, tmp_path_factory) -> tuple[str, set[int]]:
    """Export the workbooks as text and return the table folder and the unreadable workbook IDs."""
    folder = tmp_path_factory.mktemp("exports")
    files, rows, unreadable_ids = [], [], set()
    for workbook in pq.read_table(f"{sample_dir}/workbooks.parquet").to_pylist():
        file_id, *metadata, content = workbook.values()
        files.append((file_id, *metadata))
        try:
            rows += [(file_id, *row) for row in parse_reference_rows(content)]
        except (BadZipFile, KeyError, ExpatError):
            unreadable_ids.add(file_id)
    for table, records in {SHEET_FILES: files, SHEET_ROWS: rows}.items():
        pq.write_table(
            make_arrow_table(table, records), folder / f"{table.name}.parquet"
        )
    for table in (SERVICE_CATALOG, *MART_TABLES):
        shutil.copyfile(
            f"{sample_dir}/{table.name}.parquet", folder / f"{table.name}.parquet"
        )
    return str(folder), unreadable_ids


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (spreadsheets.decode_workbooks, spreadsheets_sql.FILLED_CELLS),
        (loading.load_workbooks, loading_sql.FACTS_FROM_SHEETS),
        (streams.stream_load_workbooks, loading_sql.FACTS_FROM_SHEETS),
        (loading.workbooks_to_report, loading_sql.REPORT_FROM_SHEETS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_parser(spark, sample_dir, as_exports, job, sql):
    assert assert_matches_sql(job(spark, sample_dir), sql, as_exports[0]) > 0


def test_load_report_covers_every_file(spark, sample_dir, as_exports):
    folder, unreadable_ids = as_exports
    expected = run_sql(loading_sql.SHEET_LOAD_REPORT, folder).to_pylist()
    for row in expected:
        if row["file_id"] in unreadable_ids and row["status"] == "empty":
            row["status"] = "unreadable"
    report = collect_sorted_rows(loading.workbook_load_report(spark, sample_dir))
    assert report == sorted(tuple(row.values()) for row in expected)
    assert len({status for _, status, *_ in report}) >= 6

    status_by_error = dict.fromkeys(
        ["no_bytes", "bad_archive", "no_content", "bad_xml"], "unreadable"
    )
    status_by_error |= dict.fromkeys(
        ["no_group_header", "no_indicator_header"], "missing_header"
    )
    input_files = run_sql(
        "SELECT file_id, folder, file_name FROM sheet_files", folder
    ).to_pylist()
    files_by_id = {file["file_id"]: tuple(file.values()) for file in input_files}
    failed_files = collect_sorted_rows(loading.diagnose_failed_files(spark, sample_dir))
    assert [
        (*row[:3], status_by_error.get(row[3], row[3])) for row in failed_files
    ] == [
        (*files_by_id[file_id], status)
        for file_id, status, *_ in report
        if status != "loaded"
    ]


@pytest.fixture(scope="module")
def odd_workbooks(tmp_path_factory) -> str:
    """Write the edge-case tables, with workbooks containing the same cells as the text exports."""
    tables = make_edge_case_tables()
    sheets = defaultdict(dict)
    for file_id, row_number, cells in tables[SHEET_ROWS]:
        sheets[file_id][row_number] = cells

    def encode_workbook(rows: dict) -> bytes:
        row_numbers = range(1, max(rows, default=0) + 1)
        return make_zip(
            make_document_xml(
                "".join(make_row_xml(rows.get(n) or []) for n in row_numbers)
            )
        )

    tables[WORKBOOKS] = [
        (*file, encode_workbook(sheets[file[0]])) for file in tables[SHEET_FILES]
    ]
    return write_tables(tmp_path_factory.mktemp("odd_workbooks"), tables)


@pytest.mark.usefixtures("large_cluster")
def test_edge_case_workbooks_decode_and_load_like_text_exports(spark, odd_workbooks):
    cells_df = spreadsheets.decode_workbooks(spark, odd_workbooks)
    assert (
        assert_matches_sql(cells_df, spreadsheets_sql.FILLED_CELLS, odd_workbooks) > 0
    )
    facts_df = loading.load_workbooks(spark, odd_workbooks)
    assert (
        assert_matches_sql(facts_df, loading_sql.FACTS_FROM_SHEETS, odd_workbooks) > 0
    )
    report_df = loading.workbook_load_report(spark, odd_workbooks)
    report_df = report_df.withColumnRenamed("workbook_id", "file_id")
    assert (
        assert_matches_sql(report_df, loading_sql.SHEET_LOAD_REPORT, odd_workbooks) > 0
    )
