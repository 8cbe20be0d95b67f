"""Tests for spreadsheet file discovery and decoding. The corrupt files are synthetic."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    lit,
    spark_partition_id,
)

from indicator_mart.operators.files import identify_files
from indicator_mart.schema import WORKBOOKS
from indicator_mart.sources import filesystem, sheet_records
from indicator_mart.sources.folders import (
    find_workbooks,
    get_manifest_folders,
    create_locations_df,
    restore_folders,
)
from indicator_mart.sources.workbooks import decode_cells
from tests.builders import (
    CATALOG,
    make_document_xml,
    make_df,
    make_timestamp,
    make_row_xml,
    spreadsheet,
    make_text_cell_xml,
    make_zip,
)
from tests.comparing import collect_sorted_rows


def decode(spark, *contents: bytes, name="SMP2015.ods"):
    rows = [
        (n, f"drop{n}", name, make_timestamp(), content)
        for n, content in enumerate(contents)
    ]
    return decode_cells(make_df(spark, WORKBOOKS, rows), CATALOG)


def collect_decoded_cells(spark, content: bytes, name="SMP2015.ods") -> list[tuple]:
    return collect_sorted_rows(decode(spark, content, name=name)[0].drop("file_id"))


def make_typed_cell_xml(value_type: str, attributes: str) -> str:
    display_xml = "<text:p>shown</text:p>"
    return f'<table:table-cell office:value-type="{value_type}" {attributes}>{display_xml}</table:table-cell>'


def test_decoding_preserves_stored_cell_values_and_positions(spark):
    row = [
        make_typed_cell_xml("percentage", 'office:value="0.853"'),
        make_typed_cell_xml(
            "currency", 'office:value="1.50" table:number-columns-repeated="2"'
        ),
        '<table:covered-table-cell office:value-type="float" office:value="9"/>',
        '<table:table-cell table:number-columns-repeated="3"><text:p>x</text:p></table:table-cell>',
        make_typed_cell_xml("date", 'office:date-value="2015-01-01"'),
        make_typed_cell_xml("boolean", 'office:boolean-value="true"'),
        "N/A",
        " ",
        make_text_cell_xml(
            "<office:annotation><text:p>note</text:p></office:annotation>"
            '<text:p>a<text:s text:c="2"/><text:span>b<text:s/></text:span>c</text:p>'
            "<text:p>d </text:p>"
        ),
    ]
    text_by_column = {
        column: text
        for _, column, _, text in collect_decoded_cells(spark, spreadsheet(["h"], row))
    }
    assert text_by_column == {
        1: "0.853",
        2: "1.50",
        3: "1.50",
        8: "2015-01-01",
        9: "true",
        11: " ",
        12: "a  b cd ",
    }


def test_duplicate_and_missing_headers_decode_as_null(spark):
    assert collect_decoded_cells(
        spark, spreadsheet(["a", "NA", "a", "A"], [1, 2, 3, 4, 5])
    ) == [
        (10, 1, "a", "1"),
        (10, 2, None, "2"),
        (10, 3, None, "3"),
        (10, 4, "A", "4"),
        (10, 5, None, "5"),
    ]


def test_repeated_rows_are_counted_across_header_boundary(spark):
    padding = make_row_xml(
        ['<table:table-cell table:number-columns-repeated="16384"/>'], 1_000_000
    )
    header_rows = (
        f"<table:table-header-rows>{make_row_xml(['x'], 10)}</table:table-header-rows>"
    )
    first_sheet = header_rows + padding + make_row_xml(["y"], 2) + padding
    assert collect_decoded_cells(
        spark,
        make_zip(make_document_xml(first_sheet, make_row_xml(["second sheet"], 20))),
    ) == [
        (10, 1, "x", "x"),
        (1_000_011, 1, "x", "y"),
        (1_000_012, 1, "x", "y"),
    ]


def test_preamble_length_is_configured_per_service(spark):
    content = make_zip(make_document_xml(make_row_xml(["h"]) + make_row_xml([1])))
    assert collect_decoded_cells(spark, content, "rad2015.ods") == [(2, 1, "h", "1")]


def test_file_larger_than_one_batch_is_fully_decoded(spark):
    content = spreadsheet(["n"], *([n] for n in range(10_000)))
    assert collect_decoded_cells(spark, content) == [
        (n + 10, 1, "n", str(n)) for n in range(10_000)
    ]


def test_unreadable_files_report_error_and_yield_no_rows(spark):
    valid_file = spreadsheet(["h"], [1])
    truncated_after_first_sheet = make_zip(
        make_document_xml(make_row_xml(["x"], 12), "")[:-30]
    )
    corrupt_files = [
        b"",
        b"text",
        valid_file[:-20],
        make_zip("<a/>", "other.xml"),
        truncated_after_first_sheet,
    ]
    cells_df, unreadable_df = decode(
        spark, valid_file, make_zip(make_document_xml()), *corrupt_files
    )
    error_kinds = ["no_bytes", "bad_archive", "bad_archive", "no_content", "bad_xml"]
    assert collect_sorted_rows(unreadable_df, "file_id", "error_kind") == list(
        enumerate(error_kinds, 2)
    )
    assert collect_sorted_rows(cells_df) == [(0, 10, 1, "h", "1")]


def test_missing_file_is_not_reported_as_corrupt(spark, tmp_path):
    files_df = make_df(
        spark, WORKBOOKS, [(1, "drop", "SMP2015.ods", make_timestamp(), b"")]
    ).drop("content")
    _, unreadable_df = decode_cells(
        files_df.withColumn("location", lit(f"{tmp_path}/gone")), CATALOG
    )
    [(error_kind, error)] = collect_sorted_rows(unreadable_df, "error_kind", "error")
    assert error_kind == "not_opened" and error.startswith("FileNotFoundError")


def test_nested_table_does_not_end_sheet_or_add_rows(spark):
    nested_cell = make_text_cell_xml(
        f"<table:table>{make_row_xml(['in'], 5)}{make_row_xml(['side'])}</table:table>"
    )
    assert collect_decoded_cells(
        spark, spreadsheet(["h"], [1], [2, nested_cell], [3])
    ) == [
        (10, 1, "h", "1"),
        (11, 1, "h", "2"),
        (11, 2, None, "inside"),
        (12, 1, "h", "3"),
    ]


def test_millions_of_repeated_rows_columns_and_spaces_are_fully_decoded(spark):
    n_repeats = (1 << 24) + 5
    trailing_rows = [
        make_row_xml([2], n_repeats),
        [
            make_typed_cell_xml(
                "float", f'office:value="2" table:number-columns-repeated="{n_repeats}"'
            )
        ],
        [make_text_cell_xml(f'<text:p><text:s text:c="{n_repeats}"/></text:p>')],
    ]
    cells_df, _ = decode(spark, *(spreadsheet(["h"], row) for row in trailing_rows))
    totals_df = (
        cells_df.withColumn("task", spark_partition_id())
        .groupBy("file_id")
        .agg(
            F.sum(col("source_row") - 9).cast("long"),
            F.sum("column_no"),
            count("header"),
            F.sum(length("cell_text")),
            count_distinct("task") > 1,
        )
    )
    position_sum = n_repeats * (n_repeats + 1) // 2
    assert collect_sorted_rows(totals_df) == [
        (0, position_sum, n_repeats, n_repeats, n_repeats, True),
        (1, n_repeats, position_sum, 1, n_repeats, True),
        (2, 1, 1, 1, n_repeats, False),
    ]


def test_positions_and_text_are_rejected_only_on_output_type_overflow(spark):
    n_repeats = 10**12
    trailing_rows = [
        make_row_xml([None], n_repeats),
        make_row_xml([None], (1 << 31) - 12) + make_row_xml([2]),
        make_row_xml([None], n_repeats) + make_row_xml([2]),
        [
            make_typed_cell_xml(
                "float", f'office:value="2" table:number-columns-repeated="{n_repeats}"'
            )
        ],
        [make_text_cell_xml(f'<text:p><text:s text:c="{n_repeats}"/></text:p>')],
    ]
    cells_df, unreadable_df = decode(
        spark, *(spreadsheet(["h"], [1], row) for row in trailing_rows)
    )
    assert collect_sorted_rows(unreadable_df, "file_id", "error_kind") == [
        (n, "too_large") for n in (2, 3, 4)
    ]
    assert collect_sorted_rows(cells_df, "file_id", "source_row") == [
        (0, 10),
        (1, 10),
        (1, (1 << 31) - 1),
    ]


def test_batch_size_is_bounded_with_wide_header_and_long_text():
    header = ["h" * 100_000, *map(str, range(16_000))]
    content = spreadsheet(header, *(["x" * 5000] for _ in range(2000)))
    input_batch = pa.record_batch(
        {"content": [content], "skiprows": [8], "wanted": [["7"]]}
    )
    for extractor, output_field in (
        (
            sheet_records.extract_selected_cells,
            pa.field("cells", pa.list_(pa.string())),
        ),
        (sheet_records.extract_all_cells, pa.field("header", pa.string())),
    ):
        batches = sheet_records.decode_batches(
            extractor, pa.schema([output_field]), [input_batch]
        )
        byte_sizes, row_counts = zip(*((batch.nbytes, len(batch)) for batch in batches))
        assert (
            sum(row_counts) == 2001
            and max(byte_sizes) < 1.1 * sheet_records.BATCH_BYTES
        )


def test_large_folder_is_listed_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(filesystem, "FILES_PER_BATCH", 10)
    for index in range(25):
        (tmp_path / f"{index}.ods").touch()
    batches = filesystem.list_file_batches(
        [pa.record_batch({"location": [str(tmp_path)]})]
    )
    assert list(map(len, batches)) == [10, 10, 5]


def test_files_are_discovered_and_identified_by_name(spark, tmp_path):
    expected = {
        "SMP2015.ods": ("SMP", 2015),
        "scm0815.ods": ("SCM", 815),
        **dict.fromkeys(["TV2015.ods", "SMP15.ods", "SMP2015_v2.ods"], (None, None)),
        **dict.fromkeys(
            ["_SMP2015.ods", "ſmp2015.ods", "SMP2015 100%.ods"], (None, None)
        ),
    }
    for name in [
        *expected,
        "SMP2017.ODS",
        "SMP2015.csv",
        "year=2014/SMP2014.ods",
        "dir.ods/a",
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    files_df = identify_files(
        find_workbooks(create_locations_df(spark, str(tmp_path))), CATALOG
    )
    rows = collect_sorted_rows(files_df, "file_name", "sigla_servico", "file_year")
    assert rows == sorted(
        (name, *service_and_year) for name, service_and_year in expected.items()
    )


def test_files_are_discovered_once_with_modification_time(spark, tmp_path):
    for name in ("b.ods", "a.ods"):
        (tmp_path / name).touch()
        os.utime(tmp_path / name, (0, 1_709_251_260))
    paths = [tmp_path, tmp_path / "a.ods", tmp_path / "missing"]
    files = collect_sorted_rows(
        find_workbooks(create_locations_df(spark, map(str, paths)))
    )
    assert [row[2:4] for row in files] == [
        ("a.ods", make_timestamp(1)),
        ("b.ods", make_timestamp(1)),
    ]


def test_restore_folders_preserves_content_and_prevents_path_traversal(spark, tmp_path):
    paths = [
        ("a/b", "SMP2015.ods"),
        ("..", "SMP2015.ods"),
        ("", "x y.ods"),
        ("a", "../../x.ods"),
    ]
    rows = [
        (n, *path_parts, make_timestamp(n), bytes(n))
        for n, path_parts in enumerate(paths)
    ]
    manifest_df = restore_folders(
        make_df(spark, WORKBOOKS, rows), str(tmp_path / "root")
    )
    files = collect_sorted_rows(
        find_workbooks(get_manifest_folders(manifest_df), manifest_df)
    )
    assert [
        (*row, Path(urlparse(location).path).read_bytes()) for *row, location in files
    ] == rows[:3]
    assert os.listdir(tmp_path) == ["root"]
