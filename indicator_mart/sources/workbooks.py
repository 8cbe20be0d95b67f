"""Distributed decoding of spreadsheet files.

ZIP archives are not splittable, so decoding is parallelized by file. Large files are streamed
instead of loaded as an element tree. Tasks return run-length encoded rows and cells; Spark explodes
them, repartitioning long runs across the cluster first.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from indicator_mart.functions.months import month_labels
from indicator_mart.operators.files import FILE_NAME, identify_files
from indicator_mart.operators.sheets import Sheets, with_layout
from indicator_mart.operators.skew import (
    join_lookup,
    repartition_across_cores,
    repartition_if_small,
)
from indicator_mart.schema import SERVICE_ACRONYM
from indicator_mart.settings import GROUP_HEADER, INDICATOR_HEADER, Catalog
from indicator_mart.sources import sheet_records
from indicator_mart.storage import stage

# Maximum number of rows or columns exploded from one record without repartitioning.
RUN_CHUNK_SIZE = 1 << 12

_RUN_FIELDS = "first_row int, n_rows int, error_kind string, error string"


def decode_sheets(
    workbooks: DataFrame, catalog: Catalog, pattern: str = FILE_NAME
) -> Sheets:
    """Decode each workbook's first sheet for loading, renaming ``workbook_id`` to ``file_id``.

    Workbooks without ``content`` are read from their ``location`` after file name validation. Each
    file is decoded once. Rows keep only their key and month cells, in a fixed order, which avoids
    the join that text exports require.
    """
    identified = _identify_workbooks(workbooks, catalog, pattern)
    month_headers = month_labels(col("file_year"))
    decoded = _decode(
        identified.withColumn(
            "wanted", array(lit(GROUP_HEADER), lit(INDICATOR_HEADER), *month_headers)
        ),
        sheet_records.extract_selected_cells,
        ["file_id", "sent_at", SERVICE_ACRONYM, "file_year"],
        "cells array<string>, header array<string>",
    )
    file_columns = ["error_kind", "error", "header"]
    file_results = decoded.where(isnull("first_row")).select("file_id", *file_columns)
    layout = {
        "group_column": lit(1),
        "indicator_column": lit(2),
        "month_columns": sequence(lit(3), lit(14)),
    }
    rows = _explode_runs(
        decoded.drop(*file_columns), "first_row", "n_rows", "source_row"
    )
    files = with_layout(
        identified.drop("content").join(file_results, "file_id", "left")
    )
    return Sheets(files, rows.withColumns(layout))


def decode_cells(
    workbooks: DataFrame, catalog: Catalog, pattern: str = FILE_NAME
) -> tuple[DataFrame, DataFrame]:
    """Return the non-blank data cells of the loadable workbooks, and the unreadable files."""
    identified = _identify_workbooks(workbooks, catalog, pattern)
    fields_ddl = "first_column int, n_columns int, header string, cell_text string"
    decoded = _decode(
        identified, sheet_records.extract_all_cells, ["file_id"], fields_ddl
    )
    errors = stage(
        decoded.where(isnotnull("error")).select("file_id", "error_kind", "error")
    )
    blocks = join_lookup(decoded, errors.select("file_id"), ["file_id"], "left_anti")
    rows = _explode_runs(blocks, "first_row", "n_rows", "source_row")
    cells = _explode_runs(rows, "first_column", "n_columns", "column_no")
    return (
        cells.select("file_id", "source_row", "column_no", "header", "cell_text"),
        identified.select("file_id", "folder", "file_name").join(errors, "file_id"),
    )


def _identify_workbooks(
    workbooks: DataFrame, catalog: Catalog, pattern: str
) -> DataFrame:
    return identify_files(
        workbooks.withColumnRenamed("workbook_id", "file_id"), catalog, pattern
    )


def _decode(
    files: DataFrame,
    extract: sheet_records.Extractor,
    passthrough_columns: list[str],
    fields_ddl: str,
) -> DataFrame:
    """Decode the loadable files and stage the resulting records.

    File contents are shuffled only if the input is too small to use the whole cluster.
    """
    loadable = files.where(col("accepted") & isnotnull("file_id"))
    loadable = (
        repartition_if_small if "content" in files.columns else repartition_across_cores
    )(loadable, "file_id")
    schema = StructType(
        [
            *files.select(passthrough_columns).schema,
            *StructType.fromDDL(f"{_RUN_FIELDS}, {fields_ddl}"),
        ]
    )
    decode = partial(sheet_records.decode_batches, extract, to_arrow_schema(schema))
    return stage(loadable.mapInArrow(decode, schema))


def _explode_runs(
    runs: DataFrame, start_col: str, count_col: str, output_col: str
) -> DataFrame:
    """Explode each run into ``count_col`` rows, numbered in ``output_col`` from ``start_col``."""
    start, size = col(start_col), col(count_col)
    chunk_offset = explode(sequence(lit(0), size - 1, lit(RUN_CHUNK_SIZE))).alias(
        "skipped"
    )
    chunks = repartition_across_cores(
        runs.where(size > RUN_CHUNK_SIZE).select("*", chunk_offset)
    ).withColumns(
        {
            start_col: start + col("skipped"),
            count_col: least(size - col("skipped"), lit(RUN_CHUNK_SIZE)),
        }
    )
    bounded_runs = runs.where(size <= RUN_CHUNK_SIZE).unionByName(
        chunks.drop("skipped")
    )
    position = explode(sequence(start, start + (size - 1)))
    return bounded_runs.withColumn(output_col, position).drop(start_col, count_col)
