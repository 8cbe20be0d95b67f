"""Unpivot wide yearly sheets with varying headers into a single long-format table.

Each row is an array of cell strings. A file's header row is parsed into a *layout* (the positions
of its key and month columns), which is joined to each data row. This lets the same expressions
clean and unpivot sheets of any shape together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    exists,
    get,
    lit,
    map_from_entries,
    nullif,
    nullifzero,
    posexplode_outer,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from indicator_mart.functions.months import month_number_to_label, month_labels
from indicator_mart.functions.text import (
    is_filled,
    is_footnote,
    null_if_blank,
    strip_markers,
)
from indicator_mart.operators.files import FILE_NAME, identify_files
from indicator_mart.operators.skew import N_ROWS, deduplicate_rows, join_lookup
from indicator_mart.schema import (
    GROUP_NAME,
    INDICATOR_NAME,
    MONTH,
    NATURAL_KEY,
    SERVICE_ACRONYM,
    VALUE,
)
from indicator_mart.settings import GROUP_HEADER, INDICATOR_HEADER, Catalog
from indicator_mart.storage import stage

LINEAGE_COLUMNS = ("file_id", "source_row", "sent_at")
POSITION_COLUMNS = ("group_column", "indicator_column", "month_columns")


@dataclass(frozen=True)
class Sheets:
    """Input sheets in a source-independent format.

    ``files`` has one row per discovered spreadsheet: the ``identify_files`` columns, any read
    ``error`` and its ``error_kind``, the ``header`` and the layout. ``rows`` has the deduplicated
    data rows of the accepted files: ``file_id``, ``source_row``, ``cells``, ``sent_at``, service,
    year and layout.
    """

    files: DataFrame
    rows: DataFrame


def sheets_from_exports(
    files: DataFrame, rows: DataFrame, catalog: Catalog, pattern: str = FILE_NAME
) -> Sheets:
    """Build ``Sheets`` from text exports, which may contain out-of-order and duplicate rows."""
    layouts = stage(files_from_exports(files, rows, catalog, pattern))
    data_rows = get_data_rows(rows, layouts.filter("accepted"), keys_from=layouts)
    return Sheets(
        layouts.drop(N_ROWS), deduplicate_rows(data_rows, ["file_id"], layouts)
    )


def files_from_exports(
    files: DataFrame, rows: DataFrame, catalog: Catalog, pattern: str = FILE_NAME
) -> DataFrame:
    """Build ``files`` for ``sheets_from_exports``, finding headers and counting rows in one pass."""
    candidate = when(
        _is_header_candidate(catalog), struct(col("source_row") - 1, "cells")
    )
    file_summaries = (
        rows.groupBy("file_id", candidate.alias("candidate"))
        .count()
        .groupBy("file_id")
        .agg(
            F.sum("count").alias(N_ROWS),
            map_from_entries(collect_list("candidate")).alias("header"),
        )
    )
    identified_files = identify_files(files, catalog, pattern).join(
        file_summaries, "file_id", "left"
    )
    return with_layout(
        identified_files.fillna(0, [N_ROWS]).withColumn(
            "header", try_element_at("header", "skiprows")
        )
    ).withColumns(dict.fromkeys(["error_kind", "error"], lit(None).cast("string")))


def _is_header_candidate(catalog: Catalog) -> Column:
    return col("source_row").isin([service.skiprows + 1 for service in catalog])


def find_header_candidates(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the few rows per file that are at the header position of any catalog service."""
    skiprows = (col("source_row") - 1).alias("skiprows")
    headers = rows.filter(_is_header_candidate(catalog))
    return headers.select("file_id", skiprows, col("cells").alias("header")).distinct()


def with_headers(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner-join identified files to their ``header`` from ``find_header_candidates`` and add the layout."""
    return with_layout(files.join(headers, ["file_id", "skiprows"]))


def with_layout(df: DataFrame) -> DataFrame:
    """Add the positions in ``header`` of the key columns and the months of ``file_year``.

    Headers must match exactly, and the first occurrence of a duplicate is used. Positions are
    1-based and null for a missing key header. ``month_columns`` runs from January to December, with
    0 for a missing month.
    """

    def find_position(header: Column | str) -> Column:
        return zeroifnull(array_position("header", header)).cast("int")

    return df.withColumns(
        {
            "group_column": nullifzero(find_position(GROUP_HEADER)),
            "indicator_column": nullifzero(find_position(INDICATOR_HEADER)),
            "month_columns": array(*map(find_position, month_labels(col("file_year")))),
        }
    )


def get_data_rows(
    rows: DataFrame, layouts: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Return the rows below each file's header, with its layout. Large files are split across tasks."""
    file_layouts = layouts.select(
        "file_id",
        "sent_at",
        SERVICE_ACRONYM,
        "file_year",
        "skiprows",
        *POSITION_COLUMNS,
    )
    joined_df = join_lookup(rows, file_layouts, ["file_id"], keys_from=keys_from)
    return joined_df.filter(col("source_row") > col("skiprows") + 1).drop("skiprows")


def has_key_headers() -> Column:
    return col("group_column").isNotNull() & col("indicator_column").isNotNull()


def month_count() -> Column:
    return size(array_remove("month_columns", 0))


def month_at(offset: Column) -> Column:
    """Return the month label for a 0-based offset into ``month_columns``."""
    return month_number_to_label(col("file_year") * 12 + offset)


def has_filled_cell() -> Column:
    return coalesce(exists("cells", is_filled), lit(False))


def cell_at(position: Column) -> Column:
    """Return the cell at a 1-based position, or null if it is blank or missing."""
    return null_if_blank(get("cells", position - 1))


def group_cell() -> Column:
    return cell_at(col("group_column"))


def indicator_cell() -> Column:
    return cell_at(col("indicator_column"))


def explode_month_cells(rows: DataFrame, default_group: str | None = None) -> DataFrame:
    """Explode each row into twelve, each with a month ``offset``, the natural key and the raw value.

    The value is null for blank cells and footnote rows. Markers are stripped from group names;
    indicators and values are unchanged. Blank and whitespace-only group cells become null. If
    ``default_group`` is set, they become that name and the empty string, respectively.
    """
    if default_group is None:
        group = nullif(strip_markers(group_cell()), lit(""))
    else:
        group = coalesce(strip_markers(group_cell()), lit(default_group))
    labels = {
        GROUP_NAME: group,
        INDICATOR_NAME: indicator_cell(),
        "is_footnote": is_footnote(group_cell()),
    }
    value = when(~col("is_footnote"), cell_at(col("column_no")))
    return (
        rows.withColumns(labels)
        .select("*", posexplode_outer("month_columns").alias("offset", "column_no"))
        .withColumns({MONTH: month_at(col("offset")), VALUE: value})
    )


def unpivot_months(
    rows: DataFrame, origin: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Unpivot the non-blank month cells of sheets with both key headers, keeping ``origin`` columns."""
    cells = explode_month_cells(rows.filter(has_key_headers()))
    return cells.select(*origin, *NATURAL_KEY, VALUE).filter(col(VALUE).isNotNull())


def tidy_wide_table(wide_df: DataFrame, service: str, year: int) -> DataFrame:
    """Apply ``unpivot_months`` to a single sheet whose headers are already column names."""
    positional_names = [f"cell{index}" for index in range(len(wide_df.columns))]
    rows = wide_df.toDF(*positional_names).select(
        array(*(col(name).cast("string") for name in positional_names)).alias("cells"),
        lit(wide_df.columns).alias("header"),
        lit(service).alias(SERVICE_ACRONYM),
        lit(year).alias("file_year"),
    )
    return unpivot_months(with_layout(rows), origin=())
