"""Validate spreadsheet files and their values and assign rejection reasons."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    format_string,
    isnull,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from indicator_mart.functions.numbers import is_invalid_number
from indicator_mart.operators.screening import has_service_conflict, name_too_long
from indicator_mart.operators.sheets import (
    LINEAGE_COLUMNS,
    Sheets,
    has_filled_cell,
    has_key_headers,
    explode_month_cells,
    month_count,
)
from indicator_mart.operators.skew import join_lookup
from indicator_mart.schema import (
    GROUP_NAME,
    INDICATOR_NAME,
    MONTH,
    NATURAL_KEY,
    SHEET_FILES,
    VALUE,
)
from indicator_mart.settings import GROUP_HEADER, INDICATOR_HEADER, Catalog
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import stage

# Default group name in strict mode for rows with a blank group cell.
STRICT_BLANK_GROUP = "nan"

_MESSAGES = {
    "not_announced": "the manifest does not list this file",
    "bad_name": "the name is not a known service acronym, a four-digit year and .ods",
    "empty": "no row below the header has a filled cell",
    "no_group_header": f"the header row has no cell '{GROUP_HEADER}'",
    "no_indicator_header": f"the header row has no cell '{INDICATOR_HEADER}'",
    "no_months": "the header row has no month of the file's year",
    "service_conflict": "the service is new, but another one already has its name",
    "not_reached": "an earlier bad file ended the load of its folder",
}


@dataclass(frozen=True)
class ValidatedSheets:
    """``files`` has one row per file, with its ``status``, counts and failure ``cause``.

    ``values`` has every non-blank month cell outside footnotes, with a rejection ``reason`` that is
    null if and only if the value is submitted.
    """

    files: DataFrame
    values: DataFrame


def validate_sheets(
    sheets: Sheets, catalog: Catalog, star: StarSchema, strict: bool = False
) -> ValidatedSheets:
    """Clean, unpivot and validate ``sheets`` in a single scan of their rows.

    Only files with status ``loaded`` submit values. In ``strict`` mode, each folder's load stops at
    its first file with a missing header or an invalid value, and subsequent files are marked
    ``not_reached``.
    """
    cells = stage(_validate_cells(sheets.rows, strict))
    files = _validate_files(
        sheets.files, cells, has_service_conflict(catalog, star), strict
    )
    status = col("status")
    failed_files = files.filter(status != "loaded").select("file_id", "status")
    reason = when(
        status == "bad_value", coalesce("reason", lit("file_voided"))
    ).otherwise(coalesce(status, "reason"))
    values = join_lookup(
        cells.filter(col(VALUE).isNotNull()), failed_files, ["file_id"], "left"
    )
    return ValidatedSheets(files, values.withColumn("reason", reason).drop("status"))


def is_fatal() -> Column:
    """Check whether a file's status stops its folder's load in strict mode."""
    return col("status").isin("missing_header", "bad_value")


def get_failed_files(files: DataFrame) -> DataFrame:
    """Return the validated files that did not load, with a ``cause`` and human-readable ``message``.

    Files rejected for an invalid value also include the row, month and text of the first one.
    """
    error_location = col("first_bad.source_row"), col(f"first_bad.{MONTH}")
    cell_text = col(f"first_bad.{VALUE}").alias("cell_text")
    message_map = map_from_arrays(lit(list(_MESSAGES)), lit(list(_MESSAGES.values())))
    message = coalesce(
        try_element_at(message_map, "cause"),
        "error",
        format_string(
            "row %d has no number under %s, but '%s'", *error_location, cell_text
        ),
    )
    return files.filter(col("status") != "loaded").select(
        "file_id",
        "folder",
        "file_name",
        "cause",
        *error_location,
        cell_text,
        message.alias("message"),
    )


def _validate_cells(rows: DataFrame, strict: bool) -> DataFrame:
    """Return values with cell-level errors. A null placeholder preserves non-blank rows with no values."""
    value = col(VALUE)
    reason = (
        when(value.isNull(), None)
        .when(col(GROUP_NAME).isNull() | col(INDICATOR_NAME).isNull(), "missing_key")
        .when(name_too_long(), "name_too_long")
        .when(is_invalid_number(value), "bad_value")
    )
    cells = explode_month_cells(
        rows.filter(has_filled_cell()), STRICT_BLANK_GROUP if strict else None
    )
    return cells.filter(value.isNotNull() | (col("offset") == 0)).select(
        *LINEAGE_COLUMNS, *NATURAL_KEY, VALUE, reason.alias("reason")
    )


def _validate_files(
    source_files: DataFrame, cells: DataFrame, service_conflict: Column, strict: bool
) -> DataFrame:
    is_bad_value = col("reason") == "bad_value"
    value_counts = cells.groupBy("file_id").agg(
        F.count(VALUE).alias("n_values"), count_if(~is_bad_value).alias("n_skipped")
    )
    first_bad = F.min(struct("source_row", MONTH, VALUE)).alias("first_bad")
    files = (
        source_files.join(value_counts, "file_id", "left")
        .join(
            cells.filter(is_bad_value).groupBy("file_id").agg(first_bad),
            "file_id",
            "left",
        )
        .withColumn("status", _file_status(service_conflict, strict))
    )
    if strict:
        files = _stop_at_first_fatal_file(stage(files))
    status = col("status")

    def zero_unless_status(count: Column, *statuses: str) -> Column:
        return when(status.isin(*statuses), count).otherwise(0)

    header_error = when(isnull("group_column"), "no_group_header").otherwise(
        "no_indicator_header"
    )
    cause = (
        when(status == "unreadable", col("error_kind"))
        .when(status == "missing_header", header_error)
        .when(status != "loaded", status)
    )
    return stage(
        files.select(
            *SHEET_FILES.columns,
            status,
            cause.alias("cause"),
            "error",
            when(status == "bad_value", col("first_bad")).alias("first_bad"),
            zero_unless_status(col("n_values"), "loaded", "bad_value").alias(
                "n_values"
            ),
            zero_unless_status(col("n_skipped"), "loaded", "bad_value").alias(
                "n_skipped"
            ),
            zero_unless_status(col("n_values") - col("n_skipped"), "loaded").alias(
                "n_submitted"
            ),
        )
    )


def _file_status(service_conflict: Column, strict: bool) -> Column:
    no_months = month_count() == 0
    missing_header = ~has_key_headers()
    if strict:
        # Without month columns no indicator is looked up, so a missing indicator header is not fatal.
        missing_header &= col("group_column").isNull() | ~no_months
    return (
        when(col("file_id").isNull(), "not_announced")
        .when(~col("accepted"), "bad_name")
        .when(col("error").isNotNull(), "unreadable")
        .when(col("n_values").isNull(), "empty")
        .when(missing_header, "missing_header")
        .when(no_months, "no_months")
        .when(service_conflict, "service_conflict")
        .when(col("first_bad").isNotNull(), "bad_value")
        .otherwise("loaded")
    )


def _stop_at_first_fatal_file(files: DataFrame) -> DataFrame:
    sort_key = struct("sent_at", "file_id")
    first_fatal_files = (
        files.filter(is_fatal()).groupBy("folder").agg(F.min(sort_key).alias("stop"))
    )
    not_reached = (sort_key > col("stop")) & ~col("status").isin(
        "bad_name", "not_announced"
    )
    return (
        join_lookup(files, first_fatal_files, ["folder"], "left")
        .withColumn("status", when(not_reached, "not_reached").otherwise(col("status")))
        .select(*files.columns)
    )
