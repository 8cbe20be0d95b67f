"""Jobs that discover, decode, clean and audit spreadsheets without loading them."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.analytics import sheet_review
from indicator_mart.operators.files import identify_files
from indicator_mart.operators.screening import filter_rejected
from indicator_mart.operators.sheet_screening import validate_sheets
from indicator_mart.operators.sheets import files_from_exports, unpivot_months
from indicator_mart.schema import SHEET_FILES, SHEET_ROWS, WORKBOOKS
from indicator_mart.sources.tables import TableFolder
from indicator_mart.sources.workbooks import decode_cells
from indicator_mart.storage import make_folder_path, save


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify loadable workbooks and their service and year, using only the file names."""
    source = TableFolder(spark, data_dir)
    return identify_files(
        source.read(WORKBOOKS).drop("sent_at", "content"), source.catalog
    )


def decode_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-empty data cells from loadable workbooks; record unreadable files in a table."""
    source = TableFolder(spark, data_dir)
    cells, unreadable_files = decode_cells(source.read(WORKBOOKS), source.catalog)
    save(unreadable_files, make_folder_path(spark, "unreadable_workbooks"))
    return cells.withColumnRenamed("file_id", "workbook_id")


def resent_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate workbooks that were resent unchanged, which a load need not decode."""
    source = TableFolder(spark, data_dir)
    return sheet_review.find_duplicate_workbooks(source.read(WORKBOOKS), source.catalog)


def tidy_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and unpivot all text exports into one long-format table."""
    return unpivot_months(TableFolder(spark, data_dir).sheets().rows).drop("sent_at")


def sheet_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's key headers, months and extra columns to detect schema drift."""
    source = TableFolder(spark, data_dir)
    files = files_from_exports(
        source.read(SHEET_FILES), source.read(SHEET_ROWS), source.catalog
    )
    return sheet_review.audit_headers(files)


def sheet_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet's rows and cells by cleaning step to show where they are dropped."""
    return sheet_review.count_by_cleaning_step(TableFolder(spark, data_dir).sheets())


def rejected_sheet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values a load would reject for value- or file-level errors, to report to the sender."""
    source = TableFolder(spark, data_dir)
    return filter_rejected(
        validate_sheets(source.sheets(), source.catalog, source).values
    ).drop("sent_at")


def clean_group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw group label to its cleaned name and existing dimension member."""
    source = TableFolder(spark, data_dir)
    return sheet_review.summarize_group_labels(source.sheets(), source)


def link_footnotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match groups that have footnote markers to their footnotes, which cleaning discards."""
    return sheet_review.match_footnotes(TableFolder(spark, data_dir).sheets())


def reconcile_sheets_with_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per sheet, values missing from the mart and corrections that a load would ignore."""
    source = TableFolder(spark, data_dir)
    return sheet_review.reconcile_sheets(source.sheets(), source)
