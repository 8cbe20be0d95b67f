"""Jobs that initialize and load a mart."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from indicator_mart.analytics.summaries import control_totals
from indicator_mart.mart import loads
from indicator_mart.mart.audit import AuditLog
from indicator_mart.mart.inserts import CommitPolicy, insert_dimension_members
from indicator_mart.mart.report import with_normalized_column_names
from indicator_mart.mart.store import Mart
from indicator_mart.operators.screening import filter_accepted, validate_readings
from indicator_mart.operators.sheet_screening import get_failed_files
from indicator_mart.operators.star_joins import (
    all_members,
    all_members_with_details,
    denormalize_facts,
)
from indicator_mart.plans.workspace import create_working_copy
from indicator_mart.schema import (
    DIMENSIONS,
    FACT_KEY,
    PENDING_FACTS,
    READINGS,
    DIM_SERVICE,
    SHEET_FILES,
    SHEET_ROWS,
    VALUE,
    WORKBOOKS,
)
from indicator_mart.session import run_concurrently
from indicator_mart.sources.folders import get_manifest_folders, restore_folders
from indicator_mart.sources.tables import TableFolder
from indicator_mart.sources.workbooks import decode_sheets
from indicator_mart.storage import make_folder_path, temporary_stages


class LoadStopped(Exception):
    """Raised to interrupt a load between commits."""


def create_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a mart, reopen it to simulate a restart, and profile its columns."""
    mart = create_working_copy(TableFolder(spark, data_dir))
    return Mart.open(spark, mart.name, mart.location).profile()


def load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived drop folders, load their spreadsheets, and return the inserted facts."""
    source = TableFolder(spark, data_dir)
    mart, manifest = run_concurrently(
        spark,
        lambda: create_working_copy(source),
        lambda: _restore_drop_folders(source),
    )
    result = loads.load_folders(
        mart, get_manifest_folders(manifest), source.catalog, manifest=manifest
    )
    return denormalize_facts(result.inserted, mart)


def workbooks_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load from the drop folders and known services; return the variation report."""
    source = TableFolder(spark, data_dir)
    mart, manifest = _setup_initial_load(source)
    folders = get_manifest_folders(manifest)
    report = loads.build_report(
        spark, mart.name, mart.location, folders, source.catalog, manifest
    )
    return with_normalized_column_names(report)


def diagnose_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop folders into a new mart and diagnose each failed file from the audit log."""
    source = TableFolder(spark, data_dir)
    mart, manifest = _setup_initial_load(source)
    result = loads.load_folders(
        mart, get_manifest_folders(manifest), source.catalog, manifest=manifest
    )
    failed_files = get_failed_files(AuditLog(mart, result.run_id).read("files"))
    return failed_files.withColumnRenamed("file_id", "workbook_id")


def workbook_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each workbook's load status and its total, skipped, submitted and inserted counts."""
    source = TableFolder(spark, data_dir)
    sheets = decode_sheets(source.read(WORKBOOKS), source.catalog)
    return loads.preview_sheet_load(source, sheets, source.catalog).select(
        col("file_id").alias("workbook_id"),
        "status",
        "n_values",
        "n_skipped",
        "n_submitted",
        "n_inserted",
    )


def load_sheets_stop_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text exports in strict mode, stopping at the first invalid file in each folder."""
    source = TableFolder(spark, data_dir)
    mart, sheets = run_concurrently(
        spark, lambda: create_working_copy(source), source.sheets
    )
    return denormalize_facts(
        loads.load_sheets(mart, sheets, source.catalog, strict=True).inserted, mart
    )


def incremental_sheet_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text exports incrementally by quarter and return the counts for each run."""
    source = TableFolder(spark, data_dir)
    files = source.read(SHEET_FILES)
    rows = source.read(SHEET_ROWS)
    return loads.load_exports_by_quarter(
        create_working_copy(source), files, rows, source.catalog
    )


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings and return the inserted facts."""
    source = TableFolder(spark, data_dir)
    mart = create_working_copy(source)
    result = loads.load_reading_batches(mart, source.read(READINGS), source.catalog)
    return denormalize_facts(result.inserted, mart)


def restart_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a fact load halfway, resume from persisted state, and return control totals."""
    source = TableFolder(spark, data_dir)

    def interrupt_load() -> None:
        raise LoadStopped

    interrupted_mart = create_working_copy(source)
    readings = source.read(READINGS)
    with suppress(LoadStopped):
        loads.load_reading_batches(
            interrupted_mart,
            readings,
            source.catalog,
            CommitPolicy(2, between=interrupt_load),
        )
    restarted_mart = Mart.open(
        spark, f"{interrupted_mart.name}_restarted", interrupted_mart.location
    )
    loads.load_reading_batches(restarted_mart, readings, source.catalog)
    return control_totals(restarted_mart)


def report_view_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the published report view, load the readings, and query the same view again."""
    source = TableFolder(spark, data_dir)
    mart = create_working_copy(source)
    mart.report().write.format("noop").mode("append").save()
    loads.load_reading_batches(mart, source.read(READINGS), source.catalog)
    return with_normalized_column_names(mart.report())


def append_fact_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the pending facts atomically per submission and return the new facts."""
    source = TableFolder(spark, data_dir)
    result = loads.load_submissions(
        create_working_copy(source), source.read(PENDING_FACTS)
    )
    return result.inserted.select(*FACT_KEY, VALUE)


def extend_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new dimension members from the readings and return all member ids before and after."""
    source = TableFolder(spark, data_dir)
    mart = create_working_copy(source, DIMENSIONS)
    with temporary_stages(spark):
        accepted = filter_accepted(
            validate_readings(source.read(READINGS), source.catalog, mart)
        )
        insert_dimension_members(AuditLog(mart), accepted, source.catalog)
    before = all_members(source, *DIMENSIONS).withColumnRenamed(
        "member_id", "stored_id"
    )
    after = all_members_with_details(mart, *DIMENSIONS).join(
        before, ["dim_name", "natural_key"], "left"
    )
    return after.select("dim_name", "natural_key", "detail", "stored_id", "member_id")


def _setup_initial_load(source: TableFolder) -> list:
    """Return a mart seeded with only the service dimension, and the drop folder manifest."""
    return run_concurrently(
        source.spark,
        lambda: create_working_copy(source, [DIM_SERVICE]),
        lambda: _restore_drop_folders(source),
    )


def _restore_drop_folders(source: TableFolder) -> DataFrame:
    return restore_folders(
        source.read(WORKBOOKS), make_folder_path(source.spark, "drop_folders")
    )
