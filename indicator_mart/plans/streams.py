"""Streaming jobs that replay a stored table in chunks, restarting the query between chunks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from indicator_mart.mart.report import with_normalized_column_names
from indicator_mart.operators.star_joins import denormalize_facts
from indicator_mart.plans.workspace import create_working_copy
from indicator_mart.schema import (
    FACT_ID,
    FACT_TABLE,
    READINGS,
    SHEET_FILES,
    SHEET_ROWS,
    WORKBOOKS,
)
from indicator_mart.sources.tables import TableFolder
from indicator_mart.streaming import readings, sheets
from indicator_mart.streaming.replay import replay


def stream_load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load workbooks incrementally in ``sent_at`` order and return the inserted facts."""
    source = TableFolder(spark, data_dir)
    mart = create_working_copy(source)
    last_fact_id = mart.last_id(FACT_TABLE)
    job = partial(sheets.create_workbook_load_job, mart=mart, catalog=source.catalog)
    replay(WORKBOOKS, source.read(WORKBOOKS), job, order="sent_at")
    return denormalize_facts(mart.facts.filter(col(FACT_ID) > last_fact_id), mart)


def stream_tidy_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and unpivot streamed sheet rows, including rows that arrive before their header."""
    source = TableFolder(spark, data_dir)
    job = partial(
        sheets.create_unpivot_job,
        files=source.read(SHEET_FILES),
        catalog=source.catalog,
    )
    return replay(SHEET_ROWS, source.read(SHEET_ROWS), job)


def stream_first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the first one received for each natural key."""
    source = TableFolder(spark, data_dir)
    job = partial(readings.create_deduplication_job, catalog=source.catalog)
    return replay(READINGS, source.read(READINGS), job, order="reading_id")


def stream_variation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live variation report, with corrections overwriting earlier values."""
    source = TableFolder(spark, data_dir)
    job = partial(readings.create_live_report_job, catalog=source.catalog)
    return with_normalized_column_names(replay(READINGS, source.read(READINGS), job))


def stream_intake_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ingested readings and validation errors per day and service."""
    readings_df = TableFolder(spark, data_dir).read(READINGS)
    return replay(READINGS, readings_df, readings.create_ingestion_monitor_job)


def stream_correction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on readings that conflict with a stored fact and would be ignored by a load."""
    source = TableFolder(spark, data_dir)
    return replay(
        READINGS,
        source.read(READINGS),
        partial(readings.create_correction_alerts_job, star=source),
    )
