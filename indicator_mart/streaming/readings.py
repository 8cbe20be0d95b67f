"""Streaming jobs that process incoming readings.

Readings may be duplicated or arrive months late, so no job uses a watermark or evicts state.
State is keyed by reading or by natural key, so it stays evenly distributed when groups are skewed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, lit, min_by, pmod

from indicator_mart.analytics.intake import (
    find_conflicting_readings,
    summarize_daily_ingestion,
)
from indicator_mart.mart.report import ratios_from_values, report_from_ratios
from indicator_mart.operators.keys import last_per_key
from indicator_mart.operators.screening import filter_well_formed
from indicator_mart.schema import (
    GROUP_NAME,
    INDICATOR_NAME,
    MONTH,
    NATURAL_KEY,
    SERVICE_ACRONYM,
    VALUE,
)
from indicator_mart.settings import DEFAULT_REPORT, Catalog, ReportSpec
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import stage
from indicator_mart.streaming.job import (
    StreamJob,
    append_micro_batch,
    create_append_job,
    read_previous_micro_batches,
    deduplicate_stream,
    read_micro_batches,
    create_summary_job,
)

_RECENCY_COLUMNS = ["sent_at", "reading_id"]
_GROUP_BUCKETS = 4096


def create_deduplication_job(
    readings: DataFrame, folder: str, catalog: Catalog
) -> StreamJob:
    """Create a job that emits only the first well-formed reading (lowest id) for each natural key."""
    deduplicated = deduplicate_stream(
        filter_well_formed(readings, catalog),
        list(NATURAL_KEY),
        F.min("reading_id").alias("reading_id"),
        min_by("sent_at", "reading_id").alias("sent_at"),
        min_by(VALUE, "reading_id").alias(VALUE),
    )
    return create_append_job(deduplicated, folder)


def create_live_report_job(
    readings: DataFrame,
    folder: str,
    catalog: Catalog,
    spec: ReportSpec = DEFAULT_REPORT,
) -> StreamJob:
    """Create a job that maintains the variation report from the latest value for each key.

    Corrections are reflected immediately. Each micro-batch recomputes only the affected groups,
    subtracting their old ratios from the monthly sums and adding the new ones. Their history is
    read from a log sorted by a hash of the group, so the scan can skip most of the data.
    """
    valid_readings = filter_well_formed(
        readings.filter(col(INDICATOR_NAME) == spec.indicator), catalog
    )
    log_path = f"{folder}/values"

    def compute_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_df = batch_df.withColumn(
            "bucket", pmod(F.hash(GROUP_NAME), lit(_GROUP_BUCKETS))
        )
        append_micro_batch(batch_df.sortWithinPartitions("bucket"), log_path, batch_id)
        [buckets] = batch_df.agg(concat_ws(",", collect_set("bucket"))).first()
        history = stage(
            read_previous_micro_batches(batch_df, log_path, batch_id)
            .filter(f"bucket IN ({buckets or 'NULL'})")
            .join(batch_df.select(GROUP_NAME).distinct(), GROUP_NAME, "left_semi")
        )
        old_ratios, new_ratios = (
            ratios_from_values(
                last_per_key(values, NATURAL_KEY, _RECENCY_COLUMNS), spec
            )
            for values in (history, history.unionByName(batch_df))
        )
        return new_ratios.union(
            old_ratios.withColumns({"ratio": -col("ratio"), "n": -col("n")})
        )

    def merge_aggregates(partials: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("ratio", "n"))
        return partials.groupBy("group_name", MONTH).agg(*sums).filter(col("n") > 0)

    latest_readings = last_per_key(
        valid_readings.drop("batch_id"), NATURAL_KEY, _RECENCY_COLUMNS
    )
    return create_summary_job(
        latest_readings,
        folder,
        compute_deltas,
        merge_aggregates,
        lambda sums: report_from_ratios(sums, spec),
    )


def create_ingestion_monitor_job(readings: DataFrame, folder: str) -> StreamJob:
    """Create a job that tracks daily ingestion volumes and error counts per service."""

    def merge_aggregates(partials: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in partials.columns
            if name.startswith("n_")
        )
        last_sent_at = F.max("last_sent_at").alias("last_sent_at")
        return partials.groupBy("sent_day", SERVICE_ACRONYM).agg(*sums, last_sent_at)

    return create_summary_job(
        deduplicate_stream(readings, readings.columns),
        folder,
        lambda batch_df, _: summarize_daily_ingestion(batch_df),
        merge_aggregates,
        lambda daily_stats: daily_stats.orderBy("sent_day"),
    )


def create_correction_alerts_job(
    readings: DataFrame, folder: str, star: StarSchema
) -> StreamJob:
    """Create a job that emits one alert per reading that conflicts with a stored fact.

    Alerts are rare, so they are deduplicated against the existing output without streaming state.
    """
    spark = readings.sparkSession
    output_path = f"{folder}/output"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts = find_conflicting_readings(batch_df, star).distinct()
        if batch_id > 0:
            alerts = alerts.join(
                read_micro_batches(spark, output_path), "reading_id", "left_anti"
            )
        append_micro_batch(alerts, output_path, batch_id)

    reading_values = readings.select("reading_id", *NATURAL_KEY, VALUE)
    return StreamJob(
        reading_values,
        folder,
        process_batch,
        lambda: read_micro_batches(spark, output_path),
    )
