"""Jobs that validate and analyze incoming readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from indicator_mart.analytics import intake, revisions, sketches
from indicator_mart.operators.screening import validate_readings
from indicator_mart.schema import READINGS
from indicator_mart.sources.tables import TableFolder
from indicator_mart.storage import make_folder_path, save


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings partitioned by validation outcome and return the rejected ones."""
    source = TableFolder(spark, data_dir)
    outcome = when(col("reason").isNull(), "accepted").otherwise("rejected")
    validated = validate_readings(
        source.read(READINGS), source.catalog, source
    ).distinct()
    output_path = make_folder_path(spark, "quarantine")
    written = save(validated.withColumn("outcome", outcome), output_path, "outcome")
    return written.filter(col("outcome") == "rejected").select(
        "reading_id", "batch_id", "reason"
    )


def repair_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose numeric values for decimal-comma strings and flag the batches this would repair."""
    return intake.propose_repairs(TableFolder(spark, data_dir).read(READINGS))


def resolve_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and return each reading's dimension ids and expected load status."""
    source = TableFolder(spark, data_dir)
    return intake.dry_run(source.read(READINGS), source.catalog, source)


def union_intake_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of sheet values and readings, and count overlapping and conflicting keys."""
    source = TableFolder(spark, data_dir)
    combined = intake.union_channels(
        source.sheets(), source.read(READINGS), source.catalog
    )
    return intake.compute_channel_overlap(
        save(combined, make_folder_path(spark, "combined_intake"))
    )


def value_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each reported value with its validity period (SCD Type 2)."""
    source = TableFolder(spark, data_dir)
    return revisions.build_revision_history(source.read(READINGS), source.catalog)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from month end to each value's first arrival, per service and month."""
    source = TableFolder(spark, data_dir)
    return intake.compute_first_arrival_delays(source.read(READINGS), source.catalog)


def approx_frequent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter groups in the readings feed, which can indicate resend loops."""
    return sketches.find_frequent_groups(TableFolder(spark, data_dir).read(READINGS))
