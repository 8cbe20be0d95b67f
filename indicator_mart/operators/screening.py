"""Validate readings and submissions and assign rejection reasons.

An invalid key rejects only its own row. A non-numeric value suggests a faulty export, so it rejects
the entire batch, file or submission that contains it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when

from indicator_mart.functions.months import is_month_label
from indicator_mart.functions.numbers import is_invalid_number, parse_number
from indicator_mart.functions.services import is_in_catalog
from indicator_mart.functions.text import exceeds_length, is_missing
from indicator_mart.operators.integrity import orphaned_ids
from indicator_mart.operators.keys import first_per_mostly_unique_key
from indicator_mart.operators.skew import join_lookup
from indicator_mart.schema import (
    FACT_KEY,
    GROUP_NAME,
    INDICATOR_NAME,
    MAX_NAME_LENGTH,
    MONTH,
    NATURAL_KEY_BY_GROUP,
    PENDING_FACTS,
    SERVICE_ACRONYM,
    SERVICE_NAME,
    DIM_SERVICE,
    VALUE,
)
from indicator_mart.settings import Catalog
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import stage


def name_too_long() -> Column:
    return exceeds_length(col(GROUP_NAME), MAX_NAME_LENGTH) | exceeds_length(
        col(INDICATOR_NAME), MAX_NAME_LENGTH
    )


def has_missing_key() -> Column:
    return (
        is_missing(col(MONTH))
        | is_missing(col(GROUP_NAME))
        | is_missing(col(INDICATOR_NAME))
    )


def has_valid_names() -> Column:
    return ~(
        is_missing(col(GROUP_NAME)) | is_missing(col(INDICATOR_NAME)) | name_too_long()
    )


def with_parsed_values(df: DataFrame) -> DataFrame:
    """Parse the value column from a string to a number."""
    return df.withColumn(VALUE, parse_number(col(VALUE)))


def filter_well_formed(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the well-formed readings with parsed values, ignoring batch-level errors."""
    is_valid = is_month_label(col(MONTH)) & has_valid_names() & col(VALUE).isNotNull()
    return with_parsed_values(readings).filter(
        is_in_catalog(col(SERVICE_ACRONYM), catalog) & is_valid
    )


def has_service_conflict(catalog: Catalog, star: StarSchema) -> Column:
    """Check whether a row's service is new and reuses the name of a stored or earlier new service."""
    existing_services = dict(
        star.read(DIM_SERVICE).select(SERVICE_ACRONYM, SERVICE_NAME).collect()
    )
    used_names = set(existing_services.values())
    conflicting_services = []
    for service in catalog:
        if service.acronym not in existing_services:
            if service.name in used_names:
                conflicting_services.append(service)
            used_names.add(service.name)
    return is_in_catalog(col(SERVICE_ACRONYM), conflicting_services)


def validate_readings(
    readings: DataFrame, catalog: Catalog, star: StarSchema
) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid readings.

    Duplicates are kept because they get the same result and are deduplicated during the load.
    """
    return reject_invalid_batches(with_reading_errors(readings, catalog, star))


def with_reading_errors(
    readings: DataFrame, catalog: Catalog, star: StarSchema
) -> DataFrame:
    """Add a ``reason`` column with each reading's row-level validation error, if any."""
    reason = (
        when(col(VALUE).isNull(), "no_value")
        .when(~is_in_catalog(col(SERVICE_ACRONYM), catalog), "unknown_service")
        .when(has_service_conflict(catalog, star), "service_conflict")
        .when(has_missing_key(), "missing_key")
        .when(~is_month_label(col(MONTH)), "bad_month")
        .when(name_too_long(), "name_too_long")
    )
    return readings.withColumn("reason", reason)


def reject_invalid_batches(validated_df: DataFrame) -> DataFrame:
    """Reject all of a batch's remaining readings if any of them has a non-numeric value."""
    is_bad_value = is_invalid_number(col(VALUE))
    invalid_df = validated_df.filter(is_bad_value & col("reason").isNull())
    rejected_batches = stage(
        invalid_df.select("batch_id", lit(True).alias("voided")).distinct()
    )
    batch_reason = when(
        col("voided"), when(is_bad_value, "bad_value").otherwise("batch_voided")
    )
    joined_df = join_lookup(validated_df, rejected_batches, ["batch_id"], "left")
    return joined_df.withColumn("reason", coalesce("reason", batch_reason)).select(
        validated_df.columns
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with parsed values."""
    return with_parsed_values(
        validated_df.filter(col("reason").isNull()).drop("reason")
    )


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("reason").isNotNull())


def get_earliest_readings(validated_df: DataFrame) -> DataFrame:
    """Return the earliest accepted reading for each natural key."""
    return first_per_mostly_unique_key(
        filter_accepted(validated_df), NATURAL_KEY_BY_GROUP, ["sent_at", "reading_id"]
    )


def with_pending_fact_errors(pending_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each pending fact's row-level error. A null value is allowed."""
    reason = when(greatest(*map(isnull, FACT_KEY)), "missing_id")
    return pending_df.withColumn(
        "reason", reason.when(is_invalid_number(col(VALUE)), "bad_value")
    )


def find_invalid_pending_facts(validated_df: DataFrame, star: StarSchema) -> DataFrame:
    """Return the rows from ``with_pending_fact_errors`` with an error or an orphaned foreign key."""
    orphans = orphaned_ids(star, {PENDING_FACTS: validated_df}).select(
        col("row_id").alias(PENDING_FACTS.id), lit("unknown_id").alias("unknown")
    )
    missing_id_reason = when(col("reason") == "missing_id", col("reason"))
    joined_df = validated_df.join(orphans.distinct(), PENDING_FACTS.id, "left")
    reason = coalesce(missing_id_reason, "unknown", "reason")
    return filter_rejected(joined_df.withColumn("reason", reason).drop("unknown"))
