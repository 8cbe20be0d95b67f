"""Read-only analyses of incoming readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    last_day,
    least,
    lit,
    percentile,
    when,
)

from indicator_mart.functions.months import first_day
from indicator_mart.functions.numbers import is_invalid_number, parse_decimal_comma
from indicator_mart.operators.screening import (
    has_missing_key,
    filter_well_formed,
    with_parsed_values,
)
from indicator_mart.operators.sheets import Sheets, unpivot_months
from indicator_mart.operators.skew import join_lookup, aggregate_by_key
from indicator_mart.operators.star_joins import (
    STORED_VALUE,
    with_stored_fact,
    drop_null_values,
)
from indicator_mart.schema import (
    FACT_ID,
    FACT_KEY,
    MONTH,
    NATURAL_KEY,
    SERVICE_ACRONYM,
    VALUE,
)
from indicator_mart.settings import Catalog
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import with_staging_cleanup, stage


def propose_repairs(readings: DataFrame) -> DataFrame:
    """Return invalid numeric values, with a proposed fix where decimal-comma parsing succeeds.

    ``batch_repaired`` is true if the proposals would fix every invalid value in the batch.
    """
    invalid = stage(
        readings.filter(is_invalid_number(col(VALUE)))
        .select("reading_id", "batch_id", col(VALUE).alias("raw_value"))
        .distinct()
        .withColumn("repaired", parse_decimal_comma(col("raw_value")))
    )
    all_repaired = bool_and(col("repaired").isNotNull())
    batches = invalid.groupBy("batch_id").agg(all_repaired.alias("batch_repaired"))
    return join_lookup(invalid, batches, ["batch_id"]).select(
        *invalid.columns, "batch_repaired"
    )


@with_staging_cleanup
def dry_run(readings: DataFrame, catalog: Catalog, star: StarSchema) -> DataFrame:
    """Return well-formed readings with their ids and status: stored, insertable or needs_member."""
    status = (
        when(greatest(*map(isnull, FACT_KEY)), "needs_member")
        .when(col(FACT_ID).isNotNull(), "stored")
        .otherwise("insertable")
    )
    valid_readings = filter_well_formed(readings, catalog).select(
        "reading_id", *NATURAL_KEY, VALUE
    )
    resolved = with_stored_fact(stage(valid_readings.distinct()), star)
    return resolved.select(
        "reading_id", *FACT_KEY, VALUE, FACT_ID, status.alias("status")
    )


def find_conflicting_readings(readings: DataFrame, star: StarSchema) -> DataFrame:
    """Return readings whose numeric value differs from the stored fact with the same key."""
    incoming = col(VALUE)
    stored = col(STORED_VALUE)
    return (
        drop_null_values(with_parsed_values(with_stored_fact(readings, star)))
        .filter(col(FACT_ID).isNotNull() & ~incoming.eqNullSafe(stored))
        .withColumn("difference", incoming - stored)
        .select(
            "reading_id", FACT_ID, stored, incoming.alias("sent_valor"), "difference"
        )
    )


def summarize_daily_ingestion(readings: DataFrame) -> DataFrame:
    """Count readings and errors per send date and service. Expects deduplicated input."""
    return readings.groupBy(
        col("sent_at").cast("date").alias("sent_day"), SERVICE_ACRONYM
    ).agg(
        count("*").alias("n_readings"),
        count_if(has_missing_key()).alias("n_missing_keys"),
        count_if(col(VALUE).isNull()).alias("n_no_value"),
        count_if(is_invalid_number(col(VALUE))).alias("n_bad_values"),
        F.max("sent_at").alias("last_sent_at"),
    )


def compute_first_arrival_delays(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Summarize the days from month end to each key's first arrival, per service and month.

    Keys are pre-aggregated by arrival date, so the exact median needs only one entry per day.
    """
    month_start = first_day(col(MONTH))
    delay_days = datediff("arrived", last_day(month_start))
    is_late = col("arrived") >= add_months(month_start, 2)
    return (
        filter_well_formed(readings, catalog)
        .groupBy(*NATURAL_KEY)
        .agg(F.min("sent_at").cast("date").alias("arrived"))
        .groupBy(SERVICE_ACRONYM, MONTH, "arrived")
        .agg(count("*").alias("n"))
        .groupBy(SERVICE_ACRONYM, MONTH)
        .agg(
            F.sum("n").alias("n_keys"),
            F.min(delay_days).alias("min_days"),
            percentile(delay_days, 0.5, col("n")).alias("median_days"),
            F.max(delay_days).alias("max_days"),
            F.sum(when(is_late, col("n")).otherwise(0)).alias("n_late"),
        )
    )


def union_channels(sheets: Sheets, readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Union the well-formed values from sheets and readings into one long-format table.

    ``source_id`` and ``source_row`` are a sheet's file and row, or a reading's batch and id.
    """

    def normalize_channel(
        name: str, df: DataFrame, source_col: str, row_col: str
    ) -> DataFrame:
        return filter_well_formed(df, catalog).select(
            lit(name).alias("channel"),
            col(source_col).alias("source_id"),
            col(row_col).cast("long").alias("source_row"),
            "sent_at",
            *NATURAL_KEY,
            VALUE,
        )

    valid_readings = normalize_channel("reading", readings, "batch_id", "reading_id")
    ids = readings.select(col("reading_id").cast("long").alias("source_row"))
    return normalize_channel(
        "sheet", unpivot_months(sheets.rows), "file_id", "source_row"
    ).unionByName(
        aggregate_by_key(
            valid_readings, ["source_row"], lambda df: df.distinct(), keys_from=ids
        )
    )


def compute_channel_overlap(combined: DataFrame) -> DataFrame:
    """Count shared and conflicting keys per service and month in ``union_channels`` output."""
    from_sheet = col("channel") == "sheet"

    def summarize_keys(df: DataFrame) -> DataFrame:
        return df.groupBy(*NATURAL_KEY).agg(
            count_if(from_sheet).alias("in_sheets"),
            count_if(~from_sheet).alias("in_readings"),
            (F.min(VALUE) != F.max(VALUE)).alias("disputed"),
        )

    return (
        aggregate_by_key(combined, NATURAL_KEY, summarize_keys)
        .groupBy(SERVICE_ACRONYM, MONTH)
        .agg(
            F.sum("in_sheets").alias("n_sheet_values"),
            F.sum("in_readings").alias("n_readings"),
            count("*").alias("n_keys"),
            count_if(least("in_sheets", "in_readings") > 0).alias("n_shared_keys"),
            count_if("disputed").alias("n_disputed_keys"),
        )
    )
