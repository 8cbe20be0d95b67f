"""Revision history of each reported value, as SCD Type 2 versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    when,
)

from indicator_mart.operators.screening import filter_well_formed
from indicator_mart.operators.skew import (
    repartition_by_key,
    salt_buckets_per_key,
    with_range_buckets,
)
from indicator_mart.schema import NATURAL_KEY, VALUE
from indicator_mart.settings import Catalog

_ORDER_COLUMNS = ("sent_at", "reading_id")
_OUTPUT_COLUMNS = (
    *NATURAL_KEY,
    "version_no",
    VALUE,
    "valid_from",
    "valid_to",
    "n_readings",
)


def build_revision_history(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per key and run of consecutive equal values, with its validity interval.

    Hot keys are split into chunks of consecutive readings, which are versioned in parallel and
    then merged. All other keys need a single shuffle.
    """
    valid_rows = filter_well_formed(readings, catalog).select(
        *NATURAL_KEY, *_ORDER_COLUMNS, VALUE
    )
    n_buckets = salt_buckets_per_key(readings, NATURAL_KEY)
    unskewed_rows = (
        valid_rows if n_buckets is None else valid_rows.filter(n_buckets == 1)
    )
    unskewed_rows = repartition_by_key(unskewed_rows, *NATURAL_KEY).distinct()
    history = _versions(unskewed_rows, NATURAL_KEY).select(*_OUTPUT_COLUMNS)
    if n_buckets is None:
        return history
    skewed_rows = valid_rows.filter(n_buckets > 1).distinct()
    chunks = with_range_buckets(skewed_rows, [*NATURAL_KEY, *_ORDER_COLUMNS], "chunk")
    return history.unionByName(
        _merge_chunk_versions(_versions(chunks, [*NATURAL_KEY, "chunk"]))
    )


def _versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*_ORDER_COLUMNS)
    starts_version = ~col(VALUE).eqNullSafe(lag(VALUE).over(window))
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*keys).orderBy("version_no")
    )
    return (
        df.withColumn("starts_version", starts_version)
        .withColumn("version_no", count_if("starts_version").over(window).cast("int"))
        .groupBy(*keys, "version_no", VALUE)
        .agg(F.min("sent_at").alias("valid_from"), count("*").alias("n_readings"))
        .withColumn("valid_to", next_valid_from)
    )


def _merge_chunk_versions(versions: DataFrame) -> DataFrame:
    """Renumber per-chunk versions across each key, merging those that span chunk boundaries."""
    chunk_bounds = versions.groupBy(*NATURAL_KEY, "chunk").agg(
        F.max("version_no").alias("n_versions"),
        min_by(VALUE, "version_no").alias("opening"),
        max_by(VALUE, "version_no").alias("closing"),
        F.min("valid_from").alias("opens_at"),
    )
    window = Window.partitionBy(*NATURAL_KEY).orderBy("chunk")
    is_continuation = col("opening").eqNullSafe(lag("closing").over(window))
    n_new_versions = col("n_versions") - col("continues").cast("int")
    chunk_offsets = chunk_bounds.withColumn("continues", is_continuation).select(
        *NATURAL_KEY,
        "chunk",
        (F.sum(n_new_versions).over(window) - col("n_versions"))
        .cast("int")
        .alias("n_before"),
        lead(when(~col("continues"), col("opens_at"))).over(window).alias("closes_at"),
    )
    return (
        versions.join(chunk_offsets, [*NATURAL_KEY, "chunk"])
        .withColumn("version_no", col("n_before") + col("version_no"))
        .groupBy(*NATURAL_KEY, "version_no", VALUE)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max(coalesce("valid_to", "closes_at")).alias("valid_to"),
            F.sum("n_readings").alias("n_readings"),
        )
    )
