"""Exports for external tools, partitioned by service and year.

An export is always written to the given path. A rerun replaces it with a complete new export and
keeps the previous one as a backup next to that path.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from indicator_mart.functions.months import month_number_to_year
from indicator_mart.operators.star_joins import (
    MONTH_NO,
    with_month_number,
    with_natural_keys,
)
from indicator_mart.schema import (
    DIMENSIONS,
    FACT_ID,
    MONTH_START_DATE,
    GROUP_NAME,
    DIM_GROUP,
    INDICATOR_NAME,
    DIM_INDICATOR,
    MART_TABLES,
    MONTH,
    SERIES_KEY,
    SERVICE_ACRONYM,
    SERVICE_NAME,
    DIM_SERVICE,
    VALUE,
    VALUE_TYPE,
)
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import overwrite_with_backup

FLAT_COLUMNS = (
    FACT_ID,
    MONTH,
    MONTH_START_DATE,
    GROUP_NAME,
    SERVICE_ACRONYM,
    SERVICE_NAME,
    INDICATOR_NAME,
    VALUE,
)
MONTH_COLUMNS = tuple(f"m{month:02d}" for month in range(1, 13))

# Multiline CSV files are not splittable, so cap the number of rows per file.
MAX_ROWS_PER_FILE = 1_000_000

_FIELDS = {field.name: field for table in MART_TABLES for field in table.schema}
_FLAT_SCHEMA = StructType([_FIELDS[name] for name in FLAT_COLUMNS])
_YEARLY_SCHEMA = StructType(
    [
        _FIELDS[SERVICE_ACRONYM],
        StructField("file_year", IntegerType()),
        _FIELDS[GROUP_NAME],
        _FIELDS[INDICATOR_NAME],
        *(StructField(name, VALUE_TYPE) for name in MONTH_COLUMNS),
    ]
)
_CSV = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def denormalize_facts(star: StarSchema) -> DataFrame:
    """Join the facts to every dimension, replacing foreign keys with dimension attributes."""
    facts = star.facts
    for dimension in DIMENSIONS:
        facts = facts.join(star.lookup(dimension, *dimension.columns[1:]), dimension.id)
    return facts.select(*FLAT_COLUMNS)


def write_flat_export(star: StarSchema, root: str) -> None:
    """Write the output of ``denormalize_facts`` as CSV."""
    writer = _create_partitioned_writer(
        denormalize_facts(star), F.year(MONTH_START_DATE)
    ).options(**_CSV)
    overwrite_with_backup(star.spark, root, writer.csv)


def read_flat_export(spark: SparkSession, root: str) -> DataFrame:
    """Read the flat CSV export, restoring the exact values it had in the mart."""
    reader = spark.read.schema(_FLAT_SCHEMA).options(
        **_CSV, multiLine=True, mode="FAILFAST"
    )
    df = reader.option("recursiveFileLookup", True).csv(root)
    # Names are never null, so an empty CSV field represents an empty string.
    return df.fillna(
        "", [field.name for field in _FLAT_SCHEMA if field.dataType == StringType()]
    )


def pivot_yearly_sheets(star: StarSchema) -> DataFrame:
    """Pivot the facts to the source layout: one row per series and year, one column per month."""
    month = col(MONTH_NO)
    month_aggs = (
        F.max(when(month % 12 == offset, col(VALUE))).alias(name)
        for offset, name in enumerate(MONTH_COLUMNS)
    )
    facts = with_month_number(star.facts, star)
    pivoted = facts.groupBy(
        *SERIES_KEY, month_number_to_year(month).alias("file_year")
    ).agg(*month_aggs)
    return with_natural_keys(
        pivoted, star, DIM_GROUP, DIM_SERVICE, DIM_INDICATOR
    ).select(SERVICE_ACRONYM, "file_year", GROUP_NAME, INDICATOR_NAME, *MONTH_COLUMNS)


def write_yearly_sheets(star: StarSchema, root: str) -> None:
    """Write the output of ``pivot_yearly_sheets`` as Parquet."""
    writer = _create_partitioned_writer(pivot_yearly_sheets(star), col("file_year"))
    overwrite_with_backup(star.spark, root, writer.parquet)


def read_yearly_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Read the yearly sheets export."""
    reader = spark.read.schema(_YEARLY_SCHEMA).option("recursiveFileLookup", True)
    return reader.parquet(root)


def _create_partitioned_writer(df: DataFrame, year: Column) -> DataFrameWriter:
    """Return a writer partitioned by service and year.

    The partition columns are copies, so each file keeps all data columns. The rebalance hint sends
    a small partition to one task and splits a large one across several.
    """
    partition_columns = {"service": col(SERVICE_ACRONYM), "year": year}
    writer = (
        df.withColumns(partition_columns)
        .hint("rebalance", *partition_columns)
        .write.partitionBy(*partition_columns)
    )
    return writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
