"""Select input files for loading based on their file names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, when

from indicator_mart.functions.services import is_in_catalog, preamble_rows, service_name
from indicator_mart.functions.text import ascii_upper
from indicator_mart.schema import SERVICE_ACRONYM, SERVICE_NAME
from indicator_mart.settings import Catalog

EXTENSION = ".ods"

# A case-insensitive service acronym followed by a four-digit year.
FILE_NAME = r"^([A-Za-z]+)([0-9]{4})\.ods\z"


def filter_spreadsheets(files: DataFrame) -> DataFrame:
    """Return each folder's top-level spreadsheets. Subfolders hold archives and are ignored."""
    file_name = col("file_name")
    return files.filter(file_name.endswith(EXTENSION) & ~file_name.contains("/"))


def identify_files(
    files: DataFrame, catalog: Catalog, pattern: str = FILE_NAME
) -> DataFrame:
    """Return the spreadsheets in ``files`` with metadata parsed from their file names only.

    A file is ``accepted`` if ``pattern`` extracts a catalog acronym and a year from its name. The
    service's catalog columns and ``file_year`` are populated for accepted files and null otherwise.
    """
    acronym = ascii_upper(regexp_extract("file_name", pattern, 1))
    year = regexp_extract("file_name", pattern, 2).try_cast("int")
    service = col(SERVICE_ACRONYM)
    return (
        filter_spreadsheets(files)
        .withColumn(SERVICE_ACRONYM, when(is_in_catalog(acronym, catalog), acronym))
        .select(
            *files.columns,
            service.isNotNull().alias("accepted"),
            service,
            when(service.isNotNull(), year).alias("file_year"),
            service_name(service, catalog).alias(SERVICE_NAME),
            preamble_rows(service, catalog).alias("skiprows"),
        )
    )
