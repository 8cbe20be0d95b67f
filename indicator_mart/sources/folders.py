"""List drop folders into a workbook table, and restore drop folders from such a table.

Listing runs on the executors. Spark's ``binaryFile`` source would hold the whole listing on the
driver, and it skips empty files and names starting with ``_``, which a load must account for.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    sha2,
    substring_index,
    url_encode,
    when,
)

from indicator_mart.operators.files import filter_spreadsheets
from indicator_mart.operators.skew import repartition_across_cores, repartition_if_small
from indicator_mart.schema import WORKBOOKS
from indicator_mart.sources import filesystem
from indicator_mart.storage import qualify_path, stage, write_if_absent

# Cannot collide with a restored folder name, because those are URL-encoded.
_MANIFEST_NAME = "@manifest"
_MANIFEST_COLUMNS = [name for name in WORKBOOKS.columns if name != "content"] + [
    "location"
]


def create_locations_df(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Build the input DataFrame for ``find_workbooks`` from folder or file paths."""
    paths = [paths] if isinstance(paths, str) else paths
    return spark.createDataFrame(
        [(qualify_path(spark, path),) for path in paths], "location string"
    )


def find_workbooks(
    locations: DataFrame, manifest: DataFrame | None = None
) -> DataFrame:
    """Return a staged listing of spreadsheets, each with its ``location``.

    ``locations`` has a single column of paths. A missing or empty folder produces no rows. Files
    are ordered by modification time and then by path. Copying files loses their timestamps and
    original paths, so a ``manifest`` may supply that metadata for each ``location`` instead; files
    missing from the manifest get a null ``workbook_id``.
    """
    listing = (
        repartition_across_cores(locations.toDF("location"), "location")
        .mapInArrow(
            filesystem.list_file_batches, "location string, modified_at timestamp_ntz"
        )
        .dropDuplicates(["location"])
    )
    file_metadata = {
        "folder": _get_parent_path(col("location")),
        "file_name": substring_index("location", "/", -1),
        "sent_at": col("modified_at"),
    }
    if manifest is None:
        files = assign_workbook_ids(listing.withColumns(file_metadata))
    else:
        joined = listing.join(manifest, "location", "left")
        files = joined.withColumns(
            {name: coalesce(name, file_metadata[name]) for name in file_metadata}
        )
    return stage(filter_spreadsheets(files).select(_MANIFEST_COLUMNS))


def get_manifest_folders(manifest: DataFrame) -> DataFrame:
    """Return the distinct folders of a manifest's spreadsheets, as input for ``find_workbooks``."""
    return (
        filter_spreadsheets(manifest)
        .select(_get_parent_path(col("location")))
        .distinct()
    )


def assign_workbook_ids(files: DataFrame) -> DataFrame:
    """Add a ``workbook_id`` that increases in path order. Stage the result before reusing it."""
    sorted_files = files.orderBy("folder", "file_name")
    return sorted_files.withColumn("workbook_id", monotonically_increasing_id())


def restore_folders(workbooks: DataFrame, root: str) -> DataFrame:
    """Restore a workbook archive table to drop folders under the new folder ``root``.

    Returns the manifest. Names that are not safe relative paths are replaced with their hash.
    """
    spark = workbooks.sparkSession

    def with_location(folder: str, files: DataFrame) -> DataFrame:
        parts = _sanitize_path(url_encode("folder")), _sanitize_path(col("file_name"))
        location = concat_ws("/", lit(qualify_path(spark, folder)), *parts)
        return files.withColumn("location", location)

    def write(folder: str) -> None:
        files = repartition_if_small(
            with_location(folder, workbooks.select(WORKBOOKS.columns)), "workbook_id"
        )
        written = files.mapInArrow(
            filesystem.write_file_batches, files.drop("content").schema
        )
        written.drop("location").write.parquet(f"{folder}/{_MANIFEST_NAME}")

    write_if_absent(spark, root, write)
    manifest = spark.read.schema(WORKBOOKS.schema).parquet(f"{root}/{_MANIFEST_NAME}")
    return with_location(root, manifest).select(_MANIFEST_COLUMNS)


def _get_parent_path(location: Column) -> Column:
    return regexp_extract(location, "(?s)(.*)/", 1)


def _sanitize_path(name: Column) -> Column:
    is_unsafe = name.rlike(r"(^|/)\.{0,2}(/|\z)|\x00") | (octet_length(name) > 255)
    extension = regexp_extract(name, r"^[^/]*(\.ods)\z", 1)
    return when(is_unsafe, concat(sha2(name, 256), extension)).otherwise(name)
