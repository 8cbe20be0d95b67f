"""File-level copy-on-write for the fact table, so that small changes rewrite little data.

New files are first published together in a hidden folder, and then swapped in one by one.
An interrupted swap is completed when the mart is next opened. Old files are kept in ``_retired``.
"""

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, substring_index

from indicator_mart.mart.layout import (
    FILE_SORT_COLUMNS,
    FACT_PARTITION_COLUMNS,
    with_page_row_limit,
)
from indicator_mart.storage import (
    exists,
    make_folder,
    move,
    list_entry_names,
    make_unique_name,
    write_if_absent,
)

FILE_COLUMN = "file"


def relative_file_path() -> Column:
    """Return the path of a stored fact's file, relative to the table's folder."""
    return substring_index(
        "_metadata.file_path", "/", -len(FACT_PARTITION_COLUMNS) - 1
    ).alias(FILE_COLUMN)


def replace_files(
    folder: str, files: Sequence[str], rows: DataFrame, table: DataFrame
) -> None:
    """Replace each of the ``files`` of ``table`` with the ``rows`` whose ``FILE_COLUMN`` names it.

    Each file is written by its own task, so no task sorts more than one file's rows.
    """
    spark = rows.sparkSession
    partition_ids = spark.createDataFrame(
        pa.table({FILE_COLUMN: files, "task": range(len(files))})
    )
    assigned_rows = rows.drop(*FACT_PARTITION_COLUMNS).join(
        broadcast(partition_ids), FILE_COLUMN, "left"
    )
    repartitioned = assigned_rows.repartitionById(
        len(files), col("task").cast("int")
    ).drop("task")
    writer = repartitioned.sortWithinPartitions(
        FILE_COLUMN, *FILE_SORT_COLUMNS
    ).write.partitionBy(FILE_COLUMN)

    def write(temp_path: str) -> None:
        with_page_row_limit(table, writer).parquet(temp_path)
        for empty_file in set(files) - set(
            map(_decode_target_path, list_entry_names(spark, temp_path))
        ):
            make_folder(
                spark, f"{temp_path}/{FILE_COLUMN}={empty_file.replace('/', '%2F')}"
            )

    write_if_absent(spark, f"{folder}/_pending", write)
    commit_pending_files(spark, folder)


def commit_pending_files(spark: SparkSession, folder: str) -> None:
    """Swap in any pending files. Safe to interrupt and retry at any point."""
    pending_folder = f"{folder}/_pending"
    if not exists(spark, pending_folder):
        return
    for entry in list_entry_names(spark, pending_folder):
        old_path = _decode_target_path(entry)
        if exists(spark, f"{folder}/{old_path}"):
            move(spark, f"{folder}/{old_path}", f"{folder}/_retired/{old_path}")
        for file_name in list_entry_names(spark, f"{pending_folder}/{entry}"):
            new_path = (
                f"{old_path.rpartition('/')[0]}/{make_unique_name('part')}.parquet"
            )
            move(spark, f"{pending_folder}/{entry}/{file_name}", f"{folder}/{new_path}")
    move(spark, pending_folder, f"{folder}/_retired/{make_unique_name('swap')}")


def _decode_target_path(entry: str) -> str:
    return unquote(entry.removeprefix(f"{FILE_COLUMN}="))
