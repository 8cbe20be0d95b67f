"""Streaming jobs that process incoming spreadsheets and sheet rows."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    regexp_extract,
    substring_index,
)

from indicator_mart.mart.audit import AuditLog
from indicator_mart.mart.loads import load_sheets
from indicator_mart.mart.store import Mart
from indicator_mart.operators.files import EXTENSION, identify_files
from indicator_mart.operators.sheets import (
    get_data_rows,
    find_header_candidates,
    unpivot_months,
    with_headers,
)
from indicator_mart.operators.skew import join_lookup
from indicator_mart.session import run_concurrently
from indicator_mart.settings import Catalog
from indicator_mart.sources.folders import assign_workbook_ids
from indicator_mart.sources.workbooks import decode_sheets
from indicator_mart.storage import stage
from indicator_mart.streaming.job import (
    StreamJob,
    append_micro_batch,
    create_file_stream_reader,
    read_previous_micro_batches,
    deduplicate_stream,
    read_micro_batches,
)


def watch_drop_folders(spark: SparkSession, folder_glob: str) -> DataFrame:
    """Return a stream of the spreadsheets added to a folder, or to any folder matching a glob.

    Files must be moved in atomically, and each path is read once. Spark skips empty files.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = (
        create_file_stream_reader(spark, schema)
        .format("binaryFile")
        .load(f"{folder_glob}/*{EXTENSION}")
    )
    modified_at_utc = convert_timezone(
        None, lit("UTC"), col("modificationTime").cast("timestamp_ntz")
    )
    return files.select(
        regexp_extract("path", "(.*)/", 1).alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        modified_at_utc.alias("sent_at"),
        "content",
    )


def create_workbook_load_job(
    workbooks: DataFrame, folder: str, mart: Mart, catalog: Catalog
) -> StreamJob:
    """Create a job that loads workbooks into the mart. Retried micro-batches do not duplicate facts."""
    stream_id = f"stream_{sha256(folder.encode()).hexdigest()[:12]}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if "workbook_id" not in batch_df.columns:
            batch_df = stage(assign_workbook_ids(batch_df))
        audit_log = AuditLog(mart, f"{stream_id}_{batch_id:06d}")
        load_sheets(mart, decode_sheets(batch_df, catalog), catalog, log=audit_log)

    return StreamJob(workbooks, folder, process_batch, lambda: mart.facts)


def create_unpivot_job(
    rows: DataFrame, folder: str, files: DataFrame, catalog: Catalog
) -> StreamJob:
    """Create a job that cleans and unpivots each sheet row as soon as its header is available.

    Rows may arrive out of order. A stream-stream join would send all of a file's rows to one task,
    so headers are stored in one table and rows still missing a header are buffered in another.
    Each buffered row is written once and read back by the micro-batch that contains its header.
    """
    spark = rows.sparkSession
    accepted_files = identify_files(files, catalog).filter("accepted")
    layouts_path, buffer_path, output_path = (
        f"{folder}/{name}" for name in ("layouts", "waiting", "output")
    )

    def filter_by_file_id(
        rows: DataFrame, files: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return join_lookup(rows, files.select("file_id"), ["file_id"], how)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_layouts = stage(
            with_headers(accepted_files, find_header_candidates(batch_df, catalog))
        )
        all_layouts = read_previous_micro_batches(
            new_layouts, layouts_path, batch_id
        ).unionByName(new_layouts)
        min_file_id, max_file_id = new_layouts.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        buffered_rows = read_previous_micro_batches(batch_df, buffer_path, batch_id)
        matched_rows = get_data_rows(
            buffered_rows.filter(col("file_id").between(min_file_id, max_file_id)),
            new_layouts,
        )
        unpivoted_rows = unpivot_months(
            get_data_rows(batch_df, all_layouts).unionByName(matched_rows)
        ).drop("sent_at")
        unmatched_rows = filter_by_file_id(
            filter_by_file_id(batch_df, accepted_files), all_layouts, "left_anti"
        )
        run_concurrently(
            spark,
            lambda: append_micro_batch(new_layouts, layouts_path, batch_id),
            lambda: append_micro_batch(unpivoted_rows, output_path, batch_id),
            lambda: append_micro_batch(
                unmatched_rows.sortWithinPartitions("file_id"), buffer_path, batch_id
            ),
        )

    deduplicated = deduplicate_stream(rows, rows.columns)
    return StreamJob(
        deduplicated,
        folder,
        process_batch,
        lambda: read_micro_batches(spark, output_path),
        "update",
    )
