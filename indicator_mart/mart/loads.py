"""Load pipelines: validate the input, deduplicate by key, insert new rows and write audit tables.

The first value for each key is kept, both within and across loads, so loading a corrected file does
not update existing values. Use ``mart.maintenance.apply_corrections`` to apply corrections.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    zeroifnull,
)

from indicator_mart.functions.months import quarter_label
from indicator_mart.mart.audit import AuditLog
from indicator_mart.mart.inserts import CommitPolicy, insert_facts, insert_values
from indicator_mart.mart.store import Mart
from indicator_mart.operators.files import FILE_NAME
from indicator_mart.operators.keys import first_per_mostly_unique_key, union_all
from indicator_mart.operators.screening import (
    filter_accepted,
    find_invalid_pending_facts,
    get_earliest_readings,
    filter_rejected,
    reject_invalid_batches,
    with_pending_fact_errors,
    with_reading_errors,
)
from indicator_mart.operators.sheet_screening import (
    ValidatedSheets,
    is_fatal,
    validate_sheets,
)
from indicator_mart.operators.sheets import Sheets, sheets_from_exports
from indicator_mart.operators.skew import join_lookup, repartition_if_few_files
from indicator_mart.operators.star_joins import with_stored_fact
from indicator_mart.schema import (
    FACT_ID,
    FACT_KEY,
    FACT_TABLE,
    DIM_GROUP,
    DIM_INDICATOR,
    DIM_MONTH,
    NATURAL_KEY,
    NATURAL_KEY_BY_GROUP,
    VALUE,
)
from indicator_mart.session import run_concurrently
from indicator_mart.settings import DEFAULT_CATALOG, Catalog
from indicator_mart.sources.folders import find_workbooks, create_locations_df
from indicator_mart.sources.tables import StarSchema
from indicator_mart.sources.workbooks import decode_sheets
from indicator_mart.storage import stage, temporary_stages

Locations = str | Iterable[str] | DataFrame

_TABLE_SIZES = {
    "n_facts": FACT_TABLE,
    "n_months": DIM_MONTH,
    "n_groups": DIM_GROUP,
    "n_indicators": DIM_INDICATOR,
}
_RUN_COUNTS = ("n_files", "n_submitted", "n_inserted", *_TABLE_SIZES)


@dataclass(frozen=True)
class LoadResult:
    """A load's run ID, its ``inserted`` facts as stored in the mart, and its audit tables."""

    run_id: str
    inserted: DataFrame
    report: DataFrame
    rejects: DataFrame


def load_folders(
    mart: Mart,
    locations: Locations,
    catalog: Catalog = DEFAULT_CATALOG,
    *,
    manifest: DataFrame | None = None,
    pattern: str = FILE_NAME,
    strict: bool = False,
) -> LoadResult:
    """Load the yearly spreadsheets from the folders or files in ``locations``.

    ``locations`` can be one or more paths, or a single-column DataFrame. See ``find_workbooks`` for
    ``manifest``, ``identify_files`` for ``pattern`` and ``load_sheets`` for the other arguments.
    """
    if not isinstance(locations, DataFrame):
        locations = create_locations_df(mart.spark, locations)
    with temporary_stages(mart.spark):
        sheets = decode_sheets(find_workbooks(locations, manifest), catalog, pattern)
        return load_sheets(mart, sheets, catalog, strict=strict)


def build_report(
    spark: SparkSession,
    name: str,
    location: str,
    folders: Locations,
    catalog: Catalog = DEFAULT_CATALOG,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Set up the mart, load the folders into it and read its published report."""
    mart = Mart.open(spark, name, location)
    load_folders(mart, folders, catalog, manifest=manifest)
    return mart.report()


def load_sheets(
    mart: Mart,
    sheets: Sheets,
    catalog: Catalog,
    *,
    strict: bool = False,
    log: AuditLog | None = None,
) -> LoadResult:
    """Load decoded or exported sheets and report a status and counts for each file.

    An invalid file is rejected in full while the others still load. In ``strict`` mode it also
    stops processing of its folder and is recorded in the ``stopped_folders`` audit table.
    Facts from all files are written in a single commit.
    """
    log = log or AuditLog(mart)
    with mart.changing():
        validated = validate_sheets(sheets, catalog, mart, strict)
        rejects, insert_result = run_concurrently(
            mart.spark,
            lambda: log.record("rejected_values", filter_rejected(validated.values)),
            lambda: insert_values(log, _deduplicate_sheet_values(validated), catalog),
        )
        if strict:
            log.record("stopped_folders", validated.files.filter(is_fatal()))
        report = _with_inserted_counts(validated.files, insert_result.rows, "file_id")
        return LoadResult(
            log.run_id, insert_result.stored, log.record("files", report), rejects
        )


def preview_sheet_load(star: StarSchema, sheets: Sheets, catalog: Catalog) -> DataFrame:
    """Perform a dry run of ``load_sheets`` and return the report it would write."""
    validated = validate_sheets(sheets, catalog, star)
    new_values = with_stored_fact(_deduplicate_sheet_values(validated), star).filter(
        col(FACT_ID).isNull()
    )
    return _with_inserted_counts(validated.files, new_values, "file_id")


def load_exports_by_quarter(
    mart: Mart, sheet_files: DataFrame, sheet_rows: DataFrame, catalog: Catalog
) -> DataFrame:
    """Backfill text exports by replaying a quarterly schedule, and return the run log.

    Each run processes all files sent by the end of its quarter, writes its own file report and
    rejects, and inserts the rows still missing from the mart.
    """
    sent_quarter = quarter_label(col("sent_at"))
    run_log_schema = ", ".join(
        ["run_quarter string", *(f"{name} long" for name in _RUN_COUNTS)]
    )
    run_summaries = []
    for (run_quarter,) in sorted(sheet_files.select(sent_quarter).distinct().collect()):
        log = AuditLog(mart)
        with temporary_stages(mart.spark):
            sheets = sheets_from_exports(
                sheet_files.filter(sent_quarter <= run_quarter), sheet_rows, catalog
            )
            report = load_sheets(mart, sheets, catalog, log=log).report
        run_summaries.append(
            log.record("runs", _summarize_run(mart, run_quarter, report))
        )
    return union_all(run_summaries or [mart.spark.createDataFrame([], run_log_schema)])


def load_reading_batches(
    mart: Mart,
    readings: DataFrame,
    catalog: Catalog,
    commit_policy: CommitPolicy = CommitPolicy(),
) -> LoadResult:
    """Load unpivoted readings and report the rejected and inserted row counts for each batch."""
    log = AuditLog(mart)
    with mart.changing():
        readings = repartition_if_few_files(readings, "reading_id")
        row_validated = stage(with_reading_errors(readings, catalog, mart))
        batch_validated = reject_invalid_batches(row_validated)
        values = get_earliest_readings(batch_validated).select(
            *NATURAL_KEY, VALUE, "batch_id"
        )
        rejects, insert_result = run_concurrently(
            mart.spark,
            lambda: log.record(
                "rejected_readings", filter_rejected(batch_validated).distinct()
            ),
            lambda: insert_values(log, stage(values), catalog, commit_policy),
        )
        rejection_stats = rejects.groupBy("batch_id").agg(
            bool_or(col("reason") == "bad_value").alias("voided"),
            count("*").alias("n_rejected"),
        )
        batches = (
            row_validated.select("batch_id")
            .distinct()
            .join(rejection_stats, "batch_id", "left")
        )
        batches = batches.fillna({"voided": False, "n_rejected": 0})
        report = log.record(
            "batches", _with_inserted_counts(batches, insert_result.rows, "batch_id")
        )
        return LoadResult(log.run_id, insert_result.stored, report, rejects)


def load_submissions(mart: Mart, pending_facts: DataFrame) -> LoadResult:
    """Insert facts that already have IDs. Any constraint violation rejects the whole submission.

    The report lists the rejection reasons and the submitted and inserted row counts per submission.
    """
    log = AuditLog(mart)
    with mart.changing():
        validated = stage(
            with_pending_fact_errors(
                repartition_if_few_files(pending_facts, "entry_id")
            )
        )
        rejects = log.record(
            "rejected_entries", find_invalid_pending_facts(validated, mart)
        )
        rejected_submissions = rejects.groupBy("submission_id").agg(
            sort_array(collect_set("reason")).alias("refused_for")
        )
        valid_entries = join_lookup(
            validated,
            rejected_submissions.drop("refused_for"),
            ["submission_id"],
            "left_anti",
        )
        deduplicated = first_per_mostly_unique_key(
            filter_accepted(valid_entries), FACT_KEY, ["entry_id"]
        )
        insert_result = insert_facts(log, stage(deduplicated))
        submitted_counts = validated.groupBy("submission_id").agg(
            count("*").alias("n_submitted")
        )
        submissions = submitted_counts.join(
            rejected_submissions, "submission_id", "left"
        )
        report = _with_inserted_counts(submissions, insert_result.rows, "submission_id")
        return LoadResult(
            log.run_id, insert_result.stored, log.record("submissions", report), rejects
        )


def _deduplicate_sheet_values(validated: ValidatedSheets) -> DataFrame:
    sort_columns = ["sent_at", "file_id", "source_row"]
    deduplicated = first_per_mostly_unique_key(
        filter_accepted(validated.values), NATURAL_KEY_BY_GROUP, sort_columns
    )
    return stage(deduplicated.select(*NATURAL_KEY, VALUE, "file_id"))


def _with_inserted_counts(
    report: DataFrame, inserted: DataFrame, join_key: str
) -> DataFrame:
    counts = inserted.groupBy(join_key).agg(count("*").alias("n_inserted"))
    return report.join(counts, join_key, "left").fillna(0, ["n_inserted"])


def _summarize_run(mart: Mart, run_quarter: str, report: DataFrame) -> DataFrame:
    def count_rows(df: DataFrame) -> Column:
        return df.agg(count("*")).scalar()

    return report.agg(
        count_if(col("status") != "bad_name").alias("n_files"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("n_submitted", "n_inserted")
        ),
    ).select(
        lit(run_quarter).alias("run_quarter"),
        "*",
        *(
            count_rows(mart.read(table)).alias(name)
            for name, table in _TABLE_SIZES.items()
        ),
    )
