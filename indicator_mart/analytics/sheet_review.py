"""Data quality checks on delivered spreadsheets, run before or after a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    transform,
    when,
)

from indicator_mart.functions.text import (
    FOOTNOTE_MARKER_PATTERN,
    is_filled,
    is_footnote,
    is_missing,
    extract_markers,
    strip_markers,
    trim_label,
)
from indicator_mart.operators.files import identify_files
from indicator_mart.operators.keys import first_per_key
from indicator_mart.operators.screening import has_valid_names, with_parsed_values
from indicator_mart.operators.sheets import (
    Sheets,
    cell_at,
    group_cell,
    has_filled_cell,
    has_key_headers,
    indicator_cell,
    month_at,
    month_count,
    unpivot_months,
)
from indicator_mart.operators.skew import join_lookup
from indicator_mart.operators.star_joins import STORED_VALUE, with_stored_fact
from indicator_mart.schema import (
    FACT_ID,
    GROUP_NAME,
    GROUP_ID,
    DIM_GROUP,
    SERVICE_ACRONYM,
    VALUE,
)
from indicator_mart.settings import Catalog
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import with_staging_cleanup, stage


def audit_headers(files: DataFrame) -> DataFrame:
    """Report key header positions and month, duplicate and ignored counts per accepted file."""
    headers = F.filter(coalesce("header", array()), is_filled)
    n_distinct = size(array_distinct(headers))
    n_keys = isnotnull("group_column").cast("int") + isnotnull("indicator_column").cast(
        "int"
    )
    n_months = month_count()
    months = transform(
        "month_columns", lambda pos, offset: when(pos > 0, month_at(offset))
    )
    return files.filter("accepted").select(
        "file_id",
        "group_column",
        "indicator_column",
        n_months.alias("n_months"),
        array_max(months).alias("last_month"),
        (size(headers) - n_distinct).alias("n_repeated"),
        (n_distinct - n_keys - n_months).alias("n_ignored"),
        (has_key_headers() & (n_months > 0)).alias("usable"),
    )


def count_by_cleaning_step(sheets: Sheets) -> DataFrame:
    """Count the rows and cells left after each cleaning step, per file with both key headers."""
    is_blank = ~has_filled_cell()
    is_note = is_footnote(group_cell())
    is_missing_key = is_missing(trim_label(group_cell())) | indicator_cell().isNull()
    non_null_months = F.filter("month_columns", lambda pos: cell_at(pos).isNotNull())
    n_values = when(~is_note, size(non_null_months))
    counts = {
        "n_rows": count("*"),
        "n_blank": count_if(is_blank),
        "n_footnotes": count_if(is_note),
        "n_kept": count_if(~is_blank & ~is_note),
        "n_cells": F.sum(when(~is_blank & ~is_note, month_count())),
        "n_values": F.sum(n_values),
        "n_keyless": F.sum(when(is_missing_key, n_values)),
    }
    per_file = sheets.rows.groupBy("file_id").agg(
        *(n.alias(name) for name, n in counts.items())
    )
    files = sheets.files.filter(has_key_headers()).select("file_id")
    return files.join(per_file, "file_id", "left").fillna(0, list(counts))


def summarize_group_labels(sheets: Sheets, star: StarSchema) -> DataFrame:
    """Return each raw group label with its cleaned name, dimension id and occurrence counts."""
    labels = stage(
        sheets.rows.select("file_id", group_cell().alias("raw_label"))
        .filter(col("raw_label").isNotNull() & ~is_footnote(col("raw_label")))
        .groupBy("raw_label")
        .agg(count("*").alias("n_rows"), count_distinct("file_id").alias("n_files"))
        .withColumn(GROUP_NAME, nullif(strip_markers(col("raw_label")), lit("")))
    )
    return join_lookup(labels, star.lookup(DIM_GROUP), [GROUP_NAME], "left").select(
        "raw_label", GROUP_NAME, GROUP_ID, "n_rows", "n_files"
    )


def match_footnotes(sheets: Sheets) -> DataFrame:
    """Join each marker on a group label to the first matching footnote in the same file."""
    label = col("label")
    cells = stage(
        sheets.rows.select(
            "file_id", "source_row", trim_label(group_cell()).alias("label")
        ).filter(label.rlike(FOOTNOTE_MARKER_PATTERN))
    )
    footnotes = cells.filter(is_footnote(label)).select(
        "file_id",
        regexp_extract(label, FOOTNOTE_MARKER_PATTERN, 0).alias("marker"),
        col("source_row").alias("note_row"),
        trim_label(regexp_replace(label, f"^{FOOTNOTE_MARKER_PATTERN}", "")).alias(
            "note"
        ),
    )
    markers = (
        cells.filter(~is_footnote(label))
        .withColumn(GROUP_NAME, strip_markers(label))
        .withColumn("marker", explode(extract_markers(label)))
        .groupBy("file_id", GROUP_NAME, "marker")
        .agg(count("*").alias("n_rows"))
    )
    join_keys = ["file_id", "marker"]
    joined = join_lookup(
        markers, first_per_key(footnotes, join_keys, ["note_row"]), join_keys, "left"
    )
    return joined.select(*markers.columns, "note_row", "note")


def reconcile_sheets(sheets: Sheets, star: StarSchema) -> DataFrame:
    """Reconcile each file with the mart, counting unusable, absent, equal and different values."""
    return _reconcile_rows(sheets.rows, star)


@with_staging_cleanup
def _reconcile_rows(rows: DataFrame, star: StarSchema) -> DataFrame:
    values = stage(with_parsed_values(unpivot_months(rows)).drop("sent_at"))
    is_valid = has_valid_names() & col(VALUE).isNotNull()
    is_stored = is_valid & col(FACT_ID).isNotNull()
    abs_diff = F.abs(col(VALUE) - col(STORED_VALUE))
    is_equal = abs_diff.eqNullSafe(0)
    return (
        with_stored_fact(values, star)
        .groupBy("file_id")
        .agg(
            count("*").alias("n_values"),
            count_if(~is_valid).alias("n_unusable"),
            count_if(is_valid & ~is_stored).alias("n_absent"),
            count_if(is_stored & is_equal).alias("n_equal"),
            count_if(is_stored & ~is_equal).alias("n_different"),
            F.max(when(is_stored, abs_diff)).alias("max_difference"),
        )
    )


def find_duplicate_workbooks(workbooks: DataFrame, catalog: Catalog) -> DataFrame:
    """Find workbooks that are byte-identical to an earlier one for the same service and year.

    Contents are read once and compared by length and SHA-256, so they are never shuffled.
    """
    dedup_keys = [SERVICE_ACRONYM, "file_year", "n_bytes", "digest"]
    digests = stage(
        identify_files(workbooks, catalog)
        .filter("accepted")
        .withColumn("n_bytes", length("content").cast("long"))
        .withColumn("digest", sha2("content", 256))
        .select(*dedup_keys, "workbook_id", "sent_at")
    )
    originals = first_per_key(digests, dedup_keys, ["sent_at", "workbook_id"])
    originals = originals.toDF(*dedup_keys, "original_id", "first_sent_at")
    seconds_later = (col("sent_at") - col("first_sent_at")).cast("long")
    return (
        join_lookup(digests, originals, dedup_keys)
        .filter(col("workbook_id") != col("original_id"))
        .select(
            "workbook_id",
            "original_id",
            "n_bytes",
            seconds_later.alias("seconds_later"),
        )
    )
