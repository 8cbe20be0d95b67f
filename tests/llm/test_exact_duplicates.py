from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from indicator_mart.llm import jobs, jobs_sql
from indicator_mart.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_frequent_digests,
    mark_exact_duplicates,
    misra_gries,
    text_digest,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import assert_same_columns, make_documents_df, generate_text

LONG_TEXT = generate_text("long", 300_000)
EDGE_CASE_ROWS = [
    *[(5, "a \t\r\n b"), (3, "a\x0bb"), (3, "a\x0bb"), (None, "a b")],
    *[(6, " a b"), (7, "A b"), (8, "a\xa0b")],
    *[(10, None), (9, "")],
    *[(None, "no id"), (None, "no id")],
    *[(11, LONG_TEXT), (12, LONG_TEXT.replace(" ", "\n")), (13, LONG_TEXT + "!")],
]


def test_duplicate_groups_match_sql_on_sample_data(spark, sample_dir):
    result = jobs.find_exact_duplicate_groups(spark, sample_dir)
    assert assert_matches_sql(result, jobs_sql.EXACT_DUPLICATE_GROUPS, sample_dir) > 0


@pytest.mark.parametrize("counters", [1, 100])
def test_deduplicates_edge_cases_regardless_of_sketch_size(spark, counters):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    marked = mark_exact_duplicates(docs, counters)
    assert collect_sorted_rows(marked.drop("text_sha256")) == [
        *[(None, None, 2, False), (None, None, 2, True), (None, 3, 4, False)],
        *[(3, 3, 4, False), (3, 3, 4, True), (5, 3, 4, False)],
        *[(6, 6, 1, True), (7, 7, 1, True), (8, 8, 1, True)],
        *[(9, 9, 2, True), (10, 9, 2, False)],
        *[(11, 11, 2, True), (12, 11, 2, False), (13, 13, 1, True)],
    ]
    assert marked.filter("doc_id = 5").first().text_sha256 == sha256(b"a b").hexdigest()
    deduplicated = drop_exact_duplicates(docs, counters)
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        None,
        3,
        6,
        7,
        8,
        9,
        11,
        13,
    ]
    assert_same_columns(deduplicated, docs)


def test_heavy_hitter_count_is_exact(spark):
    text = when(col("id") % 3 == 1, "hot").otherwise(col("id").cast("string"))
    digests = spark.range(0, 30_000, 1, 5).select(
        col("id").alias("doc_id"), text_digest(text).alias("digest")
    )
    assert collect_sorted_rows(
        find_frequent_digests(digests, 4), "keep_id", "group_size"
    ) == [(1, 10_000)]


def test_duplicates_of_retained_row_span_multiple_partitions(spark):
    doc_id = when(col("id") % 3 == 1, 1).otherwise(col("id"))
    docs = (
        spark.range(0, 30_000, 1, 5)
        .select(doc_id, doc_id.cast("string"))
        .toDF("doc_id", "text")
    )
    marked = mark_exact_duplicates(docs, 4).withColumn("task", spark_partition_id())
    duplicates = marked.filter("keep_id = 1").collect()
    assert Counter(row.kept for row in duplicates) == {True: 1, False: 9_999}
    assert len({row.task for row in duplicates}) > 1


def test_misra_gries_respects_size_and_error_bounds():
    rng = Random(1)
    stream = [b"%d" % int(rng.paretovariate(0.5)) for _ in range(5000)]
    batches = pa.table({"digest": stream}).to_batches(max_chunksize=70)
    summary = pa.Table.from_batches(misra_gries(9, batches))
    estimates = Counter(dict(zip(*summary.to_pydict().values())))
    assert len(estimates) <= 9
    assert all(
        0 <= n - estimates[digest] <= 500 for digest, n in Counter(stream).items()
    )
