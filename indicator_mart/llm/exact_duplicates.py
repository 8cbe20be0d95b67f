"""Skew-aware exact deduplication that handles very frequent texts (heavy hitters) separately.

Each task builds a Misra-Gries summary of its digests. The merged summaries contain every candidate
heavy hitter, and an exact count confirms them and selects the id to keep. That bounded table is
broadcast, so duplicates of frequent texts are resolved map-side. All other digests are shuffled,
and none of them accounts for more than ``1 / (counters + 1)`` of the rows.

Texts are equal if they differ only in their runs of ASCII whitespace; null equals empty. Among
duplicates, the row with the smallest id is kept, with null ids sorted last.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    struct,
    unhex,
)

from indicator_mart.operators.skew import get_shuffle_partitions
from indicator_mart.storage import stage

_COUNTERS_PER_PARTITION = 32
_SUMMARY_SCHEMA = pa.schema({"digest": pa.binary(), "count": pa.int64()})


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of ``text`` after collapsing each whitespace run to a single space."""
    normalized = regexp_replace(coalesce(text, lit("")), r"\s{2,}|[\t-\r]", " ")
    return unhex(sha2(normalized, 256))


def mark_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Exactly one row per group is marked ``kept``, even if that row is duplicated or all ids are null.
    """
    row_id = monotonically_increasing_id().alias("serial")
    hashed_docs = stage(
        docs.select("doc_id", text_digest(col("text")).alias("digest"), row_id)
    )
    joined = hashed_docs.join(
        broadcast(find_frequent_digests(hashed_docs, counters)), "digest", "left"
    )
    frequent_docs = _mark_frequent_duplicates(joined.filter(_is_frequent()))
    rank_window = _digest_window()
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    infrequent_docs = joined.filter(~_is_frequent()).withColumns(
        {
            "keep_id": F.min("doc_id").over(group_window),
            "group_size": count("*").over(group_window),
            "kept": row_number().over(rank_window) == 1,
        }
    )
    return frequent_docs.unionByName(infrequent_docs).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Keep one row of ``docs`` per distinct text. Duplicates of frequent texts are never shuffled."""
    hashed_docs = docs.select(
        "doc_id", text_digest(col("text")).alias("digest"), struct("*").alias("row")
    )
    joined = hashed_docs.join(
        broadcast(find_frequent_digests(hashed_docs, counters)), "digest", "left"
    )
    ranked = joined.filter(~_is_known_duplicate()).withColumn(
        "place", row_number().over(_digest_window())
    )
    return ranked.filter(col("place") == 1).select("row.*")


def find_frequent_digests(
    hashed_docs: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for at most ``counters`` duplicated digests.

    The result includes every duplicated digest that accounts for more than ``1 / (counters + 1)``
    of the rows. By default, that threshold is a small fraction of one shuffle partition.
    """
    counters = counters or _COUNTERS_PER_PARTITION * get_shuffle_partitions(hashed_docs)
    summaries = hashed_docs.select("digest").mapInArrow(
        partial(misra_gries, counters), "digest binary, count long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    candidates = (
        merged.orderBy(desc("count"), "digest").limit(counters).select("digest")
    )
    exact_counts = (
        hashed_docs.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return stage(exact_counts.filter(col("group_size") > 1))


def misra_gries(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``counters`` digests, each undercounted by at most rows / (``counters`` + 1)."""
    summary = _SUMMARY_SCHEMA.empty_table()
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=_SUMMARY_SCHEMA
        )
        grouped = pa.concat_tables([summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")])
        counts = totals["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], counts], schema=_SUMMARY_SCHEMA)
        summary = summary.filter(pc.greater(summary["count"], 0))
    yield from summary.to_batches()


def _mark_frequent_duplicates(frequent_docs: DataFrame) -> DataFrame:
    """Mark one row per frequent digest as ``kept``, breaking ties on the staged ``serial``."""
    canonical_rows = (
        frequent_docs.filter(~_is_known_duplicate())
        .groupBy("digest")
        .agg(F.min("serial").alias("winner"))
    )
    joined = frequent_docs.join(broadcast(canonical_rows), "digest")
    return joined.withColumn("kept", col("serial") == col("winner")).drop("winner")


def _is_frequent() -> Column:
    return col("group_size").isNotNull()


def _is_known_duplicate() -> Column:
    return _is_frequent() & ~col("doc_id").eqNullSafe(col("keep_id"))


def _digest_window():
    return Window.partitionBy("digest").orderBy(asc_nulls_last("doc_id"))
