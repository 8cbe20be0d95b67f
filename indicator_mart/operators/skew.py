"""Skew-aware joins, aggregation and partitioning."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from indicator_mart.storage import stage

# Keys with fewer rows than this are not worth salting.
MIN_ROWS_TO_SPLIT = 5_000

# Write small inputs in parallel without producing thousands of small files.
MIN_PARTITIONS = 8
BYTES_PER_PARTITION = 128 << 20

# Sorting or grouping rows can take up to 100x their on-disk size in memory.
STORED_BYTES_PER_TASK = 4 << 20

# Optional row count column for pre-aggregated input, used as a weight when counting keys.
N_ROWS = "_n_rows"

_SPLITS_PER_PARTITION = 4
_BUCKETS_PER_SPLIT = 16
_SALT = "_salt"


def get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_cores(frame: DataFrame, *columns: str) -> DataFrame:
    """Repartition across all cores, for rows that are cheap to shuffle but costly to process."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(max(cores, get_shuffle_partitions(frame)), *columns)


def repartition_if_small(frame: DataFrame, *columns: str) -> DataFrame:
    """Apply ``repartition_across_cores`` only if the table scan has too few tasks to use all cores."""
    spark = frame.sparkSession
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    is_small = (
        estimate_size_bytes(frame)
        < max_partition_bytes * spark.sparkContext.defaultParallelism
    )
    return repartition_across_cores(frame, *columns) if is_small else frame


def repartition_if_few_files(frame: DataFrame, *columns: str) -> DataFrame:
    """Apply ``repartition_if_small`` for cheap work, skipping the shuffle if there is a file per core."""
    has_few_files = (
        len(frame.inputFiles()) < frame.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_if_small(frame, *columns) if has_few_files else frame


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's estimate: on-disk size for a stored table, an upper bound for a join."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(frame: DataFrame) -> int:
    """Estimate the number of tasks needed to fit ``frame`` in memory from its source table sizes.

    If any source size is unknown, the session's shuffle partition count is used as a lower bound.
    """
    default_size = (
        frame.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    known_sizes = [size for size in sizes if size < default_size]
    min_tasks = 1 if known_sizes == sizes else get_shuffle_partitions(frame)
    return max(min_tasks, math.ceil(sum(known_sizes) / STORED_BYTES_PER_TASK))


def repartition_by_key(frame: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count with the input size.

    Adaptive query execution sizes partitions by compressed bytes, which can mean gigabytes of
    memory for narrow rows, and never exceeds the session's shuffle partition count.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(max(cores, estimate_task_count(frame)), *keys)


def estimate_output_partitions(frame: DataFrame) -> int:
    """Estimate a partition count for writing ``frame``, where each partition adds output files."""
    n_partitions = max(
        MIN_PARTITIONS, estimate_size_bytes(frame) // BYTES_PER_PARTITION
    )
    return min(n_partitions, get_shuffle_partitions(frame))


def fits_in_broadcast(frame: DataFrame) -> bool:
    """Whether the optimizer puts ``frame`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(frame) <= threshold


def salt_buckets_per_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's number of salt buckets, or None if no key is skewed.

    Rows are counted per hash bucket of the key, which keeps the shuffle minimal. Only the largest
    buckets are collected to the driver, with a limit proportional to the shuffle partition count.
    """
    n_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(rows)
    bucket = pmod(xxhash64(*keys), lit(n_splits * _BUCKETS_PER_SPLIT))
    row_count = F.sum(N_ROWS) if N_ROWS in rows.columns else count("*")
    bucket_counts = rows.groupBy(bucket.alias("bucket")).agg(row_count.alias("count"))
    counts_with_total = bucket_counts.rollup("bucket").agg(F.sum("count").alias("n"))
    top_buckets = dict(
        counts_with_total.orderBy(desc("n"), "bucket").take(n_splits + 1)
    )
    total_rows = top_buckets.pop(None, 0)
    split_size = max(MIN_ROWS_TO_SPLIT, total_rows / n_splits)
    hot_buckets = {
        bucket_id: math.ceil(n / split_size)
        for bucket_id, n in top_buckets.items()
        if n > split_size
    }
    if not hot_buckets:
        return None
    salt_counts = map_from_arrays(
        lit(list(hot_buckets)), lit(list(hot_buckets.values()))
    )
    return coalesce(try_element_at(salt_counts, bucket.cast("int")), lit(1))


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[DataFrame], DataFrame],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``agg_func``, which must group by at least ``keys``, where most keys have few rows.

    Partial aggregation does not help such keys and would hold an entire input split in memory, so
    they go through ``repartition_by_key`` first. Hot keys are still aggregated before the shuffle.
    """
    n_salts = salt_buckets_per_key(rows if keys_from is None else keys_from, keys)
    if n_salts is None:
        return agg_func(repartition_by_key(rows, *keys))
    non_skewed_df = agg_func(repartition_by_key(rows.filter(n_salts == 1), *keys))
    return non_skewed_df.unionByName(agg_func(rows.filter(n_salts > 1)))


def deduplicate_rows(
    rows: DataFrame, keys: Sequence[str], keys_from: DataFrame
) -> DataFrame:
    """Drop exact duplicates in one scan, without holding an entire input split in a task.

    If ``keys_from`` has a hot key, rows are first salted, repartitioned and partially deduplicated,
    so that neither a hot key nor a heavily duplicated row overloads a single task.
    """
    if salt_buckets_per_key(keys_from, keys) is None:
        return repartition_by_key(rows, *keys).distinct()
    salted_df = rows.withColumn(_SALT, F.hash(spark_partition_id(), *rows.columns))
    return repartition_by_key(salted_df, _SALT).drop(_SALT).distinct()


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup_df``, which has one row per join key.

    The lookup is broadcast if it is small enough. Otherwise hot keys are salted, and only their
    lookup rows are replicated. ``how`` can be any join type that drops unmatched lookup rows.
    ``keys_from`` is an optional DataFrame with the same keys that is cheaper to count.
    """
    if fits_in_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    n_salts = salt_buckets_per_key(rows if keys_from is None else keys_from, keys)
    if n_salts is None:
        return rows.join(lookup_df, list(keys), how)
    hashable_columns = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    # The partition id spreads exact duplicates and, unlike a random salt, is stable across task retries.
    salted_df = rows.withColumn(
        _SALT, pmod(F.hash(spark_partition_id(), *hashable_columns), n_salts)
    )
    replicated_df = lookup_df.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def anti_join(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``existing_df``, which has one row per key.

    Sorting a large table would dominate the cost, so a shuffle hash join is used instead.
    ``repartition_by_key`` keeps each partition of its keys small enough for a hash table.
    """
    existing_keys = existing_df.select(*keys)
    if not fits_in_broadcast(existing_keys):
        existing_keys = repartition_by_key(existing_keys, *keys).hint("shuffle_hash")
    return rows.join(existing_keys, list(keys), "left_anti")


def with_range_buckets(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Range-partition ``rows`` evenly by ``order`` and add the ascending bucket id as column ``name``.

    Range boundaries are sampled, so the result is staged to keep them stable for downstream reads.
    """
    partitioned_df = rows.repartitionByRange(
        _SPLITS_PER_PARTITION * get_shuffle_partitions(rows), *order
    )
    return stage(partitioned_df.withColumn(name, spark_partition_id()))
