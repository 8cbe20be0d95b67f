"""Deduplication by key and surrogate key generation."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, row_number, struct, xxhash64

from indicator_mart.operators.skew import aggregate_by_key, get_shuffle_partitions

_BUCKETS_PER_PARTITION = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the
    shuffle.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min)


def first_per_mostly_unique_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply ``first_per_key`` to data with few duplicate keys, bounding the sort size per task."""
    return aggregate_by_key(
        df, keys, lambda subset_df: first_per_key(subset_df, keys, order_by)
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*df.columns)


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the high-water mark for new ids: the maximum id in ``df``, floored at 0."""
    return max(df.agg(F.max(id_column)).first()[0] or 0, 0)


def with_surrogate_keys(
    df: DataFrame, keys: Sequence[str], id_column: str, above: int
) -> DataFrame:
    """Assign unique surrogate ids greater than ``above`` to rows with distinct ``keys``.

    Keys are hashed into buckets that are numbered in parallel and then interleaved. The ids depend
    only on the keys, so they are deterministic across task retries. They are also nearly
    consecutive, so frequent loads do not exhaust the id range.
    """
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df)
    bucket = pmod(xxhash64(*keys), lit(n_buckets))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("long") - 1
    )
    return df.select(
        (row_index * n_buckets + bucket + above + 1).alias(id_column), *df.columns
    )
