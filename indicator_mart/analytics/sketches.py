"""Approximate aggregates from bounded-size sketches, built in one pass and merged across tasks."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from indicator_mart.analytics.summaries import with_year_and_all
from indicator_mart.functions.months import month_number_to_year
from indicator_mart.operators.skew import get_shuffle_partitions
from indicator_mart.operators.star_joins import (
    MONTH_NO,
    with_month_number,
    with_natural_keys,
    drop_null_values,
)
from indicator_mart.schema import (
    GROUP_NAME,
    GROUP_ID,
    INDICATOR_NAME,
    INDICATOR_ID,
    DIM_INDICATOR,
    MONTH,
    MONTH_ID,
    DIM_MONTH,
    SERVICE_ACRONYM,
    SERVICE_ID,
    DIM_SERVICE,
    VALUE,
)
from indicator_mart.sources.tables import StarSchema

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8 percent.
SKETCH_BITS = 14

PERCENTILES = (5, 25, 50, 75, 95)
RANK_ERROR = 0.001


def build_group_sketches(star: StarSchema) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of groups with non-null values, per indicator and month."""
    sketches = (
        drop_null_values(star.facts)
        .groupBy(INDICATOR_ID, MONTH_ID)
        .agg(hll_sketch_agg(GROUP_ID, SKETCH_BITS).alias("sketch"))
    )
    return with_natural_keys(sketches, star, DIM_INDICATOR, DIM_MONTH).select(
        INDICATOR_NAME, MONTH, "sketch"
    )


def estimate_group_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct groups per indicator by month, by year and overall."""
    return (
        sketches.withColumn("period", explode(with_year_and_all(MONTH)))
        .groupBy(INDICATOR_NAME, "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_groups"))
    )


def estimate_percentiles(star: StarSchema) -> DataFrame:
    """Estimate ``PERCENTILES`` per indicator, service and year, to within ``RANK_ERROR``."""
    quantiles = percentile_approx(
        VALUE, [p / 100 for p in PERCENTILES], round(1 / RANK_ERROR)
    )
    yearly_quantiles = (
        with_month_number(drop_null_values(star.facts), star)
        .groupBy(
            INDICATOR_ID,
            SERVICE_ID,
            month_number_to_year(col(MONTH_NO)).alias("report_year"),
        )
        .agg(count("*").alias("n_values"), quantiles.alias("quantiles"))
    )
    return with_natural_keys(yearly_quantiles, star, DIM_INDICATOR, DIM_SERVICE).select(
        INDICATOR_NAME,
        SERVICE_ACRONYM,
        "report_year",
        "n_values",
        *(
            col("quantiles")[index].alias(f"p{p:02d}")
            for index, p in enumerate(PERCENTILES)
        ),
    )


def find_frequent_groups(readings: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find all groups with at least ``min_support`` of the raw rows, and none below half of that.

    The frequent-items sketch error is below ``0.25 * min_support``, so a threshold of
    ``0.75 * min_support`` guarantees both bounds. Only sketches are shuffled, and they are merged
    in two levels so that no task receives one from every input file.
    """
    n_tracked = math.ceil(20 / min_support)
    k = math.ceil(2 / min_support)
    sketch = expr(f"approx_top_k_accumulate({GROUP_NAME}, {n_tracked})")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {k})"
    )
    return (
        readings.filter(col(GROUP_NAME).isNotNull())
        .select(
            GROUP_NAME,
            (spark_partition_id() % get_shuffle_partitions(readings)).alias("lane"),
        )
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("n_rows"))
        # Group by a constant so that empty input, which has no sketches to merge, returns no rows.
        .groupBy(lit("feed"))
        .agg(top_k.alias("top"), F.sum("n_rows").alias("total_rows"))
        .select(inline("top").alias(GROUP_NAME, "approx_rows"), "total_rows")
        .filter(col("approx_rows") >= 0.75 * min_support * col("total_rows"))
    )
