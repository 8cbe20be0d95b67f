"""Ranking within window partitions that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from indicator_mart.operators.skew import join_lookup


def with_descending_rank(
    df: DataFrame, partition_by: Sequence[str], score_col: str, band: Column
) -> DataFrame:
    """Add ``rank`` by descending ``score_col`` (ties share a rank) and the total ``n_ranked``.

    ``band`` must be a monotonically non-decreasing binning of the score, such as its integer part.
    Ranks come from cumulative row counts per score within each band and per band across bands, so
    no window holds more than a band's distinct scores or a partition's bands. ``df`` is scanned
    more than once.
    """
    banded_df = df.withColumn("_band", band)
    partition_window = Window.partitionBy(*partition_by)
    band_offsets = (
        banded_df.groupBy(*partition_by, "_band")
        .count()
        .select(
            *partition_by,
            "_band",
            _preceding_row_count(partition_window.orderBy(desc("_band"))).alias(
                "_above_band"
            ),
            F.sum("count").over(partition_window).alias("n_ranked"),
        )
    )
    band_window = Window.partitionBy(*partition_by, "_band").orderBy(desc(score_col))
    ranks = (
        banded_df.groupBy(*partition_by, "_band", score_col)
        .count()
        .withColumn("_above_score", _preceding_row_count(band_window))
        .join(band_offsets, [*partition_by, "_band"])
        .withColumn("rank", col("_above_band") + col("_above_score") + 1)
        .select(*partition_by, score_col, "rank", "n_ranked")
    )
    return join_lookup(df, ranks, [*partition_by, score_col])


def _preceding_row_count(window) -> Column:
    return F.sum("count").over(window) - col("count")
