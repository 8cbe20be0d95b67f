"""K-means clustering of groups into peers with similar service-quality profiles."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    lit,
    map_from_entries,
    median,
    posexplode,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    when,
    zip_with,
)

from indicator_mart.functions.numbers import to_fixed_point
from indicator_mart.operators.matrices import collect_model_columns
from indicator_mart.operators.skew import join_lookup
from indicator_mart.operators.star_joins import drop_null_values
from indicator_mart.schema import (
    GROUP_ID,
    INDICATOR_NAME,
    INDICATOR_ID,
    DIM_INDICATOR,
    VALUE,
)
from indicator_mart.session import run_concurrently
from indicator_mart.settings import QUALITY_PREFIXES
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import stage

# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3, 4)
MAX_ITERATIONS = 40


def cluster_peer_groups(
    star: StarSchema, n_clusters: int = 5, prefixes: Sequence[str] = QUALITY_PREFIXES
) -> DataFrame:
    """Return each group's ``cluster_no`` and its profile's ``distance`` to the cluster centroid."""
    profiles = stage(build_quality_profiles(star, prefixes))
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_no", lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector("profile"))

        def make_fit_task(seed: int):
            k_means = KMeans(
                k=n_clusters,
                seed=seed,
                maxIter=MAX_ITERATIONS,
                predictionCol="cluster_no",
            )
            return lambda: k_means.fit(features)

        models = run_concurrently(star.spark, *map(make_fit_task, SEEDS))
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features)

    centroids = (
        assignments.select(
            "cluster_no", posexplode("profile").alias("axis", "coordinate")
        )
        .groupBy("cluster_no", "axis")
        .agg(avg("coordinate").alias("mean"))
        .groupBy("cluster_no")
        .agg(sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre"))
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(broadcast(centroids), "cluster_no").select(
        GROUP_ID, "n_indicators", "cluster_no", distance.alias("distance")
    )


def build_quality_profiles(
    star: StarSchema, prefixes: Sequence[str] = QUALITY_PREFIXES
) -> DataFrame:
    """Build a ``profile`` per group, holding the z-score of its median for each quality indicator.

    A feature is 0 where the group has no value, or where all groups have the same median.
    """
    is_quality = exists(
        lit(list(prefixes)), lambda prefix: col(INDICATOR_NAME).startswith(prefix)
    )
    medians = stage(
        drop_null_values(star.facts)
        .join(star.read(DIM_INDICATOR).filter(is_quality), INDICATOR_ID, "left_semi")
        .groupBy(GROUP_ID, INDICATOR_ID)
        .agg(median(to_fixed_point(col(VALUE))).alias("median"))
    )
    stddev = when(F.min("median") < F.max("median"), stddev_pop("median"))
    scaling_stats = stage(
        medians.groupBy(INDICATOR_ID).agg(
            avg("median").alias("mean"), stddev.alias("deviation")
        )
    )
    indicator_ids = lit(collect_model_columns(scaling_stats, INDICATOR_ID)).cast(
        "array<long>"
    )
    z_score = (col("median") - col("mean")) / col("deviation")
    z_scores = map_from_entries(collect_list(struct(INDICATOR_ID, z_score))).alias(
        "scores"
    )
    profile = transform(
        indicator_ids,
        lambda indicator_id: coalesce(col("scores")[indicator_id], lit(0.0)),
    )
    return (
        join_lookup(medians, scaling_stats, [INDICATOR_ID])
        .groupBy(GROUP_ID)
        .agg(count("*").alias("n_indicators"), z_scores)
        .select(GROUP_ID, "n_indicators", profile.alias("profile"))
    )
