"""Multivariate anomaly scoring of monthly reports.

A report is the set of values one group submits for one service and month. Values are standardized,
and each service's indicators are modelled as multivariate normal, with correlations estimated from
all its reports. A large group with consistently large values therefore scores low, while one whose
repairs are inconsistent with its subscriber count scores high.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    cbrt,
    coalesce,
    col,
    floor,
    lit,
    nullifzero,
    percentile_approx,
    size,
    sqrt,
    stddev_pop,
    transform,
    when,
    zeroifnull,
)

from indicator_mart.analytics.correlations import (
    compute_correlations,
    build_indicator_matrices,
)
from indicator_mart.functions.numbers import clamp, to_fixed_point
from indicator_mart.operators.matrices import (
    MatrixBlock,
    map_blocks,
    collect_model_columns,
)
from indicator_mart.operators.ranking import with_descending_rank
from indicator_mart.operators.skew import join_lookup
from indicator_mart.operators.star_joins import with_natural_keys, drop_null_values
from indicator_mart.schema import (
    DIMENSIONS,
    GROUP_NAME,
    GROUP_ID,
    INDICATOR_NAME,
    INDICATOR_ID,
    MONTH,
    MONTH_ID,
    SERVICE_ACRONYM,
    SERVICE_ID,
    VALUE,
)
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import with_staging_cleanup, stage

# Z-scores are clipped to this magnitude during fitting, so data errors do not skew the model.
MAX_DEVIATIONS = 3.0

# Correlations are shrunk towards zero, as if this many additional reports had shown no correlation.
PRIOR_REPORTS = 50

# Lower bound on the eigenvalues of the covariance matrix, which keeps it invertible.
MIN_VARIANCE = 0.1

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def score_reports(star: StarSchema) -> DataFrame:
    """Score every report and rank it for audit within its month.

    ``score`` is on a standard normal scale regardless of the number of indicators, so values above
    4 rarely occur by chance. ``suspect_indicator`` is the indicator least well explained by the
    report's other values. A report with a single value cannot be scored, so both columns and its
    rank are null.
    """
    scored = _compute_anomaly_scores(drop_null_values(star.facts))
    has_score = col("score").isNotNull()
    ranked = with_descending_rank(
        scored.where(has_score), [MONTH_ID], "score", floor("score")
    )
    ranked = ranked.unionByName(scored.where(~has_score), allowMissingColumns=True)
    return with_natural_keys(ranked, star, *DIMENSIONS).select(
        MONTH,
        GROUP_NAME,
        SERVICE_ACRONYM,
        "n_indicators",
        "score",
        when(has_score, col(INDICATOR_NAME)).alias("suspect_indicator"),
        col("rank").alias("audit_rank"),
    )


@with_staging_cleanup
def _compute_anomaly_scores(facts: DataFrame) -> DataFrame:
    reports = stage(build_indicator_matrices(_with_robust_z_scores(facts), col("z")))
    id_fields = f"{GROUP_ID} long, {MONTH_ID} long, {INDICATOR_ID} long"
    output_schema = f"{id_fields}, n_indicators long, misfit double"
    scorable = reports.where(size("cells") > 1)
    squared_distances = map_blocks(
        scorable,
        partial(_squared_mahalanobis_distances, _fit_covariance_models(scorable)),
        output_schema,
    )
    # Wilson-Hilferty: the cube root of chi-squared over its degrees of freedom is close to normal.
    variance = 2 / (9 * col("n_indicators"))
    score = (cbrt(col("misfit") / col("n_indicators")) - 1 + variance) / sqrt(variance)
    single_value_reports = reports.where(size("cells") == 1).withColumns(
        {INDICATOR_ID: col("cells")[0]["column"], "n_indicators": lit(1)}
    )
    scored = squared_distances.withColumn("score", F.round(score, 4))
    return scored.unionByName(
        single_value_reports.drop("cells"), allowMissingColumns=True
    )


def _with_robust_z_scores(facts: DataFrame) -> DataFrame:
    """Add ``z``, the robust z-score of the asinh-transformed value per service and indicator."""
    facts = facts.withColumn("log", asinh(col(VALUE).cast("double")))
    deciles = percentile_approx("log", [0.1, 0.5, 0.9], 1000)
    robust_stddev = coalesce(
        nullifzero((deciles[2] - deciles[0]) / _NORMAL_INTERDECILE_RANGE),
        when(F.min("log") < F.max("log"), stddev_pop("log")),
    )
    key = [SERVICE_ID, INDICATOR_ID]
    scaling_stats = stage(
        facts.groupBy(key).agg(
            deciles[1].alias("median"), robust_stddev.alias("deviation")
        )
    )
    collect_model_columns(scaling_stats, INDICATOR_ID)
    z_score = zeroifnull((col("log") - col("median")) / col("deviation"))
    return join_lookup(facts, scaling_stats, key).withColumn("z", z_score)


def _fit_covariance_models(reports: DataFrame) -> dict[int, pd.DataFrame]:
    """Fit a covariance matrix per service. Its size grows with indicators, not with reports."""
    clipped_cells = transform(
        "cells",
        lambda cell: cell.withField(
            "value", to_fixed_point(clamp(cell["value"], MAX_DEVIATIONS))
        ),
    )
    shrinkage_factor = col("n_pairs") / (col("n_pairs") + PRIOR_REPORTS)
    pairs = compute_correlations(reports.withColumn("cells", clipped_cells)).select(
        SERVICE_ID,
        "one",
        "other",
        zeroifnull(col("correlation") * shrinkage_factor).alias("trusted"),
    )
    return {
        service_id: _estimate_covariance(service_pairs)
        for service_id, service_pairs in pairs.toPandas().groupby(SERVICE_ID)
    }


def _estimate_covariance(pairs: pd.DataFrame) -> pd.DataFrame:
    ids = np.union1d(pairs["one"], pairs["other"])
    matrix = np.eye(len(ids))
    matrix[ids.searchsorted(pairs["other"]), ids.searchsorted(pairs["one"])] = pairs[
        "trusted"
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(matrix, UPLO="L")
    return pd.DataFrame(
        eigenvectors * np.maximum(eigenvalues, MIN_VARIANCE) @ eigenvectors.T, ids, ids
    )


def _squared_mahalanobis_distances(
    models: dict[int, pd.DataFrame], block: MatrixBlock
) -> Iterator[dict[str, np.ndarray]]:
    """Compute squared Mahalanobis distances, with one matrix inversion per missingness pattern."""
    covariance = models[block.key].loc[block.columns, block.columns].to_numpy()
    _, pattern_ids, pattern_counts = np.unique(
        np.packbits(block.present > 0, axis=1),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    squared_distances = np.zeros(len(pattern_ids))
    suspect_columns = np.zeros(len(pattern_ids), np.int64)
    for row_indices in np.split(
        np.argsort(pattern_ids.ravel()), np.cumsum(pattern_counts)[:-1]
    ):
        observed_columns = np.flatnonzero(block.present[row_indices[0]])
        values = block.values[row_indices[:, None], observed_columns]
        precision = np.linalg.inv(
            covariance[observed_columns[:, None], observed_columns]
        )
        residuals = values @ precision
        squared_distances[row_indices] = (values * residuals).sum(axis=1)
        suspect_columns[row_indices] = observed_columns[
            (residuals**2 / precision.diagonal()).argmax(axis=1)
        ]
    yield {
        GROUP_ID: block.rows[GROUP_ID],
        MONTH_ID: block.rows[MONTH_ID],
        INDICATOR_ID: block.columns[suspect_columns],
        "n_indicators": block.present.sum(axis=1).astype(np.int64),
        "misfit": squared_distances,
    }
