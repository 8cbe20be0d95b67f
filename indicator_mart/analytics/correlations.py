"""Pearson correlations between all indicators, using pairwise-complete observations.

The underlying sums are exact: each integer is split into 17-bit digits, whose products accumulate
without rounding in a floating-point matrix multiplication. This avoids catastrophic cancellation
for large, low-variance values, detects constant indicators, and is independent of partitioning.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, pandas_udf, struct

from indicator_mart.functions.numbers import to_fixed_point
from indicator_mart.operators.matrices import MatrixBlock, map_blocks, pack_rows
from indicator_mart.operators.star_joins import with_natural_keys, drop_null_values
from indicator_mart.schema import (
    GROUP_ID,
    INDICATOR_ID,
    DIM_INDICATOR,
    MONTH_ID,
    SERVICE_ACRONYM,
    SERVICE_ID,
    DIM_SERVICE,
    VALUE,
)
from indicator_mart.sources.tables import StarSchema

_BASE = 1 << 17

# Number of digit positions in each sum over the paired values x and y.
_DIGIT_COUNTS = {"x": 3, "y": 3, "xx": 5, "yy": 5, "xy": 5}
_DIGIT_SUM_COLUMNS = [
    f"{name}{place}" for name, count in _DIGIT_COUNTS.items() for place in range(count)
]


def correlate_indicators(star: StarSchema, min_pairs: int = 3) -> DataFrame:
    """Compute pairwise indicator correlations per service, across groups and months."""
    pairs = compute_correlations(
        build_indicator_matrices(
            drop_null_values(star.facts), to_fixed_point(col(VALUE))
        )
    )
    pairs = with_natural_keys(
        pairs.where(col("n_pairs") >= min_pairs), star, DIM_SERVICE
    )
    for side in ("one", "other"):
        pairs = pairs.join(star.lookup(DIM_INDICATOR).toDF(side, f"{side}_name"), side)
    return pairs.select(
        SERVICE_ACRONYM,
        least("one_name", "other_name").alias("indicator_a"),
        greatest("one_name", "other_name").alias("indicator_b"),
        "n_pairs",
        "correlation",
    )


def build_indicator_matrices(facts: DataFrame, value: Column) -> DataFrame:
    """Build one matrix per service, with a row per (group, month) and a column per indicator."""
    return pack_rows(facts, SERVICE_ID, [GROUP_ID, MONTH_ID], INDICATOR_ID, value)


def compute_correlations(packed: DataFrame) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` per matrix for columns ``one`` < ``other``.

    Pairs with no shared rows are omitted. ``packed`` must hold integers of magnitude below 2^51.
    """
    sums_schema = ", ".join(
        f"{name} long" for name in ("one", "other", "n_pairs", *_DIGIT_SUM_COLUMNS)
    )
    sums = (
        map_blocks(packed, _compute_digit_sums, sums_schema)
        .groupBy(packed.columns[0], "one", "other")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            *(
                F.sum(col(name).cast("decimal(18,0)")).alias(name)
                for name in _DIGIT_SUM_COLUMNS
            ),
        )
    )
    pearson_udf = pandas_udf(_pearson, "double")
    correlation = pearson_udf(struct("n_pairs", *_DIGIT_SUM_COLUMNS))
    return sums.withColumn("correlation", correlation).drop(*_DIGIT_SUM_COLUMNS)


def _compute_digit_sums(block: MatrixBlock) -> Iterator[dict[str, np.ndarray]]:
    quotient, low_digit = np.divmod(block.values, _BASE)
    digits = [low_digit, *reversed(np.divmod(quotient, _BASE))]
    pair_counts = block.present.T @ block.present
    sums = dict.fromkeys(_DIGIT_SUM_COLUMNS, 0) | {"n_pairs": pair_counts}
    for i, digit in enumerate(digits):
        sums[f"x{i}"] = digit.T @ block.present
        sums[f"y{i}"] = sums[f"x{i}"].T
        for j, other_digit in enumerate(digits):
            sums[f"xy{i + j}"] += digit.T @ other_digit
            sums[f"xx{i + j}"] += (digit * other_digit).T @ block.present
            sums[f"yy{i + j}"] = sums[f"xx{i + j}"].T
    x_idx, y_idx = np.nonzero(np.triu(pair_counts, 1))
    pair_sums = {
        name: matrix[x_idx, y_idx].astype(np.int64) for name, matrix in sums.items()
    }
    yield {"one": block.columns[x_idx], "other": block.columns[y_idx], **pair_sums}


def _pearson(pairs: pd.DataFrame) -> pd.Series:
    def compute_coefficient(sums: dict) -> float | None:
        n = sums["n_pairs"]
        x, y, xx, yy, xy = (
            sum(int(sums[f"{name}{place}"]) * _BASE**place for place in range(count))
            for name, count in _DIGIT_COUNTS.items()
        )
        variance_product = (n * xx - x * x) * (n * yy - y * y)
        return (
            (n * xy - x * y) / math.sqrt(variance_product) if variance_product else None
        )

    return pd.Series(
        map(compute_coefficient, pairs.to_dict("records")), dtype="float64"
    )
