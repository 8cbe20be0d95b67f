"""Imputation of missing fact values from neighbouring values in the same series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asinh,
    bool_and,
    coalesce,
    col,
    expr,
    lit,
    percentile_approx,
    rint,
    sinh,
    try_divide,
    when,
    zeroifnull,
)

from indicator_mart.functions.numbers import array_median, clamp
from indicator_mart.operators.skew import join_lookup
from indicator_mart.operators.star_joins import MONTH_NO, with_month_number
from indicator_mart.schema import FACT_ID, INDICATOR_ID, SERIES_KEY, VALUE
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import with_staging_cleanup, stage

NEIGHBOURS_PER_SIDE = 3

# On a log scale: a neighbour more than about a third off the baseline is probably a data error.
MAX_DISTANCE = 0.3


def estimate_values(star: StarSchema, hidden: Column | None = None) -> DataFrame:
    """Return an ``estimate`` for each fact that is null, or masked by ``hidden`` for evaluation.

    The baseline is the median of the series' nearest observed values, and is adjusted towards the
    two adjacent ones. The adjustment weight, and whether to round to an integer, are learned per
    indicator by leave-one-out estimation of the observed values. A series with no observed values
    falls back to its indicator's median, or to 0 if the indicator has none either.
    """
    value = col(VALUE).cast("double")
    facts = with_month_number(star.facts, star).withColumn(
        "visible", value if hidden is None else when(~hidden, value)
    )
    return _compute_estimates(facts)


@with_staging_cleanup
def _compute_estimates(facts: DataFrame) -> DataFrame:
    examples = stage(_with_neighbour_features(facts))
    observed = col("visible")
    adjacent_deviation = col("pull")
    fitted_params = stage(
        examples.filter(observed.isNotNull())
        .groupBy(INDICATOR_ID)
        .agg(
            try_divide(
                F.sum(adjacent_deviation * _distance_from_baseline(observed)),
                F.sum(adjacent_deviation * adjacent_deviation),
            ).alias("slope"),
            bool_and(observed == rint(observed)).alias("whole"),
            percentile_approx(observed, 0.5, 1000).alias("typical"),
        )
    )
    adjustment = clamp(zeroifnull("slope"), 1.0) * adjacent_deviation
    estimate = coalesce(sinh(asinh("level") + adjustment), "typical", lit(0.0))
    estimate = when(col("whole"), rint(estimate)).otherwise(estimate)
    return join_lookup(
        examples.filter(observed.isNull()), fitted_params, [INDICATOR_ID], "left"
    ).select(FACT_ID, VALUE, estimate.alias("estimate"))


def _with_neighbour_features(facts: DataFrame) -> DataFrame:
    """Add features derived from each fact's observed neighbours.

    ``level`` is their median, and ``pull`` is the adjacent two's mean clipped deviation from it.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(MONTH_NO)
    neighbours = {
        f"{direction}{offset}": expr(
            f"{direction}(visible, {offset}) IGNORE NULLS"
        ).over(series_window)
        for direction in ("lag", "lead")
        for offset in range(1, NEIGHBOURS_PER_SIDE + 1)
    }
    adjacent_deviation = (
        _distance_from_baseline(col("lag1")) + _distance_from_baseline(col("lead1"))
    ) / 2
    return (
        facts.withColumns(neighbours)
        .withColumn("level", array_median(array_compact(array(*neighbours))))
        .select(
            FACT_ID,
            INDICATOR_ID,
            VALUE,
            "visible",
            "level",
            adjacent_deviation.alias("pull"),
        )
    )


def _distance_from_baseline(value: Column) -> Column:
    return clamp(zeroifnull(asinh(value) - asinh("level")), MAX_DISTANCE)
