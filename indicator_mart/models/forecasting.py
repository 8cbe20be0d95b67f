"""Autoregressive models that predict a series' next value and whether it will decline.

Both models center values on the series' rolling median, scale them by the median nonzero absolute
deviation and clip them, so that zeros and misplaced decimal points neither skew the fit nor carry
into a forecast. They are trained on the months before the holdout and applied to the holdout.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    count_if,
    exp,
    first,
    lag,
    lit,
    nullifzero,
    percentile,
    percentile_approx,
    sin,
    zeroifnull,
)

from indicator_mart.functions.numbers import clamp
from indicator_mart.operators.star_joins import (
    MONTH_NO,
    get_indicator_facts,
    with_month_number,
    drop_null_values,
)
from indicator_mart.schema import FACT_ID, GROUP_ID, SERVICE_ID, VALUE
from indicator_mart.settings import RESOLUTION_RATE
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import stage

BASELINE_WINDOW_SIZE = 12
MAX_DISTANCE = 4.0
RIDGE_PENALTY = 1e-3

_LAG_COLUMNS = ("previous_valor", "second_last", "third_last", "year_ago")


@dataclass(frozen=True)
class _TrainTestSplit:
    training: DataFrame
    holdout: DataFrame
    unit: float


def forecast(
    star: StarSchema, indicator: str = RESOLUTION_RATE, holdout_months: int = 6
) -> DataFrame:
    """Return a one-step-ahead forecast, ``predicted``, for each holdout fact with prior values."""
    split = _build_train_test_split(star, indicator, holdout_months)
    predicted = col("level")
    if not split.training.isEmpty():
        regression = LinearRegression(
            labelCol="distance", solver="normal", regParam=RIDGE_PENALTY
        )
        predicted += split.unit * _linear_predictor(regression.fit(split.training))
    return split.holdout.select(
        FACT_ID, "previous_valor", VALUE, predicted.alias("predicted")
    )


def predict_decline_risk(
    star: StarSchema, indicator: str = RESOLUTION_RATE, holdout_months: int = 6
) -> DataFrame:
    """Return the ``probability`` of a decline from the previous value, and the actual outcome.

    Covers the same facts as ``forecast``.
    """
    split = _build_train_test_split(star, indicator, holdout_months)
    n_rows, n_declined = split.training.agg(count("*"), count_if("declined")).first()
    if n_declined in (0, n_rows):
        probability = lit((n_declined + 1) / (n_rows + 2))
    else:
        labelled = split.training.withColumn("label", col("declined").cast("double"))
        model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(labelled)
        probability = 1 / (1 + exp(-_linear_predictor(model)))
    return split.holdout.select(
        FACT_ID, "previous_valor", "declined", probability.alias("probability")
    )


def _linear_predictor(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Express a fitted model's linear predictor as a native column, so it stays in codegen."""
    terms = (
        col("inputs")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def _build_train_test_split(
    star: StarSchema, indicator: str, holdout_months: int
) -> _TrainTestSplit:
    series_window = Window.partitionBy(GROUP_ID, SERVICE_ID).orderBy(MONTH_NO)
    value, month = col(VALUE), col(MONTH_NO)
    baseline_window = series_window.rowsBetween(-BASELINE_WINDOW_SIZE, -1)
    facts = stage(
        with_month_number(
            drop_null_values(get_indicator_facts(star, indicator)), star
        ).select(
            FACT_ID,
            month,
            value,
            percentile(value.cast("double"), 0.5).over(baseline_window).alias("level"),
            *(
                lag(value, n).over(series_window).alias(_LAG_COLUMNS[n - 1])
                for n in (1, 2, 3)
            ),
            first(value).over(series_window.rangeBetween(-12, -12)).alias("year_ago"),
        )
    )
    is_holdout = month > (facts.agg(F.max(month)).first()[0] or 0) - holdout_months
    facts_with_history = facts.filter(col("level").isNotNull())
    median_abs_deviation = percentile_approx(
        nullifzero(F.abs(value - col("level"))), 0.5
    )
    scale = (
        facts_with_history.filter(~is_holdout).agg(median_abs_deviation).first()[0]
        or 1.0
    )

    def standardize(column_name: str) -> Column:
        return clamp(
            zeroifnull((col(column_name) - col("level")) / scale), MAX_DISTANCE
        )

    month_angle = month % 12 * (math.tau / 12)
    features = array(
        *map(standardize, _LAG_COLUMNS), sin(month_angle), cos(month_angle)
    )
    examples = facts_with_history.withColumns(
        {
            "inputs": features,
            "features": array_to_vector(features),
            "distance": standardize(VALUE),
            "declined": value < col("previous_valor"),
        }
    )
    return _TrainTestSplit(
        examples.filter(~is_holdout), examples.filter(is_holdout), scale
    )
