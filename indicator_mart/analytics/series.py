"""Time series analyses over the monthly facts of each (group, service, indicator).

A series has at most one fact per month, so its length is bounded regardless of the mart's size.
Each analysis shuffles the facts once, on the series key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lag,
    last,
    lead,
    lit,
    median,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from indicator_mart.functions.months import month_number_to_label, month_number_to_year
from indicator_mart.functions.numbers import FIXED_POINT_FACTOR, to_fixed_point
from indicator_mart.operators.skew import repartition_by_key
from indicator_mart.operators.star_joins import (
    MONTH_NO,
    with_month_number,
    with_natural_keys,
    drop_null_values,
)
from indicator_mart.schema import (
    DIMENSIONS,
    FACT_ID,
    GROUP_NAME,
    DIM_GROUP,
    INDICATOR_NAME,
    DIM_INDICATOR,
    MONTH,
    NATURAL_KEY,
    SERIES_KEY,
    SERVICE_ACRONYM,
    DIM_SERVICE,
    VALUE,
)
from indicator_mart.sources.tables import StarSchema


def compute_rolling_stats(star: StarSchema) -> DataFrame:
    """Compute each fact's rolling 12-month count, mean, min and max, and year-to-date mean."""
    trailing_12m = _series_window().rangeBetween(-11, 0)
    year_to_date = Window.partitionBy(
        *SERIES_KEY, month_number_to_year(col(MONTH_NO))
    ).orderBy(MONTH_NO)
    facts = with_month_number(star.facts, star).withColumn(
        "ticks", to_fixed_point(col(VALUE))
    )
    return _repartition_by_series(facts).select(
        FACT_ID,
        count(VALUE).over(trailing_12m).alias("n_12m"),
        (avg("ticks").over(trailing_12m) / FIXED_POINT_FACTOR).alias("mean_12m"),
        F.min(VALUE).over(trailing_12m).alias("min_12m"),
        F.max(VALUE).over(trailing_12m).alias("max_12m"),
        (avg("ticks").over(year_to_date) / FIXED_POINT_FACTOR).alias("mean_ytd"),
    )


def find_declining_streaks(star: StarSchema, min_declines: int = 3) -> DataFrame:
    """Find streaks of at least ``min_declines`` consecutive month-over-month declines."""
    month = col(MONTH_NO)
    is_consecutive = lag(month).over(_series_window()) == month - 1
    declines = (
        _repartition_by_series(_get_monthly_values(star))
        .withColumn("before", when(is_consecutive, lag(VALUE).over(_series_window())))
        .filter(col(VALUE) < col("before"))
    )
    # Gaps and islands: month minus row number is constant within a streak, so it serves as its id.
    streaks = (
        declines.withColumn("run", month - row_number().over(_series_window()))
        .groupBy(*SERIES_KEY, "run")
        .agg(
            month_number_to_label(F.min(month)).alias("first_month"),
            month_number_to_label(F.max(month)).alias("last_month"),
            count("*").cast("int").alias("n_falls"),
            F.max("before").alias("from_valor"),
            F.min(VALUE).alias("to_valor"),
        )
    )
    return _join_dimension_names(
        streaks.filter(col("n_falls") >= min_declines).drop("run"), star
    )


def impute_missing_months(star: StarSchema) -> DataFrame:
    """Return forward-filled and interpolated values for missing or null months inside a series.

    Each fact generates the missing months up to the next fact, avoiding a calendar table join.
    """
    month = col(MONTH_NO)
    observation = when(col(VALUE).isNotNull(), struct(month, VALUE))
    gap_bounds = {
        "before": last("known", ignorenulls=True).over(_series_window()),
        "after": expr("lead(known) IGNORE NULLS").over(_series_window()),
        "from_month": month + col("known").isNotNull().cast("int"),
        "to_month": lead(month).over(_series_window()) - 1,
    }
    before = col("before")
    after = col("after")
    missing = col("missing")
    span = after[MONTH_NO] - before[MONTH_NO]
    delta = to_fixed_point(after[VALUE]) - to_fixed_point(before[VALUE])
    interpolated = (
        to_fixed_point(before[VALUE]) + delta * (missing - before[MONTH_NO]) / span
    )
    gaps = (
        _repartition_by_series(with_month_number(star.facts, star))
        .withColumn("known", observation)
        .withColumns(gap_bounds)
        .filter(
            before.isNotNull()
            & after.isNotNull()
            & (col("from_month") <= col("to_month"))
        )
        .withColumn("missing", explode(sequence("from_month", "to_month")))
        .select(
            *SERIES_KEY,
            month_number_to_label(missing).alias(MONTH),
            (missing == month).alias("has_fact"),
            (span - 1).alias("gap_months"),
            before[VALUE].alias("carried"),
            (interpolated / FIXED_POINT_FACTOR).alias("interpolated"),
        )
    )
    return _join_dimension_names(gaps, star)


def find_outliers(
    star: StarSchema, min_values: int = 8, max_deviations: int = 6
) -> DataFrame:
    """Find facts more than ``max_deviations`` median absolute deviations from the series median.

    In fixed-point units, the medians are multiples of 0.25, so the comparison is exact.
    """
    window = Window.partitionBy(*SERIES_KEY)
    value = to_fixed_point(col(VALUE))
    deviation = F.abs(value - col("median"))
    mad = col("mad")
    outliers = (
        _repartition_by_series(drop_null_values(star.facts))
        .withColumns(
            {"n": count("*").over(window), "median": median(value).over(window)}
        )
        .filter(col("n") >= min_values)
        .withColumn("mad", median(deviation).over(window))
        .filter((mad > 0) & (deviation > max_deviations * mad))
    )
    return with_natural_keys(outliers, star, *DIMENSIONS).select(
        FACT_ID,
        *NATURAL_KEY,
        VALUE,
        (col("median") / FIXED_POINT_FACTOR).alias("median_valor"),
        (mad / FIXED_POINT_FACTOR).alias("mad"),
    )


def fit_linear_trends(star: StarSchema, min_values: int = 3) -> DataFrame:
    """Fit a least-squares line to each series, returning its monthly ``slope`` and ``r_squared``.

    The sums use integer arithmetic, so small trends in large values are not lost to rounding and
    constant series are detected exactly.
    """
    x = col(MONTH_NO).cast("decimal(6,0)")
    y = to_fixed_point(col(VALUE)).cast("long").cast("decimal(15,0)")

    def scaled_cov(a: Column, b: Column) -> Column:
        return (count("*") * F.sum(a * b) - F.sum(a) * F.sum(b)).cast("double")

    trends = (
        _get_monthly_values(star)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_values"),
            month_number_to_label(F.min(MONTH_NO)).alias("first_month"),
            month_number_to_label(F.max(MONTH_NO)).alias("last_month"),
            try_divide(scaled_cov(x, y), scaled_cov(x, x) * FIXED_POINT_FACTOR).alias(
                "slope"
            ),
            try_divide(
                scaled_cov(x, y) ** 2, scaled_cov(x, x) * scaled_cov(y, y)
            ).alias("r_squared"),
        )
    )
    return _join_dimension_names(trends.filter(col("n_values") >= min_values), star)


def exponential_smoothing(star: StarSchema, alpha: float = 0.3) -> DataFrame:
    """Return each value's ``step``, one-step-ahead forecast (``expected``) and ``smoothed`` level.

    ``alpha`` is the weight given to the new value. Missing months cause no extra decay.
    """

    def append_level(levels: Column, point: Column) -> Column:
        level = coalesce(try_element_at(levels, lit(-1)), point["value"])
        return array_append(levels, level + alpha * (point["value"] - level))

    point = struct(MONTH_NO, FACT_ID, col(VALUE).cast("double").alias("value"))
    return (
        _repartition_by_series(_get_monthly_values(star))
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list(point)).alias("points"))
        .withColumn(
            "levels", aggregate("points", array().cast("array<double>"), append_level)
        )
        .select("levels", posexplode(f"points.{FACT_ID}").alias("offset", FACT_ID))
        .select(
            FACT_ID,
            (col("offset") + 1).alias("step"),
            get("levels", col("offset") - 1).alias("expected"),
            get("levels", "offset").alias("smoothed"),
        )
    )


def _repartition_by_series(facts: DataFrame) -> DataFrame:
    return repartition_by_key(facts, *SERIES_KEY)


def _series_window():
    return Window.partitionBy(*SERIES_KEY).orderBy(MONTH_NO)


def _get_monthly_values(star: StarSchema) -> DataFrame:
    return with_month_number(drop_null_values(star.facts), star)


def _join_dimension_names(df: DataFrame, star: StarSchema) -> DataFrame:
    metric_cols = [name for name in df.columns if name not in SERIES_KEY]
    joined = with_natural_keys(df, star, DIM_GROUP, DIM_SERVICE, DIM_INDICATOR)
    return joined.select(GROUP_NAME, SERVICE_ACRONYM, INDICATOR_NAME, *metric_cols)
