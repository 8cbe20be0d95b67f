"""Rates of change in long format: by group, indicator and service, and year over year.

Windows only span one group's months, so their size is bounded by the calendar. Monthly metrics
across all groups use partial aggregation.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    first,
    inline,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from indicator_mart.functions.months import (
    first_day,
    month_number_to_label,
    month_number,
)
from indicator_mart.functions.numbers import (
    FIXED_POINT_FACTOR,
    percent_change,
    to_fixed_point,
)
from indicator_mart.functions.quoting import quote_identifier
from indicator_mart.operators.keys import first_per_key
from indicator_mart.operators.screening import get_earliest_readings, validate_readings
from indicator_mart.operators.skew import repartition_by_key
from indicator_mart.operators.star_joins import (
    MONTH_NO,
    get_indicator_facts,
    with_month_number,
    with_natural_keys,
)
from indicator_mart.schema import (
    GROUP_NAME,
    GROUP_ID,
    DIM_GROUP,
    INDICATOR_NAME,
    INDICATOR_ID,
    DIM_INDICATOR,
    MONTH,
    DIM_MONTH,
    SERVICE_ACRONYM,
    SERVICE_ID,
    DIM_SERVICE,
    VALUE,
)
from indicator_mart.settings import REPORT_GROUPS, RESOLUTION_RATE, Catalog
from indicator_mart.sources.tables import StarSchema

# Maximum row count for broadcasting a table with one row per indicator and month.
MAX_BROADCAST_CELLS = 1_000_000


def compute_group_changes(
    star: StarSchema, indicator: str = RESOLUTION_RATE
) -> DataFrame:
    """Return the variation report's unrounded intermediate values per group and month with facts."""
    changes = compute_monthly_changes(
        with_month_number(get_indicator_facts(star, indicator), star), [GROUP_ID]
    )
    return with_natural_keys(
        _with_mean_rate(changes, [MONTH_NO]), star, DIM_GROUP
    ).select(
        _month_label(),
        GROUP_NAME,
        "n_values",
        "mean_valor",
        "previous_month",
        "previous_mean",
        "rate",
        "mean_rate",
        (col("rate") - col("mean_rate")).alias("difference"),
    )


def build_report_per_indicator(
    star: StarSchema, groups: Sequence[str] = REPORT_GROUPS
) -> DataFrame:
    """Build the unrounded variation report for all indicators at once."""
    report_groups = broadcast(
        star.read(DIM_GROUP).filter(col(GROUP_NAME).isin(*groups))
    )
    difference_cols = (
        (F.max(when(col(GROUP_NAME) == group, col("rate"))) - avg("rate")).alias(
            group.lower()
        )
        for group in groups
    )
    report = (
        _compute_indicator_rates(star)
        .join(report_groups, GROUP_ID, "left")
        .groupBy(INDICATOR_ID, MONTH_NO)
        .agg(
            count("*").alias("n_rates"),
            avg("rate").alias("taxa_variacao_media"),
            *difference_cols,
        )
    )
    metric_cols = map(quote_identifier, report.columns[2:])
    return with_natural_keys(report, star, DIM_INDICATOR).select(
        INDICATOR_NAME, _month_label("mes"), *metric_cols
    )


def compute_service_changes(
    star: StarSchema, indicator: str = RESOLUTION_RATE
) -> DataFrame:
    """Compare each group's rate of change within a service to that service's mean rate."""
    series_window = Window.partitionBy(GROUP_ID, SERVICE_ID).orderBy(MONTH_NO)
    rates = (
        _repartition_by_series(
            with_month_number(get_indicator_facts(star, indicator), star), [GROUP_ID]
        )
        .withColumn("previous_valor", lag(VALUE).over(series_window))
        .withColumn(
            "rate",
            percent_change(
                to_fixed_point(col(VALUE)), to_fixed_point(col("previous_valor"))
            ),
        )
        .filter(col("rate").isNotNull())
    )
    rates_with_mean = _with_mean_rate(rates, [MONTH_NO, SERVICE_ID])
    return with_natural_keys(rates_with_mean, star, DIM_GROUP, DIM_SERVICE).select(
        _month_label(),
        SERVICE_ACRONYM,
        GROUP_NAME,
        VALUE,
        "previous_valor",
        "rate",
        "mean_rate",
        (col("rate") - col("mean_rate")).alias("difference"),
    )


def find_top_movers(star: StarSchema, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` groups by increase and by decrease for each indicator and month.

    Rates are compared at six decimal places, with ties broken by name. Spark applies the limit in
    each task before the shuffle, so a month's groups are never all shuffled to one task.
    """
    rounded_rate = F.round("rate", 6)
    changes = (
        _compute_indicator_rates(star)
        .filter(rounded_rate != 0)
        .withColumns(
            {
                "direction": when(rounded_rate > 0, "up").otherwise("down"),
                "size": F.abs(rounded_rate),
            }
        )
    )
    rank_window = Window.partitionBy(INDICATOR_ID, MONTH_NO, "direction").orderBy(
        desc("size"), GROUP_NAME
    )
    top_movers = (
        with_natural_keys(changes, star, DIM_GROUP)
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
    )
    return with_natural_keys(top_movers, star, DIM_INDICATOR).select(
        INDICATOR_NAME, _month_label(), "direction", "rank_no", GROUP_NAME, "rate"
    )


def find_most_influential_groups(
    star: StarSchema, indicator: str = RESOLUTION_RATE
) -> DataFrame:
    """Return the group that most affects each report month's mean rate, and the mean excluding it.

    The mean is unweighted, so one misplaced decimal point in a tiny group can dominate a month's
    results. Rates are compared at six decimal places; ties prefer the lower rate, then the lowest
    group id.
    """
    changes = compute_monthly_changes(
        with_month_number(get_indicator_facts(star, indicator), star), [GROUP_ID]
    )
    group_rate = struct(GROUP_ID, "rate")
    rounded_rate = F.round("rate", 6)
    monthly_stats = (
        changes.filter(col("rate").isNotNull())
        .groupBy(MONTH_NO)
        .agg(
            count("*").alias("n_rates"),
            avg("rate").alias("mean_rate"),
            min_by(group_rate, struct(rounded_rate, GROUP_ID)).alias("lowest"),
            min_by(group_rate, struct(-rounded_rate, GROUP_ID)).alias("highest"),
        )
    )
    mean = col("mean_rate")
    lowest = col("lowest")
    highest = col("highest")
    highest_deviates_more = (
        F.round((highest["rate"] + lowest["rate"]) / 2 - mean, 6) > 0
    )
    most_influential = monthly_stats.select(
        "*", inline(array(when(highest_deviates_more, highest).otherwise(lowest)))
    )
    leave_one_out_mean = mean - try_divide(col("rate") - mean, col("n_rates") - 1)
    return with_natural_keys(most_influential, star, DIM_GROUP).select(
        _month_label(),
        "n_rates",
        mean,
        GROUP_NAME,
        "rate",
        leave_one_out_mean.alias("mean_rate_without"),
    )


def compute_yoy_changes(star: StarSchema) -> DataFrame:
    """Compare each group's monthly mean to its mean exactly twelve calendar months earlier.

    Facts are repartitioned by group only, so a group dimension that is too large to broadcast is
    joined within the same bounded-size partitions.
    """
    series_keys = [GROUP_ID, INDICATOR_ID]
    year_ago_window = (
        Window.partitionBy(*series_keys).orderBy(MONTH_NO).rangeBetween(-12, -12)
    )
    facts = with_month_number(star.facts, star).filter(col(INDICATOR_ID).isNotNull())
    totals = _aggregate_by_month(_repartition_by_series(facts, [GROUP_ID]), series_keys)
    changes = _with_change_rate(
        totals, lambda name: first(name).over(year_ago_window)
    ).dropna(subset=["mean_valor", "previous_mean"])
    n_cells = star.read(DIM_INDICATOR).count() * star.read(DIM_MONTH).count()
    rates_with_mean = _with_mean_rate(
        changes, [INDICATOR_ID, MONTH_NO], n_cells <= MAX_BROADCAST_CELLS
    )
    return with_natural_keys(rates_with_mean, star, DIM_GROUP, DIM_INDICATOR).select(
        INDICATOR_NAME,
        GROUP_NAME,
        _month_label(),
        "mean_valor",
        col("previous_mean").alias("year_ago_mean"),
        "rate",
        "mean_rate",
    )


def find_restated_rates(
    star: StarSchema,
    readings: DataFrame,
    catalog: Catalog,
    indicator: str = RESOLUTION_RATE,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Find group rates in published months that loading ``readings`` would add, remove or change.

    Existing facts belong to both the old and the new state of the mart, while facts that the load
    would insert belong only to the new one, so both reports share a single shuffle by group.
    """
    columns = [GROUP_NAME, SERVICE_ACRONYM, MONTH_NO, VALUE]
    existing = with_natural_keys(
        with_month_number(get_indicator_facts(star, indicator), star),
        star,
        DIM_GROUP,
        DIM_SERVICE,
    )
    validated = validate_readings(readings, catalog, star).filter(
        col(INDICATOR_NAME) == indicator
    )
    incoming = get_earliest_readings(validated).withColumn(
        MONTH_NO, month_number(first_day(col(MONTH)))
    )
    combined = existing.select(*columns, lit(False).alias("is_new")).unionByName(
        incoming.select(*columns, lit(True).alias("is_new"))
    )
    deduplicated = first_per_key(
        _repartition_by_series(combined, [GROUP_NAME]),
        [GROUP_NAME, SERVICE_ACRONYM, MONTH_NO],
        ["is_new"],
    )
    states = when(col("is_new"), lit(["new"])).otherwise(lit(["old", "new"]))
    totals = _aggregate_by_month(
        deduplicated.withColumn("state", explode(states)), [GROUP_NAME, "state"]
    )
    changes = _compare_with_previous(totals, [GROUP_NAME, "state"])
    rates = changes.groupBy(GROUP_NAME, MONTH_NO).agg(
        F.max(when(col("state") == "old", col("rate"))).alias("old_rate"),
        F.max(when(col("state") == "new", col("rate"))).alias("new_rate"),
    )
    old_rate = col("old_rate")
    new_rate = col("new_rate")
    published_months = broadcast(
        rates.filter(old_rate.isNotNull()).select(MONTH_NO).distinct()
    )
    return (
        rates.filter(
            (old_rate.isNull() != new_rate.isNull())
            | (F.abs(new_rate - old_rate) > tolerance)
        )
        .join(published_months, MONTH_NO, "left_semi")
        .select(_month_label(), GROUP_NAME, old_rate, new_rate)
    )


def compute_monthly_totals(facts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return fixed-point ``total`` and ``n_values`` per series and month, partitioned by series."""
    return _aggregate_by_month(_repartition_by_series(facts, series_keys), series_keys)


def compute_monthly_changes(facts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return each series' monthly mean and ``rate`` of change from its previous month with facts."""
    return _compare_with_previous(
        compute_monthly_totals(facts, series_keys), series_keys
    )


def _repartition_by_series(facts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Repartition so that the monthly aggregation and subsequent windows share one shuffle.

    The explicit not-null filters keep all consumers' plans identical up to the shuffle, which lets
    Spark reuse the exchange.
    """
    for key in series_keys:
        facts = facts.filter(col(key).isNotNull())
    return repartition_by_key(facts, *series_keys)


def _aggregate_by_month(facts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    return facts.groupBy(*series_keys, MONTH_NO).agg(
        F.sum(to_fixed_point(col(VALUE))).alias("total"), count(VALUE).alias("n_values")
    )


def _compare_with_previous(totals: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    series_window = Window.partitionBy(*series_keys).orderBy(MONTH_NO)
    return _with_change_rate(totals, lambda name: lag(name).over(series_window))


def _with_change_rate(
    totals: DataFrame, get_baseline: Callable[[str], Column]
) -> DataFrame:
    """Add the current and baseline monthly means, and the rate of change between them.

    ``get_baseline`` returns a column's value in the earlier month. Cross-multiplying sums and
    counts ensures that equal means give a rate of exactly 0.
    """
    totals_with_baseline = totals.withColumns(
        {
            f"earlier_{name}": get_baseline(name)
            for name in (MONTH_NO, "total", "n_values")
        }
    )
    total, n = col("total"), col("n_values")
    earlier_total = col("earlier_total")
    earlier_n = col("earlier_n_values")
    return totals_with_baseline.select(
        *totals.columns,
        try_divide(total, n * FIXED_POINT_FACTOR).alias("mean_valor"),
        month_number_to_label(col(f"earlier_{MONTH_NO}")).alias("previous_month"),
        try_divide(earlier_total, earlier_n * FIXED_POINT_FACTOR).alias(
            "previous_mean"
        ),
        percent_change(total * earlier_n, earlier_total * n).alias("rate"),
    )


def _compute_indicator_rates(star: StarSchema) -> DataFrame:
    changes = compute_monthly_changes(
        with_month_number(star.facts, star), [GROUP_ID, INDICATOR_ID]
    )
    return changes.filter(col("rate").isNotNull())


def _with_mean_rate(
    rates: DataFrame, keys: Sequence[str], broadcast_means: bool = True
) -> DataFrame:
    """Add ``mean_rate`` grouped by ``keys``. Means by month and service always fit in a broadcast."""
    means = rates.groupBy(*keys).agg(avg("rate").alias("mean_rate"))
    return rates.join(broadcast(means) if broadcast_means else means, list(keys))


def _month_label(name: str = MONTH) -> Column:
    return month_number_to_label(col(MONTH_NO)).alias(name)
