"""Time series jobs, with one series per group, service and indicator."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.analytics import series
from indicator_mart.sources.tables import TableFolder


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing twelve-month and year-to-date statistics for each fact."""
    return series.compute_rolling_stats(TableFolder(spark, data_dir))


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that declined for three or more consecutive months."""
    return series.find_declining_streaks(TableFolder(spark, data_dir))


def fill_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled and interpolated values for the missing months the report skips."""
    return series.impute_missing_months(TableFolder(spark, data_dir))


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to the series median, such as values with misplaced decimal points."""
    return series.find_outliers(TableFolder(spark, data_dir))


def series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a long-term linear trend to each series to distinguish steady improvement from noise."""
    return series.fit_linear_trends(TableFolder(spark, data_dir))


def smooth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each series to reveal level shifts."""
    return series.exponential_smoothing(TableFolder(spark, data_dir))
