"""Jobs for the variation report and related analyses."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.analytics import variation
from indicator_mart.mart.report import (
    get_earliest_months,
    publish_report,
    with_normalized_column_names,
)
from indicator_mart.schema import READINGS
from indicator_mart.sources.tables import TableFolder


def variation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the main report: mean monthly change and each group's deviation from it."""
    return with_normalized_column_names(
        spark.table(publish_report(TableFolder(spark, data_dir)))
    )


def preview_report(spark: SparkSession, data_dir: str, n_months: int = 5) -> DataFrame:
    """Return the earliest ``n_months`` months of the variation report."""
    return get_earliest_months(variation_report(spark, data_dir), n_months)


def group_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variation report for all groups in long format, with intermediate metrics."""
    return variation.compute_group_changes(TableFolder(spark, data_dir))


def variation_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the variation report for every indicator."""
    return variation.build_report_per_indicator(TableFolder(spark, data_dir))


def variation_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's monthly change rate with the mean rate for the same service."""
    return variation.compute_service_changes(TableFolder(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five groups by percent increase and by decrease, per indicator and month."""
    return variation.find_top_movers(TableFolder(spark, data_dir))


def mean_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's mean rate with and without its most influential group."""
    return variation.find_most_influential_groups(TableFolder(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year changes for each month to control for seasonality."""
    return variation.compute_yoy_changes(TableFolder(spark, data_dir))


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published rates that change when late-arriving readings are loaded."""
    source = TableFolder(spark, data_dir)
    return variation.find_restated_rates(source, source.read(READINGS), source.catalog)
