"""Jobs that aggregate indicators across all groups."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.analytics import composition, correlations, sketches, summaries
from indicator_mart.sources.tables import TableFolder
from indicator_mart.storage import make_folder_path, save


def yearly_group_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank groups within each service by yearly resolution rate."""
    return summaries.yearly_ranking(TableFolder(spark, data_dir))


def subscriber_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean resolution rate weighted by subscriber count."""
    return summaries.weighted_means(TableFolder(spark, data_dir))


def indicator_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each indicator by service, year and quarter, with subtotals, for dashboards."""
    return summaries.subtotals(TableFolder(spark, data_dir))


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the groups that report each month, and those that start, resume or stop reporting."""
    return summaries.coverage(TableFolder(spark, data_dir))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between indicators for each service."""
    return correlations.correlate_indicators(TableFolder(spark, data_dir))


def composition_adjusted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's monthly resolution rate, adjusted for groups entering and leaving."""
    return composition.compute_adjusted_means(TableFolder(spark, data_dir))


def approx_reporting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches of the reporting groups and estimate all distinct counts from them."""
    monthly_sketches = sketches.build_group_sketches(TableFolder(spark, data_dir))
    return sketches.estimate_group_counts(
        save(monthly_sketches, make_folder_path(spark, "group_sketches"))
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles per indicator, service and year for benchmarking groups."""
    return sketches.estimate_percentiles(TableFolder(spark, data_dir))
