"""Jobs that train a model on the mart and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from indicator_mart.models import forecasting, imputation, peers, plausibility
from indicator_mart.schema import FACT_ID
from indicator_mart.sources.tables import TableFolder


def forecast_next_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the resolution rate for the latest six months, training on earlier data."""
    return forecasting.forecast(TableFolder(spark, data_dir))


def predict_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a group's resolution rate falls, for the latest six months."""
    return forecasting.predict_decline_risk(TableFolder(spark, data_dir))


def cluster_group_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign groups to five clusters by service quality, for fairer peer comparisons."""
    return peers.cluster_peer_groups(TableFolder(spark, data_dir))


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute values for null facts, and for a 10% holdout of all facts used for validation."""
    return imputation.estimate_values(
        TableFolder(spark, data_dir), hidden=col(FACT_ID) % 10 == 0
    )


def score_implausible_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank monthly reports for audit by how inconsistent their values are with each other."""
    return plausibility.score_reports(TableFolder(spark, data_dir))
