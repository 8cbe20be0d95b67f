"""Replay existing table rows through a streaming job, for example to run a backfill."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, pmod

from indicator_mart.operators.skew import estimate_output_partitions
from indicator_mart.schema import Table
from indicator_mart.storage import make_folder_path
from indicator_mart.streaming.job import StreamJob, read_landing_stream


def replay(
    table: Table,
    df: DataFrame,
    job_factory: Callable[[DataFrame, str], StreamJob],
    order: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Feed ``df`` to a job in batches through a landing directory and return the final result.

    The job is recreated for each batch and resumes from its checkpoint, as in a scheduled run.
    If ``order`` names an integer or timestamp column, batches cover ascending ranges of its
    values. Otherwise, rows are assigned to batches by a hash of all columns.
    """
    spark = df.sparkSession
    folder = make_folder_path(spark, f"{table.name}_stream")
    landing_path = f"{folder}/landing"
    hash_bucket = pmod(F.hash(*df.columns), lit(n_batches))
    batch_id_col = (
        _assign_quantile_batches(df, order, n_batches) if order else hash_bucket
    )
    for batch_id in range(n_batches):
        df.filter(batch_id_col == batch_id).write.mode("append").parquet(landing_path)
        job = job_factory(read_landing_stream(spark, table, landing_path), folder)
        replace(job, state_partitions=estimate_output_partitions(df)).catch_up()
    return job.result()


def _assign_quantile_batches(df: DataFrame, order: str, n_batches: int) -> Column:
    """Assign batch ids by quantile. Boundaries are collected as strings to avoid time zone shifts."""
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    bounds = (
        df.agg(percentile_approx(order, quantiles, 100).cast("array<string>")).first()[
            0
        ]
        or []
    )
    data_type = df.schema[order].dataType
    return sum(
        (
            (col(order) > lit(bound).cast(data_type)).cast("int")
            for bound in bounds[:-1]
        ),
        lit(0),
    )
