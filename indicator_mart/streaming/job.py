"""Shared streaming utilities: landing folder sources, checkpointing and exactly-once output.

After a restart, Spark replays the unfinished micro-batch with the same batch ID and rows. Writes
are idempotent per batch ID, so no data is lost or duplicated.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from indicator_mart.schema import Table
from indicator_mart.session import temporary_settings
from indicator_mart.storage import (
    VersionedOutput,
    make_folder,
    stage,
    temporary_stages,
    write_if_absent,
)

Transform = Callable[[DataFrame], DataFrame]

# Approximate size limit per micro-batch when processing a backlog.
MICRO_BATCH_BYTES = 64 << 30

# Keys are never evicted, so keep state on disk in RocksDB instead of on the executor heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """Passes each micro-batch of ``rows`` and its ID to ``handle``, checkpointing in ``folder``.

    ``result`` reads the output written so far. ``state_partitions`` is fixed on the first run and
    defaults to the session's shuffle partitions.
    """

    rows: DataFrame
    folder: str
    handle: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    state_partitions: int | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query in the background, passing arguments to Spark's ``trigger``."""
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self._process
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        with temporary_settings(self.rows.sparkSession, self._state_settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process everything that has landed since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _state_settings(self) -> dict[str, str]:
        """Return the session's state store settings, with ``STATE_STORE_CONFIG`` as defaults."""
        conf = self.rows.sparkSession.conf
        settings = {
            key: conf.get(key, value) for key, value in STATE_STORE_CONFIG.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage the micro-batch so state is updated once, even if the handler reads it repeatedly.

        The handler receives it in the job's own session, where adaptive execution is not disabled.
        """
        spark = self.rows.sparkSession
        with temporary_stages(spark):
            self.handle(stage(batch_df, spark), batch_id)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, does not skip old files."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFileAge="36500d", maxBytesPerTrigger=MICRO_BATCH_BYTES)


def read_landing_stream(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the table's declared schema."""
    make_folder(spark, folder)
    return create_file_stream_reader(spark, table.schema).parquet(folder)


def deduplicate_stream(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """Emit each key once in update mode, with ``aggs`` computed over its first micro-batch.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a resend
    loop cannot overload a single task. A key is new if all of its rows arrived in one micro-batch,
    within which Spark keeps the current timestamp constant.
    """
    is_new = (F.min("portion_time") == F.max("portion_time")).alias("is_new")
    timestamped = df.withColumn("portion_time", current_timestamp())
    return timestamped.groupBy(keys).agg(*aggs, is_new).filter("is_new").drop("is_new")


def append_micro_batch(batch_df: DataFrame, table_path: str, batch_id: int) -> None:
    write_if_absent(
        batch_df.sparkSession,
        f"{table_path}/portion={batch_id}",
        batch_df.write.parquet,
    )


def read_micro_batches(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).drop("portion")


def read_previous_micro_batches(
    template_df: DataFrame, table_path: str, batch_id: int
) -> DataFrame:
    """Read the micro-batches appended before ``batch_id``, using the schema of ``template_df``."""
    if not batch_id:
        return template_df.limit(0)
    existing = template_df.sparkSession.read.schema(template_df.schema).parquet(
        table_path
    )
    return existing.filter(col("portion") < batch_id).drop("portion")


def create_append_job(aggregate: DataFrame, folder: str) -> StreamJob:
    """Create a job that appends the rows of a streaming aggregation updated in each micro-batch."""
    spark = aggregate.sparkSession
    output_path = f"{folder}/output"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_micro_batch(batch_df, output_path, batch_id)

    return StreamJob(
        aggregate,
        folder,
        process_batch,
        lambda: read_micro_batches(spark, output_path),
        "update",
    )


def create_summary_job(
    updates: DataFrame,
    folder: str,
    summarize: Callable[[DataFrame, int], DataFrame],
    merge: Transform,
    finalize: Transform,
) -> StreamJob:
    """Create a job that maintains a small summary of the ``updates`` from a streaming aggregation.

    Each micro-batch is summarized separately, ``merge`` combines that with the previous summary,
    and the output of ``finalize`` is published as a new version. The aggregation state itself is
    never written out.
    """
    spark = updates.sparkSession
    summaries = VersionedOutput(spark, f"{folder}/summary")
    output = VersionedOutput(spark, f"{folder}/output")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_summaries = summarize(batch_df, batch_id)
        if batch_id:
            partial_summaries = partial_summaries.unionByName(
                spark.read.parquet(summaries.path(batch_id - 1))
            )
        write_if_absent(
            spark, summaries.path(batch_id), merge(partial_summaries).write.parquet
        )
        summary = spark.read.parquet(summaries.path(batch_id))
        write_if_absent(spark, output.path(batch_id), finalize(summary).write.parquet)

    return StreamJob(
        updates,
        folder,
        process_batch,
        lambda: spark.read.parquet(output.latest()),
        "update",
    )
