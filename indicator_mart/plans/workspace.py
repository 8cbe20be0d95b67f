"""Working copies of the mart that jobs can modify without changing their input directory."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from indicator_mart.mart.store import Mart
from indicator_mart.schema import MART_TABLES, Table
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import get_checkpoint_dir, make_unique_name


def allocate_mart_location(spark: SparkSession) -> tuple[str, str]:
    """Return a unique name and a path under the checkpoint directory for a new mart."""
    name = make_unique_name("mart")
    return name, f"{get_checkpoint_dir(spark)}/{name}"


def create_working_copy(
    source: StarSchema, tables: Iterable[Table] = MART_TABLES
) -> Mart:
    """Copy ``tables`` into a new mart in the checkpoint directory, leaving other tables empty."""
    mart = Mart.open(source.spark, *allocate_mart_location(source.spark))
    mart.copy_from(source, tables)
    return mart
