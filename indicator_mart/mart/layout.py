"""Fact table file layout, which uses data skipping in place of an index on each dimension ID.

Facts are partitioned by load, so that a single rename publishes a load, and then by indicator.
Rows are sorted by month, service and group, and each file holds one range of that sort order.
Filters on month or service skip whole files in a large mart. Otherwise, like filters on group, they
skip all but a few Parquet pages. A correction touches only the files for its indicator and month.
"""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit

from indicator_mart.operators.skew import (
    estimate_size_bytes,
    estimate_output_partitions,
    estimate_task_count,
)
from indicator_mart.schema import (
    GROUP_ID,
    INDICATOR_ID,
    MONTH_ID,
    SERVICE_ID,
    Dimension,
)
from indicator_mart.sources.tables import StarSchema

LOAD_COLUMN = "load_id"
FACT_PARTITION_COLUMNS = (LOAD_COLUMN, INDICATOR_ID)
FILE_SORT_COLUMNS = (MONTH_ID, SERVICE_ID, GROUP_ID)

# A Parquet page is the smallest unit a reader can skip. Smaller tables use smaller pages, so that
# each month of an indicator still gets its own pages.
MIN_PAGE_ROWS, MAX_PAGE_ROWS = 128, 20_000
_TABLE_BYTES_PER_PAGE_ROW = 32 << 10


def create_fact_writer(
    facts: DataFrame, n_partitions: int | None = None
) -> DataFrameWriter:
    """Create a writer for one load. Range partitioning balances tasks despite indicator skew."""
    sort_columns = (INDICATOR_ID, *FILE_SORT_COLUMNS)
    n_partitions = n_partitions or max(
        estimate_output_partitions(facts), estimate_task_count(facts)
    )
    partitioned = facts.repartitionByRange(n_partitions, *sort_columns)
    writer = partitioned.sortWithinPartitions(*sort_columns).write.partitionBy(
        INDICATOR_ID
    )
    return with_page_row_limit(facts, writer)


def with_page_row_limit(facts: DataFrame, writer: DataFrameWriter) -> DataFrameWriter:
    rows_per_page = max(
        estimate_size_bytes(facts) // _TABLE_BYTES_PER_PAGE_ROW, MIN_PAGE_ROWS
    )
    return writer.option(
        "parquet.page.row.count.limit", min(rows_per_page, MAX_PAGE_ROWS)
    )


def get_member_facts(
    star: StarSchema, dimension: Dimension, natural_key: str | None
) -> DataFrame:
    """Return the facts for one dimension member.

    The member's ID is looked up first because page skipping requires a literal in the predicate.
    """
    member = star.read(dimension).filter(col(dimension.key) == lit(natural_key)).first()
    return star.facts.filter(col(dimension.id) == lit(member and member[dimension.id]))
