"""Builders for small corpora. All texts, addresses and credentials in these tests are synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    blocks bucket component copies count digest found group_size hash host keep_id kept payload
    place row score shard size source_key spans target toxic trains weight word
""".split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from (id, text) rows, adding conflicting columns that operators must ignore."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_same_columns(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert set(result.select(CONFLICTING_COLUMNS).collect()) <= {
        tuple(CONFLICTING_COLUMNS)
    }


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def generate_text(seed: object, n_words: int) -> str:
    """Generate random text from a 5,000-word vocabulary, deterministic for a given seed."""
    rng = Random(str(seed))
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n_words))


def reference_tokenize(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())
