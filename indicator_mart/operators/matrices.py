"""Sums over all column pairs of a sparse matrix, without materializing the pairs.

Cells are collected per row, tasks multiply small dense row blocks, and Spark sums the partial
results. The size of that final shuffle depends only on the number of columns.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BLOCK_ROWS = 8192

# Column limit for a model that must fit in one process and is sent to every task.
MAX_MODEL_COLUMNS = 1024


@dataclass(frozen=True)
class MatrixBlock:
    """A dense block of ``rows`` from matrix ``key``. ``values`` is 0 where the ``present`` mask is 0."""

    key: int
    rows: pa.RecordBatch
    columns: np.ndarray
    values: np.ndarray
    present: np.ndarray


def collect_model_columns(cells: DataFrame, column: str) -> list[int]:
    """Collect the sorted distinct values of ``column``. Raise rather than truncate if over the limit."""
    values = cells.select(column).distinct().take(MAX_MODEL_COLUMNS + 1)
    if len(values) > MAX_MODEL_COLUMNS:
        raise ValueError(
            f"{column} has over {MAX_MODEL_COLUMNS} values; merge or drop some first"
        )
    return sorted(value for (value,) in values)


def pack_rows(
    cells: DataFrame,
    matrix_key: str,
    row_keys: Sequence[str],
    column_key: str,
    value: Column,
) -> DataFrame:
    """Return one record per matrix row. ``column_key`` must be low-cardinality to bound record size."""
    cell = struct(col(column_key).alias("column"), value.alias("value"))
    packed_df = cells.groupBy(*row_keys, matrix_key).agg(
        collect_list(cell).alias("cells")
    )
    return packed_df.select(matrix_key, *row_keys, "cells")


def map_blocks(
    packed_df: DataFrame,
    block_func: Callable[[MatrixBlock], Iterable[dict[str, np.ndarray]]],
    output_ddl: str,
) -> DataFrame:
    """Map ``block_func`` over blocks of ``pack_rows``; return the matrix key and ``output_ddl`` columns."""
    schema = StructType([packed_df.schema[0], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            for result in block_func(block):
                arrays = [result[name] for name in arrow_schema.names[1:]]
                yield pa.record_batch(
                    [np.full(len(arrays[0]), block.key), *arrays], arrow_schema
                )

    return packed_df.mapInArrow(process_batches, schema)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[MatrixBlock]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for key in np.unique(keys):
            rows = batch.filter(keys == key)
            for start in range(0, len(rows), MAX_BLOCK_ROWS):
                yield _densify(int(key), rows.slice(start, MAX_BLOCK_ROWS))


def _densify(key: int, rows: pa.RecordBatch) -> MatrixBlock:
    labels, cell_values = (
        array.to_numpy() for array in rows["cells"].flatten().flatten()
    )
    row_indices = np.repeat(
        np.arange(len(rows)), rows["cells"].value_lengths().to_numpy()
    )
    columns, column_indices = np.unique(labels, return_inverse=True)
    values, present = np.zeros((2, len(rows), len(columns)))
    values[row_indices, column_indices] = cell_values
    present[row_indices, column_indices] = 1
    return MatrixBlock(key, rows, columns, values, present)
