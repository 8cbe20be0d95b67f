"""Shared assertions for comparing results with DuckDB reference queries and checking mart state."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from indicator_mart.mart.store import Mart
from indicator_mart.operators.integrity import find_mart_violations
from indicator_mart.plans.terms_sql import STORED
from indicator_mart.schema import MART_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def read_fact_values(data_dir: str) -> pd.DataFrame:
    """Return facts with a non-null value, cast to float, joined to all their dimensions."""
    facts = run_sql(
        f"WITH {STORED} FROM stored WHERE valor IS NOT NULL", data_dir
    ).to_pandas()
    return facts.astype({"valor": float})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of plain tuples, nulls first."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that columns, types and rows match (doubles within 1e-9) and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)
    return len(actual)


def list_table_files(mart: Mart) -> set[str]:
    return {file for table in MART_TABLES for file in mart.read(table).inputFiles()}


def assert_mart_integrity(mart: Mart) -> None:
    assert not any(
        violations.collect() for violations in find_mart_violations(mart).values()
    )


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
