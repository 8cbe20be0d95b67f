"""Storage-agnostic read access to a star schema."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from indicator_mart.operators.sheets import Sheets, sheets_from_exports
from indicator_mart.schema import (
    FACT_TABLE,
    SERVICE_CATALOG,
    SHEET_FILES,
    SHEET_ROWS,
    Dimension,
    Table,
)
from indicator_mart.settings import Catalog, Service


class StarSchema(ABC):
    """Interface to the fact table and its four dimensions, used as the input to every analysis."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Return the current rows of a table."""

    def relation(self, table: Table) -> str:
        """Return the table's name for use in SQL. By default, this registers a temporary view."""
        view_name = f"{table.name}_{sha256(repr(self).encode()).hexdigest()[:12]}"
        self.read(table).createOrReplaceTempView(view_name)
        return view_name

    @property
    def facts(self) -> DataFrame:
        return self.read(FACT_TABLE)

    def lookup(self, dimension: Dimension, *columns: str) -> DataFrame:
        """Return a lookup table of a dimension's id and ``columns`` (by default its natural key).

        Only bounded dimensions get a broadcast hint. For the others, Spark checks their size and
        falls back to a shuffle join above the broadcast threshold.
        """
        lookup_df = self.read(dimension).select(
            dimension.id, *(columns or [dimension.key])
        )
        return broadcast(lookup_df) if dimension.bounded else lookup_df


@dataclass(frozen=True)
class TableFolder(StarSchema):
    """A read-only folder with one ``<table>.parquet`` per mart table or raw input."""

    spark: SparkSession
    path: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            f"{self.path}/{table.name}.parquet"
        )

    @cached_property
    def catalog(self) -> Catalog:
        """The loader configuration, with one manually maintained row per service."""
        return tuple(Service(*row) for row in self.read(SERVICE_CATALOG).collect())

    def sheets(self) -> Sheets:
        """Read the sheets that were received as text exports."""
        return sheets_from_exports(
            self.read(SHEET_FILES), self.read(SHEET_ROWS), self.catalog
        )
