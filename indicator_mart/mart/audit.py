"""Audit data stored alongside the mart for each load: its report, ID ranges and rejected rows."""

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from indicator_mart.mart.store import Mart
from indicator_mart.schema import Table
from indicator_mart.storage import (
    make_timestamped_name,
    make_folder,
    list_entry_names,
    write_if_absent,
)


@dataclass(frozen=True)
class AuditLog:
    """The audit tables of one run, stored at ``<mart>/audit/<name>/run=<run_id>``."""

    mart: Mart
    run_id: str = field(default_factory=make_timestamped_name)

    def record(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to an audit table and read it back. A replayed run keeps its first write."""
        write_if_absent(self.mart.spark, self._path(name), df.write.parquet)
        return self.mart.spark.read.schema(df.schema).parquet(self._path(name))

    def read(self, name: str) -> DataFrame:
        return self.mart.spark.read.parquet(self._path(name))

    def claim_ids(self, table: Table, first_id: int, last_id: int) -> None:
        """Reserve an ID range exclusively for this run, before any row is written with it."""
        self.mart.reserve_ids(table, last_id)
        make_folder(
            self.mart.spark, f"{self._path('ids')}/{table.name}/{first_id}-{last_id}"
        )

    def has_inserted(self, table: Table) -> Column | None:
        """Return a predicate matching this run's rows in ``table``, or None if it claimed no IDs."""
        range_names = list_entry_names(
            self.mart.spark, f"{self._path('ids')}/{table.name}"
        )
        predicates = [
            col(table.id).between(*map(int, name.split("-"))) for name in range_names
        ]
        return reduce(or_, predicates) if predicates else None

    def _path(self, name: str) -> str:
        return f"{self.mart.location}/audit/{name}/run={self.run_id}"


def list_run_ids(mart: Mart, *table_names: str) -> list[str]:
    """Return the sorted IDs of runs that wrote any of the given audit tables (default: all)."""
    root = f"{mart.location}/audit"
    folders = (
        f"{root}/{name}" for name in table_names or list_entry_names(mart.spark, root)
    )
    run_partitions = {
        entry for folder in folders for entry in list_entry_names(mart.spark, folder)
    }
    return sorted(entry.removeprefix("run=") for entry in run_partitions)


def read_audit_history(mart: Mart, name: str) -> DataFrame:
    """Read an audit table across all runs, with the run ID in the ``run`` column."""
    return mart.spark.read.parquet(f"{mart.location}/audit/{name}")
