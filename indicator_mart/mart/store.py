"""The stored mart: five Parquet tables and a report view, registered under one namespace."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, raise_error
from pyspark.sql.types import StringType

from indicator_mart.functions.quoting import quote_identifier, quote_literal
from indicator_mart.mart import rewrites
from indicator_mart.mart.layout import (
    LOAD_COLUMN,
    FACT_PARTITION_COLUMNS,
    create_fact_writer,
)
from indicator_mart.mart.report import publish_report
from indicator_mart.operators.keys import get_max_id, union_all
from indicator_mart.schema import FACT_TABLE, MART_TABLES, Field, Table
from indicator_mart.session import run_concurrently, temporary_settings
from indicator_mart.settings import DEFAULT_REPORT, ReportSpec
from indicator_mart.sources.tables import StarSchema
from indicator_mart.storage import (
    VersionedOutput,
    qualify_path,
    make_timestamped_name,
    make_folder,
    temporary_stages,
    write_if_absent,
)

Transform = Callable[[DataFrame], DataFrame]

DESCRIPTION = "Monthly service indicators of company groups, as a star schema."

_LOAD_FIELD = Field(
    LOAD_COLUMN, StringType(), "The folder in which the fact was published."
)

# Partitions are discovered from the file system, so a renamed folder needs no catalog update.
_UNTRACKED_PARTITIONS = {"spark.sql.hive.manageFilesourcePartitions": "false"}

_DICTIONARY = "kind string, table_name string, column_name string, data_type string, description string"


@dataclass(frozen=True)
class Mart(StarSchema):
    """A mart registered as ``name`` in the catalog and stored under ``location``.

    The files are the source of truth; the catalog only points to them. Only one job may write at
    a time.
    """

    spark: SparkSession
    name: str
    location: str
    report_spec: ReportSpec = DEFAULT_REPORT

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        name: str,
        location: str,
        report_spec: ReportSpec = DEFAULT_REPORT,
    ) -> "Mart":
        """Open the mart, creating missing objects and registering stored tables. Idempotent."""
        mart = cls(spark, name, qualify_path(spark, location), report_spec)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} "
            f"COMMENT {quote_literal(DESCRIPTION)} LOCATION {quote_literal(mart.location)}"
        )
        mart.refresh()
        publish_report(mart, report_spec, name)
        return mart

    def refresh(self) -> None:
        """Complete any interrupted file swap and pick up writes made by other applications."""
        rewrites.commit_pending_files(self.spark, self._folder(FACT_TABLE))
        run_concurrently(
            self.spark, *(partial(self._register, table) for table in MART_TABLES)
        )

    @contextmanager
    def changing(self) -> Iterator[None]:
        """Scope one write operation: refresh on entry and clean up staged tables on exit."""
        self.refresh()
        with temporary_stages(self.spark):
            yield

    def relation(self, table: Table) -> str:
        return quote_identifier(self.name, table.name)

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self.relation(table)).select(table.columns)

    def report(self) -> DataFrame:
        """Return the published variation report, ordered by month."""
        return self.spark.table(quote_identifier(self.name, self.report_spec.view))

    def last_id(self, table: Table) -> int:
        """Return the table's id high-water mark, which new ids must exceed.

        The mark is persisted alongside the table, so the next call scans only files with higher
        ids, and the ids of deleted rows are never reused.
        """
        high_water_mark = self._id_notes(table).latest_number() or 0
        max_id = max(
            high_water_mark,
            get_max_id(
                self.read(table).filter(col(table.id) > high_water_mark), table.id
            ),
        )
        if max_id > high_water_mark:
            self.reserve_ids(table, max_id)
        return max_id

    def reserve_ids(self, table: Table, max_id: int) -> None:
        """Reserve all ids up to ``max_id`` so they are not reassigned, even if never stored."""
        make_folder(self.spark, self._id_notes(table).path(max_id))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without deduplicating; the loads are responsible for key uniqueness.

        Facts are published atomically with a single rename.
        """
        df = _conform_to_schema(table, df)
        if table == FACT_TABLE:
            write_if_absent(
                self.spark,
                _new_load_path(self._folder(table)),
                create_fact_writer(df).parquet,
            )
            self.spark.catalog.refreshTable(self.relation(table))
        else:
            df.write.insertInto(self.relation(table))

    def copy_from(
        self, source: StarSchema, tables: Iterable[Table] = MART_TABLES
    ) -> None:
        """Populate empty tables from another star schema, preserving ids."""
        run_concurrently(
            self.spark, *(partial(self.append, t, source.read(t)) for t in tables)
        )

    def replace(self, table: Table, df: DataFrame, n_ranges: int | None = None) -> None:
        """Publish ``df`` as the table's new version. A failed write leaves the table unchanged."""
        df = _conform_to_schema(table, df)

        def write(folder: str) -> None:
            if table == FACT_TABLE:
                create_fact_writer(df, n_ranges).parquet(_new_load_path(folder))
            else:
                df.write.parquet(folder)

        self.last_id(table)
        self._versions(table).publish(write)
        self._register(table)

    def rewrite_facts(self, filter_affected: Transform, transform: Transform) -> None:
        """Apply ``transform`` to only the files containing facts that ``filter_affected`` selects.

        Both functions must pass through any extra columns and must not modify keys.
        """
        stored_facts = self.spark.table(self.relation(FACT_TABLE))
        facts_with_path = stored_facts.select(
            *FACT_TABLE.columns, rewrites.relative_file_path()
        )
        files = [
            file
            for (file,) in filter_affected(facts_with_path)
            .select(rewrites.FILE_COLUMN)
            .distinct()
            .collect()
        ]
        if files:
            folder = self._folder(FACT_TABLE)
            reader = self.spark.read.schema(stored_facts.schema).option(
                "basePath", folder
            )
            df = reader.parquet(*(f"{folder}/{file}" for file in files))
            transformed = transform(
                df.select(*FACT_TABLE.columns, rewrites.relative_file_path())
            )
            self.last_id(FACT_TABLE)
            rewrites.replace_files(
                folder, files, transformed.select(facts_with_path.columns), stored_facts
            )
            self.spark.catalog.refreshTable(self.relation(FACT_TABLE))

    def describe(self) -> DataFrame:
        """Return the data dictionary describing the namespace, tables, views and columns."""
        return self.spark.createDataFrame(
            list(self._dictionary()), _DICTIONARY
        ).coalesce(1)

    def profile(self) -> DataFrame:
        """Return each table column's dictionary entry with its row count and non-null count."""
        counts = union_all(
            self.read(table)
            .agg(
                count("*").alias("n_rows"), *(count(c).alias(c) for c in table.columns)
            )
            .unpivot("n_rows", table.columns, "column_name", "n_filled")
            .withColumn("table_name", lit(table.name))
            for table in MART_TABLES
        )
        return self.describe().drop("kind").join(counts, ["table_name", "column_name"])

    def _dictionary(self) -> Iterator[tuple]:
        catalog = self.spark.catalog
        yield "namespace", None, None, None, catalog.getDatabase(self.name).description
        for entry in self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.name)}"
        ).collect():
            if entry.isTemporary:
                continue
            relation = quote_identifier(self.name, entry.tableName)
            table = catalog.getTable(relation)
            kind = "view" if table.tableType == "VIEW" else "table"
            yield kind, table.name, None, None, table.description
            for field in self.spark.table(relation).schema:
                data_type = field.dataType.simpleString()
                yield "column", table.name, field.name, data_type, field.metadata.get(
                    "comment"
                )

    def _versions(self, table: Table) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.location}/{table.name}")

    def _folder(self, table: Table) -> str:
        versions = self._versions(table)
        return versions.path(versions.latest_number() or 0)

    def _id_notes(self, table: Table) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.location}/{table.name}/last_id")

    def _register(self, table: Table) -> None:
        """Point the catalog at the table's latest version, without ever dropping its entry."""
        folder = self._folder(table)
        relation = self.relation(table)
        if not self.spark.catalog.tableExists(relation):
            make_folder(self.spark, folder)
            with temporary_settings(
                self.spark, _UNTRACKED_PARTITIONS if table == FACT_TABLE else {}
            ):
                self.spark.sql(_create_table_sql(table, relation, folder))
            return
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {relation}").collect())
        registered_folder = properties.get("mart.folder", "")
        if not registered_folder.startswith(f"{self._versions(table).root}/"):
            raise ValueError(
                f"{relation} exists, but not as part of the mart at this location"
            )
        if registered_folder != folder:
            for clause in _location_clauses(folder):
                self.spark.sql(f"ALTER TABLE {relation} SET {clause}")
        self.spark.catalog.refreshTable(relation)


def _new_load_path(folder: str) -> str:
    return f"{folder}/{LOAD_COLUMN}={make_timestamped_name()}"


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    return df.select(*map(_enforce_not_null, table.fields)).to(table.schema)


def _enforce_not_null(field: Field) -> Column:
    """Fail the write on a null in a required column, since Parquet does not enforce NOT NULL."""
    if not field.required:
        return col(field.name)
    return coalesce(field.name, raise_error(f"{field.name} is required")).alias(
        field.name
    )


def _create_table_sql(table: Table, relation: str, folder: str) -> str:
    fields, partition_clause = table.fields, ""
    if table == FACT_TABLE:
        fields += (_LOAD_FIELD,)
        partition_clause = f"PARTITIONED BY ({', '.join(FACT_PARTITION_COLUMNS)})"
    columns = ", ".join(
        f"{field.name} {field.type.simpleString()} COMMENT {quote_literal(field.description)}"
        for field in fields
    )
    return (
        f"CREATE TABLE IF NOT EXISTS {relation} ({columns}) USING parquet {partition_clause} "
        f"COMMENT {quote_literal(table.description)} {' '.join(_location_clauses(folder))}"
    )


def _location_clauses(folder: str) -> tuple[str, str]:
    return (
        f"LOCATION {quote_literal(folder)}",
        f"TBLPROPERTIES ('mart.folder' = {quote_literal(folder)})",
    )
