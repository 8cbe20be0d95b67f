"""Data quality, correction and maintenance jobs for the mart."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, zeroifnull

from indicator_mart.analytics import spellings
from indicator_mart.mart import loads, maintenance
from indicator_mart.operators import integrity
from indicator_mart.operators.keys import union_all
from indicator_mart.operators.star_joins import (
    MEMBER_KEY,
    all_members,
    member_totals,
    members_with_fact_counts,
    with_natural_keys,
)
from indicator_mart.plans.workspace import create_working_copy
from indicator_mart.schema import (
    DIMENSIONS,
    FACT_TABLE,
    MONTH_START_DATE,
    DIM_GROUP,
    MONTH_ID,
    DIM_MONTH,
    NATURAL_KEY,
    PENDING_FACTS,
    READINGS,
    REMOVAL_REQUESTS,
    SERVICE_ID,
    VALUE,
)
from indicator_mart.session import run_concurrently
from indicator_mart.sources.tables import TableFolder
from indicator_mart.storage import make_folder_path, save, stage

logger = logging.getLogger(__name__)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact keys that pending rows would duplicate; save existing duplicates to a table."""
    source = TableFolder(spark, data_dir)
    duplicates_path = make_folder_path(spark, "repeated_mart_keys")
    if not save(integrity.find_duplicate_mart_keys(source), duplicates_path).isEmpty():
        logger.warning(
            "The mart holds repeated ids or keys; they are listed in %s",
            duplicates_path,
        )
    return integrity.find_fact_key_collisions(source.read(PENDING_FACTS), source)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in pending or stored facts that match no dimension member."""
    source = TableFolder(spark, data_dir)
    facts_by_table = {
        table: source.read(table) for table in (PENDING_FACTS, FACT_TABLE)
    }
    return integrity.orphaned_ids(source, facts_by_table)


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-null, length and type constraint violations in the incoming data."""
    source = TableFolder(spark, data_dir)
    input_tables = (READINGS, PENDING_FACTS)
    return union_all(
        integrity.broken_rules(table, source.read(table)) for table in input_tables
    )


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest reading for each key and return the inserted or updated facts."""
    source = TableFolder(spark, data_dir)
    mart = create_working_copy(source)
    changes = maintenance.apply_corrections(mart, source.read(READINGS), source.catalog)
    changed_facts = with_natural_keys(
        maintenance.get_corrected_facts(mart, changes), mart, *DIMENSIONS
    )
    return changed_facts.select(*NATURAL_KEY, "action", "old_valor", VALUE)


def undo_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load text exports, then readings; roll back the first load and report the impact per member."""
    source = TableFolder(spark, data_dir)
    mart, sheets = run_concurrently(
        spark, lambda: create_working_copy(source), source.sheets
    )
    sheet_load = loads.load_sheets(mart, sheets, source.catalog)
    members_after_sheets = stage(all_members(mart, *DIMENSIONS))
    loads.load_reading_batches(mart, source.read(READINGS), source.catalog)
    members = stage(members_with_fact_counts(mart, *DIMENSIONS))
    maintenance.undo_load(mart, sheet_load.run_id)

    members = members.withColumnRenamed("n_facts", "n_had")
    for origin, snapshot in (
        ("given", all_members(source, *DIMENSIONS)),
        ("sheets", members_after_sheets),
    ):
        member_origins = snapshot.select(*MEMBER_KEY, lit(origin).alias(origin))
        members = members.join(member_origins, MEMBER_KEY, "left")
    n_facts = zeroifnull("n_facts")
    return members.join(
        member_totals(mart).drop("natural_key"), MEMBER_KEY, "left"
    ).select(
        "dim_name",
        "natural_key",
        coalesce("given", "sheets", lit("readings")).alias("origin"),
        (col("n_had") - n_facts).alias("n_undone"),
        isnotnull("n_facts").alias("kept"),
        n_facts.alias("n_facts"),
        "sum_valor",
    )


def compact_fact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append facts in one batch per service and year, compact them, and report the file counts."""
    source = TableFolder(spark, data_dir)
    mart = create_working_copy(source, DIMENSIONS)
    facts = source.facts.join(source.lookup(DIM_MONTH, MONTH_START_DATE), MONTH_ID)

    def append_batch(service_id: int, year: int) -> None:
        in_batch = (col(SERVICE_ID) == service_id) & (F.year(MONTH_START_DATE) == year)
        mart.append(FACT_TABLE, facts.filter(in_batch))

    batch_keys = facts.select(SERVICE_ID, F.year(MONTH_START_DATE)).distinct().collect()
    run_concurrently(
        spark, *(partial(append_batch, *batch_key) for batch_key in batch_keys)
    )
    mart.refresh()
    file_counts = {"files_before": len(mart.facts.inputFiles())}
    maintenance.compact_facts(mart)
    file_counts["files_after"] = len(mart.facts.inputFiles())
    return mart.facts.withColumns(
        {name: lit(n).cast("long") for name, n in file_counts.items()}
    )


def remove_unused_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested members that no fact references and return each request's outcome."""
    source = TableFolder(spark, data_dir)
    outcomes = maintenance.remove_members(
        create_working_copy(source), source.read(REMOVAL_REQUESTS)
    )
    return outcomes.select("request_id", "member_id", "n_facts", "outcome")


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups and indicators stored under multiple spellings of the same normalized name."""
    return spellings.find_spelling_variants(TableFolder(spark, data_dir))


def merge_group_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each group's spelling variants and return the facts that were remapped or dropped."""
    return maintenance.merge_groups(
        create_working_copy(TableFolder(spark, data_dir), [DIM_GROUP, FACT_TABLE])
    )


def group_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster groups by transitive fuzzy name matches to find likely aliases of one company."""
    return spellings.find_alias_clusters(TableFolder(spark, data_dir).read(DIM_GROUP))
