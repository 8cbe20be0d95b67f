"""Insert-only writes to the mart.

Each step inserts only the rows that an anti join finds missing, and dimension members are committed
before the facts that reference them. Loads are therefore idempotent: a rerun, even after a crash,
completes the load without creating duplicates. Each run records its ID ranges before writing, so
its rows can always be identified.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from indicator_mart.functions.months import first_day
from indicator_mart.functions.services import service_name
from indicator_mart.mart.audit import AuditLog
from indicator_mart.operators.keys import with_surrogate_keys
from indicator_mart.operators.skew import anti_join
from indicator_mart.operators.star_joins import (
    all_members,
    get_facts_in_matching_months,
    find_candidate_facts,
    with_dimension_ids,
)
from indicator_mart.schema import (
    DIMENSIONS,
    FACT_KEY,
    FACT_TABLE,
    MONTH_START_DATE,
    MONTH,
    DIM_MONTH,
    NATURAL_KEY,
    SERVICE_ACRONYM,
    SERVICE_NAME,
    DIM_SERVICE,
    Dimension,
    Table,
)
from indicator_mart.session import run_concurrently
from indicator_mart.settings import Catalog
from indicator_mart.storage import stage


@dataclass(frozen=True)
class InsertResult:
    """The input ``rows`` inserted by the run, and the same rows as ``stored`` in the mart."""

    rows: DataFrame
    stored: DataFrame


@dataclass(frozen=True)
class CommitPolicy:
    """The number of commits to split new facts into, and a callback to run between commits.

    An interrupted backfill keeps its completed commits. If ``count`` is at least two, two or more
    new facts always produce at least two commits.
    """

    count: int = 1
    between: Callable[[], None] = lambda: None


def insert_facts(log: AuditLog, facts: DataFrame) -> InsertResult:
    """Insert the ``facts`` that are not yet in the mart.

    The input must be unique on the four dimension IDs. Existing values are never overwritten,
    even if they are null.
    """
    return _insert_missing(
        log, facts, get_facts_in_matching_months(facts, log.mart), CommitPolicy()
    )


def insert_values(
    log: AuditLog,
    values: DataFrame,
    catalog: Catalog,
    commit_policy: CommitPolicy = CommitPolicy(),
) -> InsertResult:
    """Insert staged ``values``, unique on the natural key: dimension members first, then facts."""
    insert_dimension_members(log, values, catalog)
    facts, existing_facts = run_concurrently(
        log.mart.spark,
        lambda: with_dimension_ids(values, log.mart).drop(*NATURAL_KEY),
        lambda: get_facts_in_matching_months(values, log.mart),
    )
    return _insert_missing(
        log, facts, find_candidate_facts(existing_facts, facts), commit_policy
    )


def insert_dimension_members(
    log: AuditLog, values: DataFrame, catalog: Catalog
) -> None:
    """Insert missing month, group, service and indicator members, scanning ``values`` once."""
    mart = log.mart
    join_keys = ["dim_name", "natural_key"]
    natural_keys = values.select(
        *(col(dimension.key).alias(dimension.name) for dimension in DIMENSIONS)
    )
    required_members = natural_keys.unpivot(
        [], natural_keys.columns, *join_keys
    ).distinct()
    new_members = stage(
        required_members.join(all_members(mart, *DIMENSIONS), join_keys, "left").filter(
            "member_id IS NULL"
        )
    )

    def append_members(dimension: Dimension) -> None:
        members = new_members.filter(col("dim_name") == dimension.name).select(
            "natural_key"
        )
        members = members.toDF(dimension.key)
        if dimension == DIM_MONTH:
            members = members.withColumn(MONTH_START_DATE, first_day(col(MONTH)))
        if dimension == DIM_SERVICE:
            members = members.withColumn(
                SERVICE_NAME, service_name(col(SERVICE_ACRONYM), catalog)
            )
        _append_with_ids(log, dimension, members, CommitPolicy())

    affected_dims = {
        name for (name,) in new_members.select("dim_name").distinct().collect()
    }
    run_concurrently(
        mart.spark,
        *(partial(append_members, d) for d in DIMENSIONS if d.name in affected_dims)
    )


def _insert_missing(
    log: AuditLog,
    facts: DataFrame,
    existing_facts: DataFrame,
    commit_policy: CommitPolicy,
) -> InsertResult:
    join_keys = list(FACT_KEY)
    in_previous_attempt = log.has_inserted(FACT_TABLE)
    missing_facts = anti_join(facts, existing_facts, join_keys)
    inserted = _append_with_ids(log, FACT_TABLE, missing_facts, commit_policy)
    if in_previous_attempt is not None:
        previously_inserted = existing_facts.filter(in_previous_attempt).select(
            FACT_TABLE.id, *join_keys
        )
        inserted = inserted.unionByName(facts.join(previously_inserted, join_keys))
    in_current_run = log.has_inserted(FACT_TABLE)
    return InsertResult(
        inserted,
        log.mart.facts.filter(lit(False) if in_current_run is None else in_current_run),
    )


def _append_with_ids(
    log: AuditLog, table: Table, df: DataFrame, commit_policy: CommitPolicy
) -> DataFrame:
    new_rows = stage(
        with_surrogate_keys(df, table.unique_keys[0], table.id, log.mart.last_id(table))
    )
    first_id, last_id = new_rows.agg(F.min(table.id), F.max(table.id)).first()
    if first_id is not None:
        log.claim_ids(table, first_id, last_id)
        boundaries = {
            first_id + (last_id + 1 - first_id) * i // commit_policy.count
            for i in range(commit_policy.count + 1)
        }
        for start, stop in pairwise(sorted(boundaries)):
            if start > first_id:
                commit_policy.between()
            log.mart.append(
                table, new_rows.filter(col(table.id).between(start, stop - 1))
            )
    return new_rows
