"""Operations that rewrite stored rows: corrections, merges, deletions, rollbacks and compaction.

Each one replaces files or whole tables in an order that preserves referential integrity.
Changes are recorded in the audit tables before they are applied.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from indicator_mart.functions.text import normalize_spelling
from indicator_mart.mart.audit import AuditLog, list_run_ids
from indicator_mart.mart.inserts import insert_dimension_members
from indicator_mart.mart.store import Mart
from indicator_mart.operators.keys import last_per_key, with_surrogate_keys
from indicator_mart.operators.screening import filter_accepted, validate_readings
from indicator_mart.operators.skew import (
    BYTES_PER_PARTITION,
    estimate_size_bytes,
    join_lookup,
    aggregate_by_key,
)
from indicator_mart.operators.star_joins import (
    STORED_VALUE,
    is_in_matching_months,
    members_with_fact_counts,
    with_stored_fact,
)
from indicator_mart.schema import (
    DIMENSIONS,
    FACT_ID,
    FACT_KEY,
    FACT_TABLE,
    GROUP_NAME,
    GROUP_ID,
    DIM_GROUP,
    INDICATOR_ID,
    MONTH_ID,
    NATURAL_KEY,
    SERVICE_ID,
    VALUE,
    Dimension,
)
from indicator_mart.settings import Catalog
from indicator_mart.storage import stage


def apply_corrections(mart: Mart, readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Upsert the latest reading for each natural key. Updated facts keep their id.

    Only files containing an updated fact are rewritten. Returns the ``id_fato``, ``action`` and
    ``old_valor`` of every fact inserted or updated.
    """
    audit_log = AuditLog(mart)
    with mart.changing():
        accepted = filter_accepted(validate_readings(readings, catalog, mart))
        latest = last_per_key(accepted, NATURAL_KEY, ["sent_at", "reading_id"])
        latest = stage(latest.select(*NATURAL_KEY, VALUE))
        insert_dimension_members(audit_log, latest, catalog)
        upserts = stage(
            with_stored_fact(latest, mart)
            .filter(~col(VALUE).eqNullSafe(col(STORED_VALUE)))
            .select(*FACT_TABLE.columns, col(STORED_VALUE).alias("old_valor"))
        )
        updates = upserts.filter(col(FACT_ID).isNotNull())
        new_facts = upserts.filter(col(FACT_ID).isNull()).drop(FACT_ID)
        inserts = with_surrogate_keys(
            new_facts, FACT_KEY, FACT_ID, mart.last_id(FACT_TABLE)
        )
        changes = updates.withColumn("action", lit("update")).unionByName(
            inserts.withColumn("action", lit("insert"))
        )
        audit_records = audit_log.record(
            "corrections", changes.select(FACT_ID, "action", "old_valor")
        )
        _update_values(mart, updates)
        min_id, max_id = inserts.agg(F.min(FACT_ID), F.max(FACT_ID)).first()
        if min_id is not None:
            audit_log.claim_ids(FACT_TABLE, min_id, max_id)
            mart.append(FACT_TABLE, inserts)
        return audit_records


def get_corrected_facts(mart: Mart, changes: DataFrame) -> DataFrame:
    """Join the ``changes`` returned by ``apply_corrections`` to their stored facts.

    Inserts share one id range, so a range filter avoids a full scan. Updates can have any id, and
    are joined separately so that their size alone determines whether the facts are shuffled.
    """
    is_insert = col("action") == "insert"
    inserts = changes.filter(is_insert)
    updates = stage(changes.filter(~is_insert))
    min_id, max_id = inserts.agg(F.min(FACT_ID), F.max(FACT_ID)).first()
    inserted_facts = mart.facts.filter(col(FACT_ID).between(min_id, max_id)).join(
        inserts, FACT_ID
    )
    return inserted_facts.unionByName(mart.facts.join(updates, FACT_ID))


def undo_load(mart: Mart, run_id: str) -> None:
    """Delete the facts a run inserted, and the members it added that no other fact references.

    Rows are identified by the ids the run claimed, so the rollback does not need the run's input
    and still works after compaction. Facts are deleted before dimension members. Idempotent:
    rerunning completes an interrupted rollback and is otherwise a no-op.
    """
    if run_id not in list_run_ids(mart):
        raise ValueError(f"the mart has no record of a run {run_id}")
    audit_log = AuditLog(mart, run_id)
    with mart.changing():
        if (is_run_fact := audit_log.has_inserted(FACT_TABLE)) is not None:
            mart.rewrite_facts(
                lambda df: df.filter(is_run_fact), lambda df: df.filter(~is_run_fact)
            )
        for dimension in DIMENSIONS:
            if (is_run_member := audit_log.has_inserted(dimension)) is not None:
                used_ids = (
                    mart.facts.filter(is_run_member).select(dimension.id).distinct()
                )
                unused = stage(
                    mart.read(dimension)
                    .filter(is_run_member)
                    .join(used_ids, dimension.id, "anti")
                )
                if not unused.isEmpty():
                    _delete_members(mart, dimension, unused)


def merge_groups(mart: Mart) -> DataFrame:
    """Merge groups that differ only in spelling into the one with the lowest id.

    Facts that then share a key are deduplicated, keeping the one stored first. Returns every fact
    that was moved or dropped, with its ``old_group_id`` and ``new_group_id``.
    """
    with mart.changing():
        group_mapping = _find_spelling_merges(mart.read(DIM_GROUP))
        affected_facts = stage(mart.facts.join(group_mapping, GROUP_ID, "left_semi"))
        mapped_facts = affected_facts.join(group_mapping, GROUP_ID)
        merged_key = [MONTH_ID, "new_group_id", SERVICE_ID, INDICATOR_ID]
        survivor_id = F.min(FACT_ID).alias("keeper")
        survivors = aggregate_by_key(
            mapped_facts, merged_key, lambda df: df.groupBy(merged_key).agg(survivor_id)
        )
        is_merged = col(GROUP_ID) != col("new_group_id")
        action = when(col(FACT_ID) != col("keeper"), "dropped").when(is_merged, "moved")
        changes = AuditLog(mart).record(
            "merged_facts",
            join_lookup(mapped_facts, survivors, merged_key)
            .withColumns({"old_group_id": col(GROUP_ID), "action": action})
            .select(FACT_ID, "old_group_id", "new_group_id", "action", VALUE)
            .filter(col("action").isNotNull()),
        )
        if not group_mapping.isEmpty():
            merged_facts = (
                affected_facts.join(
                    changes.select(FACT_ID, "new_group_id", "action"), FACT_ID, "left"
                )
                .filter(~col("action").eqNullSafe("dropped"))
                .withColumn(GROUP_ID, coalesce("new_group_id", GROUP_ID))
            )
            unaffected_facts = mart.facts.join(group_mapping, GROUP_ID, "left_anti")
            mart.replace(
                FACT_TABLE,
                unaffected_facts.unionByName(merged_facts.select(FACT_TABLE.columns)),
            )
            _delete_members(mart, DIM_GROUP, group_mapping.filter(is_merged))
        return changes


def remove_members(mart: Mart, requests: DataFrame) -> DataFrame:
    """Delete the requested dimension members that no fact references.

    Returns each request's ``outcome``: ``removed``, ``blocked`` (still referenced), or ``unknown``.
    """
    outcome = (
        when(col("member_id").isNull(), "unknown")
        .when(col("n_facts") > 0, "blocked")
        .otherwise("removed")
    )
    with mart.changing():
        members = members_with_fact_counts(mart, *DIMENSIONS)
        results = AuditLog(mart).record(
            "removals",
            join_lookup(requests, members, ["dim_name", "natural_key"], "left")
            .fillna(0, ["n_facts"])
            .withColumn("outcome", outcome),
        )
        removed = results.filter(col("outcome") == "removed")
        for dimension in DIMENSIONS:
            member_ids = removed.filter(col("dim_name") == dimension.name).select(
                "member_id"
            )
            if not member_ids.isEmpty():
                _delete_members(
                    mart, dimension, member_ids.distinct().toDF(dimension.id)
                )
        return results


def compact_facts(mart: Mart, target_bytes: int = BYTES_PER_PARTITION) -> None:
    """Compact the small files of all loads into files of about ``target_bytes``, as a new version.

    Files stay partitioned by indicator. Nothing is written unless the file count would drop.
    """
    with mart.changing():
        stored_facts = mart.spark.table(mart.relation(FACT_TABLE))
        n_ranges = max(1, math.ceil(estimate_size_bytes(stored_facts) / target_bytes))
        parent_folders = [file.split("/")[-2] for file in stored_facts.inputFiles()]
        if len(set(parent_folders)) + n_ranges - 1 < len(parent_folders):
            mart.replace(FACT_TABLE, mart.facts, n_ranges)


def _update_values(mart: Mart, updates: DataFrame) -> None:
    """Apply the updates, staged separately so their own size determines whether facts shuffle."""
    in_updated_months = is_in_matching_months(updates, mart)
    new_values = stage(updates.select(FACT_ID, col(VALUE).alias("new_valor")))
    mart.rewrite_facts(
        lambda df: df.filter(in_updated_months).join(new_values, FACT_ID, "left_semi"),
        lambda df: df.join(new_values, FACT_ID, "left").withColumn(
            VALUE, coalesce("new_valor", VALUE)
        ),
    )


def _delete_members(mart: Mart, dimension: Dimension, members: DataFrame) -> None:
    mart.replace(
        dimension, mart.read(dimension).join(members, dimension.id, "left_anti")
    )


def _find_spelling_merges(groups: DataFrame) -> DataFrame:
    """Map each group that has spelling variants to their canonical ``new_group_id``."""
    normalized = stage(
        groups.select(
            GROUP_ID, normalize_spelling(col(GROUP_NAME)).alias("folded_name")
        )
    )
    canonical_ids = (
        normalized.groupBy("folded_name")
        .agg(F.min(GROUP_ID).alias("new_group_id"), count("*").alias("n_spellings"))
        .filter(col("n_spellings") > 1)
    )
    return stage(
        join_lookup(normalized, canonical_ids, ["folded_name"]).select(
            GROUP_ID, "new_group_id"
        )
    )
