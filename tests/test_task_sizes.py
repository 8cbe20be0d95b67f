"""Tests that task count, not task size, grows with the input and that jobs avoid needless shuffles."""

import re

import pytest
from pyspark.sql.functions import col, when
from indicator_mart.mart import loads, maintenance
from indicator_mart.operators import skew
from indicator_mart.operators.star_joins import (
    member_totals,
    denormalize_facts,
    find_candidate_facts,
)
from indicator_mart.plans import intake, loading, market, series, variation
from indicator_mart.schema import FACT_KEY, GROUP_NAME, MONTH, READINGS, VALUE
from indicator_mart.session import temporary_settings
from indicator_mart.sources.tables import TableFolder
from indicator_mart.storage import stage
from tests.builders import CATALOG, make_df, make_reading
from tests.comparing import collect_sorted_rows
from tests.test_query_plans import get_final_plan, find_shuffles


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower the target task size so that a few kilobytes need more than one task per core."""
    bytes_per_task = max(1, 2048 // spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(skew, "STORED_BYTES_PER_TASK", bytes_per_task, raising=False)


def get_fixed_shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition counts of shuffles that adaptive query execution cannot coalesce."""
    return [
        int(n)
        for n in re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", "\n".join(find_shuffles(plan))
        )
    ]


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    "job",
    [
        market.indicator_cube,
        variation.top_movers,
        variation.year_over_year,
        variation.variation_all_indicators,
        intake.union_intake_sources,
        intake.value_revision_history,
        series.decline_streaks,
        series.rolling_means,
        series.fill_reporting_gaps,
        series.outlier_values,
        series.smooth_series,
    ],
)
def test_shuffle_partition_count_scales_with_input_size(spark, odd_dir, job):
    partition_counts = get_fixed_shuffle_partition_counts(
        get_final_plan(job(spark, odd_dir))
    )
    assert (
        partition_counts
        and min(partition_counts) > spark.sparkContext.defaultParallelism
    )


def test_aggregate_by_key_handles_skewed_null_and_rare_keys(spark):
    row_id = col("id")
    key = when(row_id < 10_000, 7).when(row_id >= 16_000, row_id % 3000)
    df = spark.range(30_000).select(key.alias("key"))
    counts_df = skew.aggregate_by_key(
        df, ["key"], lambda subset_df: subset_df.groupBy("key").count()
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        df.groupBy("key").count()
    )
    assert "Union" in get_final_plan(counts_df)


@pytest.mark.usefixtures("small_tasks")
def test_large_load_uses_more_range_partitions_than_session_default(mart, star_of):
    star = star_of(("2015-01", f"G{n}", "SMP", "I", n) for n in range(200))
    mart.copy_from(star)
    assert len(mart.facts.inputFiles()) > skew.get_shuffle_partitions(star.facts)
    assert collect_sorted_rows(mart.facts) == collect_sorted_rows(star.facts)


def capture_plan_nodes(spark, action) -> str:
    """Return the node descriptions of all plans executed by ``action``, one per line."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    action()
    listener_bus.waitUntilEmpty()
    descriptions = []
    for execution_id in range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    ):
        if status_store.execution(execution_id).isDefined():
            nodes = status_store.planGraph(execution_id).allNodes()
            descriptions += [nodes.apply(index).desc() for index in range(nodes.size())]
    return "\n".join(descriptions)


def is_sorted_after_fixed_shuffle(plan_nodes: str, key: str) -> bool:
    """Check that the partial sort aggregate on ``key`` reads a fixed-partition shuffle, not a scan."""
    sort_pattern = (
        rf"key=\[{key}.*partial_min.*\nSort \[{key}.*\n(WholeStageCodegen.*\n)?"
    )
    return bool(re.search(sort_pattern + "Exchange .*REPARTITION_BY_NUM", plan_nodes))


def test_insert_heavy_upsert_does_not_shuffle_facts_by_id(spark, mart, star_of):
    mart.copy_from(star_of(("2015-01", f"G{n}", "SMP", "I", 1) for n in range(3000)))
    rows = [
        make_reading(n, "2015-02" if n else "2015-01", f"G{n}", "I", "2")
        for n in range(3000)
    ]
    readings_df = make_df(spark, READINGS, rows)
    changes = []
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        plan_nodes = capture_plan_nodes(
            spark,
            lambda: changes.append(
                maintenance.apply_corrections(mart, readings_df, CATALOG)
            ),
        )
    assert "hashpartitioning(id_fato" not in plan_nodes
    grouped_changes = maintenance.get_corrected_facts(mart, *changes).groupBy(
        "action", "old_valor", VALUE
    )
    assert collect_sorted_rows(grouped_changes.count()) == [
        ("insert", None, 2, 2999),
        ("update", 1, 2, 1),
    ]


def test_readings_with_one_file_per_core_are_validated_without_repartitioning(
    spark, mart
):
    n_cores = spark.sparkContext.defaultParallelism
    rows = [make_reading(n, "2015-01", f"G{n}", "I", "1") for n in range(20 * n_cores)]
    readings_df = stage(
        make_df(spark, READINGS, rows).repartition(n_cores, "reading_id")
    )
    plan_nodes = capture_plan_nodes(
        spark, lambda: loads.load_reading_batches(mart, readings_df, CATALOG)
    )
    assert not re.search(r"hashpartitioning\(reading_id#\w+, \d+\)", plan_nodes)
    assert mart.facts.count() == len(rows)


def test_facts_are_aggregated_before_expanding_per_dimension(star_of):
    star = star_of([("2015-01", "A", "SMP", "I", 1), ("2015-02", "A", "SMP", "J", 2)])
    totals_df = member_totals(star)
    assert collect_sorted_rows(
        totals_df, "natural_key", "n_facts", "last_id_fato", "sum_valor"
    ) == [
        ("2015-01", 1, 1, 1),
        ("2015-02", 1, 2, 2),
        ("A", 2, 2, 3),
        ("I", 1, 1, 1),
        ("J", 1, 2, 2),
        ("SMP", 2, 2, 3),
    ]
    assert "HashAggregate(keys=[id_tempo" in get_final_plan(totals_df)


@pytest.mark.usefixtures("large_cluster")
def test_load_uses_hash_anti_join_and_sort_aggregate_by_group(spark, mart, odd_dir):
    source = TableFolder(spark, odd_dir)
    mart.copy_from(source)
    plan_nodes = capture_plan_nodes(
        spark, lambda: loads.load_sheets(mart, source.sheets(), CATALOG)
    )
    assert re.search(r"ShuffledHashJoin \[id_tempo.*LeftAnti", plan_nodes)
    assert "SortAggregate(key=[nome_grupo_economico" in plan_nodes


@pytest.mark.usefixtures("small_tasks")
def test_year_over_year_joins_large_group_dimension_without_extra_shuffle(
    spark, star_of
):
    values = {"2015-01": 4, "2016-01": 5}
    star = star_of(
        (m, f"G{n}", "SMP", "I", v) for n in range(3000) for m, v in values.items()
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        changes_df = variation.year_over_year(spark, star.path)
        plan = get_final_plan(changes_df)
    assert "SortMergeJoin [id_grupo_economico" in plan
    group_shuffles = [
        keys for keys in find_shuffles(plan) if "id_grupo_economico" in keys
    ]
    assert len(group_shuffles) == 2
    assert collect_sorted_rows(changes_df.groupBy("rate", "mean_rate").count()) == [
        (25, 25, 3000)
    ]


def test_candidate_facts_are_prefiltered_by_incoming_keys(spark):
    keys = [(month, group, 1, 1) for month in range(-70, 70) for group in range(500)]
    facts_df = stage(spark.createDataFrame(keys, list(FACT_KEY)))
    incoming_keys = [
        (63, 7, 1, 1),
        (-2, 8, 1, 1),
        (5, 9, 2, 1),
        (None, 10, 1, 1),
        (5, None, 1, 1),
    ]
    incoming_df = spark.createDataFrame(incoming_keys, facts_df.schema)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        candidates = collect_sorted_rows(
            find_candidate_facts(facts_df, incoming_df), *FACT_KEY[:2]
        )
    assert sorted(candidates) == [
        (-66, 8),
        (-65, 7),
        (-2, 8),
        (-1, 7),
        (62, 8),
        (63, 7),
    ]


def test_load_skips_unrelated_facts_and_preserves_existing_values(spark, mart, star_of):
    mart.copy_from(star_of(("2015-01", f"G{n}", "SMP", "I", 1) for n in range(3000)))
    incoming_keys = [("2015-01", "G1"), ("2015-02", "G1"), ("2015-01", "NEW")]
    readings_df = make_df(
        spark,
        READINGS,
        [make_reading(n, *key, "I", "2") for n, key in enumerate(incoming_keys)],
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        plan_nodes = capture_plan_nodes(
            spark, lambda: loads.load_reading_batches(mart, readings_df, CATALOG)
        )
    assert re.search(r"BroadcastHashJoin \[id_grupo_economico.*LeftSemi", plan_nodes)
    assert collect_sorted_rows(mart.facts.groupBy(VALUE).count()) == [(1, 3000), (2, 2)]


def test_pending_facts_are_repartitioned_by_input_size_before_sort(spark, odd_dir):
    plan_nodes = capture_plan_nodes(
        spark, lambda: loading.append_fact_batches(spark, odd_dir)
    )
    assert is_sorted_after_fixed_shuffle(plan_nodes, "id_tempo")


def test_group_merge_joins_only_affected_facts_by_id(spark, mart, star_of):
    existing_keys = [
        ("2015-01", "OI"),
        ("2015-01", "Oi"),
        ("2015-02", "Oi"),
        ("2015-01", "TIM"),
    ]
    mart.copy_from(
        star_of((*key, "SMP", "I", n) for n, key in enumerate(existing_keys))
    )
    plan_nodes = capture_plan_nodes(spark, lambda: maintenance.merge_groups(mart))
    scans = re.findall(r"Join \[id_fato.*LeftOuter(?:.*\n)+?(FileScan .*)", plan_nodes)
    assert scans and not any(mart.name in scan for scan in scans)
    assert re.search(
        r"hashpartitioning\(id_tempo\S+ new_group_id.*REPARTITION_BY_NUM", plan_nodes
    )
    assert collect_sorted_rows(
        denormalize_facts(mart.facts, mart), MONTH, GROUP_NAME, VALUE
    ) == [
        ("2015-01", "Oi", 0),
        ("2015-01", "TIM", 3),
        ("2015-02", "Oi", 2),
    ]


def test_readings_are_repartitioned_by_input_size_before_sort(spark, mart):
    rows = [make_reading(n, "2015-01", f"G{n % 5}", "I", str(n)) for n in range(10)]
    readings_df = make_df(spark, READINGS, rows)
    plan_nodes = capture_plan_nodes(
        spark, lambda: loads.load_reading_batches(mart, readings_df, CATALOG)
    )
    assert is_sorted_after_fixed_shuffle(plan_nodes, GROUP_NAME)
    assert collect_sorted_rows(mart.facts, VALUE) == [(n,) for n in range(5)]


def test_sheet_rows_and_values_are_repartitioned_by_input_size_before_aggregation(
    spark, odd_dir
):
    plan_nodes = capture_plan_nodes(
        spark, lambda: loading.load_sheets_stop_on_error(spark, odd_dir)
    )
    assert re.search(
        r"hashpartitioning\(file_id#\w+, \d+\), REPARTITION_BY_NUM", plan_nodes
    )
    assert is_sorted_after_fixed_shuffle(plan_nodes, GROUP_NAME)


def test_skewed_keys_are_salted_before_deduplication(spark):
    key = when(col("id") < 20_000, 7)
    df = spark.range(20_010).select(key.alias("key"), (col("id") % 5).alias("row"))
    deduplicated_df = skew.deduplicate_rows(df, ["key"], df)
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(df.distinct())
    assert re.search(
        r"hashpartitioning\(_salt.*REPARTITION_BY_NUM", get_final_plan(deduplicated_df)
    )
