"""Tests for the physical plan properties that let jobs scale to a large mart."""

import re

import pytest

from indicator_mart.mart.layout import get_member_facts
from indicator_mart.operators.star_joins import get_facts_in_matching_months
from indicator_mart.plans import (
    loading,
    market,
    series,
    spreadsheets,
    upkeep,
    variation,
)
from indicator_mart.plans.workspace import create_working_copy
from indicator_mart.schema import FACT_TABLE, DIM_GROUP, DIM_INDICATOR, MONTH, DIM_MONTH
from indicator_mart.settings import RESOLUTION_RATE
from indicator_mart.sources.tables import TableFolder


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (.*), \[plan_id", plan)


def find_fact_scans(plan: str) -> list[str]:
    return re.findall(rf"FileScan .*{FACT_TABLE.name}.*", plan)


@pytest.fixture(scope="module")
def stored(spark, sample_dir):
    return create_working_copy(TableFolder(spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        variation.variation_report,
        variation.group_variation,
        variation.variation_by_service,
        variation.year_over_year,
        series.rolling_means,
        series.decline_streaks,
        series.fill_reporting_gaps,
        series.outlier_values,
        market.indicator_cube,
    ],
)
def test_facts_are_scanned_and_shuffled_once_without_python_udfs(
    spark, sample_dir, job
):
    plan = get_final_plan(job(spark, sample_dir))
    assert len(find_fact_scans(plan)) == 1
    assert (
        len([keys for keys in find_shuffles(plan) if re.search("grupo|group", keys)])
        == 1
    )
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)


def test_top_movers_applies_window_limit_before_shuffle(spark, sample_dir):
    plan = get_final_plan(variation.top_movers(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_file_discovery_prunes_content_and_avoids_shuffles(spark, sample_dir):
    plan = get_final_plan(spreadsheets.discover_files(spark, sample_dir))
    assert "content" not in plan and not find_shuffles(plan)


def test_report_view_dynamically_prunes_indicator_partitions(stored):
    [scan] = find_fact_scans(get_final_plan(stored.report()))
    assert re.search(r"dynamicpruningexpression\(id_indicador", scan)


def test_member_filters_are_pushed_down_to_scan(spark, stored):
    indicator_plan = get_final_plan(
        get_member_facts(stored, DIM_INDICATOR, RESOLUTION_RATE)
    )
    assert re.search(r"PartitionFilters: \[[^]]*id_indicador#\w+ = ", indicator_plan)
    assert "EqualTo(id_grupo_economico" in get_final_plan(
        get_member_facts(stored, DIM_GROUP, "CLARO")
    )
    incoming_df = spark.createDataFrame(
        [("2023-01",), ("2023-02",), ("2099-01",)], [MONTH]
    )
    assert "In(id_tempo" in get_final_plan(
        get_facts_in_matching_months(incoming_df, stored)
    )


def test_single_month_read_scans_small_fraction_of_rows(spark, data_root):
    mart = create_working_copy(
        TableFolder(spark, str(data_root / "sf0.1")), [DIM_MONTH, FACT_TABLE]
    )
    month_df = get_member_facts(mart, DIM_MONTH, "2022-06")
    n_found = len(month_df.collect())
    scan = month_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    n_scanned = scan.metrics().apply("numOutputRows").value()
    assert 0 < n_found <= n_scanned < min(2 * n_found, mart.facts.count() / 20)


def count_table_scans(spark, action, table: str) -> int:
    """Count the scans of an input table across all plans executed by ``action``."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    action()
    listener_bus.waitUntilEmpty()
    n_scans = 0
    for execution_id in range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    ):
        if status_store.execution(execution_id).isDefined():
            nodes = status_store.planGraph(execution_id).allNodes()
            descriptions = (nodes.apply(index).desc() for index in range(nodes.size()))
            n_scans += sum(
                bool(re.match(rf"FileScan .*/{table}\.", text)) for text in descriptions
            )
    return n_scans


@pytest.mark.usefixtures("large_cluster")
@pytest.mark.parametrize(
    ("job", "table", "most"),
    [
        (loading.load_readings, "readings", 1),
        (loading.append_fact_batches, "pending_facts", 1),
        (loading.load_workbooks, "workbooks", 1),
        (spreadsheets.tidy_sheets, "sheet_rows", 2),
        (upkeep.check_foreign_keys, FACT_TABLE.name, 1),
    ],
)
def test_raw_input_scan_count_is_bounded(spark, data_root, job, table, most):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    folder = str(data_root / "sf0.001")
    assert (
        1
        <= count_table_scans(spark, lambda: job(spark, folder).collect(), table)
        <= most
    )
