"""Test analytics with no SQL equivalent against brute-force results or error bounds."""

from itertools import combinations, product
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, sequence, when

from indicator_mart.analytics import (
    composition,
    correlations,
    series,
    sketches,
    spellings,
)
from indicator_mart.analytics.revisions import build_revision_history
from indicator_mart.plans import intake, intake_sql, market, upkeep
from indicator_mart.schema import FACT_TABLE, GROUP_NAME, DIM_GROUP, READINGS
from indicator_mart.settings import RESOLUTION_RATE as RATE
from indicator_mart.sources.tables import StarSchema
from tests.builders import CATALOG, make_df, make_reading, write_tables
from tests.comparing import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    read_fact_values,
)


def within_one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force_clusters(groups: list[tuple[int, str]]) -> list[tuple]:
    clusters = {group_id: {group_id} for group_id, _ in groups}
    names = [
        (group_id, name.lower()) for group_id, name in groups if len(name.lower()) >= 8
    ]
    for (id_a, name_a), (id_b, name_b) in combinations(names, 2):
        if within_one_edit(name_a, name_b):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    rows = (
        (group_id, name, min(clusters[group_id]), len(clusters[group_id]))
        for group_id, name in groups
    )
    return sorted(row for row in rows if row[-1] > 1)


@pytest.mark.usefixtures("large_cluster")
def test_alias_clusters_match_brute_force(spark):
    rng = Random(4)
    alphabet = "aAb\N{SATELLITE ANTENNA}"
    names = {"".join(rng.choices(alphabet, k=rng.randint(7, 9))) for _ in range(500)}
    edge_cases = ["swapped xy", "swapped yx", "trailing", "trailing ", ""]
    groups = list(enumerate([*sorted(names), *edge_cases]))
    clusters = spellings.find_alias_clusters(make_df(spark, DIM_GROUP, groups))
    assert collect_sorted_rows(clusters) == brute_force_clusters(groups)


def test_alias_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    groups = [
        tuple(row.values())
        for row in run_sql(f"FROM {DIM_GROUP.name}", sample_dir).to_pylist()
    ]
    assert collect_sorted_rows(
        upkeep.group_alias_clusters(spark, sample_dir)
    ) == brute_force_clusters(groups)


def test_adjusted_means_match_dense_least_squares_fit(spark, sample_dir):
    result = market.composition_adjusted_means(spark, sample_dir).toPandas()
    values = read_fact_values(sample_dir).query("nome_indicador == @RATE")
    for service, service_rows in values.groupby("sigla_servico"):
        month_dummies = pd.get_dummies(service_rows.ano_mes)
        design_matrix = np.hstack(
            [month_dummies, pd.get_dummies(service_rows.id_grupo_economico)]
        ).astype(float)
        effects = np.linalg.lstsq(design_matrix, service_rows.valor)[0][
            : month_dummies.shape[1]
        ]
        effects += service_rows.valor.mean() - np.average(
            effects, weights=month_dummies.sum()
        )
        actual = result[result.sigla_servico == service].sort_values("ano_mes")
        assert list(actual.n_values) == list(month_dummies.sum())
        np.testing.assert_allclose(
            actual.plain_mean, service_rows.groupby("ano_mes").valor.mean(), rtol=1e-12
        )
        np.testing.assert_allclose(actual.adjusted_mean, effects, rtol=1e-10)


def test_disconnected_months_are_adjusted_independently(star_of):
    points = [
        (1, "A", 10),
        (2, "A", 12),
        (2, "B", 50),
        (3, "B", 54),
        (4, "C", 7),
        (4, "A", None),
    ]
    star = star_of(
        (f"2015-0{month}", group, "SMP", RATE, value) for month, group, value in points
    )
    adjusted = [
        row[-1] for row in collect_sorted_rows(composition.compute_adjusted_means(star))
    ]
    assert adjusted == pytest.approx([29, 31, 35, 7])


def test_correlations_and_trends_are_numerically_stable_for_large_values(star_of):
    templates = {"up": "99999999999.000{}", "down": "-99999999999.000{}", "flat": "0.1"}
    star = star_of(
        (f"2015-0{month}", "A", "SMP", indicator, template.format(month))
        for (indicator, template), month in product(templates.items(), (1, 2, 4, 7))
    )
    pairs = collect_sorted_rows(
        correlations.correlate_indicators(star),
        "indicator_a",
        "indicator_b",
        "correlation",
    )
    assert pairs == [("down", "flat", None), ("down", "up", -1.0), ("flat", "up", None)]
    trends = collect_sorted_rows(
        series.fit_linear_trends(star), "nome_indicador", "slope", "r_squared"
    )
    assert trends == [("down", -0.0001, 1.0), ("flat", 0.0, None), ("up", 0.0001, 1.0)]


def test_revision_history_of_skewed_key_is_merged_across_partitions(spark, tmp_path):
    rng = Random(5)
    values = ["1"] * 4000 + rng.choices(["1", "1.0", "2"], k=4000) + ["3"] * 2000
    rows = [
        make_reading(-n, "2015-01", "A", "I", v, minutes=n // 700)
        for n, v in enumerate(values)
    ]
    rows += [rows[0]] * 3000 + [make_reading(1, "2015-01", "B", "I", "1")]
    history = build_revision_history(make_df(spark, READINGS, rows), CATALOG)
    assert "chunk" in history._jdf.queryExecution().optimizedPlan().toString()
    data_dir = write_tables(tmp_path, {READINGS: rows})
    assert_matches_sql(history, intake_sql.VALUE_REVISION_HISTORY, data_dir)


def test_approx_group_counts_are_within_error_bound(spark, sample_dir):
    values = read_fact_values(sample_dir)
    periods = (values.ano_mes, values.ano_mes.str[:4], "(all)")
    rollup_rows = pd.concat(values.assign(period=period) for period in periods)
    exact = (
        rollup_rows.groupby(["nome_indicador", "period"])
        .id_grupo_economico.nunique()
        .to_dict()
    )
    rows = collect_sorted_rows(market.approx_reporting_groups(spark, sample_dir))
    estimates = {(indicator, period): n for indicator, period, n in rows}
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_group_sketch_size_is_bounded_at_high_cardinality(spark, star_of):
    base_star = star_of(
        [("2015-01", "A", "SMP", "I", 1), ("2015-02", "A", "SMP", "I", 1)]
    )

    class HighCardinalityStarSchema(StarSchema):
        def read(self, table):
            if table != FACT_TABLE:
                return base_star.read(table)
            group_ids = sequence(
                col("id_fato") * 100_000, col("id_fato") * 100_000 + 199_999
            )
            return base_star.facts.withColumn(DIM_GROUP.id, explode(group_ids))

    monthly_sketches = sketches.build_group_sketches(HighCardinalityStarSchema())
    assert all(len(row.sketch) < 17_000 for row in monthly_sketches.collect())
    estimates = dict(
        collect_sorted_rows(
            sketches.estimate_group_counts(monthly_sketches), "period", "approx_groups"
        )
    )
    exact = {"2015-01": 200_000, "2015-02": 200_000, "2015": 300_000, "(all)": 300_000}
    assert estimates == pytest.approx(exact, rel=0.03)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_quantiles_are_observed_values_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = read_fact_values(data_dir)
    grouped = values.groupby(
        ["nome_indicador", "sigla_servico", values.ano_mes.str[:4].astype(int)]
    )
    quantile_rows = collect_sorted_rows(market.approx_value_quantiles(spark, data_dir))
    for (key, observed), row in zip(grouped.valor, quantile_rows, strict=True):
        assert row[:4] == (*key, len(observed))
        for percentile, estimate in zip(sketches.PERCENTILES, map(float, row[4:])):
            assert estimate in observed.to_numpy()
            assert (observed < estimate).sum() <= (percentile + 1) / 100 * len(
                observed
            ) + 1
            assert (observed <= estimate).sum() >= (percentile - 1) / 100 * len(
                observed
            ) - 1


def test_finds_frequent_groups_in_long_tailed_data(spark):
    bucket = col("id") % 10_000
    name = (
        when(bucket < 3000, "flood")
        .when(bucket < 3020, "")
        .when(bucket < 3029, "just too rare")
        .when(bucket < 9990, col("id").cast("string"))
    )
    actual = collect_sorted_rows(
        sketches.find_frequent_groups(
            spark.range(500_000).select(name.alias(GROUP_NAME))
        )
    )
    assert {total for *_, total in actual} == {499_500}
    assert {name: n for name, n, _ in actual} == pytest.approx(
        {"flood": 150_000, "": 1000}, abs=499
    )


def test_frequent_groups_are_within_error_bound_on_sample_data(spark, sample_dir):
    counts = run_sql("FROM readings", sample_dir).to_pandas()[GROUP_NAME].value_counts()
    estimates = {
        name: n
        for name, n, _ in collect_sorted_rows(
            intake.approx_frequent_groups(spark, sample_dir)
        )
    }
    shares = counts / counts.sum()
    assert (
        set(shares.index[shares >= 0.002])
        <= set(estimates)
        <= set(shares.index[shares >= 0.001])
    )
    assert estimates == pytest.approx(
        counts[list(estimates)].to_dict(), abs=counts.sum() / 1000
    )
