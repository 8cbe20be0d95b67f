"""Test ML models for holdout accuracy, data leakage and handling of sparse or degenerate inputs."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from indicator_mart.models import forecasting, imputation, peers, plausibility
from indicator_mart.plans import learning
from indicator_mart.settings import QUALITY_PREFIXES
from indicator_mart.settings import RESOLUTION_RATE as RATE
from tests.comparing import collect_sorted_rows, run_sql, read_fact_values

MONTHS = [f"{year}-{month:02d}" for year in (2015, 2016) for month in range(1, 13)]


def generate_noisy_values() -> list[tuple]:
    rng = Random(6)
    return [
        (month, f"G{group}", "SMP", RATE, round(rng.gauss(60 + group, 3), 2))
        for month, group in product(MONTHS, range(12))
    ]


def expected_holdout(data_dir: str):
    values = (
        read_fact_values(data_dir)
        .query("nome_indicador == @RATE")
        .sort_values("month_no")
    )
    values["previous_valor"] = values.groupby(
        ["id_grupo_economico", "id_servico"]
    ).valor.shift()
    return (
        values[values.month_no > values.month_no.max() - 6]
        .dropna()
        .sort_values("id_fato")
    )


def test_forecast_outperforms_last_value_baseline(spark, sample_dir):
    result = learning.forecast_next_value(spark, sample_dir).toPandas().astype(float)
    columns = ["id_fato", "previous_valor", "valor"]
    expected = expected_holdout(sample_dir)
    np.testing.assert_allclose(
        result.sort_values("id_fato")[columns], expected[columns]
    )
    mae = result.sub(result.valor, axis=0).abs().mean(skipna=False)
    assert mae.predicted < 0.9 * mae.previous_valor


def test_decline_prediction_exceeds_auc_threshold(spark, sample_dir):
    result = (
        learning.predict_decline(spark, sample_dir).toPandas().sort_values("id_fato")
    )
    expected = expected_holdout(sample_dir)
    assert list(result.declined) == list(expected.valor < expected.previous_valor)
    assert result.probability.between(0, 1).all()
    n_positive = result.declined.sum()
    n_negative = (~result.declined).sum()
    auc = (
        result.probability.rank()[result.declined].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert auc > 0.7


@pytest.mark.parametrize(
    ("model", "output"),
    [
        (forecasting.forecast, "predicted"),
        (forecasting.predict_decline_risk, "probability"),
    ],
)
def test_predictions_have_no_leakage_from_current_or_future_months(
    star_of, model, output
):
    values = generate_noisy_values()
    perturbed = [
        (month, *key, 0 if month >= "2016-07" else v) for month, *key, v in values
    ]
    original_predictions, perturbed_predictions = (
        dict(collect_sorted_rows(model(star_of(rows)), "id_fato", output)[:12])
        for rows in (values, perturbed)
    )
    assert original_predictions == pytest.approx(perturbed_predictions)


def test_predictions_fall_back_to_baseline_without_training_data(star_of):
    star = star_of([("2015-01", "A", "SMP", RATE, 5), ("2015-03", "A", "SMP", RATE, 4)])
    assert collect_sorted_rows(forecasting.forecast(star)) == [(2, 5, 4, 5.0)]
    assert collect_sorted_rows(forecasting.predict_decline_risk(star)) == [
        (2, 5, True, 0.5)
    ]


def test_predictions_for_constant_series(star_of):
    star = star_of((month, "A", "SMP", RATE, 5) for month in MONTHS)
    assert set(collect_sorted_rows(forecasting.forecast(star), "predicted")) == {(5.0,)}
    assert max(
        collect_sorted_rows(forecasting.predict_decline_risk(star), "probability")
    ) < (0.1,)


def test_imputation_halves_error_of_indicator_median_baseline(spark, sample_dir):
    result = (
        learning.impute_missing_values(spark, sample_dir)
        .toPandas()
        .set_index("id_fato")
    )
    facts = run_sql("FROM fact_indicador_desempenho", sample_dir).to_pandas()
    expected_ids = facts.id_fato[(facts.id_fato % 10 == 0) | facts.valor.isna()]
    assert sorted(result.index) == sorted(expected_ids)
    assert np.isfinite(result.estimate).all()

    values = read_fact_values(sample_dir).set_index("id_fato")
    holdout = values[values.index % 10 == 0]
    train = values[values.index % 10 != 0]

    def compute_smape(estimate) -> float:
        errors = (estimate - holdout.valor).abs() / (
            estimate.abs() + holdout.valor.abs()
        )
        return errors.fillna(0).mean()

    medians = holdout.id_indicador.map(train.groupby("id_indicador").valor.median())
    assert compute_smape(result.estimate[holdout.index]) < 0.5 * compute_smape(medians)


def test_imputation_has_no_leakage_from_holdout_values(star_of):
    cold_start_rows = [
        ("2015-01", "lone", "SMP", RATE, None),
        ("2015-01", "G1", "SMP", "new", 3),
    ]
    values = generate_noisy_values() + cold_start_rows
    perturbed = [
        (*key, 999 if fact_id % 5 == 0 else v)
        for fact_id, (*key, v) in enumerate(values, 1)
    ]
    is_holdout = col("id_fato") % 5 == 0
    original_estimates, perturbed_estimates = (
        dict(
            collect_sorted_rows(
                imputation.estimate_values(star_of(rows), is_holdout),
                "id_fato",
                "estimate",
            )
        )
        for rows in (values, perturbed)
    )
    assert original_estimates == pytest.approx(perturbed_estimates)
    assert 60 < original_estimates[289] < 72 and original_estimates[290] == 0


def test_peer_clusters_are_compact_and_report_distance_to_centroid(spark, sample_dir):
    values = read_fact_values(sample_dir)
    values = values[values.nome_indicador.str.startswith(QUALITY_PREFIXES)]
    medians = values.pivot_table(
        "valor", "id_grupo_economico", "id_indicador", "median"
    )
    profiles = ((medians - medians.mean()) / medians.std(ddof=0)).fillna(0)

    result = learning.cluster_group_profiles(spark, sample_dir).toPandas()
    result = result.set_index("id_grupo_economico").sort_index()
    assert result.n_indicators.to_dict() == medians.count(axis=1).to_dict()
    assert set(result.cluster_no) == set(range(5))
    centroids = profiles.groupby(result.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(result)), result.cluster_no]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-9)
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.8 * (profiles**2).sum().sum()


def test_identical_profiles_form_one_cluster(star_of):
    star = star_of(("2015-01", group, "SMP", RATE, 0.1) for group in "ABC")
    assert set(
        collect_sorted_rows(peers.cluster_peer_groups(star), "cluster_no", "distance")
    ) == {(0, 0.0)}


def test_within_report_outlier_ranks_first_even_if_in_market_range(star_of):
    rng = Random(7)
    ratios = {"subscribers": 1000, "repairs": 20, "visits": 10, "refunds": 5}
    values = {
        (month, f"G{size}", "SMP", indicator): round(
            1.15**size * ratio * rng.uniform(0.9, 1.1)
        )
        for month, size, (indicator, ratio) in product(
            MONTHS, range(50), ratios.items()
        )
    }
    values["2016-01", "G5", "SMP", "repairs"] = values[
        "2016-01", "G45", "SMP", "repairs"
    ]
    values["2016-01", "G6", "SMP", "visits"] = None
    scores = plausibility.score_reports(
        star_of((*key, value) for key, value in values.items())
    )
    highest, second_highest, *others = scores.orderBy(desc("score")).collect()
    assert highest[:3] == ("2016-01", "G5", "SMP")
    assert (highest.suspect_indicator, highest.audit_rank) == ("repairs", 1)
    assert highest.score > 4 > second_highest.score
    assert len(others) + 2 == len(MONTHS) * 50


@pytest.mark.parametrize(
    "job",
    [
        learning.forecast_next_value,
        learning.predict_decline,
        learning.cluster_group_profiles,
        learning.impute_missing_values,
    ],
)
def test_outputs_are_finite_with_zeros_negatives_and_gaps(spark, odd_dir, job):
    outputs = [row[-1] for row in job(spark, odd_dir).collect()]
    assert outputs and np.isfinite(outputs).all()


def test_edge_case_reports_are_all_listed_and_only_multi_value_reports_scored(
    spark, odd_dir
):
    sizes = (
        read_fact_values(odd_dir)
        .groupby(["id_tempo", "id_grupo_economico", "id_servico"])
        .size()
    )
    scores = learning.score_implausible_reports(spark, odd_dir).toPandas()
    assert sorted(scores.n_indicators) == sorted(sizes) and min(sizes) == 1
    assert (np.isfinite(scores.score) == (scores.n_indicators > 1)).all()
