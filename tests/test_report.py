"""Tests for the variation report against hand-calculated values and exact fractions."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise, product
from random import Random
from statistics import mean

import pytest

from indicator_mart.mart.loads import load_reading_batches
from indicator_mart.mart.report import publish_report
from indicator_mart.schema import READINGS
from indicator_mart.settings import DEFAULT_REPORT, REPORT_GROUPS, ReportSpec
from indicator_mart.settings import RESOLUTION_RATE as RATE
from tests.builders import CATALOG, make_df, make_reading

MEAN = "Taxa de variação media"


def collect_report_values(report_df) -> list[tuple[str, dict[str, str]]]:
    """Return each month with its non-null values as strings, preserving row order."""
    value_columns = report_df.columns[1:]
    return [
        (
            month,
            {
                column: str(value)
                for column, value in zip(value_columns, values)
                if value is not None
            },
        )
        for month, *values in report_df.collect()
    ]


def publish_and_read_report(star, spec=DEFAULT_REPORT):
    return star.spark.table(publish_report(star, spec))


def test_report_handles_multiple_services_gaps_zeros_and_unlisted_groups(star_of):
    months = ["2015-11", "2015-12", "2016-01", "2016-02"]
    series = {
        ("ALGAR", "SMP", RATE): [70, 86, 66, None],
        ("ALGAR", "SCM", RATE): [90, 90, None, None],
        ("CLARO", "SMP", RATE): [50, None, 60, None],
        ("OI", "SMP", RATE): [0, 40, 50, None],
        ("TIM", "SMP", RATE): [None, 75, None, None],
        ("ACME", "SMP", RATE): [100, 80, None, 80.1],
        ("VIVO", "SMP", RATE.replace("Ú", "ú")): [10, 20, None, None],
    }
    report_df = publish_and_read_report(
        star_of(
            (month, *key, value)
            for key, values in series.items()
            for month, value in zip(months, values)
            if value is not None
        )
    )
    assert report_df.columns == ["Mes", MEAN, *REPORT_GROUPS]
    assert collect_report_values(report_df) == [
        ("2015-12", {MEAN: "-5.00", "ALGAR": "15.00"}),
        ("2016-01", {MEAN: "6.67", "ALGAR": "-31.67", "CLARO": "13.33", "OI": "18.33"}),
        ("2016-02", {MEAN: "0.13"}),
    ]


@pytest.mark.parametrize(
    ("earlier", "later", "rate"),
    [
        (["0.01", 0, 0], [1], "29900.00"),
        (["0.0001", 0, 0], ["99999999999.9999"] * 3, "299999999999999600.00"),
        ([-80], [-79.9], "-0.13"),
    ],
)
def test_rates_preserve_precision_and_sign(star_of, earlier, later, rate):
    star = star_of(
        (month, "ACME", service, RATE, value)
        for month, values in (("2015-01", earlier), ("2015-02", later))
        for service, value in zip(["SMP", "SCM", "STFC"], values)
    )
    assert collect_report_values(publish_and_read_report(star)) == [
        ("2015-02", {MEAN: rate})
    ]


def test_mean_of_repeating_decimals_rounds_half_away_from_zero(star_of):
    changes = {"A": (3, 4), "B": (3, 4), "C": (3, 4), "D": (10_000, 10_002)}
    star = star_of(
        (month, group, "SMP", RATE, value)
        for group, values in changes.items()
        for month, value in zip(["2015-01", "2015-02"], values)
    )
    assert collect_report_values(publish_and_read_report(star)) == [
        ("2015-02", {MEAN: "25.01"})
    ]


@pytest.mark.parametrize("factor", [1, 7_000_000])
def test_report_matches_exact_fractions_at_any_scale(star_of, factor):
    rng = Random(3)
    months = [f"2015-{month:02d}" for month in range(1, 13)]
    keys = product(months, ["OI", "TIM", "X"], ["SMP", "SCM"])
    choices = [
        None,
        0,
        *(Decimal(rng.randint(-999, 9999)).scaleb(-4) for _ in range(9)),
    ]
    values = {key: rng.choice(choices) for key in keys if rng.random() < 0.7}

    history = defaultdict(lambda: defaultdict(list))
    rates = defaultdict(dict)
    for (month, group, _), value in values.items():
        history[group][month] += [] if value is None else [Fraction(value)]
    for group, values_by_month in history.items():
        for (_, previous), (month, current) in pairwise(values_by_month.items()):
            if current and sum(previous):
                rates[month][group] = 100 * (mean(current) / mean(previous) - 1)

    def format_rounded(fraction: Fraction) -> str:
        return str(
            Decimal(
                int(fraction * 100 + Fraction(1 if fraction > 0 else -1, 2))
            ).scaleb(-2)
        )

    expected = []
    for month, rates_by_group in sorted(rates.items()):
        mean_rate = mean(rates_by_group.values())
        deviations = {
            g: format_rounded(rate - mean_rate)
            for g, rate in rates_by_group.items()
            if g != "X"
        }
        expected.append((month, {MEAN: format_rounded(mean_rate), **deviations}))
    star = star_of(
        (*key, RATE, value and value * factor) for key, value in values.items()
    )
    assert collect_report_values(publish_and_read_report(star)) == expected


def test_report_supports_custom_indicator_and_groups(star_of):
    group = "D'OESTE S.A. `x`"
    star = star_of(
        [("2015-01", group, "SMP", "it's", 4), ("2015-02", group, "SMP", "it's", 5)]
    )
    report_df = publish_and_read_report(
        star, ReportSpec("other_report", "it's", (group,))
    )
    assert collect_report_values(report_df) == [
        ("2015-02", {MEAN: "25.00", group: "0.00"})
    ]
    with pytest.raises(ValueError, match="case"):
        ReportSpec(groups=("OI", "Oi"))


def test_view_reflects_late_data_without_republishing(spark, mart, star_of):
    mart.copy_from(
        star_of([("2015-01", "X", "SMP", RATE, 50), ("2015-03", "X", "SMP", RATE, 60)])
    )
    assert collect_report_values(mart.report()) == [("2015-03", {MEAN: "20.00"})]
    late_df = make_df(spark, READINGS, [make_reading(1, "2015-02", "X", RATE, "40")])
    load_reading_batches(mart, late_df, CATALOG)
    assert collect_report_values(mart.report()) == [
        ("2015-02", {MEAN: "-20.00"}),
        ("2015-03", {MEAN: "50.00"}),
    ]
