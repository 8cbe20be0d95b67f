"""Test column functions against plain Python. Malformed inputs are synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from indicator_mart.functions import months, numbers, text
from indicator_mart.functions.quoting import quote_identifier, quote_literal

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [result for (result,) in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, expected: dict, data_type="string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, function, expected, data_type))) == expected
    )


def test_parse_number_rounds_half_up_and_returns_null_on_overflow(spark):
    expected = {
        "7": Decimal(7),
        "7.": Decimal(7),
        ".5": Decimal("0.5"),
        " +8.5E+01 ": Decimal(85),
        "88.12345": Decimal("88.1235"),
        "-0.00005": Decimal("-0.0001"),
        "0.0000" + "4" + "9" * 60: Decimal(0),
        "99999999999.99994": Decimal("99999999999.9999"),
        "99999999999.99995": None,
        "1e11": None,
    }
    assert_maps(spark, numbers.parse_number, expected)


def test_parse_number_handles_extreme_exponents(spark):
    expected = {
        "1e-999999999": 0,
        "0e999999999": 0,
        "1e2147483647": None,
        "1e99999999999": None,
    }
    assert_maps(spark, numbers.parse_number, expected)


def test_parse_number_returns_null_for_invalid_input(spark):
    inputs = [None, "", " ", "-", ".", "85,3", "12.5d", "NaN", "Infinity", "0x1p3"]
    inputs += ["7\n", "\t7", "\N{ARABIC-INDIC DIGIT SEVEN}"]
    assert_maps(spark, numbers.parse_number, dict.fromkeys(inputs))


@few_examples
@given(st.lists(st.text("0159.e-+ ", max_size=7), min_size=200, max_size=200))
def test_parse_number_matches_python_decimal(spark, inputs):
    def parse(value: str) -> Decimal | None:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", value):
            return None
        number = Decimal(value)
        return (
            number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if abs(number) < 10**11
            else None
        )

    assert evaluate(spark, numbers.parse_number, inputs) == list(map(parse, inputs))


def test_parse_decimal_comma(spark):
    expected = {
        "85,3": Decimal("85.3"),
        " -1.204,50005 ": Decimal("-1204.5001"),
        **dict.fromkeys(
            ["12.04,5", "1204.500,1", ",5", "5,", "85.3", "100.000.000.000,0"]
        ),
    }
    assert_maps(spark, numbers.parse_decimal_comma, expected)


@few_examples
@given(st.lists(st.integers(1 - 10**15, 10**15 - 1), min_size=100, max_size=100))
def test_to_fixed_point_is_exact_over_full_range(spark, unscaled_values):
    unscaled_values = [*unscaled_values, 10**15 - 1, 1 - 10**15]
    values = [Decimal(unscaled).scaleb(-4) for unscaled in unscaled_values]
    assert (
        evaluate(spark, numbers.to_fixed_point, values, "decimal(15,4)")
        == unscaled_values
    )


def test_month_label_parsing_and_generation(spark):
    expected = {
        "2015-02": date(2015, 2, 1),
        "0001-01": date(1, 1, 1),
        **dict.fromkeys(
            ["0000-01", "2015-1", "2015-13", "2015-02-01", "2015-02\n", "", None]
        ),
    }
    assert_maps(spark, months.first_day, expected)
    expected_labels = [f"0815-{month:02d}" for month in range(1, 13)]
    labels = evaluate(
        spark, lambda year: array(months.month_labels(year)), [815, 0], "int"
    )
    assert labels == [expected_labels, [None] * 12]


def test_month_number_round_trips_to_label(spark):
    def round_trip(label):
        return months.month_number_to_label(
            months.month_number(months.first_day(label))
        )

    labels = ["0001-01", "2015-12", "2016-01", "9999-12", None]
    assert evaluate(spark, round_trip, labels) == labels


def test_footnote_markers_are_stripped_in_one_pass(spark):
    expected = {
        "\N{NO-BREAK SPACE}ALGAR\t": "ALGAR",
        "NET \N{NO-BREAK SPACE}(*) SUL (**)": "NET SUL",
        "A ((*)*)": "A (*)",
        "A () (* B": "A () (* B",
        "a" + " " * 200_000 + "b": "a" + " " * 200_000 + "b",
    }
    assert_maps(spark, text.strip_markers, expected)
    assert_maps(
        spark, text.is_footnote, {" (**) nota": True, "OI (*)": False, None: False}
    )


def test_whitespace_matches_unicode_definition(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {
        character for character in map(chr, range(0x110000)) if character.isspace()
    }
    assert set(text.WHITESPACE) == spaces - separators
    assert_maps(
        spark, text.trim_label, {f"{text.WHITESPACE}a b{text.WHITESPACE}": "a b"}
    )


def test_normalize_spelling_handles_case_accents_and_whitespace(spark):
    expected = {
        " CONEXÕES\N{NO-BREAK SPACE} S.A.": "conexoes s.a.",
        "Conexo\N{COMBINING TILDE}es\tS.A.": "conexoes s.a.",
        "ØST ﬁ": "øst ﬁ",
    }
    assert_maps(spark, text.normalize_spelling, expected)


@pytest.mark.parametrize(
    "value", ["D'OESTE", "a\\n`b`", "${spark.app.name}", "{x} -- y"]
)
def test_sql_quoting_preserves_literals_and_identifiers(spark, value):
    result = spark.sql(f"SELECT {quote_literal(value)} AS {quote_identifier('a.`b')}")
    assert result.first().asDict() == {"a.`b": value}
