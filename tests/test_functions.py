"""Tests for column expression helpers."""

import math
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corate.functions.calendar import time_bucket, utc_date, utc_month, utc_quarter
from corate.functions.numeric import round_to_thousandths, round_up
from corate.functions.text import parse_decimal, parse_integer, trim
from corate.sources.layouts import PREDICTIONS
from tests.building import at, make_df
from tests.comparing import collect_rows


def evaluate(spark, function, values, data_type):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def assert_maps(spark, function, data_type, cases):
    assert evaluate(spark, function, cases, data_type) == list(cases.values())


def test_rounding_uses_exact_double_value(spark):
    cases = {
        41 / 16: 2.562,
        201 / 80: 2.513,
        207 / 80: 2.587,
        0.0005: 0.001,
        1234.5: 1234.5,
    }
    assert_maps(spark, round_to_thousandths, "double", cases)


def test_rounding_matches_python_for_decimal_ties_and_adjacent_doubles(spark):
    ties = [numerator / 2000 for numerator in range(-10_001, 10_002, 2)]
    values = [math.nextafter(tie, towards) for tie in ties for towards in (-9, tie, 9)]
    values += [
        2.0**power + step / 1024 for power in range(38, 46) for step in range(70)
    ]
    assert_maps(
        spark,
        round_to_thousandths,
        "double",
        {value: round(value, 3) for value in values},
    )


@settings(max_examples=10)
@given(st.lists(st.floats(allow_nan=False), min_size=50))
def test_rounding_matches_python_for_arbitrary_doubles(spark, values):
    assert_maps(
        spark,
        round_to_thousandths,
        "double",
        {value: round(value, 3) for value in values},
    )


def test_round_up_preserves_large_infinite_and_null_values(spark):
    cases = {
        0.1: 1.0,
        2.0: 2.0,
        2.5: 3.0,
        -1.5: -1.0,
        1e300: 1e300,
        math.inf: math.inf,
        None: None,
    }
    assert_maps(spark, round_up, "double", cases)


def test_trim_strips_control_characters_but_not_unicode_whitespace(spark):
    cases = {
        "\x00\t a b\x1f ": "a b",
        "\xa0\u2028": "\xa0\u2028",
        " ": "",
        "": "",
        "𝐦 ": "𝐦",
    }
    assert_maps(spark, trim, "string", cases)


def test_parse_decimal_accepts_only_finite_ascii_decimals(spark):
    valid = {"4": 4.0, "+4.50": 4.5, "-.5": -0.5, "5.": 5.0, "1.2E10": 1.2e10}
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "4d",
        "0x1p2",
        "٣",
        "4 ",
        "4\u2028",
        "3,5",
        "1e",
    ]
    assert_maps(spark, parse_decimal, "string", valid | dict.fromkeys(invalid))


def test_parse_integer_accepts_only_64_bit_integers(spark):
    cases = {
        "+007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "2.0": None,
        "1e1": None,
    }
    assert_maps(spark, parse_integer, "string", cases)


def test_score_format_has_at_least_one_decimal_and_scientific_notation_from_1e7(spark):
    texts = [
        "4.0",
        "3.25",
        "2.501",
        "9999999.999",
        "1.0E7",
        "1.23456785E7",
        "1.000000000125E9",
    ]
    rows = [(1, 2, float(text)) for text in texts]
    scores = make_df(spark, rows, "user_id int, item_id int, score double")
    assert collect_rows(scores.select(PREDICTIONS.line())) == [
        (f"1\t2:{text}",) for text in texts
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (utc_date, [date(2023, 12, 31), date(2024, 1, 1), date(1969, 12, 31)]),
        (utc_month, ["2023-12", "2024-01", "1969-12"]),
        (utc_quarter, [date(2023, 10, 1), date(2024, 1, 1), date(1969, 10, 1)]),
        (
            lambda timestamp: time_bucket(timestamp, timedelta(days=1)),
            [19_722, 19_723, -1],
        ),
    ],
)
def test_calendar_functions_use_utc(spark, function, expected):
    timestamps = [at(microseconds=-1), at(), at(days=-19_723, microseconds=-1)]
    assert evaluate(spark, function, timestamps, "timestamp") == expected
