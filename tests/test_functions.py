"""Test column expressions against expected values computed in plain Python."""

from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import dates, numbers, text
from tests.frames import make_df

AMOUNTS = st.integers(-(10**20) + 1, 10**20 - 1).map(
    lambda cents: Decimal(cents).scaleb(-2)
)


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in make_df(spark, f"value {data_type}", zip(values))
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("half_even", [False, True])
@given(pairs=st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=100, max_size=200))
def test_rounded_quotient_avoids_double_rounding(spark, half_even, pairs):
    ties = [
        (Decimal(dividend), Decimal(divisor))
        for dividend in range(-40, 41)
        for divisor in (16, -16, 2000, 0)
    ]
    near_ties = [
        (Decimal(625 * 10**13) + Decimal(offset) / 100, Decimal(10**17))
        for offset in (-1, 0, 1)
    ]
    pairs = [*pairs, *ties, *near_ties]
    df = make_df(spark, "top decimal(20,2), bottom decimal(20,2)", pairs)
    actual_df = df.select(
        numbers.rounded_quotient("top", "bottom", 3, half_even=half_even)
    )

    with localcontext() as context:
        context.prec, context.rounding = 100, (
            ROUND_HALF_EVEN if half_even else ROUND_HALF_UP
        )
        expected = [
            (dividend / divisor).quantize(Decimal("0.001")) if divisor else None
            for dividend, divisor in pairs
        ]
    assert [row[0] for row in actual_df.collect()] == expected


@given(values=st.lists(st.floats(allow_nan=False), min_size=100))
def test_log_bucket_is_monotonic(spark, values):
    buckets = evaluate(spark, "double", sorted(values), numbers.log_bucket("value", 64))
    assert buckets == sorted(buckets)


def test_parse_amount_accepts_only_valid_formats(spark):
    valid = {
        "$1,234,567.80": "1234567.80",
        " -$1,200.5 ": "-1200.50",
        "+7": "7",
        "9" * 18: "9" * 18,
    }
    invalid = [
        "",
        "$-",
        "1e5",
        "1.234",
        ".5",
        "5.",
        "12\n",
        "\t12",
        "١٢",
        "1 000",
        "9" * 19,
        "NaN",
        None,
    ]
    actual = evaluate(spark, "string", [*valid, *invalid], text.parse_amount("value"))
    assert actual == [*map(Decimal, valid.values()), *[None] * len(invalid)]


def test_parse_whole_number_accepts_only_digits(spark):
    expected = {
        " 2020 ": 2020,
        "007": 7,
        "FY2019": None,
        "-1": None,
        "2020.0": None,
        "9" * 10: None,
        "": None,
    }
    assert evaluate(
        spark, "string", expected, text.parse_whole_number("value")
    ) == list(expected.values())


def test_normalizes_name_case_whitespace_and_accents(spark):
    names = ["  CAFÉ   Noir ", "café noir", "CAFE NOIR", None]
    normalized = text.normalize_name(text.strip_accents("value"))
    assert evaluate(spark, "string", names, normalized) == ["cafe noir"] * 3 + [None]


def test_sunday_is_weekday_zero(spark):
    assert evaluate(
        spark, "date", [date(2022, 1, 1), date(2022, 1, 2)], dates.weekday("value")
    ) == [6, 0]


def test_hour_start_is_unaffected_by_dst_gap(spark):
    actual = evaluate(
        spark, "timestamp_ntz", ["2022-03-13 02:30"], dates.hour_start("value")
    )
    assert actual == [datetime(2022, 3, 13, 2)]


def test_in_month_handles_december_boundaries(spark):
    timestamps = [
        "2022-11-30 23:59:59.999999",
        "2022-12-01",
        "2022-12-31 23:59:59.999999",
        "2023-01-01",
        None,
    ]
    actual = evaluate(
        spark, "timestamp_ntz", timestamps, dates.in_month("value", 2022, 12)
    )
    assert actual == [False, True, True, False, False]


def test_safe_divide_returns_null_for_zero_divisor(spark):
    assert evaluate(
        spark, "int", [0, 4, None], numbers.safe_divide(F.lit(1), "value")
    ) == [None, 0.25, None]
