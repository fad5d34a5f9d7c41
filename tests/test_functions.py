"""Tests for scalar expressions on hand-picked values, many of them deliberately malformed."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import functions as F

from courtledger.functions import dates, numbers, text
from tests.feeds import df_from_tuples


def check(spark, column_fn, expected: dict, data_type: str = "string") -> None:
    df = df_from_tuples(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected


def test_staged_text_fills_missing_values_and_replaces_only_ascii_apostrophes(spark):
    check(
        spark,
        text.staged_text,
        {
            None: "None",
            "": "None",
            " ": " ",
            "'": " ",
            "O'Hara": "O Hara",
            "O’Hara": "O’Hara",
        },
    )


def test_exceeds_widths_counts_code_points(spark):
    expected = {None: False, "😀😀😀": False, "abc ": True, "e\u0301e\u0301": True}
    check(spark, lambda _: text.exceeds_widths({"value": 3}), expected)


def test_numeric_prefix_parses_only_leading_decimal(spark):
    parseable = {
        "34:59": 34,
        "7.0": 7,
        "+4.0": 4,
        " 2.0": 2,
        "-2:41": -2,
        ".5": 0.5,
        "5.": 5,
        "1e2x": 100,
        "1e": 1,
    }
    unparseable = dict.fromkeys(
        ["", "None", "n/a", "NaN", "Infinity", "\t2.0", "x.0", "- 1", "0x1p3", "٣.0"], 0
    )
    check(
        spark,
        numbers.numeric_prefix,
        {None: None, "1,200.0": 1, "1.2.0": 1.2, **parseable, **unparseable},
    )


def test_integer_prefix_truncates_and_preserves_sign(spark):
    check(
        spark,
        numbers.integer_prefix,
        {None: None, "3.9": 3, "-3.9": -3, " +12x": 12, ".9": 0, "None": 0, "1e3": 1},
    )


def test_text_to_int_rounds_half_away_from_zero(spark):
    rounded = {
        "110.0": 110,
        "98.5": 99,
        "99.5": 100,
        "-0.5": -1,
        "+7": 7,
        "1.4999999999999999999": 1,
        "999999999.5": 10**9,
    }
    check(
        spark,
        numbers.text_to_int,
        {
            **rounded,
            **dict.fromkeys([None, "None", "1e2", " 7", "7\n", ".5", "1234567890"]),
        },
    )


def test_clock_minutes_includes_seconds_only_for_strict_mm_ss_format(spark):
    check(
        spark,
        numbers.clock_minutes,
        {"34:30": 34.5, "34": 34, "34:3": 34, "34:300": 34, "-2:30": -2, " 2:30": 2},
    )


def test_ties_round_to_even_and_never_to_negative_zero(spark):
    check(
        spark,
        lambda value: numbers.round_half_even(value, 1),
        {21.25: 21.2, 0.35: 0.4, 2.75: 2.8, -0.25: -0.2},
        "double",
    )
    zero = spark.range(1).select(numbers.round_half_even(F.lit(-0.04), 1)).first()[0]
    assert math.copysign(1, zero) == 1


def test_fixed_format_uses_thousands_separators(spark):
    check(
        spark,
        lambda value: numbers.format_fixed(value, 1),
        {1100.0: "1,100.0", 0.35: "0.4", -0.04: "0.0"},
        "double",
    )
    reformatted = {
        ".5": "0.500",
        "0.5000001": "0.500",
        "n/a": "0.000",
        "1234.5": "1,234.500",
        "-0.0001": "0.000",
    }
    check(spark, lambda value: numbers.reformat_fixed(value, 3), reformatted)


def test_zero_padded_ratios_match_fixed_point_formatting(spark):
    ratios = {f"{i / 1000:.{scale}f}" for i in range(9500) for scale in (1, 2, 3)}
    check(
        spark,
        lambda value: numbers.reformat_fixed(value, 3),
        {ratio: f"{float(ratio):.3f}" for ratio in ratios},
    )


def test_safe_percent_replaces_zero_denominator_with_one(spark):
    check(
        spark,
        lambda value: numbers.safe_percent(F.lit(11.0), value),
        {0.0: 1100.0, 22.0: 50.0},
        "double",
    )


def test_text_to_date_parses_only_valid_iso_dates(spark):
    leap_day = dict.fromkeys(
        ["2020-02-29", "2020-02-29 00:00:00", "2020-02-29T", "2020-02-29 a\nb"],
        date(2020, 2, 29),
    )
    invalid = [
        None,
        "2021-02-29",
        "2021-1-5",
        "01/18/2019",
        "2020-02-29x",
        "2020-02-29\n",
        " 2020-02-29",
        "0000-01-01",
    ]
    check(spark, dates.text_to_date, {**leap_day, **dict.fromkeys(invalid)})


def test_player_is_active_only_when_year_equals_as_of_year(spark):
    statuses = {2022: "active", 2021: "retired", 2023: "retired", None: "retired"}
    check(spark, lambda year: dates.activity_status(year, 2022), statuses, "int")
    check(
        spark,
        lambda _: dates.activity_status(F.year(F.current_date())),
        {0: "active"},
        "int",
    )
    check(
        spark,
        lambda year: dates.year_span(year, F.lit(2022)),
        {2015: 7, 2023: -1, None: 0},
        "int",
    )
