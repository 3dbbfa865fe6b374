"""Tests for column expressions, using plain Python as the reference. The malformed strings are synthetic."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from fractions import Fraction

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from plumbline.functions import arrays, categories, numbers, text, times, windows
from plumbline.operators.sequences import with_parsed_timestamp
from plumbline.runtime import create_local_df
from tests.support import assert_same_rows


def evaluate_expression(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


def assert_expression_results(spark, expression, data_type, cases):
    assert evaluate_expression(
        spark, expression, f"x {data_type}", list(cases)
    ) == list(cases.values())


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    valid_cases = {"27": 27.0, " +.5e1\t": 5.0, "3.": 3.0, "-0.25": -0.25}
    invalid_cases = dict.fromkeys(
        ["", "NaN", "Infinity", "1e999", "27,0", "28.5d", "0x10", "3 kg", ".", None]
    )
    assert_expression_results(
        spark, numbers.parse_decimal("x"), "string", valid_cases | invalid_cases
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2**62), st.integers(1, 2**62)),
        min_size=20,
        max_size=40,
    )
)
def test_quotients_round_half_to_even_exactly(spark, pairs):
    pairs += [(1, 2), (3, 2), (5, 2), (2**62 + 2, 4)]
    rounded = evaluate_expression(
        spark, numbers.divide_and_round("a", "b"), "a bigint, b bigint", pairs
    )
    assert rounded == [round(Fraction(a, b)) for a, b in pairs]


def test_divide_and_round_returns_null_for_zero_divisor_and_respects_scale(spark):
    rounded = numbers.divide_and_round("a", "b", 2)
    assert evaluate_expression(
        spark, rounded, "a bigint, b bigint", [(1, 0), (1005, 1000), (1015, 1000)]
    ) == [None, 1.0, 1.02]


def test_ceil_and_floor_fraction_avoid_floating_point_error(spark):
    assert math.ceil(0.07 * 100) == 8
    assert_expression_results(
        spark, numbers.ceil_fraction("x", 0.07), "bigint", {100: 7, 101: 8, 0: 0}
    )
    assert_expression_results(
        spark,
        numbers.floor_fraction("x", 0.29),
        "bigint",
        {100: 29, 2**62: 2**62 * 29 // 100},
    )


def test_clean_text(spark):
    cases = {
        "Café! http://x.y OK": "caf ok",
        "awww.example rest": "a rest",
        "http alone": "http alone",
        "İx K": "i x k",
        None: "",
    }
    assert_expression_results(spark, text.clean_text("x"), "string", cases)


def test_trimming_takes_linear_time_on_long_whitespace(spark):
    padded = "a" + " " * 300_000 + "b"
    assert evaluate_expression(
        spark, text.trim_whitespace("x"), "x string", [f"\t{padded} "]
    ) == [padded]


def test_tokenize_extracts_unicode_words_of_at_least_two_characters(spark):
    assert_expression_results(
        spark, text.tokenize("x"), "string", {"a zê_2, 77-b": ["zê_2", "77"], None: []}
    )


def test_first_letter_encoding_and_tier_binning(spark):
    encoded = categories.encode_by_first_letter("x", {"M": 0, "F": 1})
    assert_expression_results(
        spark, encoded, "string", {" male": 0, "F": 1, "x": -1, "": -1, None: -1}
    )
    tier = categories.tier("x", [0, 0.33, 0.66, 1], ["Low", "Medium", "High"])
    assert_expression_results(
        spark,
        tier,
        "double",
        {0.0: None, 0.33: "Low", 0.66: "Medium", 1.0: "High", 1.5: None},
    )
    with pytest.raises(ValueError, match="one more edge"):
        categories.tier("x", [0, 1], ["a", "b"])


def test_one_hot_and_argmax_are_inverses(spark):
    assert_expression_results(
        spark,
        arrays.one_hot("x", 3),
        "int",
        {0: [1, 0, 0], 2: [0, 0, 1], 3: None, -1: None, None: None},
    )
    assert_expression_results(
        spark, arrays.argmax(arrays.one_hot("x", 3)), "int", {0: 0, 1: 1, 2: 2}
    )
    assert evaluate_expression(
        spark,
        arrays.most_likely_class("x", "abc"),
        "x array<double>",
        [[0.2, 0.4, 0.4]],
    ) == ["b"]


def test_timestamp_parsing_does_not_swap_day_and_month(spark):
    inputs = [
        "2024-02-03 04:05",
        "03/02/2024 04:05",
        "02-03-2024 04:05:00",
        "2024/02/03 04:05",
        " 03-FEB-2024 04:05",
    ]
    parsed = with_parsed_timestamp(
        create_local_df(spark, zip(inputs), "x string"), "x"
    ).collect()
    assert {row.ts for row in parsed} == {datetime(2024, 2, 3, 4, 5)}
    assert [row.date_form for row in parsed] == list(times.DATE_FORMATS)


def test_epoch_micros_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    micros = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for ts in timestamps
    }
    assert_expression_results(spark, times.epoch_micros("x"), "timestamp_ntz", micros)
    restored_df = create_local_df(spark, zip(micros.values()), "x bigint").select(
        times.from_epoch_micros("x")
    )
    assert restored_df.toArrow()[0].to_pylist() == timestamps


def test_window_functions_match_pandas(spark):
    values = pd.Series([3.0, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5])
    window = Window.partitionBy("key").orderBy("step")
    cases = [
        (
            windows.rolling(F.avg, "x", window, 4, centered=True),
            values.rolling(4, center=True).mean(),
        ),
        (windows.rolling(F.stddev_samp, "x", window, 3), values.rolling(3).std()),
        (windows.difference("x", window), values.diff()),
        (windows.relative_change("x", window), values.pct_change()),
        (windows.rebase("x", window), values / 3 * 100),
        (
            windows.weighted_average_forecast("x", window, 2),
            (values.shift(2) + 2 * values.shift(1)) / 3,
        ),
    ]
    df = create_local_df(
        spark, [(0, *row) for row in values.items()], "key int, step int, x double"
    )
    actual_df = df.select(
        "step", *(F.coalesce(column, F.lit(math.nan)) for column, _ in cases)
    )
    assert_same_rows(
        map(tuple, actual_df.collect()),
        zip(values.index, *(expected for _, expected in cases)),
    )
