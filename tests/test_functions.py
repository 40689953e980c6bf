"""Tests that scalar expressions match Python and NumPy bit for bit."""

from __future__ import annotations

import math
import random
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wavetally.functions import numeric, text
from wavetally.functions.sql import literal
from wavetally.functions.time import floor_divide
from wavetally.sources.small import create_small_dataframe

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type="double"):
    df = create_small_dataframe(
        spark, [{"x": value} for value in values], f"x {data_type}"
    )
    return df.selectExpr(expression).toArrow().column(0).to_pylist()


def make_rounding_ties(digits):
    return [(step + 0.5) / 10**digits for step in range(-3_000, 3_000)]


@pytest.mark.parametrize("digits", [2, 3, 4, 6])
def test_rounding_ties_match_python_and_numpy(spark, digits):
    values = make_rounding_ties(digits)
    exact = evaluate(spark, numeric.round_exact("x", digits), values)
    scaled = evaluate(spark, numeric.round_scaled("x", digits), values)
    assert exact == [round(value, digits) for value in values]
    assert scaled == np.round(values, digits).tolist()
    assert exact != scaled


@few_examples
@given(values=st.lists(st.floats(allow_nan=False), min_size=100, max_size=200))
def test_round_exact_matches_python_for_arbitrary_doubles(spark, values):
    assert evaluate(spark, numeric.round_exact("x", 4), values) == [
        round(x, 4) for x in values
    ]


def test_rounding_normalizes_negative_zero(spark):
    for round_fn in (numeric.round_exact, numeric.round_scaled):
        (zero,) = evaluate(spark, round_fn("x", 2), [-0.001])
        assert math.copysign(1, zero) == 1


def test_accurate_sum_does_not_depend_on_order(spark):
    rng = random.Random(1)
    amounts = [rng.randrange(10**7) / 100 for _ in range(5_000)]
    for _ in range(3):
        rng.shuffle(amounts)
        assert evaluate(spark, numeric.accurate_sum("x"), amounts) == [
            math.fsum(amounts)
        ]


@pytest.mark.parametrize("extreme", [1e308, math.inf, -math.inf])
def test_accurate_sum_of_extreme_values(spark, extreme):
    assert evaluate(spark, numeric.accurate_sum("x"), [0.1, extreme, None]) == [extreme]


@pytest.mark.parametrize(
    ("scores", "mean"),
    [([10.01, 10.02], 10.02), ([10.02, 10.03, None], 10.02), ([None], None)],
)
def test_mean_of_hundredths_rounds_half_to_even(spark, scores, mean):
    assert evaluate(spark, numeric.mean_of_hundredths("x"), scores) == [mean]


@few_examples
@given(texts=st.lists(st.text("ae \n\u0301\u0323\u1100\u1161\u11a8ﬁÅ😀"), min_size=30))
def test_nfc(spark, texts):
    expected = [unicodedata.normalize("NFC", value) for value in texts]
    assert evaluate(spark, text.nfc("x"), [*texts, None], "string") == [*expected, None]


def test_sanitize_note(spark):
    cases = {
        "\u3000★ New wording; reviewer to confirm ★\n": "New wording; to be confirmed",
        " nan": None,
        "NaN": "NaN",
        "★": None,
        "two\n lines": "two\n lines",
        None: None,
    }
    assert evaluate(spark, text.sanitize_note("x"), cases, "string") == list(
        cases.values()
    )


def test_number_to_text(spark):
    cases = {
        3.0: "3",
        -0.0: "0",
        1.5: "1.5",
        1e-5: "0.00001",
        12345678.5: "12345678.5",
        None: None,
    }
    cases |= {1e20: "1" + "0" * 20, math.nan: None, -math.inf: "-Infinity"}
    assert evaluate(spark, text.number_to_text("x"), cases) == list(cases.values())


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "\\u0041 \\%",
        "a\nb",
        0.1,
        -1e300,
        math.inf,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_floor_divide_handles_negative_values(spark):
    values = [-11, -10, -1, 0, 9, 10]
    assert evaluate(spark, floor_divide("x", 10), values, "bigint") == [
        x // 10 for x in values
    ]
