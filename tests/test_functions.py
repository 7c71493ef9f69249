"""Tests for column expressions and settings validation."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from foliowalk import Rule, Study
from foliowalk.functions.rule import draw_index, draw_number, sell_reason, simple_return
from foliowalk.functions.text import (
    clean_field,
    csv_line,
    parse_day,
    parse_integer,
    parse_number,
    ticker_from_path,
)
from foliowalk.storage.workspace import literal_table
from tests import brute_force

LONGS = st.integers(-(2**63), 2**63 - 1)


def evaluate_expression(spark, expression, dtype, values):
    return [
        result
        for (result,) in literal_table(spark, zip(values), f"x {dtype}")
        .select(expression)
        .collect()
    ]


def check_expression(spark, expression, dtype, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, dtype, expected)))
        == expected
    )


def test_sell_thresholds_are_inclusive(spark):
    reason = sell_reason(simple_return("x", lit(100.0)), -0.1, 0.1)
    reasons_by_price = {
        89.0: "stop_loss",
        90.0: "stop_loss",
        100.0: "gain_plateau",
        110.0: "gain_plateau",
    }
    check_expression(
        spark,
        reason,
        "double",
        reasons_by_price | dict.fromkeys([90.01, 99.99, 110.01, None]),
    )


def test_return_is_null_without_purchase_price(spark):
    check_expression(
        spark,
        simple_return(lit(5.0), "x"),
        "double",
        {None: None, 0.0: None, 4.0: 0.25},
    )


def test_draws_match_known_values(spark):
    day = date(2024, 1, 2)
    expected = {0: 524598017455453669, 1: 1135214026731843778, 2: 94092520080997695}
    check_expression(spark, draw_number(42, 1, day, col("x")), "int", expected)
    check_expression(
        spark, draw_index(42, 1, day, col("x"), 150), "int", {0: 19, 1: 28, 2: 45}
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(LONGS, LONGS, st.dates(), st.integers(0, 10**6)),
        min_size=1,
        max_size=30,
    )
)
def test_draws_match_reference_hash(spark, draw_keys):
    df = literal_table(spark, draw_keys, "seed bigint, id bigint, day date, slot int")
    actual = [
        number for (number,) in df.select(draw_number(*map(col, df.columns))).collect()
    ]
    assert actual == [brute_force.draw(*key) for key in draw_keys]


def test_draws_are_uniform(spark):
    counts = (
        spark.range(40_000)
        .groupBy(draw_index(42, col("id"), date(2018, 3, 2), 0, 40))
        .count()
        .collect()
    )
    assert len(counts) == 40
    # The threshold is the 0.999 quantile of the chi-squared distribution with 39 degrees of freedom.
    assert sum((row["count"] - 1000) ** 2 / 1000 for row in counts) < 72.1


def test_dates_are_parsed_strictly(spark):
    invalid = [
        "2018-02-30",
        "2018-3-05",
        "2018-03-05 ",
        "2018-03-05\n",
        "2018-03",
        "0000-01-01",
        "",
        None,
    ]
    check_expression(
        spark,
        parse_day("x"),
        "string",
        {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid),
    )


def test_numbers_are_parsed_strictly(spark):
    invalid = ["1e3", "NaN", "-1", ".5", "5.", " 5", "5\r", "5d", "", None]
    check_expression(
        spark,
        parse_number("x"),
        "string",
        {"53.6600": 53.66, "007": 7.0} | dict.fromkeys(invalid),
    )
    check_expression(
        spark,
        parse_integer("x"),
        "string",
        {str(2**63 - 1): 2**63 - 1, str(2**63): None, "1.0": None},
    )


def test_ticker_from_path_strips_only_trailing_csv_extension(spark):
    tickers_by_path = {
        "data/BRK.B.csv": "BRK.B",
        "A.csv.csv": "A.csv",
        "a.csv/B.csv.tmp": "B.csv.tmp",
        "x/.csv": "",
    }
    check_expression(spark, ticker_from_path("x"), "string", tickers_by_path)


def test_fields_are_trimmed_before_unquoting(spark):
    check_expression(
        spark,
        clean_field("x"),
        "string",
        {'\t"AB" ': "AB", '" AB "': " AB ", '\x00A"B\x1f': "AB"},
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=50)
)
def test_csv_line_preserves_float_precision(spark, values):
    lines = evaluate_expression(
        spark, csv_line(lit(7), lit(date(2018, 3, 1)), "x"), "double", values
    )
    assert [(*line.split(",")[:2], float(line.split(",")[2])) for line in lines] == [
        ("7", "2018-03-01", value) for value in values
    ]


@pytest.mark.parametrize(
    ("kind", "setting"),
    [
        (Rule, {"stop_loss": math.nan}),
        (Rule, {"on_rebuy": "keep"}),
        (Study, {"n_trials": 0}),
        (Study, {"shares": 0}),
    ],
)
def test_invalid_settings_are_rejected(kind, setting):
    with pytest.raises(ValueError):
        kind(**setting)
