"""Tests for column expressions on edge-case values, with ANSI mode on and off."""

import math
import random
import re
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import coalesce, expr, lit

from larder.functions.numbers import parse_decimal_comma, parse_double
from larder.functions.quantities import parse_mebibytes, parse_millicores
from larder.functions.sql_text import double, round_sql
from larder.functions.text import trim_spaces
from larder.functions.times import period_start, utc_date
from larder.functions.validity import in_ranges
from larder.workspace import create_small_dataframe
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    timestamp_at,
    settings,
    collect_tuples,
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Yield a helper asserting that an expression on ``x`` maps each input to its expected value."""

    def assert_expression(expression, cases, data_type="STRING"):
        df = create_small_dataframe(
            spark, [(value,) for value in cases], f"x {data_type}"
        ).repartition(2)
        assert_rows_equal(df.select("x", expression), list(cases.items()), tolerance=0)

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression


def test_parse_decimal_comma(check):
    valid_cases = {
        "1,5": 1.5,
        " 2.5 ": 2.5,
        "1,234": 1.234,
        "1e2": 100.0,
        "-1,5E-1": -0.15,
        "+3": 3.0,
        ".5": 0.5,
        "4,": 4.0,
        "NaN": NAN,
        "-Infinity": -INF,
        "+iNF": INF,
        "nan": NAN,
        "1d": 1.0,
        "\t2,5F\x01": 2.5,
        "0x1p3": 8.0,
    }
    invalid_inputs = [
        "1,234.5",
        "abc",
        "<0.5",
        "12 g",
        "1dd",
        "0x1",
        "1_0",
        "1e",
        ".",
        " ",
        "",
        None,
    ]
    check(parse_decimal_comma("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_double_rejects_decimal_comma(check):
    check(parse_double("x"), {"1.5": 1.5, "1,5": None})


def test_only_spaces_are_trimmed(check):
    check(
        trim_spaces("x"),
        {" 001 ": "001", "  ": "", "\ta ": "\ta", "\xa0a": "\xa0a", None: None},
    )


def test_in_ranges_includes_bounds_and_excludes_nan_and_null(check):
    is_in_range = coalesce(in_ranges({"x": (0, 20)}), lit(False))
    out_of_range_cases = dict.fromkeys([-0.01, 20.01, NAN, INF, -INF, None], False)
    check(is_in_range, {0.0: True, 20.0: True, **out_of_range_cases}, "DOUBLE")
    check(in_ranges({"x": (-INF, INF)}), {INF: True, NAN: False}, "DOUBLE")
    check(in_ranges({"x": (0, NAN)}) | in_ranges({"x": (5, 1)}), {3.0: False}, "DOUBLE")


def test_parses_cpu_requests(check):
    valid_cases = {
        "825m": 825,
        "1": 1000,
        "0.5": 500,
        "0": 0,
        "0.0005": 1,
        "1.0005": 1001,
        "2.5m": 3,
    }
    invalid_cases = dict.fromkeys(
        ["-1", " 1", "1.", ".5", "1M", "1\n", "m", "1e3", "٣"]
    )
    check(parse_millicores("x"), {**valid_cases, "": 1000, None: 1000, **invalid_cases})


def test_parses_memory_requests(check):
    valid_cases = {
        "524288Ki": 512,
        "544Mi": 544,
        "1.5Gi": 1536,
        "1Ti": 2**20,
        "1073741824": 1024,
    }
    rounding_cases = {
        "511Ki": 0,
        "512Ki": 1,
        "524287.99999": 0,
        "0.000000476837158203125Ti": 1,
    }
    overflow_cases = {
        f"{2**63 - 1}Mi": 2**63 - 1,
        f"{2**63 - 1}.5Mi": None,
        "9" * 60: None,
    }
    invalid_cases = dict.fromkeys(["768M", "1gi", "1GiB", "Mi"])
    check(
        parse_mebibytes("x"),
        {
            **valid_cases,
            **rounding_cases,
            **overflow_cases,
            "": 1024,
            None: 1024,
            **invalid_cases,
        },
    )


@pytest.mark.parametrize(
    ("function", "units"),
    [
        (parse_millicores, {"m": 1, "": 1000}),
        (
            parse_mebibytes,
            {"Ki": 2**-10, "Mi": 1, "Gi": 2**10, "Ti": 2**20, "": 2**-20},
        ),
    ],
)
def test_request_rounding_matches_exact_arithmetic_at_any_precision(
    check, function, units
):
    rng = random.Random(7)

    def generate_digits():
        return "".join(
            rng.choices("00000459991237", k=rng.choice([1, 1, 2, 4, 7, 14, 30]))
        )

    def parse_exact(text):
        amount, suffix = re.fullmatch(r"([\d.]+)(\D*)", text).groups()
        result = math.floor(Fraction(amount) * Fraction(units[suffix]) + Fraction(1, 2))
        return result if result < 2**63 else None

    texts = [
        generate_digits()
        + rng.choice(["", "." + generate_digits()])
        + rng.choice(list(units))
        for _ in range(5000)
    ]
    check(function("x"), {text: parse_exact(text) for text in texts})


def test_rounds_half_away_from_zero(check):
    cases = {
        0.125: 0.13,
        2.675: 2.68,
        1.005: 1.01,
        -0.125: -0.13,
        0.12499999: 0.12,
        None: None,
    }
    check(expr(round_sql("x", 2)), cases, "DOUBLE")


def test_dates_and_periods_use_utc(check):
    check(
        utc_date("x"),
        {timestamp_at(-1): date(2025, 2, 28), timestamp_at(0): date(2025, 3, 1)},
        "TIMESTAMP",
    )
    check(
        period_start("x", 600),
        {timestamp_at(599): timestamp_at(0), timestamp_at(600): timestamp_at(600)},
        "TIMESTAMP",
    )


def test_double_literals_round_trip_exactly(spark):
    values = (0.1 + 0.2, -1e-300, 1.7976931348623157e308, 3.0, -INF)
    assert collect_tuples(spark.range(1).selectExpr(*map(double, values))) == [values]
