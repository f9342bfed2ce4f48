"""Tests for parsing numbers from strings and rendering SQL literals."""

import csv
import io
import random

from riskloom.functions import numbers


def _evaluate_expression(frame, build_expression, texts):
    df = frame("given string", *([text] for text in texts))
    return dict(df.selectExpr("given", build_expression("given")).collect())


def test_to_bigint_parses_exactly_or_returns_null(frame):
    expected = {
        "12": 12,
        " +12.0 ": 12,
        "1.2e1": 12,
        "1200e-2": 12,
        "12.": 12,
        "-0.0": 0,
        "0e999999999": 0,
        ".5E1": 5,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "12.5",
        "12.000000000000000000001",
        "9223372036854775808",
        "1e999999999",
        "1e-999999999",
    ]
    invalid += ["", " ", ".", "1,2", "12L", "0x10", "\t12", "١٢", "inf", "NaN", None]
    assert _evaluate_expression(frame, numbers.to_bigint, [*expected, *invalid]) == {
        **expected,
        **dict.fromkeys(invalid),
    }


def test_to_double_accepts_only_finite_decimal_numbers(frame):
    expected = {" -1.5e+3 ": -1500.0, ".25": 0.25, "7.": 7.0, "+3": 3.0}
    invalid = [
        "1e999",
        "inf",
        "-Infinity",
        "nan",
        "1d",
        "1f",
        "0x1p3",
        "1.2.3",
        "1 2",
        "e5",
        "1 ",
        "",
        None,
    ]
    assert _evaluate_expression(frame, numbers.to_double, [*expected, *invalid]) == {
        **expected,
        **dict.fromkeys(invalid),
    }


def test_string_literals_preserve_special_characters(frame):
    texts = ["it's", "back\\slash", "${spark.app.name}", "line\nfeed", "🛠 é", ""]
    assert [
        row.text for row in frame("text string", *([text] for text in texts)).collect()
    ] == texts
