"""Parsers on hand-written values, including the odd ones the raw exports contain."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabfit.functions import (
    parse_money,
    parse_money_truncating,
    parse_number,
    parse_percent,
    parse_quantity,
    parse_quantity_unanchored,
)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == pytest.approx(b)


CASES = [
    (parse_money, [("$150.00", 150.0), ("85", 85.0), ("$.50", 0.5), ("$0.00", 0.0), ("$1,250.00", 1250.0),
                   (" $80.00", 80.0), ("", None), (None, None), ("-5", None), ("€80", None),
                   ("$12,500.00", 12500.0), ("$1,204", 1204.0), ("$ 5", None), ("$5 per night", 5.0)]),
    (parse_money_truncating, [("$150.00", 150.0), ("$1,250.00", 1.0), (" $80.00", None), ("€80", None),
                              ("$0.00", 0.0), (None, None), ("", None), ("$.", None)]),
    (parse_percent, [("95%", 95.0), ("99.5%", 99.5), ("0%", 0.0), ("100%", 100.0), ("", None), ("N/A", None),
                     ("95", None), (None, None), ("a%5%", None), (".5%", 0.5)]),
    (parse_quantity, [("1 bath", 1.0), ("1.5 shared baths", 1.5), ("0 baths", 0.0), ("2.5 baths", 2.5),
                      ("", None), (None, None), ("Half-bath", None), ("Shared half-bath", None), ("2", None),
                      ("x2 baths", None), ("  3 baths", 3.0)]),
    (parse_quantity_unanchored, [("x2 baths", 2.0), ("1.5 shared baths", 1.5), ("Half-bath", None),
                                 ("Shared half-bath", None), ("2", None)]),
    (parse_number, [("1e3", 1000.0), ("5.", 5.0), (".5", 0.5), ("NaN", math.nan), ("nan", math.nan),
                    (" 7 ", 7.0), ("", None), (".", None), ("t", None), ("1,000", None), ("1,204", None),
                    ("95%", None), ("1d", None), ("+3", 3.0), ("-2.5E-1", -0.25), (None, None),
                    ("Infinity", math.inf)]),
]


@pytest.mark.parametrize("fn,cases", CASES, ids=[c[0].__name__ for c in CASES])
def test_parser_cases(spark, fn, cases):
    got = _apply(spark, fn, [v for v, _ in cases])
    for (value, expected), actual in zip(cases, got):
        assert _same(actual, expected), (fn.__name__, value, actual, expected)


def test_parse_money_without_thousands_is_truncating(spark):
    got = _apply(spark, lambda c: parse_money(c, thousands=None), ["$1,250.00", " $80.00"])
    assert got == [1.0, None]


def test_parsers_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("$1.00",)], "s string")
    plan = df.select(parse_money("s"), parse_percent("s"), parse_quantity("s"), parse_number("s")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
