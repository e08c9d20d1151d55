"""Column-name cleaning."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabfit.functions.names import clean_name_expr, clean_names
from tabfit.operators.cleaning import ColumnNameError, name_problems, sanitize_columns

CASES = [("Host Name", "Host_Name"), ("check-in/out", "check_in_out"), ("B&B", "BandB"),
         ("price ($)", "price_"), ("café.2", "café2"), ("%", ""), (" lead", "_lead"), ("ünï côdé", "ünï_côdé"),
         ("rate 😀", "rate_"), ("a²b", "ab")]


def test_clean_names(spark):
    assert clean_names([r for r, _ in CASES]) == [c for _, c in CASES]


def test_expression_cleans_a_column(spark):
    df = spark.createDataFrame([(r,) for r, _ in CASES], "raw string")
    got = [r[0] for r in df.select(clean_name_expr("raw")).collect()]
    assert got == [c for _, c in CASES]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=20), max_size=50))
def test_cleaning_is_idempotent(spark, names):
    once = clean_names(names)
    assert clean_names(once) == once


def test_sanitize_columns_renames(spark):
    df = spark.createDataFrame([(1, 2)], "`Host Name` int, `neighbourhood/area` int")
    assert sanitize_columns(df).columns == ["Host_Name", "neighbourhood_area"]


@pytest.mark.parametrize("names", [["a b", "A-b"], ["%", "x"], ["x", "x "[:1]]])
def test_sanitize_columns_rejects_bad_names(spark, names):
    assert name_problems(names, clean_names(names))
    df = spark.createDataFrame([tuple(range(len(names)))], ", ".join(f"c{i} int" for i in range(len(names))))
    with pytest.raises(ColumnNameError):
        sanitize_columns(df.toDF(*names))
