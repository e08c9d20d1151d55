"""Missing-value counts, hit rates and shapes on hand-written rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabfit.operators.cleaning import drop_incomplete, filter_bounds
from tabfit.operators.profiling import (
    empty_counts,
    hit_rate,
    missing_value_report,
    nan_counts,
    null_counts,
    table_shape,
)

# Rows made up for the test, one per kind of missing value.
SCHEMA = "s string, x double, n bigint"
ROWS = [("a", 1.0, 1), ("", math.nan, 2), (None, None, None), ("NaN", 0.0, 0), (" ", math.nan, 3)]


def _one(df):
    return df.first().asDict()


def test_counts_per_column(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert _one(null_counts(df)) == {"s": 1, "x": 1, "n": 1}
    assert _one(nan_counts(df)) == {"s": 1, "x": 2, "n": 0}
    assert _one(empty_counts(df)) == {"s": 3, "x": 3, "n": 1}


def test_empty_is_at_least_null_and_nan(spark):
    df = spark.createDataFrame(ROWS * 3 + [("nan ", 1.0, 4), ("x", 2.0, 5)], SCHEMA)
    nulls, nans, empties = _one(null_counts(df)), _one(nan_counts(df)), _one(empty_counts(df))
    for c in df.columns:
        assert empties[c] >= max(nulls[c], nans[c])


def test_missing_value_report_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.column_name: (r.position, r.nulls, r.nans, r.empties, r.rows) for r in missing_value_report(df).collect()}
    assert got == {"s": (1, 1, 1, 3, 5), "x": (2, 1, 2, 3, 5), "n": (3, 1, 0, 1, 5)}


def test_drop_incomplete_keeps_complete_rows(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_incomplete(df).collect()
    assert [r.n for r in kept] == [1, 0]


def test_filter_bounds_nan_and_null(spark):
    df = spark.createDataFrame([(1, 10.0, 1.0), (2, 0.0, 1.0), (3, math.nan, 1.0), (4, 10.0, math.nan),
                                (5, None, 1.0), (6, 10.0, 0.0), (7, 900000000.0, 2.0)], "k int, price double, bedrooms double")
    kept = filter_bounds(df, {"price": (0.0, 900000000.0), "bedrooms": (0.0, None)})
    assert sorted(r.k for r in kept.collect()) == [1, 4]


def test_hit_rate_and_empty_table(spark):
    df = spark.createDataFrame([(1.0,), (2000.0,), (None,), (math.nan,)], "price double")
    r = hit_rate(df, F.col("price") >= 1000, 100.0).first()
    assert (r.rows, r.hits, r.estimate) == (4, 2, 50.0)
    empty = hit_rate(df.where("false"), F.col("price") >= 1000).first()
    assert (empty.rows, empty.hits, empty.estimate) == (0, 0, None)


def test_table_shape(spark):
    df = spark.createDataFrame(ROWS + ROWS, SCHEMA)
    assert tuple(table_shape(df).first()) == (10, 3)


def test_profiles_are_one_scan_without_python(spark, sf001):
    df = spark.read.parquet(f"{sf001}/listing_scrapes.parquet")
    plan = missing_value_report(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert "Python" not in plan
