"""Keyed splits, folds, samples and limits: disjoint, complete and independent of partitioning."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tabfit.functions.random import keyed_uniform
from tabfit.operators.sampling import (
    assign_folds,
    keyed_sample,
    limit_rows,
    partition_sizes,
    rebalance,
    split_rows,
    with_uniform,
)


def _u(purpose, seed, key):
    return int(hashlib.md5(f"{purpose}:{seed}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


def test_keyed_uniform_matches_md5(spark):
    keys = [0, 1, 7, 123456789012, -5]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r[0] for r in df.select(keyed_uniform("k", "split", 24)).collect()]
    assert got == pytest.approx([_u("split", 24, k) for k in keys], abs=0)


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    parts = split_rows(df, (0.7, 0.3), 24, key="k")
    a = {r.k for r in parts[0].collect()}
    b = {r.k for r in parts[1].collect()}
    assert not a & b and len(a | b) == 5000
    assert a == {k for k in range(5000) if _u("split", 24, k) < 0.7}
    again = split_rows(df.repartition(13), (0.7, 0.3), 24, key="k")
    assert {r.k for r in again[0].collect()} == a


def test_repeated_keys_stay_together(spark):
    df = spark.createDataFrame([(k % 50, i) for i, k in enumerate(range(500))], "k long, i long")
    train, test = split_rows(df, key="k")
    assert not {r.k for r in train.collect()} & {r.k for r in test.collect()}


def test_folds(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "k")
    folds = assign_folds(df, 2, 24, key="k")
    got = {r.k: r.fold for r in folds.collect()}
    assert set(got.values()) == {0, 1}
    assert all(got[k] == int(2 * _u("fold", 24, k)) for k in range(0, 3000, 97))
    with pytest.raises(ValueError):
        assign_folds(df, 1, key="k")


def test_with_uniform_and_sample(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "k")
    row = with_uniform(df, ["x", "y"], 24, key="k").where("k = 42").first()
    assert (row.x, row.y) == (_u("x", 24, 42), _u("y", 24, 42))
    sample = {r.k for r in keyed_sample(df, 0.05, 24, "k").collect()}
    assert sample == {k for k in range(1000) if _u("sample", 24, k) < 0.05}


def test_limit_rows(spark):
    df = spark.range(0, 100).withColumnRenamed("id", "k").repartition(7)
    assert [r.k for r in limit_rows(df, 5, ["k"]).collect()] == [0, 1, 2, 3, 4]
    assert limit_rows(df, 0, ["k"]).count() == 0
    assert limit_rows(df, None).count() == 100
    with pytest.raises(ValueError):
        limit_rows(df, -1)


def test_rebalance_is_even_and_unchanged(spark):
    df = spark.range(0, 1000).repartition(3, F.col("id") % 3)
    spread = rebalance(df, 30)
    sizes = [r.rows for r in partition_sizes(spread).collect()]
    assert sum(sizes) == 1000 and len(sizes) == 30 and max(sizes) - min(sizes) <= 3
    assert sorted(r.id for r in spread.collect()) == list(range(1000))
