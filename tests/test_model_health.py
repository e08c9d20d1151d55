"""Price shifts, shuffled features and text columns against plain calculations over the same rows."""

from __future__ import annotations

import itertools
import json
from hashlib import md5

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabfit.operators.segments import best_periods
from tabfit.plans.features import feature_model_rows, features_table, model_split
from tabfit.plans.model_health import amenity_price_premium, compare_formulas, level_shifts, permutation_importance, price_formula_comparison, price_level_shifts
from tabfit.plans.preset import FEATURES


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(x, y, rcond=None)[0]


def _design(rows: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[FEATURES].to_numpy(float)])


def _cuts(cost, steps: int, penalty: float) -> list[int]:
    """The best of all ways to cut, tried one by one."""
    ways = ([0, *cut] for p in range(steps) for cut in itertools.combinations(range(1, steps), p))
    return min(ways, key=lambda starts: (round(sum(cost(i, j) for i, j in zip(starts, [*starts[1:], steps])) + penalty * len(starts), 6), len(starts)))


def test_best_periods():
    rng = np.random.default_rng(5)
    for trial in range(60):
        values = [rng.integers(0, 3, rng.integers(1, 5)) + 4.0 * (i > 4) for i in range(rng.integers(1, 9))]
        cost = lambda i, j: float(np.var(np.concatenate(values[i:j])) * len(np.concatenate(values[i:j])))
        sums = [np.array([f(v) for v in values], float) for f in (len, np.sum, lambda v: (v**2).sum())]
        penalty = (0.0, 1.0, 5.0)[trial % 3]
        assert best_periods(*sums, penalty) == _cuts(cost, len(values), penalty)


def test_price_level_shifts(spark, tables):
    rows = feature_model_rows(features_table(spark, tables)).toPandas()
    x = _design(rows)
    rows["adjusted"] = rows.price - x @ _fit(x, rows.price.to_numpy(float)) + rows.price.mean()
    got = price_level_shifts(spark, tables).toPandas()
    assert got["rows"].sum() == len(rows) and set(got.city) == set(rows.city)
    for city, group in rows.groupby("city"):
        dates, periods = sorted(set(group.snapshot_date)), got[got.city == city].sort_values("first_date")
        firsts = [dates.index(d) for d in periods.first_date]
        assert firsts[0] == 0 and [dates.index(d) for d in periods.last_date] == [*(i - 1 for i in firsts[1:]), len(dates) - 1]
        penalty = 2 * group.adjusted.var(ddof=0) * np.log(len(group))
        value = lambda starts: sum(((part := group.adjusted[group.snapshot_date.isin(dates[i:j])]) - part.mean()).pow(2).sum() for i, j in zip(starts, [*starts[1:], len(dates)])) + penalty * len(starts)
        near = [[0], *([0, i] for i in range(1, len(dates))), *(sorted({*firsts} ^ {i}) for i in range(1, len(dates)))]
        assert value(firsts) <= min(map(value, near)) + 1e-6 * value(firsts)
        for p in periods.itertuples():
            assert p.level == pytest.approx(group.adjusted[(group.snapshot_date >= p.first_date) & (group.snapshot_date <= p.last_date)].mean())


def test_a_planted_shift_is_found(spark, tables):
    rows = feature_model_rows(features_table(spark, tables)).where("price < 1000")
    city = rows.first().city
    moved = rows.withColumn("price", F.col("price") + F.when((F.col("city") == city) & (F.col("snapshot_date") >= "2024-01-01"), 400.0).otherwise(0.0))
    assert "2024-01-01" in {str(r.first_date) for r in level_shifts(moved).where(F.col("city") == city).collect()}
    assert not level_shifts(rows.limit(0)).count()


def test_permutation_importance(spark, tables):
    train, test = (df.toPandas() for df in model_split(spark, tables))
    beta = _fit(_design(train), train.price.to_numpy(float))
    r2 = lambda rows: 1 - ((rows.price - _design(rows) @ beta) ** 2).mean() / rows.price.var(ddof=0)
    got = {r.feature: (r.r2, r.shuffled_r2) for r in permutation_importance(spark, tables).collect()}
    assert set(got) == set(FEATURES)
    for feature in FEATURES:
        order = sorted(range(len(test)), key=lambda i: md5(f"shuffle:24:{feature}:{test.feature_id[i]}".encode()).hexdigest())
        changed = test.copy()
        changed.loc[order, feature] = test[feature][[*order[1:], order[0]]].to_numpy()
        assert got[feature] == pytest.approx((r2(test), r2(changed)), abs=1e-7)


def test_price_formula_comparison(spark, tables):
    train, test = (df.toPandas() for df in model_split(spark, tables))
    test = test[test.room_type.isin(set(train.room_type)) & test.city.isin(set(train.city))]
    got = price_formula_comparison(spark, tables).collect()
    assert [r.formula for r in got] == ["numbers", "numbers + room_type", "numbers + room_type + city"]
    for r, columns in zip(got, ([], ["room_type"], ["room_type", "city"])):
        design = lambda rows: np.column_stack([_design(rows), *[(rows[c] == text).astype(float) for c in columns for text in sorted(set(train[c]))]])
        beta = _fit(design(train), train.price.to_numpy(float))
        error, fitted = test.price - design(test) @ beta, train.price - design(train) @ beta
        expected = (1 - (fitted**2).mean() / train.price.var(ddof=0), len(test), 1 - (error**2).mean() / test.price.var(ddof=0), (error**2).mean() ** 0.5)
        assert tuple(r)[1:] == pytest.approx(expected, rel=1e-6)


def test_unseen_texts_and_no_rows(spark, data_root):
    rows = feature_model_rows(features_table(spark, f"{data_root}/odd")).withColumn("split", F.when(F.col("feature_id") % 3 == 0, "test").otherwise("train"))
    new = rows.where("split = 'test'").withColumn("room_type", F.lit("Boat"))
    assert [score[2] for score in compare_formulas(rows.unionByName(new))] == [rows.where("split = 'test'").count()] * 3
    assert compare_formulas(rows.limit(0)) == []
