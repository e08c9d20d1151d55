"""Approximate and open-ended queries checked against exact brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabfit.plans import features, modeling
from tabfit.plans.features import feature_model_rows, features_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_within_rank_error(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r.city: r for r in features.approx_price_quantiles(spark, tables).collect()}
    rows = feature_model_rows(features_table(spark, tables)).select("city", "price").toPandas()
    for city, part in rows.groupby("city"):
        prices = np.sort(part["price"].to_numpy())
        n = len(prices)
        assert got[city].rows == n
        for q, value in ((0.5, got[city].p50), (0.9, got[city].p90)):
            target = math.ceil(q * n)
            lo = np.searchsorted(prices, value, "left") + 1
            hi = np.searchsorted(prices, value, "right")
            assert value in prices
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_tree_curve_and_importances(spark, data_root):
    tables = f"{data_root}/sf0.01"
    curve = modeling.tree_depth_curve(spark, tables, depths=(1, 2, 4)).orderBy("max_depth").collect()
    assert [r.max_depth for r in curve] == [1, 2, 4]
    assert all(a.train_r2 <= b.train_r2 + 1e-9 for a, b in zip(curve, curve[1:]))
    ranks = modeling.tree_feature_importance(spark, tables).orderBy("rank").collect()
    assert len(ranks) == 15 and sum(r.importance for r in ranks) == pytest.approx(1.0)
    assert all(a.importance >= b.importance for a, b in zip(ranks, ranks[1:]))


def test_tree_without_a_useful_cut_is_one_leaf(spark):
    df = spark.createDataFrame([(float(i % 4), 10.0) for i in range(40)], "accommodates double, price double")
    model = modeling.fit_tree(df, "price ~ accommodates", maxDepth=1)
    r = modeling.tree_split_report(spark, model, df, "accommodates").first()
    assert r.threshold is None and r.left_rows == 40 and r.right_rows == 0 and r.left_mean == 10.0
