"""Price ranges, the median model and stored price summaries against plain calculations over the same rows."""

from __future__ import annotations

import itertools
from hashlib import md5
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabfit.operators import ranks
from tabfit.operators.absolute import fit_median, fit_sample
from tabfit.plans.features import feature_model_rows, features_table, model_split
from tabfit.plans.preset import FEATURES
from tabfit.plans.price_ranges import median_price_model, price_interval_job, price_quantiles_any_period, store_price_summaries


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def _uniform(purpose: str, key: int) -> float:
    return int(md5(f"{purpose}:24:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_price_intervals(spark, tables, scratch):
    rows = feature_model_rows(features_table(spark, tables)).toPandas()
    split, fold = (rows.listing_id.map(lambda key: _uniform(purpose, key)) for purpose in ("split", "fold"))
    x = np.column_stack([np.ones(len(rows)), rows[FEATURES].to_numpy(float)])
    fitting, ranking, test = (split < 0.7) & (fold < 0.5), (split < 0.7) & (fold >= 0.5), split >= 0.7
    rows["expected"] = x @ np.linalg.lstsq(x[fitting], rows.price[fitting].to_numpy(float), rcond=None)[0]
    rows["miss"] = (rows.price - rows.expected).abs()
    radius = {}
    for city, group in rows[ranking].groupby("city"):
        k = ceil(9 * (len(group) + 1) / 10)
        radius[city] = sorted(group.miss)[k - 1] if k <= len(group) else None
    ranges = price_interval_job(spark, tables, scratch)
    assert ranges.columns == ["feature_id", "listing_id", "city", "price", "expected_price", "low", "high"]
    got = {r.feature_id: r for r in ranges.collect()}
    assert sorted(got) == sorted(rows.feature_id[test])
    for r in rows[test].itertuples():
        found, reach = got[r.feature_id], radius.get(r.city)
        assert found.expected_price == pytest.approx(r.expected, abs=1e-5)
        assert (found.low, found.high) == ((None, None) if reach is None else pytest.approx((r.expected - reach, r.expected + reach), abs=1e-5))
    shares = [r.inside_share for r in spark.read.parquet(f"{scratch}/coverage").collect() if r.rows > 30]
    assert shares and 0.85 < np.mean(shares) < 0.95


def test_ranked_value_of_large_and_small_groups(spark, monkeypatch):
    rows = [("big", float(i % 700)) for i in range(5000)] + [("tied", 1.0)] * 300 + [("few", float(i)) for i in range(8)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    for whole in (10, 100_000):
        monkeypatch.setattr(ranks, "WHOLE_GROUP", whole)
        got = {r.g: (r.rows, r.ranked) for r in ranks.ranked_value(df, "g", "v", 0.9, lambda n: F.ceil(F.lit(9) * (n + 1) / 10)).collect()}
        assert got == {"big": (5000, sorted(v for g, v in rows if g == "big")[4500]), "tied": (300, 1.0), "few": (8, None)}


def test_median_fit_is_as_good_as_the_best_fit_through_any_rows():
    rng = np.random.default_rng(0)
    for trial in range(30):
        x = np.column_stack([np.ones(25), rng.integers(1, 6, 25), rng.normal(size=25)])
        y = x @ [50, 30, 5] + (trial % 6 > 0) * rng.standard_t(1.2, 25) * 20
        solved = [np.linalg.solve(x[list(c)], y[list(c)]) for c in itertools.combinations(range(25), 3) if abs(np.linalg.det(x[list(c)])) > 1e-9]
        least = min(np.abs(y - x @ beta).mean() for beta in solved)
        assert fit_sample(x, y)[1] <= max(1.001 * least, least + 1e-6)


def test_median_price_model(spark, tables):
    train = model_split(spark, tables)[0]
    rows = train.toPandas()
    model = {r.term: r for r in median_price_model(spark, tables).collect()}
    assert list(model) == ["intercept", *FEATURES]
    predicted = model["intercept"].coefficient + sum(model[c].coefficient * rows[c] for c in FEATURES)
    error = (rows.price - predicted).abs().mean()
    assert [r.train_mae for r in model.values()] == pytest.approx([error] * 16)
    from_part, part_error = fit_median(train, "price", FEATURES, "feature_id", sample=400)  # goes on over all rows
    assert part_error <= 1.001 * error and error <= 1.001 * part_error
    assert fit_median(train.limit(0), "price", FEATURES, "feature_id") is None


def test_price_quantiles_of_any_period(spark, tables, scratch):
    rows = feature_model_rows(features_table(spark, tables)).toPandas()
    got = price_quantiles_any_period(spark, tables, scratch + "/summaries").collect()
    spans = {(city, a, b) for city, group in rows.groupby("city") for a, b in itertools.combinations_with_replacement(sorted(set(group.snapshot_date)), 2)}
    assert {(r.city, r.from_date, r.to_date) for r in got} == spans and len(got) == len(spans)
    for r in got:
        prices = np.sort(rows.price[(rows.city == r.city) & (rows.snapshot_date >= r.from_date) & (rows.snapshot_date <= r.to_date)])
        assert r.rows == len(prices)
        for value, rank in ((r.p50, ceil(r.rows / 2)), (r.p90, ceil(9 * r.rows / 10))):
            first, last = np.searchsorted(prices, value, "left") + 1, np.searchsorted(prices, value, "right")
            assert first <= last and first - 0.01 * r.rows <= rank <= last + 0.01 * r.rows


def test_storing_a_date_again_leaves_other_summaries_alone(spark, data_root, scratch):
    rows = feature_model_rows(features_table(spark, f"{data_root}/odd"))
    days = [r[0] for r in rows.select("snapshot_date").distinct().orderBy("snapshot_date").limit(2).collect()]
    files = lambda: {f for f in store.inputFiles()}
    store = store_price_summaries(rows.where(F.col("snapshot_date") == days[0]), scratch + "/s")
    before = files()
    store = store_price_summaries(rows.where(F.col("snapshot_date") == days[1]), scratch + "/s")
    assert before < files() and {r[0] for r in store.select("snapshot_date").distinct().collect()} == set(days)
