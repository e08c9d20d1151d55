"""Fits from moments, the back-test and the price check against fits over the rows themselves."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tabfit.plans.features import feature_model_rows, features_table
from tabfit.plans.price_checks import listing_price_check, price_model_backtest
from tabfit.plans.preset import FEATURES


def least_squares(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Minimum-norm slopes and the intercept."""
    slopes = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-9)[0]
    return y.mean() - x.mean(0) @ slopes, slopes


@pytest.fixture(scope="module")
def model_rows(spark, data_root) -> pd.DataFrame:
    rows = feature_model_rows(features_table(spark, f"{data_root}/sf0.01"))
    return rows.select("feature_id", "listing_id", "snapshot_date", "price", *FEATURES).toPandas()


def test_backtest_fits_on_earlier_months(spark, data_root, model_rows):
    got = {r.snapshot_date: r for r in price_model_backtest(spark, f"{data_root}/sf0.01").collect()}
    dates = [d for d in sorted(model_rows.snapshot_date.unique()) if (model_rows.snapshot_date < d).sum() >= 50]
    assert dates and sorted(got) == dates
    for date in dates:
        train, test = model_rows[model_rows.snapshot_date < date], model_rows[model_rows.snapshot_date == date]
        intercept, slopes = least_squares(train[FEATURES].to_numpy(float), train.price.to_numpy(float))
        error = intercept + test[FEATURES].to_numpy(float) @ slopes - test.price
        row = got[date]
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert [row.rmse, row.mean_error] == pytest.approx([(error**2).mean() ** 0.5, error.mean()], rel=1e-6, abs=1e-6)
        if test.price.nunique() > 1:
            assert row.r2 == pytest.approx(1 - (error**2).mean() / test.price.var(ddof=0), rel=1e-6, abs=1e-6)


def test_price_check_uses_the_other_half(spark, data_root, model_rows):
    from hashlib import md5

    got = {r.listing_id: r for r in listing_price_check(spark, f"{data_root}/sf0.01").collect()}
    half = model_rows.listing_id.map(lambda i: int(md5(f"fold:24:{i}".encode()).hexdigest()[:8], 16) >> 31)
    fits = [least_squares(model_rows[half != h][FEATURES].to_numpy(float), model_rows[half != h].price.to_numpy(float)) for h in (0, 1)]
    newest = model_rows.assign(half=half).sort_values(["snapshot_date", "feature_id"]).groupby("listing_id").tail(1)
    assert len(got) == len(newest)
    for row in newest.itertuples():
        intercept, slopes = fits[row.half]
        expected = intercept + np.array([getattr(row, c) for c in FEATURES], float) @ slopes
        assert got[row.listing_id].feature_id == row.feature_id
        assert got[row.listing_id].expected_price == pytest.approx(expected, rel=1e-6, abs=1e-5)
        assert got[row.listing_id].gap == pytest.approx(row.price - expected, rel=1e-6, abs=1e-5)
