"""End-to-end jobs: the whole price job, selection per group and the cleaning job's outputs."""

from __future__ import annotations

import numpy as np
import pytest

from tabfit.operators.metrics import regression_metrics
from tabfit.operators.models import predict
from tabfit.operators.selection import grid_from_dict, select_model
from tabfit.plans import selection_jobs
from tabfit.plans.features import feature_model_rows, features_table, train_test
from tabfit.plans.listings import prepare_listings
from tabfit.plans.preset import FEATURES


def test_price_job_prefers_least_squares_over_a_stump(spark, sf001, scratch):
    rows = feature_model_rows(features_table(spark, sf001))
    candidates = grid_from_dict({"LinearRegression": {}, "DecisionTreeRegressor": {"maxDepth": [1.0]}})
    result = selection_jobs.select_and_score(spark, rows, candidates, "feature_id", scratch)
    summary = result.summary.first()
    assert summary.family == "LinearRegression"
    train, test = (d.toPandas() for d in train_test(rows))
    X = np.column_stack([np.ones(len(train)), train[FEATURES].to_numpy()])
    coef = np.linalg.lstsq(X, train["price"].to_numpy(), rcond=None)[0]
    pred = np.column_stack([np.ones(len(test)), test[FEATURES].to_numpy()]) @ coef
    y = test["price"].to_numpy()
    assert summary.test_r2 == pytest.approx(1 - np.mean((y - pred) ** 2) / y.var(), rel=1e-4)
    assert (summary.train_rows, summary.test_rows) == (len(train), len(test))
    for name in ("leaderboard", "coefficients", "predictions", "actual_vs_predicted"):
        assert spark.read.parquet(result.tables[name]).count() > 0
    board = spark.read.parquet(result.tables["leaderboard"]).orderBy("rank").collect()
    assert [r.rank for r in board] == [1, 2] and board[0].label == "LinearRegression[]"


def test_limited_run_caps_rows(spark, sf001, scratch):
    out = selection_jobs.price_model_limited_run(spark, sf001, n=200, output_dir=scratch).first()
    assert (out.train_rows, out.test_rows) == (200, 200)
    with pytest.raises(ValueError):
        selection_jobs.price_model_limited_run(spark, sf001, n=0, output_dir=scratch + "/zero")


def test_selection_per_group_needs_enough_rows(spark, sf001):
    rows = feature_model_rows(features_table(spark, sf001))
    out = selection_jobs.select_by_group(spark, rows, "room_type",
                                         grid_from_dict({"LinearRegression": {}}), min_fold_rows=10)
    counts = {r.room_type: r.test_rows for r in out.collect()}
    train, test = train_test(rows)
    per_type = {r.room_type: r["count"] for r in test.groupBy("room_type").count().collect()}
    assert counts and all(counts[t] == per_type[t] for t in counts)


def test_selection_per_group_equals_one_selection_of_its_rows(spark, sf001):
    rows = feature_model_rows(features_table(spark, sf001))
    candidates = grid_from_dict({"LinearRegression": {"regParam": [200.0]}, "GeneralizedLinearRegression": {"regParam": [0.5]}})
    out = {r.room_type: r for r in selection_jobs.select_by_group(spark, rows, "room_type", candidates).collect()}
    train, test = (part.where("room_type = 'Private room'") for part in train_test(rows))
    alone = select_model(train, selection_jobs.TWO_FEATURES, candidates, key="feature_id")
    score = regression_metrics(predict(alone.model, test)).first()
    mine = out["Private room"]
    assert (mine.family, mine.params, mine.test_rows) == (alone.best.family, alone.best.params_text, score["rows"])
    assert (mine.cv_r2, mine.test_r2) == pytest.approx((alone.best_score, score.r2), rel=1e-3, abs=1e-6)


def test_missing_model_columns_are_reported(spark):
    df = spark.createDataFrame([(1, "$5.00")], "id long, price string")
    with pytest.raises(ValueError, match="lacks model columns"):
        prepare_listings(df)


def test_price_job_from_raw_rows(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/listing_scrapes.parquet")
    result = selection_jobs.price_model(raw, params={"maxDepth": [1.0]}, output_dir=scratch)
    row = result.summary.first()
    board = spark.read.parquet(result.tables["leaderboard"]).orderBy("rank").collect()
    assert len(board) == 3
    assert (board[0].family, board[0].params) == (row.family, row.params)
    assert row.cv_r2 == max(r.score for r in board)
    kept = spark.read.parquet(f"{scratch}/model_table").count()
    assert row.train_rows + row.test_rows == kept == prepare_listings(raw).count()


def test_price_model_reports_agree_with_each_other(spark, sf001, scratch):
    for _ in range(2):  # a rerun replaces the tables
        reports = selection_jobs.price_model_reports(spark, sf001, scratch)
    rows = reports.toPandas()
    assert list(rows) == ["report", "name", "actual", "predicted", "value"]
    board, terms, predictions, bins = (rows[rows.report == r] for r in ("leaderboard", "coefficients", "predictions", "actual_vs_predicted"))
    test = train_test(prepare_listings(spark.read.parquet(f"{sf001}/listing_scrapes.parquet")), "id")[1].toPandas()
    assert len(board) == 6 and sorted(predictions.name) == sorted(test.id.astype(str))
    counted = predictions.groupby([predictions.actual // 50, predictions.predicted // 50]).size()
    assert counted.to_dict() == {(b.actual, b.predicted): b.value for b in bins.itertuples()}
    if len(terms):
        weights = terms.set_index("name").value
        expected = weights["intercept"] + test[FEATURES].to_numpy(float) @ weights[FEATURES].to_numpy(float)
        assert sorted(predictions.predicted) == pytest.approx(sorted(expected))


def test_shared_parameters_of_all_families(spark, sf001, caplog):
    got = selection_jobs.price_model_shared_params(spark, sf001).orderBy("candidate_no").collect()
    assert [(r.family, r.params) for r in got] == [
        ("LinearRegression", "fitIntercept=true"), ("LinearRegression", "fitIntercept=false"),
        *(("GeneralizedLinearRegression", f"family={f}, fitIntercept={i}") for i in ("true", "false") for f in ("gaussian", "poisson")),
        ("DecisionTreeRegressor", "maxDepth=1.0"), ("DecisionTreeRegressor", "maxDepth=2.0")]
    assert sorted(r.rank for r in got) == list(range(1, 9)) and max(got, key=lambda r: r.cv_r2).cv_r2 == min(got, key=lambda r: r.rank).cv_r2
    assert len({m for m in caplog.messages if "learningRate" in m}) == 3
