"""Model fits against brute-force NumPy solutions of the same objectives, and
model selection on data whose best family is known."""

from __future__ import annotations

import logging
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabfit.operators.metrics import regression_metrics
from tabfit.operators.models import (
    feature_names,
    fit_linear,
    fit_model,
    formula_features,
    model_coefficients,
)
from tabfit.operators.selection import (
    formula_columns,
    Candidate,
    expand_grid,
    grid_from_dict,
    grid_rows,
    leaderboard,
    select_model,
)
from tabfit.plans import modeling
from tabfit.plans.features import model_split


@pytest.fixture(scope="module")
def train_xy(spark, sf001):
    train, _ = model_split(spark, sf001)
    pdf = train.select("price", "accommodates", "bedrooms").toPandas()
    return pdf[["accommodates", "bedrooms"]].to_numpy(), pdf["price"].to_numpy()


def elastic_net(x, y, lam, alpha, iters=20000):
    """Coordinate descent on standardized features for the penalized least-squares objective."""
    mu, sd, sy = x.mean(0), x.std(0), y.std()
    z = (x - mu) / sd
    v = np.zeros(x.shape[1])
    yc = y - y.mean()
    for _ in range(iters):
        old = v.copy()
        for j in range(len(v)):
            r = yc - z @ v + z[:, j] * v[j]
            rho = (z[:, j] @ r) / len(y)
            v[j] = np.sign(rho) * max(abs(rho) - lam * alpha, 0) / (1 + lam * (1 - alpha) / sy)
        if np.max(np.abs(v - old)) < 1e-12:
            break
    w = v / sd
    return y.mean() - w @ mu, w


def _terms(spark, model, df):
    rows = {r.term: r.coefficient for r in model_coefficients(model, df).collect()}
    return rows["intercept"], np.array([rows["accommodates"], rows["bedrooms"]])


def test_linear_elastic_net_matches_objective(spark, sf001, train_xy):
    got = {r.term: r.coefficient for r in modeling.fit_linear_query(spark, sf001).collect()}
    b, w = elastic_net(*train_xy, lam=3.0, alpha=0.4)
    assert got["intercept"] == pytest.approx(b, rel=1e-3)
    assert [got["accommodates"], got["bedrooms"]] == pytest.approx(list(w), rel=1e-3)


def test_ordinary_least_squares(spark, sf001, train_xy):
    x, y = train_xy
    train, _ = model_split(spark, sf001)
    b, w = _terms(spark, fit_linear(train, modeling.TWO_FEATURES), train)
    coef = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)[0]
    assert [b, *w] == pytest.approx(list(coef), rel=1e-6)


def test_gaussian_ridge_glm(spark, sf001, train_xy):
    x, y = train_xy
    got = {r.term: r.coefficient for r in modeling.fit_glm_query(spark, sf001).collect()}
    b, w = elastic_net(x, y, lam=0.5, alpha=0.0)
    assert got["intercept"] == pytest.approx(b, rel=1e-4)
    assert [got["accommodates"], got["bedrooms"]] == pytest.approx(list(w), rel=1e-4)


def test_poisson_glm(spark, sf001, train_xy):
    x, y = train_xy
    X = np.column_stack([np.ones(len(y)), x])
    beta = np.array([math.log(y.mean()), 0.0, 0.0])
    for _ in range(100):
        mu = np.exp(X @ beta)
        step = np.linalg.solve(X.T @ (X * mu[:, None]), X.T @ (y - mu))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    got = {r.term: r.coefficient for r in modeling.glm_family_fit(spark, sf001).collect()}
    assert [got["intercept"], got["accommodates"], got["bedrooms"]] == pytest.approx(list(beta), rel=1e-5)


def test_depth_one_tree_cut(spark, sf001, train_xy):
    x, y = train_xy
    a = x[:, 0]
    values = np.unique(a)
    best = None
    for lo, hi in zip(values[:-1], values[1:]):
        t = (lo + hi) / 2
        left, right = y[a <= t], y[a > t]
        gain = left.sum() ** 2 / len(left) + right.sum() ** 2 / len(right)
        if best is None or gain > best[0] + 1e-9:
            best = (gain, t, len(left), left.mean(), len(right), right.mean())
    got = modeling.fit_tree_query(spark, sf001).first()
    assert tuple(got) == pytest.approx(best[1:], rel=1e-9)


def test_metrics_match_numpy(spark):
    rng = np.random.default_rng(7)
    y = rng.normal(100, 20, 500)
    p = y + rng.normal(0, 10, 500)
    rows = [(float(a), float(b)) for a, b in zip(y, p)] + [(None, 1.0), (float("nan"), 2.0), (3.0, float("nan"))]
    got = regression_metrics(spark.createDataFrame(rows, "label double, prediction double")).first()
    mse = np.mean((y - p) ** 2)
    assert got.rows == 500
    assert got.mse == pytest.approx(mse)
    assert got.rmse == pytest.approx(math.sqrt(mse))
    assert got.mae == pytest.approx(np.mean(np.abs(y - p)))
    assert got.r2 == pytest.approx(1 - mse / y.var())
    assert got["var"] == pytest.approx(np.mean((p - y.mean()) ** 2))
    empty = regression_metrics(spark.createDataFrame([(None, 1.0)], "label double, prediction double")).first()
    assert empty.rows == 0 and empty.r2 is None and empty.mse is None


def test_constant_label_gives_null_r2(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "label double, prediction double")
    assert regression_metrics(df).first().r2 is None


def test_formula_indicators_by_frequency(spark, sf001):
    out = modeling.formula_features_query(spark, sf001).toPandas()
    from tabfit.plans.features import feature_model_rows, features_table
    rows = feature_model_rows(features_table(spark, sf001)).select("feature_id", "room_type", "accommodates",
                                                                   "bedrooms").toPandas()
    counts = rows["room_type"].value_counts()
    order = sorted(counts.index, key=lambda v: (-counts[v], v))[:-1]
    merged = out.merge(rows, on="feature_id")
    for _, r in merged.head(200).iterrows():
        expected = [r.accommodates, r.bedrooms] + [1.0 if r.room_type == v else 0.0 for v in order]
        assert list(r.features) == expected


def test_default_formula_excludes_key(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, 4.0)], "id long, price double, a double, b double")
    assert formula_features(df, "price", exclude=["id"]).getFormula() == "price ~ a + b"


def test_feature_names_from_metadata(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 1.0, 5.0), (3.0, 0.0, 7.0)], "price double, a double, b double")
    model = fit_linear(df, "price ~ a + b")
    assert feature_names(model, df) == ["a", "b"]


def test_tree_has_no_coefficients(spark, caplog):
    df = spark.createDataFrame([(float(i), float(i % 3)) for i in range(30)], "price double, a double")
    model = fit_model(df, "price ~ a", "DecisionTreeRegressor", {"maxDepth": 2})
    with caplog.at_level(logging.WARNING):
        assert model_coefficients(model, df).count() == 0
    assert "no coefficients" in caplog.text


def _step_rows(spark, linear: bool):
    # Listings made up for the test: price is a line in capacity and bedrooms, or a step.
    rng = np.random.default_rng(3)
    rows = []
    for k in range(600):
        a = float(rng.integers(1, 9))
        b = float(rng.integers(1, 5))
        price = 20 * a + 35 * b + rng.normal(0, 1) if linear else (100.0 if a <= 4 else 900.0) + rng.normal(0, 1)
        rows.append((k, float(price), a, b))
    return spark.createDataFrame(rows, "k long, price double, accommodates double, bedrooms double")


@pytest.mark.parametrize("metric", ["r2", "rmse"])
def test_selection_picks_the_right_family(spark, metric):
    cands = grid_from_dict({"LinearRegression": {}, "DecisionTreeRegressor": {"maxDepth": [3.0]}})
    step = select_model(_step_rows(spark, False), "price ~ accommodates + bedrooms", cands, 2, metric, key="k")
    assert step.best.family == "DecisionTreeRegressor"
    line = select_model(_step_rows(spark, True), "price ~ accommodates + bedrooms", cands, 2, metric, key="k")
    assert line.best.family == "LinearRegression"
    board = leaderboard(line).orderBy("rank").collect()
    assert board[0].family == "LinearRegression" and board[0].rank == 1


def test_expand_stored_grids(spark, sf001, caplog):
    grids = spark.read.parquet(f"{sf001}/model_grids.parquet")
    two = expand_grid(grid_rows(grids, 2))
    assert [(c.number, c.family) for c in two][:1] == [(1, "LinearRegression")]
    assert [c.params_text for c in two if c.family == "LinearRegression"] == [
        "elasticNetParam=0.0, regParam=0.1", "elasticNetParam=0.5, regParam=0.1",
        "elasticNetParam=0.0, regParam=1.0", "elasticNetParam=0.5, regParam=1.0",
        "elasticNetParam=0.0, regParam=3.0", "elasticNetParam=0.5, regParam=3.0"]
    assert two[0].label == "LinearRegression[0.1, 0.0]"
    with caplog.at_level(logging.WARNING):
        four = expand_grid(grid_rows(grids, 4))
    assert [(c.family, c.params_text) for c in four] == [("LinearRegression", "regParam=0.3"),
                                                         ("DecisionTreeRegressor", "")]
    assert "regParm" in caplog.text and "learningRate" in caplog.text
    assert [c.params_text for c in expand_grid(grid_rows(grids, 5))] == ["", "", ""]
    assert [(c.family, c.params_text) for c in expand_grid(grid_rows(grids, 6))] == [
        ("LinearRegression", "regParam=0.5"), ("GeneralizedLinearRegression", "regParam=0.5"),
        ("DecisionTreeRegressor", "maxDepth=3.0")]


def test_nan_scores_are_rejected():
    from tabfit.operators.selection import CandidateScore, pick_best

    scores = [CandidateScore(Candidate(1, "LinearRegression"), [{"r2": None, "fold": 0}])]
    with pytest.raises(ValueError):
        pick_best(scores, "r2")


def test_regularization_path_shrinks(spark, sf001):
    path = modeling.regularization_path(spark, sf001).toPandas()
    from tabfit.plans.features import model_split as split
    train = split(spark, sf001)[0].toPandas()
    sd = train.drop(columns=["feature_id", "listing_id", "city", "room_type", "snapshot_date", "price"]).std(ddof=0)
    norms = []
    for lam, part in path.groupby("lambda"):
        w = part[part.term != "intercept"].set_index("term")["coefficient"]
        norms.append((lam, float((w.abs() * sd[w.index]).sum())))
    norms.sort()
    assert all(b <= a * (1 + 1e-6) for (_, a), (_, b) in zip(norms, norms[1:]))
    big = path[(path["lambda"] == 100.0) & (path.term != "intercept")]
    assert (big.coefficient.abs() < 1e-6).any()


def test_predictions_and_reload(spark, sf001):
    reloaded = modeling.model_save_and_reload(spark, sf001)
    direct = modeling.predict_query(spark, sf001)
    joined = reloaded.join(direct, "feature_id").select(
        F.max(F.abs(reloaded.prediction - direct.prediction))).first()[0]
    assert joined == 0.0
    assert reloaded.count() == direct.count()


def test_candidates_for_every_family(caplog):
    from tabfit.operators.selection import candidates_for

    assert [c.label for c in candidates_for()] == [
        "LinearRegression[0.5]", "LinearRegression[1.0]", "GeneralizedLinearRegression[0.5]",
        "GeneralizedLinearRegression[1.0]", "DecisionTreeRegressor[0.01]", "DecisionTreeRegressor[0.3]"]
    with caplog.at_level(logging.WARNING):
        shared = candidates_for(params={"regParam": [0.1, 1.0], "maxDepth": [2.0]})
    assert [(c.family, c.params_text) for c in shared] == [
        ("LinearRegression", "regParam=0.1"), ("LinearRegression", "regParam=1.0"),
        ("GeneralizedLinearRegression", "regParam=0.1"), ("GeneralizedLinearRegression", "regParam=1.0"),
        ("DecisionTreeRegressor", "maxDepth=2.0")]
    assert "maxDepth" in caplog.text and "regParam" in caplog.text


@settings(max_examples=50, deadline=None)
@given(st.dictionaries(st.sampled_from(["regParam", "elasticNetParam", "maxDepth", "bogus"]),
                       st.lists(st.sampled_from([0.0, 0.5, 1.0, 2.0]), min_size=1, max_size=3, unique=True),
                       max_size=4))
def test_grid_size_is_the_product_of_known_value_lists(grid):
    from tabfit.operators.selection import FAMILY_PARAMS

    cands = grid_from_dict({"LinearRegression": grid})
    known = [v for k, v in grid.items() if k in FAMILY_PARAMS["LinearRegression"]]
    assert len(cands) == math.prod(len(v) for v in known)
    assert len({c.params_text for c in cands}) == len(cands)
    assert [c.number for c in cands] == list(range(1, len(cands) + 1))


@pytest.mark.parametrize("lam,alpha", [(0.0, 0.0), (3.0, 0.4), (50.0, 1.0), (400.0, 0.9), (5000.0, 1.0), (2.0, 0.0)])
def test_exact_two_feature_elastic_net_sql(spark, sf001, train_xy, lam, alpha):
    import duckdb

    x, y = train_xy
    con = duckdb.connect()
    con.register("tr_df", __import__("pandas").DataFrame({"price": y, "accommodates": x[:, 0], "bedrooms": x[:, 1]}))
    b, w1, w2 = con.execute(modeling.elastic_net_two_sql("tr_df", lam, alpha)).fetchone()
    eb, ew = elastic_net(x, y, lam, alpha, iters=200000)
    assert [b, w1, w2] == pytest.approx([eb, *ew], rel=1e-6, abs=1e-9)


def test_metrics_agree_with_spark_evaluator(spark, sf001):
    from pyspark.ml.evaluation import RegressionEvaluator

    preds = spark.read.parquet(f"{sf001}/scored_listings.parquet").where(
        "label IS NOT NULL AND NOT isnan(label) AND NOT isnan(prediction)")
    ours = regression_metrics(preds).first()
    for metric in ("r2", "rmse", "mse", "mae", "var"):
        theirs = RegressionEvaluator(metricName=metric, labelCol="label", predictionCol="prediction").evaluate(preds)
        assert ours[metric] == pytest.approx(theirs, rel=1e-9)


def test_undefined_scores_can_be_skipped():
    from tabfit.operators.selection import CandidateScore, pick_best

    scores = [CandidateScore(Candidate(1, "LinearRegression"), [{"r2": None, "fold": 0}]),
              CandidateScore(Candidate(2, "DecisionTreeRegressor"), [{"r2": 0.3, "fold": 0}])]
    assert pick_best(scores, "r2", nan_policy="skip").number == 2
    with pytest.raises(ValueError):
        pick_best(scores[:1], "r2", nan_policy="skip")


def test_formula_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "price int, beds int, `room type` int, other int")
    assert formula_columns(df, "price ~ beds + `room type`:beds") == ["price", "beds", "room type"]
    assert formula_columns(df, "price ~ . - beds") == df.columns
