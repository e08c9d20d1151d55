"""Model queries on the feature table: single fits, predictions, reports and curves.

Model rows and the keyed split are those of :mod:`tabfit.plans.features`. Each
fit runs on Spark MLlib over the training rows; reports are small tables built
from fitted parameters, and scores are aggregates.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.leastsquares import two_feature_ols
from tabfit.operators.metrics import regression_metrics
from tabfit.operators.models import (
    feature_importances,
    fit_glm,
    fit_linear,
    fit_tree,
    features_as_array,
    formula_features,
    model_coefficients,
    predict,
    root_split,
)
from tabfit.operators.selection import _run_all
from tabfit.plans.features import (
    MODEL_ROWS_SQL,
    SPLIT_U_SQL,
    feature_model_rows,
    features_table,
    model_split,
    train_test,
)
from tabfit.plans.listings import prepare_listings
from tabfit.plans.preset import FEATURES, LABEL
from tabfit.plans.sqlparts import MODEL_COLUMN_LIST, model_keep_condition, parsed_model_select
from tabfit.plans.sqlparts import isnan as sql_isnan
from tabfit.sources.tables import read_table
from tabfit.sources.workspace import work_path

KEY = "feature_id"
TWO_FEATURES = "price ~ accommodates + bedrooms"
ALL_FEATURES = "price ~ " + " + ".join(FEATURES)


def coefficient_rows(spark: SparkSession, model: PipelineModel, df: DataFrame) -> DataFrame:
    """``(term, coefficient)`` rows of a linear model: intercept first, then each feature."""
    return model_coefficients(model, df).select("term", "coefficient")


# --- the entry job: from raw scrapes to held-out scores -------------------------------------

def capacity_price(raw: DataFrame, seed: int = 24) -> DataFrame:
    """How well capacity and bedrooms predict the price of an unseen listing.

    Prepares the model table, splits it by listing id, fits least squares of
    price on accommodates and bedrooms on the train rows (one aggregated pass of
    the normal equations) and scores the test rows in one aggregate. The model
    rows are parsed once and kept in memory (spilling to disk) for both passes;
    only the coefficients and the metrics reach the driver, and the one-row
    report is returned as a table.
    """
    spark = raw.sparkSession
    rows = prepare_listings(raw, key="id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = train_test(rows, key="id", seed=seed)
        model = fit_linear(train, TWO_FEATURES)
        reg = model.stages[-1]
        w = reg.coefficients.toArray()
        m = regression_metrics(predict(model, test)).first()
        report = (float(reg.intercept), float(w[0]), float(w[1]), int(reg.summary.numInstances),
                  int(m["rows"]), m["r2"], m["rmse"])
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [report], "intercept double, slope_accommodates double, slope_bedrooms double, train_rows bigint, "
                  "test_rows bigint, test_r2 double, test_rmse double")


def capacity_price_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry job over ``listing_scrapes``: two-feature price fit and its held-out R² and RMSE."""
    return capacity_price(read_table(spark, tables_dir, "listing_scrapes"))


def ols_sql(source: str, by: str = "") -> str:
    """Two-feature least squares per group from moments, as DuckDB SQL."""
    group = f"{by}, " if by else ""
    group_by = f"GROUP BY {by}" if by else ""
    return f"""
SELECT {group}count(*)::BIGINT AS rows, avg(price) AS my, avg(accommodates) AS ma, avg(bedrooms) AS mb,
       var_pop(accommodates) AS vaa, var_pop(bedrooms) AS vbb, covar_pop(accommodates, bedrooms) AS vab,
       covar_pop(accommodates, price) AS vay, covar_pop(bedrooms, price) AS vby
FROM {source} {group_by}"""


def _coef_sql(m: str) -> str:
    det = f"({m}.vaa * {m}.vbb - {m}.vab * {m}.vab)"
    ok = f"({m}.rows >= 3 AND {det} > 1e-9 * {m}.vaa * {m}.vbb)"
    s1 = f"CASE WHEN {ok} THEN ({m}.vbb * {m}.vay - {m}.vab * {m}.vby) / {det} END"
    s2 = f"CASE WHEN {ok} THEN ({m}.vaa * {m}.vby - {m}.vab * {m}.vay) / {det} END"
    return f"{m}.my - ({s1}) * {m}.ma - ({s2}) * {m}.mb AS intercept, {s1} AS slope_accommodates, {s2} AS slope_bedrooms"


PREDICT_SQL = f"""
WITH m AS ({MODEL_ROWS_SQL}),
tr AS (SELECT * FROM m WHERE {SPLIT_U_SQL} < 0.7),
te AS (SELECT * FROM m WHERE {SPLIT_U_SQL} >= 0.7),
mo AS ({ols_sql('tr')}),
c AS (SELECT {_coef_sql('mo')} FROM mo)
SELECT te.feature_id, te.price AS label,
       c.intercept + c.slope_accommodates * te.accommodates + c.slope_bedrooms * te.bedrooms AS prediction
FROM te, c
"""

COEFFICIENTS_BY_CITY_SQL = f"""
WITH m AS ({MODEL_ROWS_SQL}),
tr AS (SELECT * FROM m WHERE {SPLIT_U_SQL} < 0.7),
mo AS ({ols_sql('tr', 'city')})
SELECT city, rows, {_coef_sql('mo')} FROM mo
"""

RESIDUALS_BY_CITY_SQL = f"""
WITH p AS ({PREDICT_SQL}), m AS ({MODEL_ROWS_SQL})
SELECT m.city, count(*)::BIGINT AS rows, avg(p.label - p.prediction) AS mean_residual,
       sqrt(avg(power(p.label - p.prediction, 2))) AS rmse, avg(abs(p.label - p.prediction)) AS mae
FROM p JOIN m USING (feature_id) GROUP BY m.city
"""


_TRAIN_CTE = f"""m AS ({MODEL_ROWS_SQL}),
tr AS (SELECT * FROM m WHERE {SPLIT_U_SQL} < 0.7)"""

# Two-feature Gaussian ridge (regParam 0.5) in closed form: on standardized features the
# coefficients solve (R + (regParam / sd(price)) I) v = c, with R the feature correlation matrix
# and c_j = cov(x_j, price) / sd(x_j); each slope is v_j / sd(x_j).
FIT_GLM_SQL = f"""
WITH {_TRAIN_CTE},
mo AS (SELECT avg(price) AS my, avg(accommodates) AS ma, avg(bedrooms) AS mb,
              stddev_pop(accommodates) AS sa, stddev_pop(bedrooms) AS sb, stddev_pop(price) AS sy,
              corr(accommodates, bedrooms) AS rho,
              covar_pop(accommodates, price) / stddev_pop(accommodates) AS c1,
              covar_pop(bedrooms, price) / stddev_pop(bedrooms) AS c2 FROM tr),
k AS (SELECT *, 1 + 0.5 / sy AS d FROM mo),
v AS (SELECT *, (d * c1 - rho * c2) / (d * d - rho * rho) / sa AS w1,
                (d * c2 - rho * c1) / (d * d - rho * rho) / sb AS w2 FROM k)
SELECT 'intercept' AS term, my - w1 * ma - w2 * mb AS coefficient FROM v
UNION ALL SELECT 'accommodates', w1 FROM v
UNION ALL SELECT 'bedrooms', w2 FROM v
"""

def elastic_net_two_sql(source: str, lam: float | str, alpha: float | str, keys: str = "") -> str:
    """Exact two-feature elastic-net fits of price on accommodates and bedrooms, as DuckDB SQL.

    On standardized features the objective is ``v'(R + kI)v / 2 - c'v + t(|v1| + |v2|)``
    with ``k = lam (1 - alpha) / sd(price)`` and ``t = lam alpha``; being strictly convex,
    its minimum is the one of seven sign patterns (both zero, one zero, or one of four
    sign pairs) that meets the optimality conditions. ``lam`` and ``alpha`` are numbers
    or column names of ``source``; with ``keys`` (a comma-separated column list) one fit
    is made per group. Returns ``keys, intercept, w1, w2`` in the original units.
    """
    pick = {
        "v1": ["0", "a1", "0", "pp1", "pn1", "np1", "nn1"],
        "v2": ["0", "0", "b2", "pp2", "pn2", "np2", "nn2"],
    }
    conds = ["abs(c1) <= t AND abs(c2) <= t", "abs(c1) > t AND abs(c2 - rho * a1) <= t",
             "abs(c2) > t AND abs(c1 - rho * b2) <= t", "pp1 > 0 AND pp2 > 0", "pn1 > 0 AND pn2 < 0",
             "np1 < 0 AND np2 > 0", "nn1 < 0 AND nn2 < 0"]
    cases = {v: "CASE " + " ".join(f"WHEN {c} THEN {e}" for c, e in zip(conds, exprs)) + " END"
             for v, exprs in pick.items()}
    key_select = f"{keys}, " if keys else ""
    group_by = f"GROUP BY {keys}" if keys else ""
    return f"""
SELECT {key_select}my - (v1 / sa) * ma - (v2 / sb) * mb AS intercept, v1 / sa AS w1, v2 / sb AS w2 FROM (
  SELECT *, {cases['v1']} AS v1, {cases['v2']} AS v2 FROM (
    SELECT *, sign(c1) * (abs(c1) - t) / d AS a1, sign(c2) * (abs(c2) - t) / d AS b2,
           (d * (c1 - t) - rho * (c2 - t)) / det AS pp1, (d * (c2 - t) - rho * (c1 - t)) / det AS pp2,
           (d * (c1 - t) - rho * (c2 + t)) / det AS pn1, (d * (c2 + t) - rho * (c1 - t)) / det AS pn2,
           (d * (c1 + t) - rho * (c2 - t)) / det AS np1, (d * (c2 - t) - rho * (c1 + t)) / det AS np2,
           (d * (c1 + t) - rho * (c2 + t)) / det AS nn1, (d * (c2 + t) - rho * (c1 + t)) / det AS nn2
    FROM (
      SELECT *, 1 + lam_ * (1 - alpha_) / sy AS d, lam_ * alpha_ AS t,
             (1 + lam_ * (1 - alpha_) / sy) * (1 + lam_ * (1 - alpha_) / sy) - rho * rho AS det
      FROM (SELECT {key_select}max({lam}) AS lam_, max({alpha}) AS alpha_,
                   avg(price) AS my, avg(accommodates) AS ma, avg(bedrooms) AS mb,
                   stddev_pop(accommodates) AS sa, stddev_pop(bedrooms) AS sb, stddev_pop(price) AS sy,
                   corr(accommodates, bedrooms) AS rho,
                   covar_pop(accommodates, price) / stddev_pop(accommodates) AS c1,
                   covar_pop(bedrooms, price) / stddev_pop(bedrooms) AS c2 FROM {source} {group_by}))))
"""


# Two-feature elastic net with regParam 3 and elasticNetParam 0.4 on the train model rows.
FIT_LINEAR_SQL = f"""
WITH {_TRAIN_CTE}, f AS ({elastic_net_two_sql('tr', 3.0, 0.4)})
SELECT 'intercept' AS term, intercept AS coefficient FROM f
UNION ALL SELECT 'accommodates', w1 FROM f
UNION ALL SELECT 'bedrooms', w2 FROM f
"""


# Poisson log-link fit of price on accommodates and bedrooms by Newton's method in a recursive
# query: each step adds H^-1 g, with gradient g = X'(y - mu) and Hessian H = X' diag(mu) X, solved
# by Cramer's rule; 60 steps from (log mean price, 0, 0).
def _poisson_newton_sql(source: str, steps: int = 60) -> str:
    h = {"h00": "mu", "h01": "mu * a", "h02": "mu * b", "h11": "mu * a * a", "h12": "mu * a * b",
         "h22": "mu * b * b", "g0": "(y - mu)", "g1": "(y - mu) * a", "g2": "(y - mu) * b"}
    sums = ", ".join(f"sum({e}) AS {k}" for k, e in h.items())
    det = "(h00 * (h11 * h22 - h12 * h12) - h01 * (h01 * h22 - h12 * h02) + h02 * (h01 * h12 - h11 * h02))"
    s0 = "(g0 * (h11 * h22 - h12 * h12) - h01 * (g1 * h22 - h12 * g2) + h02 * (g1 * h12 - h11 * g2))"
    s1 = "(h00 * (g1 * h22 - h12 * g2) - g0 * (h01 * h22 - h12 * h02) + h02 * (h01 * g2 - g1 * h02))"
    s2 = "(h00 * (h11 * g2 - g1 * h12) - h01 * (h01 * g2 - g1 * h02) + g0 * (h01 * h12 - h11 * h02))"
    return f"""
WITH RECURSIVE pts AS (SELECT price AS y, accommodates AS a, bedrooms AS b FROM {source}),
it(n, b0, b1, b2) AS (
  SELECT 0, CAST(ln(avg(y)) AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE) FROM pts
  UNION ALL
  SELECT n + 1, b0 + {s0} / {det}, b1 + {s1} / {det}, b2 + {s2} / {det}
  FROM (SELECT it.n, it.b0, it.b1, it.b2, {sums}
        FROM it, (SELECT y, a, b FROM pts) q, LATERAL (SELECT exp(it.b0 + it.b1 * q.a + it.b2 * q.b) AS mu) m
        WHERE it.n < {steps} GROUP BY it.n, it.b0, it.b1, it.b2)
)
SELECT b0, b1, b2 FROM it WHERE n = {steps}"""


GLM_FAMILY_FIT_SQL = f"""
WITH {_TRAIN_CTE}
SELECT 'intercept' AS term, b0 AS coefficient FROM ({_poisson_newton_sql('tr')})
UNION ALL SELECT 'accommodates', b1 FROM ({_poisson_newton_sql('tr')})
UNION ALL SELECT 'bedrooms', b2 FROM ({_poisson_newton_sql('tr')})
"""


def normal_equations_sql(source: str, features: list[str], ridge: float | None = None) -> str:
    """Least-squares (or standardized ridge) fit of price on ``features`` as DuckDB SQL.

    Without ``ridge`` the slopes solve ``Cov(X) w = Cov(X, price)``; with it they
    solve ``(R + ridge / sd(price) I) v = c`` on standardized features (``R`` the
    correlation matrix, ``c_j = cov(x_j, price) / sd(x_j)``, ``w_j = v_j / sd(x_j)``).
    The system is solved by Gauss-Jordan elimination over a list-of-lists matrix in a
    recursive query. Returns one row: ``intercept`` and the slope list ``w``.
    """
    n = len(features)
    idx = range(n)
    aggs = [f"avg(price) AS my", f"stddev_pop(price) AS sy"]
    aggs += [f"avg({f}) AS m{i}" for i, f in enumerate(features)]
    aggs += [f"stddev_pop({f}) AS s{i}" for i, f in enumerate(features)]
    aggs += [f"covar_pop({features[i]}, {features[j]}) AS c{i}_{j}" for i in idx for j in idx if i <= j]
    aggs += [f"covar_pop({f}, price) AS cy{i}" for i, f in enumerate(features)]

    def cov(i, j):
        return f"c{min(i, j)}_{max(i, j)}"

    if ridge is None:
        rows = [[cov(i, j) for j in idx] + [f"cy{i}"] for i in idx]
        slope = [f"m[{i + 1}][{n + 1}]" for i in idx]
    else:
        rows = [[f"{cov(i, j)} / (s{i} * s{j})" + (f" + {ridge} / sy" if i == j else "") for j in idx]
                + [f"cy{i} / s{i}"] for i in idx]
        slope = [f"m[{i + 1}][{n + 1}] / s{i}" for i in idx]
    matrix = "[" + ", ".join("[" + ", ".join(f"CAST({e} AS DOUBLE)" for e in r) + "]" for r in rows) + "]"
    step = (f"list_transform(range(1, {n + 1}), lambda i: list_transform(range(1, {n + 2}), lambda j: "
            "CASE WHEN i = k THEN m[k][j] / m[k][k] ELSE m[i][j] - m[i][k] * m[k][j] / m[k][k] END))")
    means = ", ".join(f"m{i}" for i in idx)
    return f"""
WITH RECURSIVE mom AS (SELECT {', '.join(aggs)} FROM {source}),
it(k, m, my, {means}, {', '.join(f's{i}' for i in idx)}) AS (
  SELECT 1, {matrix}, my, {means}, {', '.join(f's{i}' for i in idx)} FROM mom
  UNION ALL
  SELECT k + 1, {step}, my, {means}, {', '.join(f's{i}' for i in idx)} FROM it WHERE k <= {n}
)
SELECT my - ({' + '.join(f'({slope[i]}) * m{i}' for i in idx)}) AS intercept,
       [{', '.join(slope)}] AS w
FROM it WHERE k = {n + 1}"""


_SPLIT_CTE = f"""m AS ({MODEL_ROWS_SQL}),
s AS (SELECT *, CASE WHEN {SPLIT_U_SQL} < 0.7 THEN 'train' ELSE 'test' END AS split FROM m),
tr AS (SELECT * FROM s WHERE split = 'train')"""

# Fifteen-feature least squares on the train rows, scored on train and test rows.
TRAIN_TEST_GAP_SQL = f"""
WITH {_SPLIT_CTE}, fit AS ({normal_equations_sql('tr', FEATURES)}),
p AS (SELECT s.split, s.price AS label,
             fit.intercept + {' + '.join(f'fit.w[{i + 1}] * s.{f}' for i, f in enumerate(FEATURES))} AS prediction
      FROM s, fit)
SELECT split, count(*)::BIGINT AS rows, 1 - avg(power(label - prediction, 2)) / var_pop(label) AS r2,
       sqrt(avg(power(label - prediction, 2))) AS rmse
FROM p GROUP BY split
"""

# Fifteen-feature Gaussian ridge (regParam 0.5) on the train rows: intercept and one row per feature.
MODEL_COEFFICIENTS_SQL = f"""
WITH {_SPLIT_CTE}, fit AS ({normal_equations_sql('tr', FEATURES, ridge=0.5)})
SELECT 'GeneralizedLinearRegression' AS model, 'intercept' AS term, intercept AS coefficient FROM fit
""" + "".join(
    f"UNION ALL SELECT 'GeneralizedLinearRegression', '{f}', w[{i + 1}] FROM fit\n" for i, f in enumerate(FEATURES))


def lasso_path_sql(source: str, features: list[str], lambdas: tuple[float, ...], sweeps: int = 800) -> str:
    """Lasso fits (elasticNetParam 1) of price on ``features`` for each positive ``lambda``, as DuckDB SQL.

    Cyclic coordinate descent on standardized features, ``v_j <- S(c_j - sum_k R_jk v_k, lambda)``
    with ``R`` the correlation matrix and ``c_j = cov(x_j, price) / sd(x_j)``, run for ``sweeps``
    passes in a recursive query. Returns ``lambda, intercept, w`` (slopes in original units).
    """
    n = len(features)
    idx = range(n)
    aggs = ["avg(price) AS my"] + [f"avg({f}) AS m{i}" for i, f in enumerate(features)]
    aggs += [f"stddev_pop({f}) AS s{i}" for i, f in enumerate(features)]
    aggs += [f"covar_pop({features[i]}, {features[j]}) AS c{i}_{j}" for i in idx for j in idx if i <= j]
    aggs += [f"covar_pop({f}, price) AS cy{i}" for i, f in enumerate(features)]

    def cov(i, j):
        return f"c{min(i, j)}_{max(i, j)}"

    r = "[" + ", ".join("[" + ", ".join(f"CAST({cov(i, j)} / (s{i} * s{j}) AS DOUBLE)" for j in idx) + "]"
                        for i in idx) + "]"
    c = "[" + ", ".join(f"CAST(cy{i} / s{i} AS DOUBLE)" for i in idx) + "]"
    sd = "[" + ", ".join(f"CAST(s{i} AS DOUBLE)" for i in idx) + "]"
    mu = "[" + ", ".join(f"CAST(m{i} AS DOUBLE)" for i in idx) + "]"
    partial = "(b.c[i] - (list_dot_product(b.r[i], cd.v) - b.r[i][i] * cd.v[i]))"
    return f"""
WITH RECURSIVE mom AS (SELECT {', '.join(aggs)} FROM {source}),
base AS (SELECT {r} AS r, {c} AS c, {sd} AS sd, {mu} AS mu, my FROM mom),
lams AS (SELECT CAST(unnest([{', '.join(repr(float(x)) for x in lambdas)}]) AS DOUBLE) AS lam),
cd(t, lam, v) AS (
  SELECT 0, lam, list_transform(range(1, {n + 1}), lambda i: CAST(0 AS DOUBLE)) FROM lams
  UNION ALL
  SELECT cd.t + 1, cd.lam, list_transform(range(1, {n + 1}), lambda i: CASE WHEN i = (cd.t % {n}) + 1
         THEN sign({partial}) * greatest(abs({partial}) - cd.lam, 0) / b.r[i][i] ELSE cd.v[i] END)
  FROM cd, base b WHERE cd.t < {n * sweeps}
),
fitted AS (SELECT cd.lam, list_transform(range(1, {n + 1}), lambda i: cd.v[i] / b.sd[i]) AS w, b.mu, b.my
           FROM cd, base b WHERE cd.t = {n * sweeps})
SELECT lam AS "lambda", my - list_dot_product(w, mu) AS intercept, w FROM fitted"""


# Lasso coefficients of the fifteen-feature model for lambda 0, 0.1, 1, 10 and 100 (0 is least squares).
REGULARIZATION_PATH_SQL = f"""
WITH {_SPLIT_CTE},
ols AS ({normal_equations_sql('tr', FEATURES)}),
path AS (SELECT 0.0::DOUBLE AS "lambda", intercept, w FROM ols
         UNION ALL SELECT * FROM ({lasso_path_sql('tr', FEATURES, (0.1, 1.0, 10.0, 100.0))}))
SELECT "lambda", 'intercept' AS term, intercept AS coefficient FROM path
""" + "".join(f"UNION ALL SELECT \"lambda\", '{f}', w[{i + 1}] FROM path\n" for i, f in enumerate(FEATURES))


# Depth-one tree on accommodates: the cut between consecutive distinct values that maximises
# sumL^2/nL + sumR^2/nR (lowest threshold on ties); one leaf when no cut beats sum^2/n.
FIT_TREE_SQL = f"""
WITH {_TRAIN_CTE},
v AS (SELECT accommodates AS x, count(*) AS n, sum(price) AS s FROM tr GROUP BY 1),
c AS (SELECT x, lead(x) OVER (ORDER BY x) AS nx, sum(n) OVER (ORDER BY x) AS nl, sum(s) OVER (ORDER BY x) AS sl FROM v),
t AS (SELECT sum(n) AS nn, sum(s) AS ss FROM v),
cuts AS (SELECT (x + nx) / 2 AS thr, nl, sl, nn - nl AS nr, ss - sl AS sr,
                sl * sl / nl + (ss - sl) * (ss - sl) / (nn - nl) AS g, ss * ss / nn AS g0
         FROM c, t WHERE nx IS NOT NULL),
best AS (SELECT * FROM cuts ORDER BY g DESC, thr ASC LIMIT 1)
SELECT thr AS threshold, nl::BIGINT AS left_rows, sl / nl AS left_mean, nr::BIGINT AS right_rows, sr / nr AS right_mean
FROM best WHERE g > g0 * (1 + 1e-12)
UNION ALL
SELECT NULL::DOUBLE, nn::BIGINT, ss / nn, 0::BIGINT, NULL::DOUBLE FROM t
WHERE NOT EXISTS (SELECT 1 FROM best WHERE g > g0 * (1 + 1e-12))
"""

# Label and features of each model row: accommodates, bedrooms, then one indicator per room type
# ordered by descending frequency (ties alphabetical), the least frequent left out.
FORMULA_FEATURES_SQL = f"""
WITH m AS ({MODEL_ROWS_SQL}),
cats AS (SELECT room_type, row_number() OVER (ORDER BY count(*) DESC, room_type ASC) AS rn FROM m GROUP BY room_type),
keep AS (SELECT room_type, rn FROM cats WHERE rn < (SELECT max(rn) FROM cats))
SELECT feature_id, price AS label,
       [accommodates, bedrooms] || coalesce((SELECT list(CASE WHEN k.room_type = m.room_type THEN 1.0 ELSE 0.0 END::DOUBLE
                                                  ORDER BY k.rn) FROM keep k), []::DOUBLE[]) AS features
FROM m
"""

MODEL_SAVE_AND_RELOAD_SQL = f"SELECT feature_id, prediction FROM ({PREDICT_SQL})"


# --- single fits -------------------------------------------------------------------------------

def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_split(spark, tables_dir)[0]


def fit_linear_query(spark: SparkSession, tables_dir: str, reg_param: float = 3.0,
                     elastic_net: float = 0.4) -> DataFrame:
    """Terms of an elastic-net linear fit of price on accommodates and bedrooms."""
    train = _train(spark, tables_dir)
    model = fit_linear(train, TWO_FEATURES, regParam=reg_param, elasticNetParam=elastic_net)
    return coefficient_rows(spark, model, train)


def fit_glm_query(spark: SparkSession, tables_dir: str, reg_param: float = 0.5) -> DataFrame:
    """Terms of a Gaussian ridge GLM of price on accommodates and bedrooms."""
    train = _train(spark, tables_dir)
    model = fit_glm(train, TWO_FEATURES, regParam=reg_param)
    return coefficient_rows(spark, model, train)


def glm_family_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of a Poisson log-link GLM of price on accommodates and bedrooms (no penalty)."""
    train = _train(spark, tables_dir)
    model = fit_glm(train, TWO_FEATURES, family="poisson", link="log", maxIter=100, tol=1e-10)
    return coefficient_rows(spark, model, train)


def tree_split_report(spark: SparkSession, model: PipelineModel, df: DataFrame, feature: str) -> DataFrame:
    """Threshold, row counts and mean label on each side of a tree's root split.

    A tree that did not split reports a NULL threshold with every row on the left.
    """
    split = root_split(model)
    label = F.col(LABEL)
    if split is None:
        return df.agg(
            F.lit(None).cast("double").alias("threshold"),
            F.count(F.lit(1)).alias("left_rows"), F.avg(label).alias("left_mean"),
            F.lit(0).cast("bigint").alias("right_rows"), F.lit(None).cast("double").alias("right_mean"))
    threshold = split[1]
    left = F.col(feature) <= F.lit(threshold)
    return df.agg(
        F.lit(threshold).alias("threshold"),
        F.count_if(left).alias("left_rows"), F.avg(F.when(left, label)).alias("left_mean"),
        F.count_if(~left).alias("right_rows"), F.avg(F.when(~left, label)).alias("right_mean"))


def fit_tree_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single cut of a depth-one regression tree of price on accommodates."""
    train = _train(spark, tables_dir)
    # One weighted row per distinct value: MLlib samples rows for its cuts once there are many.
    values = train.groupBy("accommodates").agg(F.avg("price").alias("price"), F.count(F.lit(1)).cast("double").alias("rows"))
    model = fit_tree(values, "price ~ accommodates", maxDepth=1, maxBins=32, weightCol="rows")
    return tree_split_report(spark, model, train, "accommodates")


def two_feature_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Least squares of price on accommodates and bedrooms fitted on the train model rows, with train and test rows."""
    train, test = model_split(spark, tables_dir)
    return fit_linear(train, TWO_FEATURES), train, test


def predict_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """feature_id, label and least-squares prediction for each held-out model row."""
    model, _, test = two_feature_model(spark, tables_dir)
    return predict(model, test, keep=[KEY])


def residuals_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the held-out residual mean, RMSE and MAE of the two-feature fit."""
    model, _, test = two_feature_model(spark, tables_dir)
    resid = predict(model, test, keep=["city"]).withColumn("r", F.col("label") - F.col("prediction"))
    return resid.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("r").alias("mean_residual"),
        F.sqrt(F.avg(F.col("r") * F.col("r"))).alias("rmse"), F.avg(F.abs("r")).alias("mae"))


def coefficients_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-feature least squares fitted per city in one grouped pass."""
    return two_feature_ols(_train(spark, tables_dir), LABEL, "accommodates", "bedrooms", by=["city"])


def model_coefficients_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, intercept and coefficients of a fifteen-feature Gaussian ridge GLM (regParam 0.5)."""
    train = _train(spark, tables_dir)
    model = fit_glm(train, ALL_FEATURES, regParam=0.5)
    return model_coefficients(model, train)


def train_test_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, R² and RMSE of a fifteen-feature least-squares fit on its train and test rows."""
    train, test = model_split(spark, tables_dir)
    model = fit_linear(train, ALL_FEATURES)
    both = predict(model, train).withColumn("split", F.lit("train")).unionByName(
        predict(model, test).withColumn("split", F.lit("test")))
    return regression_metrics(both, by=["split"]).select("split", "rows", "r2", "rmse")


def regularization_path(spark: SparkSession, tables_dir: str,
                        lambdas: tuple[float, ...] = (0.0, 0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """Lasso coefficients of the fifteen-feature model for each penalty ``lambda``."""
    train = _train(spark, tables_dir).persist()
    try:
        def fit(lam):
            model = fit_linear(train, ALL_FEATURES, regParam=lam, elasticNetParam=1.0,
                               maxIter=1000, tol=1e-12)
            return lam, model

        fitted = _run_all(fit, list(lambdas), 5)
        parts = [coefficient_rows(spark, m, train).withColumn("lambda", F.lit(lam)) for lam, m in fitted]
    finally:
        train.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("lambda", "term", "coefficient")


def tree_depth_curve(spark: SparkSession, tables_dir: str, depths: tuple[int, ...] = tuple(range(1, 11))) -> DataFrame:
    """Held-out R² and RMSE (and training R²) of trees of each depth on all fifteen features."""
    train, test = model_split(spark, tables_dir)
    train = train.persist()
    try:
        def fit(depth):
            model = fit_tree(train, ALL_FEATURES, maxDepth=depth, maxBins=32)
            te = regression_metrics(predict(model, test)).first()
            tr = regression_metrics(predict(model, train)).first()
            return (depth, te["rows"], float(te["r2"]), float(te["rmse"]), float(tr["r2"]))

        rows = _run_all(fit, list(depths), 5)
    finally:
        train.unpersist()
    return spark.createDataFrame(
        rows, "max_depth int, test_rows bigint, test_r2 double, test_rmse double, train_r2 double")


def tree_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen features ranked by importance in the depth-five price tree."""
    train = _train(spark, tables_dir)
    model = fit_tree(train, ALL_FEATURES, maxDepth=5, maxBins=32)
    return feature_importances(spark, model, train)


def formula_features_query(spark: SparkSession, tables_dir: str,
                           formula: str = "price ~ accommodates + bedrooms + room_type") -> DataFrame:
    """feature_id, label and feature array of each model row from a formula with a text column."""
    rows = feature_model_rows(features_table(spark, tables_dir))
    model = formula_features(rows, LABEL, formula).fit(rows)
    return features_as_array(model.transform(rows)).select(KEY, "label", "features")


# --- saved models ------------------------------------------------------------------------------

def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline (formula and regressor) to ``path``, replacing it."""
    model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline with the given session."""
    return PipelineModel.read().session(spark).load(path)


def model_save_and_reload(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the two-feature fit, load it in a new session and score the held-out rows.

    Raises if any prediction of the loaded model differs from the original's.
    """
    path = path or work_path(spark, "models", "two_feature_ols", unique=True)
    model, _, test = two_feature_model(spark, tables_dir)
    save_model(model, path)
    fresh = spark.newSession()
    loaded = load_model(fresh, path)
    test_fresh = train_test(feature_model_rows(read_table(fresh, tables_dir, "listing_features")))[1]
    before = predict(model, test, keep=[KEY]).select(KEY, F.col("prediction").alias("before"))
    after = predict(loaded, test_fresh, keep=[KEY]).select(KEY, "prediction")
    checked = after.join(before, KEY, "full_outer")
    mismatch = ~F.col("prediction").eqNullSafe(F.col("before"))
    return checked.select(
        KEY,
        F.when(mismatch, F.raise_error(F.lit("reloaded model predicts differently")))
        .otherwise(F.col("prediction")).cast("double").alias("prediction"))


def score_listings(model: PipelineModel, df: DataFrame, features: tuple[str, ...] = ("accommodates", "bedrooms")) -> DataFrame:
    """One prediction per row whose features are present and not NaN; other rows are left out.

    The label (price) may be NULL; it is passed through unchanged.
    """
    ok = F.lit(True)
    for f in features:
        ok = ok & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return model.transform(df.where(ok)).select(
        KEY, "listing_id", F.col(LABEL).alias("label"), "prediction")


def fit_scoring_model(spark: SparkSession, tables_dir: str, path: str) -> str:
    """Fit the two-feature least-squares model on the train model rows and save it."""
    model, _, _ = two_feature_model(spark, tables_dir)
    return save_model(model, path)


def score_listings_job(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                       output: str | None = None) -> DataFrame:
    """Fit and save the scoring model if needed, load it, score every snapshot and write the table."""
    model_path = model_path or fit_scoring_model(
        spark, tables_dir, work_path(spark, "models", "scoring_model", unique=True))
    output = output or work_path(spark, "tables", "predictions")
    model = load_model(spark, model_path)
    score_listings(model, features_table(spark, tables_dir)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


SCORE_LISTINGS_SQL = f"""
WITH m AS ({MODEL_ROWS_SQL}),
tr AS (SELECT * FROM m WHERE {SPLIT_U_SQL} < 0.7),
mo AS ({ols_sql('tr')}),
c AS (SELECT {_coef_sql('mo')} FROM mo)
SELECT f.feature_id, f.listing_id, f.price AS label,
       c.intercept + c.slope_accommodates * f.accommodates + c.slope_bedrooms * f.bedrooms AS prediction
FROM listing_features f, c
WHERE f.accommodates IS NOT NULL AND NOT {sql_isnan('f.accommodates')} AND f.bedrooms IS NOT NULL AND NOT {sql_isnan('f.bedrooms')}
"""


CAPACITY_PRICE_ENTRY_SQL = f"""
WITH parsed AS ({parsed_model_select('listing_scrapes')}),
m AS (SELECT id, {MODEL_COLUMN_LIST} FROM parsed WHERE {model_keep_condition()}),
tr AS (SELECT * FROM m WHERE CAST('0x' || substr(md5('split:24:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 < 0.7),
te AS (SELECT * FROM m WHERE CAST('0x' || substr(md5('split:24:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 >= 0.7),
mo AS ({ols_sql('tr')}),
c AS (SELECT {_coef_sql('mo')}, mo.rows AS train_rows FROM mo),
p AS (SELECT te.price AS label,
             c.intercept + c.slope_accommodates * te.accommodates + c.slope_bedrooms * te.bedrooms AS prediction FROM te, c)
SELECT c.intercept, c.slope_accommodates, c.slope_bedrooms, c.train_rows,
       (SELECT count(*) FROM te)::BIGINT AS test_rows,
       (SELECT 1 - avg(power(label - prediction, 2)) / var_pop(label) FROM p) AS test_r2,
       (SELECT sqrt(avg(power(label - prediction, 2))) FROM p) AS test_rmse
FROM c
"""
