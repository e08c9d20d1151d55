"""Model-selection jobs: grids, cross-validation reports, the whole price job and
selection per city or room type.

Candidates come from the stored grids in ``model_grids`` (a small parameter
table, read once per job). Cross-validation folds are keyed by the row key, the
training rows are persisted once for all fits, and only parameters and metrics
reach the driver. Tables the jobs write go under the shared checkpoint folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import add

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabfit.operators.metrics import actual_vs_predicted, regression_metrics
from tabfit.operators.models import fit_model, model_coefficients, predict
from tabfit.operators.moments import Moments, grouped_moments
from tabfit.operators.sampling import assign_folds, limit_rows
from tabfit.operators.selection import (
    Candidate,
    CandidateScore,
    candidates_for,
    Selection,
    _run_all,
    cross_validate,
    expand_grid,
    grid_rows,
    in_grid_order,
    leaderboard,
    pick_best,
    select_model,
)
from tabfit.plans.features import FOLD_V_SQL, MODEL_ROWS_SQL, SPLIT_U_SQL, feature_model_rows, features_table, train_test
from tabfit.plans.listings import prepare_listings
from tabfit.plans.modeling import ALL_FEATURES, TWO_FEATURES, elastic_net_two_sql, save_model
from tabfit.plans.preset import FOLDS, SPLIT_SEED
from tabfit.sources.tables import read_table
from tabfit.sources.workspace import work_path

log = logging.getLogger(__name__)

KEY = "feature_id"
DEFAULT_GRID_ID = 1


def grids_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hyperparameter grids (``model_grids``)."""
    return read_table(spark, tables_dir, "model_grids")


def grid_candidates(spark: SparkSession, tables_dir: str, grid_id: int,
                    family: str | None = None) -> list[Candidate]:
    """Candidates of a stored grid (optionally one family), numbered as in the whole grid."""
    candidates = expand_grid(grid_rows(grids_table(spark, tables_dir), grid_id))
    return [c for c in candidates if family is None or c.family == family]


# --- grids ---------------------------------------------------------------------------------------

def expand_grid_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored grid expanded into its candidates: grid_id, candidate_no, family, params."""

    def expand(grid: pd.DataFrame) -> pd.DataFrame:
        cells = grid[["family", "param_name", "param_value"]].astype(object).where(lambda x: x.notna(), None)
        found = expand_grid(in_grid_order(cells.itertuples(index=False, name=None)))
        return pd.DataFrame({"grid_id": grid["grid_id"].iloc[0], "candidate_no": [c.number for c in found],
                             "family": [c.family for c in found], "params": [c.params_text for c in found]})

    return grids_table(spark, tables_dir).groupBy("grid_id").applyInPandas(
        expand, "grid_id bigint, candidate_no int, family string, params string")


# Every stored grid expanded into candidates, in DuckDB SQL. Positions follow the order rows are
# parameter names and values; a row without a family applies to every family of its grid.
_KNOWN_PARAMS = " UNION ALL ".join(
    f"SELECT '{fam}' AS family, '{name}' AS param_name, {i} AS fam_order"
    for i, (fam, names) in enumerate([
        ("LinearRegression", ["regParam", "elasticNetParam"]),
        ("GeneralizedLinearRegression", ["regParam"]),
        ("DecisionTreeRegressor", ["maxDepth", "maxBins", "minInstancesPerNode", "minInfoGain"]),
    ]) for name in names)

_EXPAND_GRID_CTES = f"""
g AS (
  SELECT *, row_number() OVER (ORDER BY list_position(['regParam', 'elasticNetParam', 'maxDepth', 'maxBins',
    'minInstancesPerNode', 'minInfoGain'], param_name), param_value) AS pos FROM model_grids
),
known AS ({_KNOWN_PARAMS}),
named AS (SELECT grid_id, family, min(list_position(['LinearRegression', 'GeneralizedLinearRegression', 'DecisionTreeRegressor'], family)) AS first FROM g WHERE family IS NOT NULL GROUP BY ALL),
fams AS (
  SELECT grid_id, family, first AS fpos FROM named
  UNION ALL
  SELECT DISTINCT g.grid_id, k.family, k.fam_order AS fpos FROM g, (SELECT DISTINCT family, fam_order FROM known) k
  WHERE g.grid_id NOT IN (SELECT grid_id FROM named)
),
vals AS (
  SELECT f.grid_id, f.family, f.fpos, g.param_name, g.param_value, min(g.pos) AS vpos
  FROM fams f JOIN g ON g.grid_id = f.grid_id AND (g.family = f.family OR g.family IS NULL)
  JOIN known k ON k.family = f.family AND k.param_name = g.param_name
  GROUP BY ALL
),
names AS (
  SELECT grid_id, family, param_name, min(vpos) AS npos, count(*) AS n FROM vals GROUP BY ALL
),
names2 AS (
  SELECT *, row_number() OVER (PARTITION BY grid_id, family ORDER BY npos) AS j,
         CAST(coalesce(product(n) OVER (PARTITION BY grid_id, family ORDER BY npos
                                        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS BIGINT) AS stride
  FROM names
),
sizes AS (
  SELECT f.grid_id, f.family, f.fpos, coalesce(max(t.total), 1)::BIGINT AS total
  FROM fams f LEFT JOIN (SELECT grid_id, family, CAST(product(n) AS BIGINT) AS total FROM names GROUP BY ALL) t
    ON t.grid_id = f.grid_id AND t.family = f.family
  GROUP BY ALL
),
cands AS (
  SELECT s.grid_id, s.family, s.fpos, i.k AS idx
  FROM sizes s, LATERAL (SELECT unnest(range(s.total)) AS k) i
),
vals2 AS (SELECT *, row_number() OVER (PARTITION BY grid_id, family, param_name ORDER BY vpos) - 1 AS vi FROM vals),
picked AS (
  SELECT c.grid_id, c.family, c.fpos, c.idx, n.param_name, v.param_value
  FROM cands c JOIN names2 n ON n.grid_id = c.grid_id AND n.family = c.family
  JOIN vals2 v ON v.grid_id = c.grid_id AND v.family = c.family AND v.param_name = n.param_name
   AND v.vi = (c.idx // n.stride) % n.n
),
texts AS (
  SELECT c.grid_id, c.family, c.fpos, c.idx,
         coalesce(string_agg(p.param_name || '=' || CAST(p.param_value AS VARCHAR), ', ' ORDER BY p.param_name), '') AS params
  FROM cands c LEFT JOIN picked p ON p.grid_id = c.grid_id AND p.family = c.family AND p.idx = c.idx
  GROUP BY ALL
),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY grid_id ORDER BY fpos, idx) AS INTEGER) AS candidate_no FROM texts
)"""

EXPAND_GRID_SQL = f"""
WITH {_EXPAND_GRID_CTES}
SELECT grid_id, candidate_no, family, params FROM numbered
"""

# Cross-validation of grid 2's linear candidates on the two-feature formula: each candidate is
# fitted exactly (elastic net) on one fold's complement and scored by R² on the fold.
_LINEAR_CV_CTES = f"""{_EXPAND_GRID_CTES},
lin AS (
  SELECT n.candidate_no, n.params,
         coalesce(max(CASE WHEN p.param_name = 'regParam' THEN p.param_value END), 0) AS lam,
         coalesce(max(CASE WHEN p.param_name = 'elasticNetParam' THEN p.param_value END), 0) AS alpha
  FROM numbered n LEFT JOIN picked p ON p.grid_id = n.grid_id AND p.family = n.family AND p.idx = n.idx
  WHERE n.grid_id = 2 AND n.family = 'LinearRegression' GROUP BY ALL
),
m AS ({MODEL_ROWS_SQL}),
tr AS (SELECT *, CAST(floor(2 * {FOLD_V_SQL}) AS INTEGER) AS fold FROM m WHERE {SPLIT_U_SQL} < 0.7),
fitrows AS (SELECT l.candidate_no, k.fold AS k, l.lam, l.alpha, t.price, t.accommodates, t.bedrooms
            FROM lin l, (SELECT DISTINCT fold FROM tr) k, tr t WHERE t.fold <> k.fold),
fits AS ({elastic_net_two_sql('fitrows', 'lam', 'alpha', 'candidate_no, k')}),
scored AS (
  SELECT f.candidate_no, f.k, t.price AS label,
         f.intercept + f.w1 * t.accommodates + f.w2 * t.bedrooms AS prediction
  FROM fits f JOIN tr t ON t.fold = f.k
),
per_fold AS (
  SELECT candidate_no, k AS fold, count(*)::BIGINT AS rows,
         1 - avg(power(label - prediction, 2)) / var_pop(label) AS r2
  FROM scored GROUP BY ALL
)"""

FOLD_METRICS_SQL = f"""
WITH {_LINEAR_CV_CTES}
SELECT candidate_no, CAST(fold AS INTEGER) AS fold, rows, r2 FROM per_fold
"""

GRID_SEARCH_SQL = f"""
WITH {_LINEAR_CV_CTES}
SELECT p.candidate_no, 'LinearRegression' AS family, l.params, avg(p.r2) AS cv_r2
FROM per_fold p JOIN lin l USING (candidate_no) GROUP BY ALL
"""


# --- cross-validation reports on the feature table ----------------------------------------------

def _train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = feature_model_rows(features_table(spark, tables_dir))
    return train_test(rows)[0]


def _scores_frame(spark: SparkSession, scores, metric: str = "r2", name: str = "cv_r2") -> DataFrame:
    rows = [(s.candidate.number, s.candidate.family, s.candidate.params_text, s.mean(metric)) for s in scores]
    return spark.createDataFrame(rows, f"candidate_no int, family string, params string, {name} double")


def grid_search(spark: SparkSession, tables_dir: str, grid_id: int = 2,
                family: str = "LinearRegression") -> DataFrame:
    """Mean cross-validated R² of each candidate of one family in a stored grid."""
    candidates = grid_candidates(spark, tables_dir, grid_id, family)
    scores = cross_validate(_train_rows(spark, tables_dir), TWO_FEATURES, candidates,
                            FOLDS, SPLIT_SEED, key=KEY)
    return _scores_frame(spark, scores)


def fold_metrics(spark: SparkSession, tables_dir: str, grid_id: int = 2,
                 family: str = "LinearRegression") -> DataFrame:
    """R² and row count of each candidate on each fold (fitted on the other fold)."""
    candidates = grid_candidates(spark, tables_dir, grid_id, family)
    scores = cross_validate(_train_rows(spark, tables_dir), TWO_FEATURES, candidates,
                            FOLDS, SPLIT_SEED, key=KEY)
    rows = [(s.candidate.number, m["fold"], m["rows"], m["r2"]) for s in scores for m in s.fold_metrics]
    return spark.createDataFrame(rows, "candidate_no int, fold int, rows bigint, r2 double")


def _default_selection(spark: SparkSession, tables_dir: str, metric: str = "r2") -> tuple[Selection, DataFrame]:
    train = _train_rows(spark, tables_dir)
    candidates = grid_candidates(spark, tables_dir, DEFAULT_GRID_ID)
    return select_model(train, TWO_FEATURES, candidates, FOLDS, metric, SPLIT_SEED, key=KEY), train


def _linear_terms(selection: Selection) -> tuple[float | None, float | None, float | None]:
    reg = selection.model.stages[-1]
    if not hasattr(reg, "coefficients"):
        return None, None, None
    w = reg.coefficients.toArray()
    return float(reg.intercept), float(w[0]), float(w[1])


def select_model_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner of the default grid on the same folds, refitted on all training rows, with its terms."""
    selection, _ = _default_selection(spark, tables_dir)
    b0, b1, b2 = _linear_terms(selection)
    row = (selection.best.family, selection.best.params_text, selection.best_score, b0, b1, b2)
    return spark.createDataFrame([row], "family string, params string, cv_r2 double, intercept double, "
                                        "slope_accommodates double, slope_bedrooms double")


def select_model_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner of the default grid by smallest mean cross-validated RMSE."""
    train = _train_rows(spark, tables_dir)
    candidates = grid_candidates(spark, tables_dir, DEFAULT_GRID_ID)
    selection = select_model(train, TWO_FEATURES, candidates, FOLDS, "rmse", SPLIT_SEED, key=KEY, refit=False)
    row = (selection.best.family, selection.best.params_text, selection.best_score)
    return spark.createDataFrame([row], "family string, params string, cv_rmse double")


def leaderboard_query(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every default-grid candidate ranked by cross-validated R², written as a table."""
    output = output or work_path(spark, "tables", "leaderboard")
    selection, _ = _default_selection(spark, tables_dir)
    leaderboard(selection, spark).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def candidate_test_scores(spark: SparkSession, tables_dir: str, parallelism: int = 6) -> DataFrame:
    """Each default-grid candidate fitted on all training rows and scored on the held-out rows."""
    train, test = train_test(feature_model_rows(features_table(spark, tables_dir)))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    candidates = grid_candidates(spark, tables_dir, DEFAULT_GRID_ID)
    try:
        def run(c: Candidate):
            model = fit_model(train, TWO_FEATURES, c.family, c.param_map(), SPLIT_SEED)
            m = regression_metrics(predict(model, test)).first()
            return (c.number, c.family, c.params_text, m["rows"], m["r2"], m["rmse"])

        rows = _run_all(run, candidates, parallelism)
    finally:
        train.unpersist()
    return spark.createDataFrame(
        rows, "candidate_no int, family string, params string, test_rows bigint, test_r2 double, test_rmse double")


# --- the whole price job ------------------------------------------------------------------------

@dataclass
class PriceModelResult:
    """Outcome of :func:`select_and_score`: the selection, its held-out scores and written tables."""

    selection: Selection
    summary: DataFrame
    tables: dict[str, str]


def select_and_score(spark: SparkSession, rows: DataFrame, candidates: list[Candidate], key: str,
                output_dir: str, formula: str = ALL_FEATURES, folds: int = FOLDS,
                metric: str = "r2", limit: int | None = None, seed: int = SPLIT_SEED) -> PriceModelResult:
    """Split model rows by ``key``, select the best candidate by keyed cross-validation,
    refit it on all training rows, score the held-out rows and write the reports.

    ``limit`` caps train and test at the ``limit`` rows with the smallest keys
    (``None``: no cap; 0 is an error, since nothing could be fitted). Writes
    ``leaderboard``, ``coefficients``, ``predictions``, ``actual_vs_predicted``
    and the fitted ``model`` under ``output_dir``.
    """
    if limit is not None and limit <= 0:
        raise ValueError(f"limit must be a positive number of rows or None, got {limit}")
    train, test = train_test(rows, key=key, seed=seed)
    train, test = limit_rows(train, limit, order_by=[key]), limit_rows(test, limit, order_by=[key])
    train = assign_folds(train, folds, seed, key, name="__fold").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train_rows = train.count()
        selection = select_model(train, formula, candidates, folds, metric, seed, fold_col="__fold",
                                 persist=False)
    finally:
        train.unpersist()
    model = selection.model
    predictions = predict(model, test, keep=[key])
    tables = {name: f"{output_dir}/{name}" for name in
              ("leaderboard", "coefficients", "predictions", "actual_vs_predicted", "model")}
    leaderboard(selection, spark).write.mode("overwrite").parquet(tables["leaderboard"])
    model_coefficients(model, test).write.mode("overwrite").parquet(tables["coefficients"])
    predictions.write.mode("overwrite").parquet(tables["predictions"])
    written = spark.read.parquet(tables["predictions"])
    actual_vs_predicted(written, 50.0).write.mode("overwrite").parquet(tables["actual_vs_predicted"])
    save_model(model, tables["model"])
    summary = regression_metrics(written).select(
        F.lit(selection.best.family).alias("family"),
        F.lit(selection.best.params_text).alias("params"),
        F.lit(selection.best_score).cast("double").alias("cv_r2" if metric == "r2" else f"cv_{metric}"),
        F.col("r2").alias("test_r2"), F.col("rmse").alias("test_rmse"),
        F.lit(train_rows).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"))
    return PriceModelResult(selection, summary, tables)


def price_model(raw: DataFrame, params: dict | None = None, grids: dict | None = None, folds: int = FOLDS,
                metric: str = "r2", limit: int | None = None, key: str = "id",
                output_dir: str | None = None, candidates: list[Candidate] | None = None) -> PriceModelResult:
    """The whole price job on a raw listing table.

    Cleans the rows into the model table (written under ``output_dir`` and read
    back, so the fits read compact typed columns instead of parsing raw text
    again, and a lost executor recomputes from that table), splits them by
    ``key``, selects among ``candidates`` (by default those of
    :func:`tabfit.operators.selection.candidates_for`: ``params`` for every
    family, per-family ``grids``, or the default grid) by keyed
    cross-validation on ``metric``, refits the best, scores the held-out rows
    and writes the reports.
    """
    spark = raw.sparkSession
    output_dir = output_dir or work_path(spark, "price_model", unique=True)
    model_table = f"{output_dir}/model_table"
    prepare_listings(raw, key=key).write.mode("overwrite").parquet(model_table)
    rows = spark.read.parquet(model_table)
    chosen = candidates if candidates is not None else candidates_for(grids, params)
    return select_and_score(spark, rows, chosen, key, output_dir, folds=folds, metric=metric, limit=limit)


def price_model_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole price job from raw scraped rows with the stored default grid; one summary row."""
    raw = read_table(spark, tables_dir, "listing_scrapes")
    candidates = grid_candidates(spark, tables_dir, DEFAULT_GRID_ID)
    return price_model(raw, key="id", output_dir=output_dir, candidates=candidates).summary


def price_model_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole price job and return its four reports as one table; a rerun replaces their own tables.

    ``report`` says which one a row belongs to. ``name`` holds a candidate's label, a term or a listing id, ``value`` a score, a coefficient or a number of
    rows, ``actual`` and ``predicted`` prices or their bins. What a report does not have is NULL.
    """
    tables = price_model(read_table(spark, tables_dir, "listing_scrapes"), key="id", output_dir=output_dir or work_path(spark, "price_model_reports"),
                         candidates=grid_candidates(spark, tables_dir, DEFAULT_GRID_ID)).tables
    none = "CAST(NULL AS DOUBLE)"
    shown = {
        "leaderboard": ("label", none, none, "score"),
        "coefficients": ("term", none, none, "coefficient"),
        "predictions": ("CAST(id AS STRING)", "label", "prediction", none),
        "actual_vs_predicted": ("CAST(NULL AS STRING)", "CAST(actual_bin AS DOUBLE)", "CAST(predicted_bin AS DOUBLE)", "CAST(rows AS DOUBLE)"),
    }
    parts = [spark.read.parquet(tables[report]).selectExpr(f"'{report}' AS report", *(f"{c} AS {name}" for c, name in zip(columns, ("name", "actual", "predicted", "value"))))
             for report, columns in shown.items()]
    return reduce(DataFrame.unionByName, parts)


#: Parameters of one grid for all model families; each takes those it has.
SHARED_PARAMS = {"fitIntercept": [True, False], "family": ["gaussian", "poisson"], "maxDepth": [1, 2], "learningRate": [0.1]}


def price_model_shared_params(spark: SparkSession, tables_dir: str, params: dict | None = None) -> DataFrame:
    """Select a price model over any parameters, given once for all families; every candidate with its score and rank.

    The winner is refitted on all training rows. A parameter that a family does not have is skipped there with a warning.
    """
    selection = select_model(_train_rows(spark, tables_dir), TWO_FEATURES, candidates_for(params=params or SHARED_PARAMS), FOLDS, "r2", SPLIT_SEED, key=KEY)
    return leaderboard(selection, spark).select("candidate_no", "family", "params", F.col("score").alias("cv_r2"), "rank")


def price_model_with_grid(spark: SparkSession, tables_dir: str, grid_id: int = 2,
                          output_dir: str | None = None) -> DataFrame:
    """Price job on the feature table with a chosen stored grid; one row per candidate, ranked."""
    output_dir = output_dir or work_path(spark, "price_model", unique=True)
    rows = feature_model_rows(features_table(spark, tables_dir))
    candidates = grid_candidates(spark, tables_dir, grid_id)
    result = select_and_score(spark, rows, candidates, KEY, output_dir)
    board = spark.read.parquet(result.tables["leaderboard"])
    return board.select("candidate_no", "rank", "family", "params", F.col("score").alias("cv_r2"),
                        (F.col("rank") == 1).alias("is_winner"))


def price_model_limited_run(spark: SparkSession, tables_dir: str, n: int | None = 1000,
                            output_dir: str | None = None) -> DataFrame:
    """Short run of the price job: train and test capped at their ``n`` smallest keys."""
    output_dir = output_dir or work_path(spark, "price_model", unique=True)
    rows = feature_model_rows(features_table(spark, tables_dir))
    candidates = grid_candidates(spark, tables_dir, DEFAULT_GRID_ID)
    return select_and_score(spark, rows, candidates, KEY, output_dir, limit=n).summary


# --- selection per group ---------------------------------------------------------------------------

def exact_penalty(candidate: Candidate) -> float | None:
    """Ridge penalty of a candidate that is plain or ridge least squares; ``None`` for any other model."""
    params = candidate.param_map()
    penalty, lasso_share = params.pop("regParam", 0.0), params.pop("elasticNetParam", 0.0)
    linear = candidate.family in ("LinearRegression", "GeneralizedLinearRegression")
    return penalty if linear and not params and (penalty == 0 or lasso_share == 0) else None


def numeric_terms(rows: DataFrame, formula: str) -> tuple[str, list[str]] | None:
    """Label and features of a formula that only adds up numeric columns; ``None`` for any other formula."""
    label, _, terms = (part.strip() for part in formula.partition("~"))
    features = [term.strip() for term in terms.split("+")]
    numeric = {f.name for f in rows.schema if isinstance(f.dataType, NumericType)}
    return (label, features) if numeric.issuperset([label, *features]) else None


def select_by_group(spark: SparkSession, rows: DataFrame, group: str, candidates: list[Candidate],
                    key: str = KEY, formula: str = TWO_FEATURES, min_fold_rows: int = 10,
                    parallelism: int = 8, work_dir: str | None = None) -> DataFrame:
    """Run the model selection separately for each value of ``group``.

    The train rows (with their folds) and test rows are written once,
    partitioned by ``group``, under ``work_dir`` (a fresh folder in the shared
    work area by default). Least-squares and ridge candidates of all groups are
    fitted and scored from the moments of each group and fold, in a fixed number
    of jobs. For other candidates, such as trees, each group with at least
    ``min_fold_rows`` training rows in every fold reads its own partition and
    runs its own distributed fits.
    Returns ``group, family, params, cv_r2, test_r2, test_rows`` (test_r2 NULL
    below 2 test rows).
    """
    work_dir = work_dir or work_path(spark, "by_group", unique=True)
    train, test = train_test(rows, key=key)
    train = assign_folds(train, FOLDS, SPLIT_SEED, key, name="__fold")
    train.write.mode("overwrite").partitionBy(group).parquet(f"{work_dir}/train")
    test.write.mode("overwrite").partitionBy(group).parquet(f"{work_dir}/test")
    train_schema = train.select(*[c for c in train.columns if c != group], group).schema
    test_schema = test.select(*[c for c in test.columns if c != group], group).schema
    stored_train = spark.read.schema(train_schema).parquet(f"{work_dir}/train")
    stored_test = spark.read.schema(test_schema).parquet(f"{work_dir}/test")

    sizes = stored_train.groupBy(group).pivot("__fold", list(range(FOLDS))).count().fillna(0)
    ok = F.least(*[F.col(str(k)) for k in range(FOLDS)]) >= min_fold_rows
    groups = [r[group] for r in sizes.where(ok).orderBy(group).collect()]

    terms = numeric_terms(rows, formula)
    penalties = {c: exact_penalty(c) for c in candidates if terms and exact_penalty(c) is not None}
    fitted_alone = [c for c in candidates if c not in penalties]
    folds = grouped_moments(stored_train, *terms, [group, "__fold"]) if penalties else {}
    held_out = grouped_moments(stored_test, *terms, [group]) if penalties else {}

    def moments_without(value, fold: int | None = None) -> Moments:
        return reduce(add, [folds[value, k] for k in range(FOLDS) if k != fold])

    def run(value):
        scores = [CandidateScore(c, [folds[value, k].score(moments_without(value, k).fit(penalty)) for k in range(FOLDS)])
                  for c, penalty in penalties.items()]
        mine = stored_train.where(F.col(group) == value).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if fitted_alone:
                scores += cross_validate(mine, formula, fitted_alone, FOLDS, SPLIT_SEED, fold_col="__fold",
                                         parallelism=4, persist=False)
            try:
                best = pick_best(scores, "r2", nan_policy="skip")
            except ValueError:
                log.warning("no candidate has a defined cross-validated R² for %s = %s", group, value)
                return (value, None, None, None, None, None)
            if best not in penalties:
                model = fit_model(mine, formula, best.family, best.param_map(), SPLIT_SEED)
                m = regression_metrics(predict(model, stored_test.where(F.col(group) == value))).first().asDict()
            elif (value,) in held_out:
                m = held_out[value,].score(moments_without(value).fit(penalties[best]))
            else:
                m = {"rows": 0, "r2": None}
        finally:
            mine.unpersist()
        cv_r2 = next(s.mean("r2") for s in scores if s.candidate == best)
        return (value, best.family, best.params_text, cv_r2, m["r2"] if m["rows"] >= 2 else None, m["rows"])

    out = _run_all(run, groups, parallelism)
    return spark.createDataFrame(out, f"{group} string, family string, params string, cv_r2 double, "
                                      "test_r2 double, test_rows bigint")


def price_model_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-grid winner and its held-out R² for each city."""
    rows = feature_model_rows(features_table(spark, tables_dir))
    return select_by_group(spark, rows, "city", grid_candidates(spark, tables_dir, DEFAULT_GRID_ID))


def price_model_by_room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-grid winner and its held-out R² for each room type."""
    rows = feature_model_rows(features_table(spark, tables_dir))
    return select_by_group(spark, rows, "room_type", grid_candidates(spark, tables_dir, DEFAULT_GRID_ID))
