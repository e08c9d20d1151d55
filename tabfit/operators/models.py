"""Features, model fitting, prediction and model reports on Spark MLlib.

A fitted model is a two-stage ``PipelineModel``: an ``RFormula`` that builds
``features`` and ``label`` from the table, and the regressor. Linear and
Gaussian models solve the normal equations from one aggregated pass (a
features-squared summary per task, merged), trees aggregate split statistics
per level; no rows reach the driver.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

REGRESSORS = {
    "LinearRegression": LinearRegression,
    "GeneralizedLinearRegression": GeneralizedLinearRegression,
    "DecisionTreeRegressor": DecisionTreeRegressor,
}
_INT_PARAMS = {"maxDepth", "maxBins", "minInstancesPerNode", "maxIter", "seed", "numTrees"}


def default_formula(df: DataFrame, label: str, exclude: Sequence[str] = ()) -> str:
    """``label ~ c1 + c2 + ...`` over every other column, in table order."""
    terms = [c for c in df.columns if c != label and c not in exclude]
    if not terms:
        raise ValueError("no feature columns left for the formula")
    return f"{label} ~ " + " + ".join(terms)


def formula_features(df: DataFrame, label: str, formula: str | None = None,
                     exclude: Sequence[str] = ()) -> RFormula:
    """An ``RFormula`` producing ``features`` and ``label``.

    The default formula regresses ``label`` on every other column except
    ``exclude`` (row keys and fold columns belong there). Text columns become
    0/1 indicators ordered by descending frequency (ties alphabetical), the
    least frequent value dropped.
    """
    return RFormula(formula=formula or default_formula(df, label, exclude),
                    featuresCol="features", labelCol="label",
                    stringIndexerOrderType="frequencyDesc", handleInvalid="error")


def make_regressor(family: str, params: Mapping[str, Any] | None = None, seed: int = 24):
    """A regressor of ``family`` with ``params``; trees get ``seed`` unless given."""
    if family not in REGRESSORS:
        raise ValueError(f"unknown model family {family!r}; known: {sorted(REGRESSORS)}")
    est = REGRESSORS[family](featuresCol="features", labelCol="label", predictionCol="prediction")
    values = dict(params or {})
    if family == "DecisionTreeRegressor":
        values.setdefault("seed", seed)
    for name, value in values.items():
        if not est.hasParam(name):
            raise ValueError(f"{family} has no parameter {name!r}")
        est.set(est.getParam(name), int(value) if name in _INT_PARAMS else value)
    return est


def fit_model(df: DataFrame, formula: str | RFormula, family: str,
              params: Mapping[str, Any] | None = None, seed: int = 24) -> PipelineModel:
    """Fit ``formula`` then ``family`` with ``params`` on ``df``."""
    rf = formula if isinstance(formula, RFormula) else RFormula(formula=formula)
    return Pipeline(stages=[rf, make_regressor(family, params, seed)]).fit(df)


def fit_linear(df: DataFrame, formula: str, **params) -> PipelineModel:
    """Least squares with optional elastic-net penalty (``regParam``, ``elasticNetParam``).

    The penalty is ``regParam * (a * sum(s_j |w_j|) + (1 - a) / 2 * sum(s_j^2 w_j^2) / s_y)``
    on standardized coefficients; the intercept is not penalized.
    """
    return fit_model(df, formula, "LinearRegression", params)


def fit_glm(df: DataFrame, formula: str, **params) -> PipelineModel:
    """Generalized linear regression (Gaussian identity unless ``family``/``link`` say otherwise)."""
    return fit_model(df, formula, "GeneralizedLinearRegression", params)


def fit_tree(df: DataFrame, formula: str, seed: int = 24, **params) -> PipelineModel:
    """Regression tree (variance impurity; depth 5 and 32 bins unless given)."""
    return fit_model(df, formula, "DecisionTreeRegressor", params, seed)


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, ``label`` and ``prediction`` for each row of ``df``."""
    return model.transform(df).select(*keep, "label", "prediction")


def feature_names(model: PipelineModel, df: DataFrame) -> list[str]:
    """Names of the slots of ``features``, read from the column metadata (no job runs)."""
    schema = model.stages[0].transform(df.limit(0)).schema["features"]
    attrs = schema.metadata.get("ml_attr", {}).get("attrs", {})
    slots = [a for kind in attrs.values() for a in kind]
    return [a["name"] for a in sorted(slots, key=lambda a: a["idx"])]


def model_name(model: PipelineModel) -> str:
    """Family name of the pipeline's regressor, e.g. 'LinearRegression'."""
    return type(model.stages[-1]).__name__.removesuffix("Model")


def model_coefficients(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``(model, term, coefficient)``: the intercept then one row per feature slot.

    A tree has no coefficients: a warning is logged and the table is empty.
    """
    spark = df.sparkSession
    schema = "model string, term string, coefficient double"
    reg = model.stages[-1]
    name = model_name(model)
    if not hasattr(reg, "coefficients"):
        log.warning("model %s has no coefficients", name)
        return spark.createDataFrame([], schema)
    names = feature_names(model, df)
    rows = [(name, "intercept", float(reg.intercept))]
    rows += [(name, n, float(w)) for n, w in zip(names, reg.coefficients.toArray())]
    return spark.createDataFrame(rows, schema)


def features_as_array(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace a vector column by ``array<double>``."""
    return df.withColumn(column, vector_to_array(F.col(column)))


_ROOT_SPLIT = re.compile(r"If \(feature (\d+) <= ([-+0-9.eE]+|-?Infinity)\)")


def root_split(model: PipelineModel) -> tuple[int, float] | None:
    """Feature index and threshold of a tree's root split, or ``None`` for a single leaf."""
    tree = model.stages[-1]
    match = _ROOT_SPLIT.search(tree.toDebugString)
    return (int(match.group(1)), float(match.group(2))) if match else None


def feature_importances(spark: SparkSession, model: PipelineModel, df: DataFrame) -> DataFrame:
    """``(rank, feature, importance)`` of a tree model, most important first."""
    names = feature_names(model, df)
    values = model.stages[-1].featureImportances.toArray()
    order = sorted(range(len(names)), key=lambda i: (-values[i], i))
    rows = [(r + 1, names[i], float(values[i])) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")
