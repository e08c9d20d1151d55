"""Regression metrics and prediction bins as aggregates.

Metrics are one-pass aggregates (Spark's central-moment aggregates are
numerically stable and merge partial results), so scoring never collects
predictions. Rows whose label or prediction is NULL or NaN are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRICS = ("r2", "rmse", "mse", "mae", "var")


def _valid(label: Column, prediction: Column) -> Column:
    return (label.isNotNull() & ~F.isnan(label) & prediction.isNotNull() & ~F.isnan(prediction))


def metric_aggregates(label: str = "label", prediction: str = "prediction") -> list[Column]:
    """Aggregates giving rows, r2, rmse, mse, mae and var over valid rows.

    ``r2 = 1 - mse / var_pop(label)`` (NULL when the label does not vary) and
    ``var = mean((prediction - mean(label))^2)``, as Spark's regression evaluator
    defines them.
    """
    y, p = F.col(label), F.col(prediction)
    ok = _valid(y, p)
    yv, pv = F.when(ok, y), F.when(ok, p)
    err = yv - pv
    mse = F.avg(err * err)
    var_y = F.var_pop(yv)
    explained = F.var_pop(pv) + F.pow(F.avg(pv) - F.avg(yv), 2)
    return [
        F.count_if(ok).alias("rows"),
        (F.lit(1.0) - F.try_divide(mse, F.when(var_y != 0, var_y))).alias("r2"),
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        explained.alias("var"),
    ]


def regression_metrics(predictions: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    """One row (per group of ``by``) with rows, r2, rmse, mse, mae and var."""
    aggs = metric_aggregates(label, prediction)
    if by:
        return predictions.groupBy(*by).agg(*aggs)
    return predictions.agg(*aggs)


def actual_vs_predicted(predictions: DataFrame, bin_width: float = 50.0, label: str = "label",
                        prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Two-way count of ``floor(label / w)`` and ``floor(prediction / w)`` over valid rows.

    This replaces a scatter plot of collected predictions: the table has one row
    per occupied cell, so its size depends on the spread of prices, not on the
    number of rows.
    """
    y, p = F.col(label), F.col(prediction)
    w = F.lit(float(bin_width))
    return (
        predictions.where(_valid(y, p))
        .groupBy(*by, F.floor(y / w).cast("bigint").alias("actual_bin"),
                 F.floor(p / w).cast("bigint").alias("predicted_bin"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
