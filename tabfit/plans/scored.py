"""Queries over stored predictions (``scored_listings``): metrics, bins and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.metrics import actual_vs_predicted, metric_aggregates, regression_metrics
from tabfit.operators.profiling import empty_counts, nan_counts
from tabfit.plans.sqlparts import isnan as sql_isnan
from tabfit.sources.tables import read_table


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_listings")


VALID_SQL = (f"label IS NOT NULL AND NOT {sql_isnan('label')} "
             f"AND prediction IS NOT NULL AND NOT {sql_isnan('prediction')}")

_METRICS_SQL_BODY = f"""
  count(*) FILTER (WHERE {VALID_SQL})::BIGINT AS rows,
  1 - avg(power(label - prediction, 2)) FILTER (WHERE {VALID_SQL})
      / nullif(var_pop(label) FILTER (WHERE {VALID_SQL}), 0) AS r2,
  sqrt(avg(power(label - prediction, 2)) FILTER (WHERE {VALID_SQL})) AS rmse,
  avg(power(label - prediction, 2)) FILTER (WHERE {VALID_SQL}) AS mse,
  avg(abs(label - prediction)) FILTER (WHERE {VALID_SQL}) AS mae,
  var_pop(prediction) FILTER (WHERE {VALID_SQL})
    + power(avg(prediction) FILTER (WHERE {VALID_SQL}) - avg(label) FILTER (WHERE {VALID_SQL}), 2) AS var
"""


def regression_metrics_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R², RMSE, MSE, MAE and explained variance of all stored predictions."""
    return regression_metrics(_scored(spark, tables_dir))


REGRESSION_METRICS_SQL = f"SELECT {_METRICS_SQL_BODY} FROM scored_listings"


def metrics_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics of :func:`regression_metrics_query` per scoring run, with the run's model.

    One grouped aggregate; a run whose rows are all excluded keeps its row with
    0 rows and NULL metrics.
    """
    df = _scored(spark, tables_dir)
    return df.groupBy("run_id").agg(F.max("model").alias("model"), *metric_aggregates())


METRICS_BY_RUN_SQL = f"SELECT run_id, max(model) AS model, {_METRICS_SQL_BODY} FROM scored_listings GROUP BY run_id"


def actual_vs_predicted_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-way count of 50-dollar bins of actual and predicted price."""
    return actual_vs_predicted(_scored(spark, tables_dir), 50.0)


ACTUAL_VS_PREDICTED_SQL = f"""
SELECT CAST(floor(label / 50) AS BIGINT) AS actual_bin, CAST(floor(prediction / 50) AS BIGINT) AS predicted_bin,
       count(*)::BIGINT AS rows
FROM scored_listings WHERE {VALID_SQL} GROUP BY 1, 2
"""


def actual_vs_predicted_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring run, the two-way count of 50-dollar bins."""
    return actual_vs_predicted(_scored(spark, tables_dir), 50.0, by=["run_id"])


ACTUAL_VS_PREDICTED_BY_RUN_SQL = f"""
SELECT run_id, CAST(floor(label / 50) AS BIGINT) AS actual_bin, CAST(floor(prediction / 50) AS BIGINT) AS predicted_bin,
       count(*)::BIGINT AS rows
FROM scored_listings WHERE {VALID_SQL} GROUP BY 1, 2, 3
"""


def nan_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of NaN counts per column of the stored predictions."""
    return nan_counts(_scored(spark, tables_dir))


SCORED_COLUMNS = [("run_id", "bigint"), ("listing_id", "bigint"), ("model", "string"),
                  ("label", "double"), ("prediction", "double"), ("scored_at", "timestamp")]


def _nan_sql(c: str, t: str) -> str:
    if t == "double":
        return f"coalesce({sql_isnan(c)}, false)"
    if t == "string":
        return f"coalesce(regexp_matches({c}, '^\\s*(?i:nan)\\s*$'), false)"
    return "false"


NAN_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {_nan_sql(c, t)})::BIGINT AS {c}" for c, t in SCORED_COLUMNS
) + " FROM scored_listings"


def empty_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of NULL-or-NaN-or-'' counts per column of the stored predictions."""
    return empty_counts(_scored(spark, tables_dir))


EMPTY_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL OR {_nan_sql(c, t)}"
    + (f" OR {c} = ''" if t == "string" else "") + f")::BIGINT AS {c}"
    for c, t in SCORED_COLUMNS
) + " FROM scored_listings"
