"""Closed-form least squares from grouped moments.

For a small number of features the least-squares fit of each group follows from
its means, variances and covariances, which Spark computes in one grouped
aggregate with map-side partial moments. Many groups are fitted in a single
pass, and a group holding a large share of the rows costs no more than any
other, since only its moments are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative size below which the moment determinant counts as zero (collinear features).
COLLINEAR_TOLERANCE = 1e-9


def two_feature_ols(df: DataFrame, label: str, x1: str, x2: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: rows, intercept and the two slopes of ``label ~ x1 + x2``.

    Coefficients are NULL when the rows do not fix a unique fit: fewer than
    three rows, or features that are constant or collinear within the group.
    """
    y, a, b = F.col(label), F.col(x1), F.col(x2)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.avg(y).alias("my"), F.avg(a).alias("ma"), F.avg(b).alias("mb"),
        F.var_pop(a).alias("vaa"), F.var_pop(b).alias("vbb"),
        F.covar_pop(a, b).alias("vab"), F.covar_pop(a, y).alias("vay"), F.covar_pop(b, y).alias("vby"),
    ]
    m = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    det = F.col("vaa") * F.col("vbb") - F.col("vab") * F.col("vab")
    ok = (F.col("rows") >= 3) & (det > F.lit(COLLINEAR_TOLERANCE) * F.col("vaa") * F.col("vbb"))
    s1 = F.when(ok, (F.col("vbb") * F.col("vay") - F.col("vab") * F.col("vby")) / det)
    s2 = F.when(ok, (F.col("vaa") * F.col("vby") - F.col("vab") * F.col("vay")) / det)
    return m.select(
        *by, "rows",
        (F.col("my") - s1 * F.col("ma") - s2 * F.col("mb")).alias("intercept"),
        s1.alias(f"slope_{x1}"), s2.alias(f"slope_{x2}"),
    )
