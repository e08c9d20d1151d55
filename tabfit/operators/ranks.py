"""Exact order statistics of large groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Groups up to this size are ranked whole; in larger ones a sketch first brackets the value that is looked for.
WHOLE_GROUP = 10_000
ACCURACY = 50_000


def ranked_value(df: DataFrame, by: str, value: str, share: float, rank: Callable[[Column], Column]) -> DataFrame:
    """Per group: ``rows`` and ``ranked``, the value of rank ``rank(rows)`` in ascending order, NULL if there are fewer rows.

    The rank must lie close to ``share`` of the rows. One pass finds two values that enclose it, with ranks a few parts in
    ``ACCURACY`` apart; the second counts what lies below them and sorts only what lies between. So a group with most of the rows is
    never sorted in one task. ``value`` must not hold NULL or NaN.
    """
    margin = 4 / ACCURACY
    around = F.percentile_approx(value, [max(share - margin, 0.0), min(share + margin, 1.0)], ACCURACY)
    groups = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), around.alias("around"))
    small = F.col("rows") <= WHOLE_GROUP
    groups = groups.select(by, "rows", F.when(~small, F.col("around")[0]).alias("low"), F.when(~small, F.col("around")[1]).alias("high"))
    near = df.select(by, value).join(groups, by)
    counted = near.withColumn("below", F.coalesce(F.col(value) < F.col("low"), F.lit(False))).where(F.col("high").isNull() | (F.col(value) <= F.col("high")))
    repeated = counted.groupBy(by, "rows", F.when(~F.col("below"), F.col(value)).alias("ranked")).agg(F.count(F.lit(1)).alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(by).orderBy(F.col("ranked").asc_nulls_first()))
    found = repeated.withColumn("up_to", up_to).where(F.col("ranked").isNotNull() & (F.col("up_to") >= rank(F.col("rows")))).groupBy(by).agg(F.min("ranked").alias("ranked"))
    return groups.select(by, "rows").join(found, by, "left")
