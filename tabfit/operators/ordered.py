"""Order-dependent aggregates computed without sending all rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, order_col: str, value_col: str, out: str = "before") -> DataFrame:
    """For each row, the largest ``value_col`` among rows with a strictly earlier ``order_col`` (a timestamp).

    Rows are first reduced to one per distinct ``order_col`` value (a partial
    aggregate, so a hot value costs one row). Each day then computes a running
    maximum of its own with a window, and takes the maximum of all earlier days
    from a table of one row per day. Returns ``df`` with ``out`` added (NULL when
    no earlier row exists).
    """
    per_key = df.groupBy(order_col).agg(F.max(value_col).alias("__m")).withColumn("__day", F.to_date(order_col))
    local = per_key.withColumn("__local", F.max("__m").over(
        Window.partitionBy("__day").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)))
    days = per_key.groupBy("__day").agg(F.max("__m").alias("__top"))
    earlier = days.withColumn("__earlier", F.max("__top").over(
        Window.orderBy("__day").rowsBetween(Window.unboundedPreceding, -1))).select("__day", "__earlier")
    prefix = local.join(earlier, "__day").select(order_col, F.greatest("__local", "__earlier").alias(out))
    return df.join(prefix, order_col, "left")
