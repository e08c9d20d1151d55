"""Index ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def row_range(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Table of ids 0..n-1 (column ``id`` BIGINT), generated on the executors.

    ``partitions`` fixes the number of partitions; by default Spark's default
    parallelism decides. Nothing is built on the driver.
    """
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    return spark.range(0, n, 1, partitions)
