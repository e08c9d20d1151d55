"""Keyed randomness, splits, folds, limits, samples and rebalancing.

Splits, folds and samples are range tests on :func:`tabfit.functions.keyed_uniform`,
a pure function of the row key. They need no shuffle, no sort and no state, do not
change with partitioning or retries, and keep rows with equal keys together.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.functions.random import keyed_uniform

log = logging.getLogger(__name__)


def with_uniform(df: DataFrame, names: Sequence[str], seed: int, key: str | None = None) -> DataFrame:
    """Add independent uniform [0, 1) columns, one per name.

    With a key, column ``c`` is :func:`keyed_uniform` of ``key`` for purpose
    ``c``, so values depend only on the key, seed and name. Without a key,
    ``F.rand`` is used with a different seed per column (reproducible only for a
    fixed partitioning).
    """
    if key is not None:
        return df.withColumns({n: keyed_uniform(key, n, seed) for n in names})
    return df.withColumns({n: F.rand(seed + i) for i, n in enumerate(names)})


def split_label(key: str, weights: Sequence[float] = (0.7, 0.3), seed: int = 24,
                names: Sequence[str] = ("train", "test")) -> Column:
    """Name of the set each row falls in: cumulative weight ranges of ``u('split')``."""
    total = float(sum(weights))
    u = keyed_uniform(key, "split", seed)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[len(weights) - 1])
    for bound, name in reversed(list(zip(bounds, names))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr


def split_rows(df: DataFrame, weights: Sequence[float] = (0.7, 0.3), seed: int = 24,
               key: str | None = None) -> list[DataFrame]:
    """Disjoint sets covering the input, one per weight.

    With a key: set ``i`` holds rows whose ``u('split')`` falls in the i-th
    cumulative weight range (train is ``u < 0.7`` by default). Without a key,
    ``randomSplit``, which depends on the partitioning.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    names = [f"s{i}" for i in range(len(weights))]
    label = split_label(key, weights, seed, names)
    return [df.where(label == F.lit(n)) for n in names]


def assign_folds(df: DataFrame, folds: int = 2, seed: int = 24, key: str | None = None,
                 name: str = "fold") -> DataFrame:
    """Add an int column ``fold`` in 0..folds-1: ``floor(folds * u('fold'))``."""
    if folds < 2:
        raise ValueError("folds must be at least 2")
    u = keyed_uniform(key, "fold", seed) if key is not None else F.rand(seed)
    return df.withColumn(name, F.floor(u * F.lit(folds)).cast("int"))


def limit_rows(df: DataFrame, n: int | None, order_by: Sequence[str] | None = None) -> DataFrame:
    """Cap a table at ``n`` rows; ``None`` means no cap and 0 gives no rows.

    With ``order_by`` the rows with the smallest values are kept; Spark plans this
    as a per-task top-n followed by one merge of at most ``n * tasks`` rows.
    """
    if n is None:
        return df
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def keyed_sample(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Rows whose key's ``u('sample')`` is below ``fraction``; a key's rows stay together."""
    return df.where(keyed_uniform(key, "sample", seed) < F.lit(float(fraction)))


def rebalance(df: DataFrame, partitions: int = 30) -> DataFrame:
    """Spread rows evenly over ``partitions`` partitions (round-robin), rows unchanged.

    The number of partitions is logged; no job runs.
    """
    log.info("rebalanced into %d partitions", partitions)
    return df.repartition(partitions)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per partition: ``(partition, rows)`` for every partition, empty ones included."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("rows")
    )
