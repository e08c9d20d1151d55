"""Profiles: counts of missing values, predicate hit rates and table shapes.

Every profile is a single global aggregate: Spark computes partial counts in
each task and combines them in one small final stage, so one scan serves all
columns and nothing but the counts reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from tabfit.functions.parsers import reads_as_nan


def _kind(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return "string"
    if isinstance(data_type, (DoubleType, FloatType)):
        return "double"
    return "other"


def null_test(df: DataFrame, column: str) -> Column:
    """NULL cells of ``column``."""
    return F.col(column).isNull()


def nan_test(df: DataFrame, column: str) -> Column:
    """NaN cells: floating NaN, or text reading as NaN; other types never."""
    return reads_as_nan(F.col(column), _kind(df.schema[column].dataType))


def blank_test(df: DataFrame, column: str) -> Column:
    """Exactly '' (text only). NULL, NaN text and '' never overlap, so
    ``empties = nulls + nans + blanks`` and each cell is tested once per kind."""
    if _kind(df.schema[column].dataType) != "string":
        return F.lit(False)
    return F.coalesce(F.col(column) == F.lit(""), F.lit(False))


def _count_per_column(df: DataFrame, test) -> DataFrame:
    return df.agg(*[F.count_if(test(df, c)).alias(c) for c in df.columns])


def null_counts(df: DataFrame) -> DataFrame:
    """One row: for each column (same name, same order) the number of NULL cells."""
    return _count_per_column(df, null_test)


def nan_counts(df: DataFrame) -> DataFrame:
    """One row: NaN cells per column. NULL is not NaN; text is read as a double."""
    return _count_per_column(df, nan_test)


def empty_counts(df: DataFrame) -> DataFrame:
    """One row: cells that are NULL, NaN or exactly '' per column (' ' is not empty)."""
    sums = [(F.count_if(null_test(df, c)) + F.count_if(nan_test(df, c)) + F.count_if(blank_test(df, c))).alias(c)
            for c in df.columns]
    return df.agg(*sums)


def missing_value_report(df: DataFrame) -> DataFrame:
    """One row per column, in table order: nulls, nans, empties and the row count.

    Computed as one global aggregate of ``3 * columns + 1`` counts, then turned
    into rows; only the one partial row per task is shuffled.
    """
    return unstack_counts(df.agg(*missing_aggregates(df)), df.columns)


def missing_aggregates(df: DataFrame) -> list[Column]:
    """``__rows`` and per column ``n<i>`` (NULL), ``a<i>`` (NaN) and ``e<i>`` (empty) counts.

    Empty cells are derived as NULL + NaN + blank, since the three never overlap.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        nulls, nans = F.count_if(null_test(df, c)), F.count_if(nan_test(df, c))
        aggs += [nulls.alias(f"n{i}"), nans.alias(f"a{i}"),
                 (nulls + nans + F.count_if(blank_test(df, c))).alias(f"e{i}")]
    return aggs


def unstack_counts(wide: DataFrame, columns: list[str]) -> DataFrame:
    """Turn one row of ``n<i>, a<i>, e<i>, __rows`` counts into one row per column."""
    parts = []
    for i, c in enumerate(columns):
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).cast("int").alias("position"),
                F.col(f"n{i}").cast("bigint").alias("nulls"),
                F.col(f"a{i}").cast("bigint").alias("nans"),
                F.col(f"e{i}").cast("bigint").alias("empties"),
            )
        )
    return wide.select(F.explode(F.array(*parts)).alias("r"), F.col("__rows")).select(
        "r.*", F.col("__rows").cast("bigint").alias("rows")
    )


def hit_rate(df: DataFrame, predicate: Column, scale: float = 1.0) -> DataFrame:
    """One row: ``rows``, ``hits`` (predicate true; NULL is a miss) and ``scale * hits / rows``.

    An empty table gives 0 rows, 0 hits and a NULL estimate.
    """
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(predicate, F.lit(False))).alias("hits")
    ).select(
        "rows",
        "hits",
        F.try_divide(F.lit(float(scale)) * F.col("hits"), F.col("rows")).alias("estimate"),
    )


def grouped_hit_rate(df: DataFrame, keys: list[str], predicate: Column, scale: float = 1.0) -> DataFrame:
    """:func:`hit_rate` per group of ``keys``; map-side partial counts make hot keys cheap."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(predicate, F.lit(False))).alias("hits")
    ).select(
        *keys,
        "rows",
        "hits",
        F.try_divide(F.lit(float(scale)) * F.col("hits"), F.col("rows")).alias("estimate"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (all rows, repeats included) and ``columns`` (top-level)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(df.columns)).cast("int").alias("columns")
    )
