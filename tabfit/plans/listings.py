"""From raw scraped listing rows to the typed, complete model table.

``clean_listings`` renames and parses every known column in one projection;
``model_rows`` keeps the key, label and features of rows that are bounded and
complete. Catalyst prunes the parsing of columns the model table does not use,
and the plan is a single scan-project-filter stage with no shuffle unless
``partitions`` asks for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType

from tabfit.functions.parsers import parse_money, parse_number, parse_percent, parse_quantity
from tabfit.operators.cleaning import bounds_predicate, complete_predicate, sanitize_columns
from tabfit.operators.sampling import rebalance
from tabfit.plans.preset import (
    MODEL_BOUNDS,
    MODEL_COLUMNS,
    MONEY_COLUMNS,
    NUMBER_COLUMNS,
    PERCENT_COLUMNS,
    QUANTITY_COLUMNS,
)


def listing_parsers(df: DataFrame) -> dict[str, Column]:
    """Double expression for every known numeric listing column present in ``df``.

    Money columns use :func:`parse_money`, rates :func:`parse_percent`, bath
    counts :func:`parse_quantity` and the rest :func:`parse_number`.
    """
    exprs: dict[str, Column] = {}
    for c in NUMBER_COLUMNS:
        if c not in df.columns:
            continue
        if c in MONEY_COLUMNS:
            exprs[c] = parse_money(c)
        elif c in PERCENT_COLUMNS:
            exprs[c] = parse_percent(c)
        elif c in QUANTITY_COLUMNS:
            exprs[c] = parse_quantity(c)
        elif isinstance(df.schema[c].dataType, StringType):
            exprs[c] = parse_number(c)
        else:
            exprs[c] = F.col(c).cast("double")
    return exprs


def clean_listings(raw: DataFrame) -> DataFrame:
    """Sanitize names, then parse money, rates, bath counts and other numbers in one projection."""
    df = sanitize_columns(raw)
    return df.withColumns(listing_parsers(df))


def model_predicate(df: DataFrame) -> Column:
    """Bounded (0 < price < 900000000, bedrooms > 0) and complete in the sixteen columns."""
    return bounds_predicate(MODEL_BOUNDS) & complete_predicate(df, MODEL_COLUMNS)


def model_rows(clean: DataFrame, key: str | None = "id", extra: tuple[str, ...] = ()) -> DataFrame:
    """Key (if any), extra columns, label and features of rows that pass :func:`model_predicate`."""
    keep = ([key] if key else []) + list(extra) + MODEL_COLUMNS
    missing = [c for c in keep if c not in clean.columns]
    if missing:
        raise ValueError(f"listing table lacks model columns {missing}")
    return clean.where(model_predicate(clean)).select(*keep)


def prepare_listings(raw: DataFrame, key: str | None = "id", partitions: int | None = None,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw listing rows to the model table (key, price and fifteen features).

    Repeated input rows stay repeated. ``partitions`` adds one round-robin
    shuffle to spread the rows evenly for model fitting.
    """
    df = model_rows(clean_listings(raw), key, extra)
    if key:
        df = df.withColumn(key, F.col(key).try_cast("bigint"))
    return rebalance(df, partitions) if partitions else df


def prepare_listings_to(spark: SparkSession, raw: DataFrame, output: str,
                        partitions: int | None = None) -> DataFrame:
    """Write the model table to ``output`` (replacing it) and return the written table."""
    prepare_listings(raw, partitions=partitions).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
