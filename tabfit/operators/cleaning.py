"""Cleaning: rename, cast, select, bound and complete a table.

Each function returns a new ``DataFrame`` built from native expressions; the
whole chain collapses into one projection and one filter next to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tabfit.functions.names import clean_names
from tabfit.functions.parsers import parse_number


class ColumnNameError(ValueError):
    """Raised when cleaned column names are empty or clash."""


def name_problems(names: Sequence[str], cleaned_names: Sequence[str]) -> list[str]:
    """Describe cleaned names that are empty or clash (ignoring case, as Spark does)."""
    problems = []
    seen: dict[str, list[str]] = {}
    for raw, cleaned in zip(names, cleaned_names):
        if not cleaned:
            problems.append(f"column {raw!r} has an empty clean name")
        seen.setdefault(cleaned.lower(), []).append(raw)
    for cleaned, raws in seen.items():
        if cleaned and len(raws) > 1:
            problems.append(f"columns {raws!r} all clean to {cleaned!r}")
    return problems


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`tabfit.functions.clean_names`.

    Raises :class:`ColumnNameError` naming the columns whose clean names are
    empty or clash without regard to case. Only metadata changes.
    """
    cleaned = clean_names(df.columns)
    problems = name_problems(df.columns, cleaned)
    if problems:
        raise ColumnNameError("; ".join(problems))
    return df.toDF(*cleaned)


def cast_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the listed columns to double in place; text that is not a number is NULL."""
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    return df.withColumns({c: _to_double(df, c) for c in columns})


def _to_double(df: DataFrame, column: str) -> Column:
    if is_text(df, column):
        return parse_number(F.col(column))
    return F.col(column).cast("double")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order; a missing name is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    return df.select(*[F.col(c) for c in columns])


Bounds = Mapping[str, tuple[float | None, float | None]]


def bounds_predicate(bounds: Bounds) -> Column:
    """AND of exclusive bounds ``low < c < high``; ``None`` leaves a side open.

    NULL fails; NaN is greater than every number, as in Spark's ordering.
    """
    predicate = F.lit(True)
    for column, (low, high) in bounds.items():
        c = F.col(column)
        if low is not None:
            predicate = predicate & (c > F.lit(low))
        if high is not None:
            predicate = predicate & (c < F.lit(high))
    return F.coalesce(predicate, F.lit(False))


def filter_bounds(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Keep rows inside all exclusive bounds (see :func:`bounds_predicate`)."""
    return df.where(bounds_predicate(bounds))


def complete_predicate(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True where none of the columns is NULL or (for floating columns) NaN.

    Each column is referenced once (``NOT isnan(coalesce(c, NaN))``): when ``c``
    is a parse expression, Catalyst inlines it into the filter, and one copy per
    column keeps the generated code small enough for the JIT compiler.
    """
    columns = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    predicate = F.lit(True)
    for column in columns:
        c = F.col(column)
        if isinstance(types[column], (DoubleType, FloatType)):
            ok = ~F.isnan(F.coalesce(c, F.lit(float("nan"))))
        else:
            ok = c.isNotNull()
        predicate = predicate & ok
    return predicate


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any listed column (all by default) is NULL or NaN."""
    return df.where(complete_predicate(df, columns))


def is_text(df: DataFrame, column: str) -> bool:
    """Whether ``column`` holds text."""
    return isinstance(df.schema[column].dataType, StringType)
