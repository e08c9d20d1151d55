"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col: Column | str) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(col) if isinstance(col, str) else col


def row_hashes(columns: list[str]) -> list[Column]:
    """Two independent hashes (96 bits) of the values of ``columns``; NULL equals only NULL.

    Spark's hash functions pass over NULLs, so ('2', NULL) and (NULL, '2') would hash alike. Each
    column's NULL flag is hashed too.
    """
    values = [F.col(c) for c in columns]
    values += [c.isNull() for c in values]
    return [F.xxhash64(*values), F.hash(*values)]
