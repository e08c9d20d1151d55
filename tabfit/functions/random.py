"""Reproducible uniform numbers derived from a row key.

``u = first 8 hex digits of md5('<purpose>:<seed>:<key>') / 2**32`` lies in
[0, 1). It depends only on the purpose, the seed and the key, so splits, folds
and samples do not change with partitioning, file order, retries or sessions,
and rows with equal keys always land together. Each use takes its own purpose
(``split``, ``fold``, ``sample`` or a column name) so the draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabfit.functions.util import as_col

_TWO_32 = 4294967296.0


def keyed_uniform(key: Column | str, purpose: str, seed: int) -> Column:
    """Uniform [0, 1) double from md5 of ``purpose:seed:key`` (key as decimal text)."""
    text = F.concat(F.lit(f"{purpose}:{seed}:"), as_col(key).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(_TWO_32)
