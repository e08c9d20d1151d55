"""Column-name cleaning.

Space, '-' and '/' become '_', '&' becomes 'and', and every remaining character
that is not a Unicode letter, a Unicode decimal digit or '_' is removed. Case and
non-ASCII letters are kept, and cleaning a clean name changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabfit.functions.util import as_col

# Replacements applied before filtering characters: (text, replacement).
NAME_REPLACEMENTS = ((" ", "_"), ("-", "_"), ("/", "_"), ("&", "and"))

# Characters kept after the replacements: letters, decimal digits and '_'.
NAME_DROP_PATTERN = r"[^\p{L}\p{Nd}_]"


def clean_name_expr(col: Column | str) -> Column:
    """The clean name of each text of a column."""
    c = as_col(col)
    for old, new in NAME_REPLACEMENTS:
        c = F.replace(c, F.lit(old), F.lit(new))
    return F.regexp_replace(c, NAME_DROP_PATTERN, "")


def clean_names(names: Iterable[str]) -> list[str]:
    """Clean the names of a table's columns by the same rules, without a Spark job."""
    cleaned = []
    for name in names:
        for old, new in NAME_REPLACEMENTS:
            name = name.replace(old, new)
        cleaned.append("".join(c for c in name if c == "_" or c.isalpha() or c.isdecimal()))
    return cleaned
