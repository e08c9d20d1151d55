"""DuckDB SQL fragments that restate the listing parsers, for the SQL that states what queries return.

Each function returns SQL text for one column expression; the patterns are the
same as those of :mod:`tabfit.functions.parsers`.
"""

from __future__ import annotations

from tabfit.functions.parsers import MONEY_PATTERN, NUMBER_PATTERN, QUANTITY_PATTERN
from tabfit.plans.preset import (
    MODEL_COLUMNS,
    MONEY_COLUMNS,
    NUMBER_COLUMNS,
    PERCENT_COLUMNS,
    QUANTITY_COLUMNS,
)

_NAN = r"^\s*(?i:nan)\s*$"


def isnan(c: str) -> str:
    """NaN test on a stored double column.

    The value goes through text so that DuckDB cannot decide the test from
    parquet column statistics, which do not record NaN.
    """
    return f"isnan(CAST(CAST({c} AS VARCHAR) AS DOUBLE))"


def number(c: str) -> str:
    """Numeric text as a double (NULL unless it is a plain number, NaN or infinity)."""
    return f"CASE WHEN regexp_matches({c}, '{NUMBER_PATTERN}') THEN TRY_CAST({c} AS DOUBLE) END"


def money(c: str) -> str:
    """Dollar amount with thousands commas removed."""
    return f"TRY_CAST(replace(regexp_extract({c}, '{MONEY_PATTERN}', 1), ',', '') AS DOUBLE)"


def money_truncating(c: str) -> str:
    """Dollar amount as the legacy parser read it (stops at a comma)."""
    return f"TRY_CAST(regexp_extract({c}, '\\$?(\\d*\\.?\\d*)', 1) AS DOUBLE)"


def percent(c: str) -> str:
    """The number directly before the first '%'."""
    return (f"CASE WHEN strpos({c}, '%') > 0 THEN TRY_CAST(regexp_extract("
            f"split_part({c}, '%', 1), '([0-9]+([.][0-9]*)?|[.][0-9]+)$', 1) AS DOUBLE) END")


def quantity(c: str) -> str:
    """Leading count followed by a space."""
    return f"TRY_CAST(regexp_extract({c}, '{QUANTITY_PATTERN}', 1) AS DOUBLE)"


def quantity_unanchored(c: str) -> str:
    """Leftmost number before a space, as the legacy parser read it."""
    return f"TRY_CAST(regexp_extract({c}, '([0-9]*[.]?[0-9]*) ', 1) AS DOUBLE)"


def listing_value(c: str) -> str:
    """The parse of listing column ``c`` by its rule."""
    if c in MONEY_COLUMNS:
        return money(c)
    if c in PERCENT_COLUMNS:
        return percent(c)
    if c in QUANTITY_COLUMNS:
        return quantity(c)
    return number(c)


def text_nan(c: str) -> str:
    """Text that reads as NaN (any case, surrounding white space)."""
    return f"coalesce(regexp_matches({c}, '{_NAN}'), false)"


def text_missing(c: str) -> str:
    """NULL, empty or NaN text."""
    return f"({c} IS NULL OR {c} = '' OR {text_nan(c)})"


def parsed_model_select(source: str, keep: str = "id") -> str:
    """``SELECT keep, <sixteen parsed model columns> FROM source``."""
    cols = ", ".join(f"{listing_value(c)} AS {c}" for c in MODEL_COLUMNS)
    return f"SELECT {keep}, {cols} FROM {source}"


def model_keep_condition(prefix: str = "") -> str:
    """The model-row test over parsed columns: bounds and completeness."""
    p = prefix
    parts = [f"{p}price > 0", f"{p}price < 900000000", f"{p}bedrooms > 0"]
    parts += [f"{p}{c} IS NOT NULL AND NOT isnan({p}{c})" for c in MODEL_COLUMNS]
    return " AND ".join(parts)


MODEL_COLUMN_LIST = ", ".join(MODEL_COLUMNS)
