"""Parsers that turn listing text into doubles.

All of them are native Spark expressions (``regexp_extract``, ``rlike`` and
``try_cast``), so they run inside whole-stage code generation and never raise
under ANSI mode: text that does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabfit.functions.util import as_col

# A plain decimal number: digits with an optional point and fraction, or a point and digits.
_DECIMAL = r"([0-9]+([.][0-9]*)?|[.][0-9]+)"

# Money: optional leading spaces and '$', then a number that may hold thousands commas.
MONEY_PATTERN = r"^ *[$]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+)"

# The legacy money pattern: it stops at the first comma and may match nothing.
MONEY_TRUNCATING_PATTERN = r"\$?(\d*\.?\d*)"

# Quantity: a number that starts the text (after spaces) and is followed by a space.
QUANTITY_PATTERN = r"^ *" + _DECIMAL + r"[ ]"

# The legacy quantity pattern: the leftmost number (possibly empty) before a space.
QUANTITY_UNANCHORED_PATTERN = r"([0-9]*[.]?[0-9]*) "

# Text that denotes a double: a signed decimal with optional exponent, NaN or infinity,
# with surrounding white space. Spark's own cast also accepts forms such as '1d'; this
# pattern keeps the accepted language to plain numbers.
NUMBER_PATTERN = (
    r"^\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    r"|(?i:nan)|[+-]?(?i:inf|infinity))\s*$"
)

# White space as the patterns above understand it (Java's \s).
_WHITESPACE = " \t\n\u000b\f\r"


def parse_number(col: Column | str) -> Column:
    """Read numeric text as a double; anything else (empty, '1,204', 't', '95%') is NULL.

    'NaN' gives NaN and surrounding white space is ignored. Numeric columns are
    cast directly, so the function can be applied to any column.
    """
    c = as_col(col)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_money(col: Column | str, thousands: str | None = ",") -> Column:
    """Dollar amount of text such as '$1,250.00' (1250.0); other text gives NULL.

    Leading spaces and one '$' are allowed before the number. With
    ``thousands=None`` the result is that of the legacy parser, which stops at the
    first comma (see :func:`parse_money_truncating`).
    """
    if thousands is None:
        return parse_money_truncating(col)
    number = F.regexp_extract(as_col(col), MONEY_PATTERN, 1)
    return F.replace(number, F.lit(thousands), F.lit("")).try_cast("double")


def parse_money_truncating(col: Column | str) -> Column:
    """Money as the legacy parser read it: '$1,250.00' gives 1.0 and ' $80' gives NULL."""
    return F.regexp_extract(as_col(col), MONEY_TRUNCATING_PATTERN, 1).try_cast("double")


def parse_percent(col: Column | str) -> Column:
    """The number directly before the first '%', unscaled: '95%' gives 95.0.

    Text without '%' ('N/A', '95', empty) gives NULL.
    """
    c = as_col(col)
    before = F.substring_index(c, "%", 1)
    number = F.regexp_extract(before, _DECIMAL + r"$", 1)
    return F.when(F.instr(c, "%") > 0, number.try_cast("double"))


def parse_quantity(col: Column | str) -> Column:
    """Leading count of text such as '1.5 shared baths' (1.5).

    The number must start the text (after spaces) and be followed by a space, so
    'Half-bath', '2' and 'x2 baths' give NULL.
    """
    return F.regexp_extract(as_col(col), QUANTITY_PATTERN, 1).try_cast("double")


def parse_quantity_unanchored(col: Column | str) -> Column:
    """Count as the legacy parser read it: the leftmost number before a space ('x2 baths' is 2)."""
    return F.regexp_extract(as_col(col), QUANTITY_UNANCHORED_PATTERN, 1).try_cast("double")


def reads_as_nan(col: Column | str, data_type: str = "string") -> Column:
    """True where a cell is NaN: a floating NaN, or text that reads as NaN in any case.

    Integer, boolean, date and timestamp cells are never NaN. NULL is not NaN.
    """
    c = as_col(col)
    if data_type in ("double", "float"):
        return F.coalesce(F.isnan(c), F.lit(False))
    if data_type == "string":
        return F.coalesce(F.lower(F.btrim(c, F.lit(_WHITESPACE))) == F.lit("nan"), F.lit(False))
    return F.lit(False)
