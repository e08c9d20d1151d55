"""Column expressions: value parsers, column-name cleaning and keyed randomness."""

from tabfit.functions.names import clean_name_expr, clean_names
from tabfit.functions.parsers import (
    parse_money,
    parse_money_truncating,
    parse_number,
    parse_percent,
    parse_quantity,
    parse_quantity_unanchored,
    reads_as_nan,
)
from tabfit.functions.random import keyed_uniform

__all__ = [
    "clean_names",
    "clean_name_expr",
    "keyed_uniform",
    "parse_money",
    "parse_money_truncating",
    "parse_number",
    "parse_percent",
    "parse_quantity",
    "parse_quantity_unanchored",
    "reads_as_nan",
]
