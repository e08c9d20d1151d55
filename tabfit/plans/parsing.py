"""Parser queries over raw listing text: distinct raw values with their parse and row count.

Grouping by the raw text first means each distinct value is parsed once, after
a map-side partial count, so the regex work scales with the number of distinct
texts rather than with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions.parsers import (
    parse_money,
    parse_money_truncating,
    parse_percent,
    parse_quantity,
    parse_quantity_unanchored,
)
from tabfit.plans import sqlparts as q
from tabfit.sources.tables import read_table


def _value_counts(spark: SparkSession, tables_dir: str, column: str, alias: str) -> DataFrame:
    df = read_table(spark, tables_dir, "listing_scrapes")
    return df.groupBy(F.col(column).alias(alias)).agg(F.count(F.lit(1)).alias("rows"))


def parse_money_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw price text (NULL included) with its dollar amount and row count."""
    counts = _value_counts(spark, tables_dir, "price", "raw_price")
    return counts.select("raw_price", parse_money("raw_price").alias("price"), "rows")


PARSE_MONEY_SQL = f"""
SELECT price AS raw_price, {q.money('price')} AS price, count(*)::BIGINT AS rows
FROM listing_scrapes GROUP BY price
"""


def parse_money_truncating_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw price text with the legacy truncating parse and row count."""
    counts = _value_counts(spark, tables_dir, "price", "raw_price")
    return counts.select("raw_price", parse_money_truncating("raw_price").alias("price"), "rows")


PARSE_MONEY_TRUNCATING_SQL = f"""
SELECT price AS raw_price, {q.money_truncating('price')} AS price, count(*)::BIGINT AS rows
FROM listing_scrapes GROUP BY price
"""

# Rate columns parsed by parse_percent.
RATE_COLUMNS = ["host_response_rate", "host_acceptance_rate"]


def parse_percent_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (rate column, raw text) with its 0-100 value and row count."""
    df = read_table(spark, tables_dir, "listing_scrapes")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_rate")) for c in RATE_COLUMNS
    ])).alias("r")).select("r.*")
    counts = pairs.groupBy("column_name", "raw_rate").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("column_name", "raw_rate", parse_percent("raw_rate").alias("rate"), "rows")


PARSE_PERCENT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_rate, {q.percent(c)} AS rate, count(*)::BIGINT AS rows "
    f"FROM listing_scrapes GROUP BY {c}"
    for c in RATE_COLUMNS
)


def parse_quantity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw bath text (NULL included) with its leading count and row count."""
    counts = _value_counts(spark, tables_dir, "bathrooms_text", "raw_bathrooms_text")
    return counts.select("raw_bathrooms_text", parse_quantity("raw_bathrooms_text").alias("baths"), "rows")


PARSE_QUANTITY_SQL = f"""
SELECT bathrooms_text AS raw_bathrooms_text, {q.quantity('bathrooms_text')} AS baths, count(*)::BIGINT AS rows
FROM listing_scrapes GROUP BY bathrooms_text
"""


def _differs(a, b):
    return ~a.eqNullSafe(b)


def price_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw price texts whose corrected and truncating parses differ (NULL vs number differs)."""
    counts = _value_counts(spark, tables_dir, "price", "raw_price").where(F.col("raw_price").isNotNull())
    both = counts.select("raw_price", parse_money("raw_price").alias("new_price"),
                         parse_money_truncating("raw_price").alias("old_price"), "rows")
    return both.where(_differs(F.col("new_price"), F.col("old_price")))


PRICE_PARSE_AUDIT_SQL = f"""
SELECT * FROM (
  SELECT price AS raw_price, {q.money('price')} AS new_price, {q.money_truncating('price')} AS old_price,
         count(*)::BIGINT AS rows
  FROM listing_scrapes WHERE price IS NOT NULL GROUP BY price
) WHERE new_price IS DISTINCT FROM old_price
"""


def bath_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bath texts whose anchored and unanchored parses differ."""
    counts = (_value_counts(spark, tables_dir, "bathrooms_text", "raw_bathrooms_text")
              .where(F.col("raw_bathrooms_text").isNotNull()))
    both = counts.select("raw_bathrooms_text",
                         parse_quantity("raw_bathrooms_text").alias("new_baths"),
                         parse_quantity_unanchored("raw_bathrooms_text").alias("old_baths"), "rows")
    return both.where(_differs(F.col("new_baths"), F.col("old_baths")))


BATH_PARSE_AUDIT_SQL = f"""
SELECT * FROM (
  SELECT bathrooms_text AS raw_bathrooms_text, {q.quantity('bathrooms_text')} AS new_baths,
         {q.quantity_unanchored('bathrooms_text')} AS old_baths, count(*)::BIGINT AS rows
  FROM listing_scrapes WHERE bathrooms_text IS NOT NULL GROUP BY bathrooms_text
) WHERE new_baths IS DISTINCT FROM old_baths
"""
