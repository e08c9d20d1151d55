"""Price history of listings, and price models checked the way they are used.

The history turns repeated scrapes into periods of unchanged price. The back-test and the price check fit least squares
from moments (:mod:`tabfit.operators.moments`), so each takes a fixed number of passes over the rows, however many months
there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tabfit.functions.parsers import parse_money
from tabfit.operators.moments import Moments, grouped_moments
from tabfit.operators.sampling import assign_folds
from tabfit.plans.features import feature_model_rows, features_table
from tabfit.plans.preset import FEATURES, LABEL, SPLIT_SEED
from tabfit.sources.tables import read_table
from tabfit.sources.workspace import work_path

#: A month is scored only if the months before it have this many rows.
LEAST_TRAIN_ROWS = 50


def price_periods(scrapes: DataFrame) -> DataFrame:
    """One row per listing and period of unchanged price: ``id, valid_from, valid_to, price, days_seen``.

    The last period of a listing has no end. Rows without a readable price or date are ignored; of several rows of a day
    the one of the newest scrape counts, then the one loaded last, then the lowest price.
    """
    rows = scrapes.select("id", F.col("last_scraped").try_cast("date").alias("day"), parse_money("price").alias("price"), "scrape_id", "ingested_at")
    newest = F.max(F.struct("scrape_id", "ingested_at", (-F.col("price")).alias("lowest")))
    days = rows.where("day is not null and price is not null").groupBy("id", "day").agg((-newest["lowest"]).alias("price"))
    in_time = Window.partitionBy("id").orderBy("day")
    changed = days.withColumn("starts", ~F.col("price").eqNullSafe(F.lag("price").over(in_time)))
    periods = changed.withColumn("period", F.count_if("starts").over(in_time)).groupBy("id", "period").agg(
        F.min("day").alias("valid_from"), F.first("price").alias("price"), F.count(F.lit(1)).alias("days_seen"))
    ends = F.lead("valid_from").over(Window.partitionBy("id").orderBy("period"))
    return periods.select("id", "valid_from", ends.alias("valid_to"), "price", "days_seen")


def listing_price_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the price history of all scraped listings; a rerun replaces it."""
    output = output or work_path(spark, "tables", "price_history")
    price_periods(read_table(spark, tables_dir, "listing_scrapes")).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


LISTING_PRICE_HISTORY_SQL = r"""
WITH r AS (
  SELECT id, TRY_CAST(last_scraped AS DATE) AS day, scrape_id, ingested_at,
         TRY_CAST(replace(regexp_extract(price, '^ *[$]?([0-9][0-9,]*([.][0-9]*)?|[.][0-9]+)', 1), ',', '') AS DOUBLE) AS price
  FROM listing_scrapes
),
d AS (
  SELECT id, day, price FROM r WHERE day IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY scrape_id DESC NULLS LAST, ingested_at DESC NULLS LAST, price) = 1
),
s AS (SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY id ORDER BY day) AS starts FROM d),
p AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY id ORDER BY day) AS period FROM s),
g AS (SELECT id, period, min(day) AS valid_from, min(price) AS price, count(*)::BIGINT AS days_seen FROM p GROUP BY ALL)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY period) AS valid_to, price, days_seen FROM g
"""


def walk_forward(rows: DataFrame) -> list[tuple]:
    """For each snapshot date, the score of a least-squares price model fitted on all earlier dates.

    Only the moments of each date reach the driver; those of earlier dates add up to each fit.
    """
    by_date = grouped_moments(rows, LABEL, FEATURES, ["snapshot_date"])
    earlier: Moments | None = None
    scores = []
    for (date,), month in sorted(by_date.items()):
        if earlier is not None and earlier.rows >= LEAST_TRAIN_ROWS:
            score = month.score(earlier.fit())
            scores.append((date, earlier.rows, score["rows"], score["r2"], score["rmse"], score["mean_error"]))
        earlier = month if earlier is None else earlier + month
    return scores


def price_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well would the price model have predicted each month, fitted on the months before it?"""
    scores = walk_forward(feature_model_rows(features_table(spark, tables_dir)))
    return spark.createDataFrame(scores, "snapshot_date date, train_rows bigint, test_rows bigint, r2 double, rmse double, mean_error double")


def expected_prices(rows: DataFrame) -> DataFrame:
    """Each listing's newest row with the price that a model fitted without this listing expects, and the gap to it.

    Listings fall into two halves by a hash of their id, and each half is priced by least squares over the other one.
    """
    halves = assign_folds(rows, 2, SPLIT_SEED, "listing_id", name="__half")
    moments = grouped_moments(halves, LABEL, FEATURES, ["__half"])
    expected = F.lit(None).cast("double")
    for (half,), other in moments.items():
        fit = other.fit()
        price = sum((F.lit(float(w)) * F.col(c) for c, w in zip(FEATURES, fit.slopes)), F.lit(fit.intercept))
        expected = F.when(F.col("__half") == 1 - half, price).otherwise(expected)
    shown = F.struct("snapshot_date", "feature_id", "city", F.col(LABEL).cast("double").alias("price"), expected.alias("expected_price"))
    newest = halves.select("listing_id", shown.alias("row")).groupBy("listing_id").agg(F.max("row").alias("row"))
    return newest.select("listing_id", "row.feature_id", "row.snapshot_date", "row.city", "row.price", "row.expected_price",
                         (F.col("row.price") - F.col("row.expected_price")).alias("gap"))


def listing_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which listings cost more or less than comparable ones? Current price against the expected one."""
    return expected_prices(feature_model_rows(features_table(spark, tables_dir)))
