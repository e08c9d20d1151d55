"""Queries over the typed feature table (``listing_features``): model rows, splits,
folds, samples, limits, profiles and per-city shares.

Model rows are the rows with 0 < price < 900000000, bedrooms > 0 and no NULL or
NaN among price and the fifteen features. The split and folds are keyed by
``feature_id`` through :func:`tabfit.functions.keyed_uniform`, so they are the
same in every job and session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.operators.cleaning import drop_incomplete, filter_bounds, select_columns
from tabfit.operators.profiling import grouped_hit_rate, hit_rate, null_counts
from tabfit.operators.sampling import assign_folds, limit_rows, partition_sizes, rebalance, split_label, with_uniform
from tabfit.plans.preset import FOLDS, MODEL_BOUNDS, MODEL_COLUMNS, SPLIT_SEED, SPLIT_WEIGHTS
from tabfit.plans.sqlparts import isnan as sql_isnan
from tabfit.sources.tables import read_table

KEY = "feature_id"


def features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed feature table (``listing_features``)."""
    return read_table(spark, tables_dir, "listing_features")


def feature_model_rows(df: DataFrame) -> DataFrame:
    """Rows inside the model bounds and complete in price and the fifteen features."""
    return drop_incomplete(filter_bounds(df, MODEL_BOUNDS), MODEL_COLUMNS)


def with_split(df: DataFrame, key: str = KEY, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``: 'train' when u('split') < 0.7, else 'test'."""
    return df.withColumn("split", split_label(key, SPLIT_WEIGHTS, seed, ("train", "test")))


def train_test(df: DataFrame, key: str = KEY, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of ``df`` by the keyed split."""
    s = with_split(df, key, seed)
    return (s.where(F.col("split") == "train").drop("split"),
            s.where(F.col("split") == "test").drop("split"))


def model_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and test model rows of ``listing_features``."""
    return train_test(feature_model_rows(features_table(spark, tables_dir)))


# DuckDB SQL fragments for the expected-result SQL below.
MODEL_ROWS_SQL = (
    "SELECT * FROM listing_features WHERE price > 0 AND price < 900000000 AND bedrooms > 0 AND "
    + " AND ".join(f"{c} IS NOT NULL AND NOT {sql_isnan(c)}" for c in MODEL_COLUMNS)
)
SPLIT_U_SQL = "CAST('0x' || substr(md5('split:24:' || CAST(feature_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0"
FOLD_V_SQL = "CAST('0x' || substr(md5('fold:24:' || CAST(feature_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0"
SPLIT_ROWS_SQL_CTE = f"m AS ({MODEL_ROWS_SQL}), s AS (SELECT *, CASE WHEN {SPLIT_U_SQL} < 0.7 THEN 'train' ELSE 'test' END AS split FROM m)"


def split_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row with its set, 'train' (u < 0.7) or 'test'."""
    return with_split(features_table(spark, tables_dir)).select(KEY, "split")


SPLIT_ROWS_SQL = f"SELECT feature_id, CASE WHEN {SPLIT_U_SQL} < 0.7 THEN 'train' ELSE 'test' END AS split FROM listing_features"


def assign_folds_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training feature row with its cross-validation fold (k = 2, seed 24)."""
    train, _ = train_test(features_table(spark, tables_dir))
    return assign_folds(train, FOLDS, SPLIT_SEED, KEY).select(KEY, "fold")


ASSIGN_FOLDS_SQL = f"""
SELECT feature_id, CAST(floor(2 * {FOLD_V_SQL}) AS INTEGER) AS fold
FROM listing_features WHERE {SPLIT_U_SQL} < 0.7
"""


def limit_rows_query(spark: SparkSession, tables_dir: str, n: int | None = 1000) -> DataFrame:
    """The ``n`` training rows with the smallest feature_id (feature_id and price)."""
    train, _ = train_test(features_table(spark, tables_dir))
    return limit_rows(train.select(KEY, "price"), n, order_by=[KEY])


LIMIT_ROWS_SQL = f"SELECT feature_id, price FROM listing_features WHERE {SPLIT_U_SQL} < 0.7 ORDER BY feature_id LIMIT 1000"


def with_uniform_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature row with keyed uniform columns x and y (seed 24)."""
    df = features_table(spark, tables_dir).select(KEY)
    return with_uniform(df, ["x", "y"], SPLIT_SEED, key=KEY)


WITH_UNIFORM_SQL = """
SELECT feature_id,
  CAST('0x' || substr(md5('x:24:' || CAST(feature_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 AS x,
  CAST('0x' || substr(md5('y:24:' || CAST(feature_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 AS y
FROM listing_features
"""


def split_sizes_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: model rows in train and test, and the train share."""
    s = with_split(feature_model_rows(features_table(spark, tables_dir)))
    counts = s.groupBy("city").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    return counts.withColumn("train_share", F.col("train_rows") / (F.col("train_rows") + F.col("test_rows")))


SPLIT_SIZES_BY_CITY_SQL = f"""
WITH {SPLIT_ROWS_SQL_CTE}
SELECT city, count(*) FILTER (WHERE split = 'train')::BIGINT AS train_rows,
       count(*) FILTER (WHERE split = 'test')::BIGINT AS test_rows,
       count(*) FILTER (WHERE split = 'train') / count(*) AS train_share
FROM s GROUP BY city
"""


def fold_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training model rows per cross-validation fold."""
    train, _ = model_split(spark, tables_dir)
    return assign_folds(train, FOLDS, SPLIT_SEED, KEY).groupBy("fold").agg(F.count(F.lit(1)).alias("rows"))


FOLD_SIZES_SQL = f"""
WITH {SPLIT_ROWS_SQL_CTE}
SELECT CAST(floor(2 * {FOLD_V_SQL}) AS INTEGER) AS fold, count(*)::BIGINT AS rows
FROM s WHERE split = 'train' GROUP BY 1
"""


def split_leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many listings have model rows in both train and test (keyed by feature_id)."""
    s = with_split(feature_model_rows(features_table(spark, tables_dir)))
    per_listing = s.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("split") == "train").alias("train"),
    )
    leaked = (F.col("train") > 0) & (F.col("train") < F.col("rows"))
    return per_listing.agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(leaked).alias("leaked_listings"),
        F.coalesce(F.sum(F.when(leaked, F.col("rows"))), F.lit(0)).cast("bigint").alias("leaked_rows"),
        F.sum("rows").alias("__rows"),
    ).select("listings", "leaked_listings", "leaked_rows",
             F.try_divide(F.col("leaked_rows"), F.col("__rows")).cast("double").alias("leaked_share"))


SPLIT_LEAKAGE_CHECK_SQL = f"""
WITH {SPLIT_ROWS_SQL_CTE},
l AS (SELECT listing_id, count(*) AS rows, count(*) FILTER (WHERE split = 'train') AS train FROM s GROUP BY listing_id)
SELECT count(*)::BIGINT AS listings,
       count(*) FILTER (WHERE train > 0 AND train < rows)::BIGINT AS leaked_listings,
       coalesce(sum(rows) FILTER (WHERE train > 0 AND train < rows), 0)::BIGINT AS leaked_rows,
       coalesce(sum(rows) FILTER (WHERE train > 0 AND train < rows), 0) / sum(rows) AS leaked_share
FROM l
"""


def null_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of NULL counts per column of ``listing_features`` (NaN is not NULL)."""
    return null_counts(features_table(spark, tables_dir))


FEATURE_COLUMNS_IN_ORDER = ["feature_id", "listing_id", "city", "room_type", "snapshot_date"] + MODEL_COLUMNS

NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS {c}" for c in FEATURE_COLUMNS_IN_ORDER
) + " FROM listing_features"


def hit_rate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of feature rows priced at 1,000 or more (NaN counts as a hit)."""
    return hit_rate(features_table(spark, tables_dir), F.col("price") >= 1000, scale=100.0)


HIT_RATE_SQL = """
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE price >= 1000)::BIGINT AS hits,
       100.0 * count(*) FILTER (WHERE price >= 1000) / nullif(count(*), 0) AS estimate
FROM listing_features
"""


def outlier_price_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: model rows, rows priced 1,000 or more, and their percentage."""
    rows = feature_model_rows(features_table(spark, tables_dir))
    return grouped_hit_rate(rows, ["city"], F.col("price") >= 1000, scale=100.0)


OUTLIER_PRICE_SHARE_SQL = f"""
WITH m AS ({MODEL_ROWS_SQL})
SELECT city, count(*)::BIGINT AS rows, count(*) FILTER (WHERE price >= 1000)::BIGINT AS hits,
       100.0 * count(*) FILTER (WHERE price >= 1000) / count(*) AS estimate
FROM m GROUP BY city
"""


def approx_price_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per city: exact row count and approximate p50 and p90 of model-row prices.

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per group whose rank
    error is at most ``1 / accuracy`` of the rows; the sketch size does not grow
    with the rows, and partial sketches merge map-side before the shuffle.
    """
    rows = feature_model_rows(features_table(spark, tables_dir))
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"),
    ).select("city", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def select_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """feature_id, price, accommodates and bedrooms of every feature row, unchanged."""
    return select_columns(features_table(spark, tables_dir), [KEY, "price", "accommodates", "bedrooms"])


SELECT_COLUMNS_SQL = "SELECT feature_id, price, accommodates, bedrooms FROM listing_features"


def filter_bounds_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with 0 < price < 900000000 and bedrooms > 0, all columns."""
    return filter_bounds(features_table(spark, tables_dir), MODEL_BOUNDS)


FILTER_BOUNDS_SQL = "SELECT * FROM listing_features WHERE price > 0 AND price < 900000000 AND bedrooms > 0"


def drop_incomplete_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """feature_id and the sixteen model columns of rows with no NULL or NaN among them."""
    df = features_table(spark, tables_dir).select(KEY, *MODEL_COLUMNS)
    return drop_incomplete(df, MODEL_COLUMNS)


DROP_INCOMPLETE_SQL = "SELECT feature_id, " + ", ".join(MODEL_COLUMNS) + " FROM listing_features WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND NOT {sql_isnan(c)}" for c in MODEL_COLUMNS)


def rebalance_query(spark: SparkSession, tables_dir: str, partitions: int = 30) -> DataFrame:
    """Rows per partition after spreading the feature rows over ``partitions`` partitions.

    Every partition number appears, empty ones with 0 rows.
    """
    spread = rebalance(features_table(spark, tables_dir), partitions)
    sizes = partition_sizes(spread)
    ids = spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
    return ids.join(sizes, "partition", "left").select(
        "partition", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def feature_drift_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly snapshot: model rows, mean price and feature means, and the share priced 1,000+.

    A fitted price model goes stale when its inputs drift; comparing these
    monthly means shows when to refit. One grouped aggregate with map-side
    partial sums, so a snapshot holding most rows costs no more than any other.
    """
    rows = feature_model_rows(features_table(spark, tables_dir))
    return rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("price").alias("mean_price"),
        F.avg("accommodates").alias("mean_accommodates"),
        F.avg("bedrooms").alias("mean_bedrooms"),
        F.avg("review_scores_rating").alias("mean_rating"),
        (F.count_if(F.col("price") >= 1000) / F.count(F.lit(1))).alias("outlier_share"),
    )


FEATURE_DRIFT_BY_SNAPSHOT_SQL = f"""
WITH m AS ({MODEL_ROWS_SQL})
SELECT snapshot_date, count(*)::BIGINT AS rows, avg(price) AS mean_price, avg(accommodates) AS mean_accommodates,
       avg(bedrooms) AS mean_bedrooms, avg(review_scores_rating) AS mean_rating,
       count(*) FILTER (WHERE price >= 1000) / count(*) AS outlier_share
FROM m GROUP BY snapshot_date
"""
