"""What prices to expect: ranges around a prediction, the median price, and quantiles of any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabfit.operators.absolute import fit_median
from tabfit.operators.moments import grouped_moments
from tabfit.operators.ranks import ranked_value
from tabfit.operators.sampling import assign_folds
from tabfit.plans.features import KEY, feature_model_rows, features_table, model_split, train_test
from tabfit.plans.preset import FEATURES, FOLDS, LABEL, SPLIT_SEED
from tabfit.sources.workspace import work_path

#: Size of the stored price summaries. It keeps ranks within about 0.2% of the rows, for merged summaries too.
SUMMARY_SIZE = 2048


# --- price ranges -----------------------------------------------------------------------------------

def price_intervals(rows: DataFrame, coverage: int = 9) -> DataFrame:
    """Price range of every test row, such that about ``coverage`` in ten prices of each city fall inside.

    Listings fall into three sets by a hash of their id. A least-squares model is fitted on the first. In the second its errors are ranked per
    city; the error that ``coverage`` in ten do not exceed (counting one more row than there is) is the radius of the ranges in the third. New
    listings of a city are then covered at least that often, however wrong the model is. A city with too few rows for its radius has no range.
    """
    train, test = train_test(rows, "listing_id")
    folds = assign_folds(train, FOLDS, SPLIT_SEED, "listing_id")
    fitting = grouped_moments(folds.where("fold = 0"), LABEL, FEATURES, ["fold"])
    expected = fitting[(0,)].fit().value(FEATURES) if fitting else F.lit(None).cast("double")
    misses = folds.where("fold = 1").select("city", F.abs(F.col(LABEL) - expected).alias("miss")).where("miss is not null")
    radius = ranked_value(misses, "city", "miss", coverage / 10, lambda n: F.ceil(F.lit(coverage) * (n + 1) / 10))
    priced = test.select(KEY, "listing_id", "city", F.col(LABEL).cast("double").alias("price"), expected.alias("expected_price"))
    return priced.join(radius.select("city", "ranked"), "city", "left").select(
        KEY, "listing_id", "city", "price", "expected_price", (F.col("expected_price") - F.col("ranked")).alias("low"), (F.col("expected_price") + F.col("ranked")).alias("high"))


def price_interval_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the price ranges, and beside them each city's share of test prices inside their range; a rerun replaces both."""
    output = output or work_path(spark, "tables", "price_ranges")
    price_intervals(feature_model_rows(features_table(spark, tables_dir))).write.mode("overwrite").parquet(f"{output}/ranges")
    ranges = spark.read.parquet(f"{output}/ranges")
    inside = F.col("price").between(F.col("low"), F.col("high")).cast("int")
    ranges.groupBy("city").agg(F.count("low").alias("rows"), F.avg(inside).alias("inside_share")).write.mode("overwrite").parquet(f"{output}/coverage")
    return ranges


# --- median price -----------------------------------------------------------------------------------

def median_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms of the linear model of the median price, with its mean absolute error over the training rows."""
    train, _ = model_split(spark, tables_dir)
    found = fit_median(train, LABEL, FEATURES, KEY)
    terms = [("intercept", found[0].intercept, found[1]), *((c, float(w), found[1]) for c, w in zip(FEATURES, found[0].slopes))] if found else []
    return spark.createDataFrame(terms, "term string, coefficient double, train_mae double")


# --- quantiles of any period ------------------------------------------------------------------------

def store_price_summaries(rows: DataFrame, output: str) -> DataFrame:
    """Write one summary of the prices of each city and snapshot date, in a folder per date.

    Storing a date again replaces its folder and leaves all others as they are.
    """
    summaries = rows.groupBy("city", "snapshot_date").agg(F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_double(F.col(LABEL).cast("double"), SUMMARY_SIZE).alias("prices"))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(output)
    return rows.sparkSession.read.schema(summaries.schema).parquet(output)


def period_quantiles(summaries: DataFrame) -> DataFrame:
    """Median and 90th percentile of each city's prices over every span between two of its dates, from the summaries alone."""
    dates = summaries.select("city", F.col("snapshot_date").alias("day"))
    spans = dates.withColumnRenamed("day", "from_date").join(dates.withColumnRenamed("day", "to_date"), "city").where("from_date <= to_date")
    held = spans.join(summaries, "city").where("snapshot_date between from_date and to_date")
    merged = held.groupBy("city", "from_date", "to_date").agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("prices").alias("prices"))
    quantile = lambda share: F.kll_sketch_get_quantile_double("prices", F.lit(share))
    return merged.select("city", "from_date", "to_date", "rows", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def price_quantiles_any_period(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Store the price summaries of ``listing_features`` and answer every span of months from them."""
    output = output or work_path(spark, "tables", "price_summaries", unique=True)
    return period_quantiles(store_price_summaries(feature_model_rows(features_table(spark, tables_dir)), output))
