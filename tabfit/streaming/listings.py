"""Streams that follow listings over time: when they were on offer, and what became of their predicted prices.

The streams append small tables, and the final tables are derived from those. They depend on the rows alone, not on batch sizes, restarts or
the order of loads.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from tabfit.functions.parsers import parse_money
from tabfit.streaming.jobs import _batch_path, _trigger, read_batches

#: Days between two sightings of a listing that still belong to one period.
LONGEST_GAP = 45
#: Hours after a prediction in which the price that it is compared with must be loaded.
OUTCOME_HOURS = 60 * 24


# --- periods on offer -------------------------------------------------------------------------------

def start_sightings(raw: DataFrame, output: str, checkpoint: str, trigger: Mapping[str, Any] | None = None) -> StreamingQuery:
    """Append the days on which each listing was seen, each once per batch. A replayed batch replaces its own part, and no state is kept."""

    def process(batch: DataFrame, batch_id: int) -> None:
        days = batch.select("id", F.col("last_scraped").try_cast("date").alias("day")).where("day is not null").distinct()
        days.write.mode("overwrite").parquet(_batch_path(output, batch_id))

    return _trigger(raw.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), trigger).start()


def presence_periods(days: DataFrame, gap: int = LONGEST_GAP) -> DataFrame:
    """Periods in which each listing was on offer: ``id, first_day, last_day, days_seen``.

    ``days`` holds ``id`` and ``day``; repeated rows count once. Days at most ``gap`` days apart belong to one period, so a late row can start, extend or
    join periods like any other.
    """
    in_time = Window.partitionBy("id").orderBy("day")
    new = F.coalesce(F.datediff("day", F.lag("day").over(in_time)) > gap, F.lit(True))
    numbered = days.select("id", "day").distinct().withColumn("new", new).withColumn("period", F.count_if("new").over(in_time))
    return numbered.groupBy("id", "period").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days_seen")).drop("period")


def listing_presence(spark: SparkSession, sightings: str) -> DataFrame:
    """The periods of all listings, from what :func:`start_sightings` has appended so far."""
    return presence_periods(read_batches(spark, sightings))


# --- outcomes of predictions ------------------------------------------------------------------------

def _instant(col: str) -> Column:
    """A timestamp without time zone read as UTC, so that no session setting moves it."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', {col})"))


def join_outcomes(scored: DataFrame, raw: DataFrame) -> DataFrame:
    """Each prediction with every later price of its listing that was loaded within ``OUTCOME_HOURS``.

    Works on streams and tables. On streams, a prediction is forgotten once both have moved past its hours, and a price once no
    earlier prediction can come any more; rows up to a day behind the newest of their stream still count.
    """
    predictions = scored.where("not isnan(prediction)").select("run_id", "listing_id", "scored_at", "prediction", _instant("scored_at").alias("scored")).withWatermark("scored", "1 day")
    prices = raw.select("id", "ingested_at", F.col("last_scraped").try_cast("date").alias("price_date"), parse_money("price").alias("price"), _instant("ingested_at").alias("loaded"))
    prices = prices.where("price > 0 and price_date is not null").withWatermark("loaded", "1 day")
    in_time = f"listing_id = id and loaded > scored and loaded <= scored + interval {OUTCOME_HOURS} hours and price_date > cast(scored_at as date)"
    return predictions.join(prices, F.expr(in_time)).select("run_id", "listing_id", "scored_at", "prediction", "ingested_at", "price_date", "price")


def first_outcomes(pairs: DataFrame) -> DataFrame:
    """For each prediction the price loaded first; then that of the earliest day, then the lowest."""
    first = pairs.groupBy("run_id", "listing_id", "scored_at", "prediction").agg(F.min(F.struct("ingested_at", "price_date", "price")).alias("first"))
    return first.select("run_id", "listing_id", "scored_at", "prediction", "first.price_date", "first.price")


def start_outcomes(scored: DataFrame, raw: DataFrame, output: str, checkpoint: str, trigger: Mapping[str, Any] | None = None) -> StreamingQuery:
    """Append the pairs of :func:`join_outcomes` to the parquet table at ``output``, exactly once; :func:`first_outcomes` of it is the result."""
    writer = join_outcomes(scored, raw).writeStream.format("parquet").outputMode("append").option("path", output).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
