"""Streaming jobs: cleaning, scoring, repeated-load removal, late rows, running
profiles and metrics, and the current-state listing table.

Every ``start_*`` function takes a streaming ``DataFrame`` and folders for its
output and checkpoint, starts the query with the given trigger and returns the
``StreamingQuery``. The default trigger processes what is available and stops,
which suits scheduled runs; pass ``{"processingTime": "1 minute"}`` to keep
running. Restarting with the same checkpoint resumes after the last committed
batch.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from tabfit.functions.util import row_hashes
from tabfit.operators.metrics import metric_aggregates
from tabfit.operators.ordered import max_before
from tabfit.operators.profiling import missing_aggregates, unstack_counts
from tabfit.plans.listings import clean_listings, model_predicate
from tabfit.plans.modeling import score_listings
from tabfit.plans.preset import MODEL_COLUMNS
from tabfit.plans.scrapes import merge_latest

AVAILABLE_NOW: Mapping[str, Any] = {"availableNow": True}


def _trigger(writer, trigger: Mapping[str, Any] | None):
    return writer.trigger(**dict(trigger or AVAILABLE_NOW))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


# --- cleaning and scoring: stateless, exactly-once through the file sink -------------------------

def clean_listing_stream(raw: DataFrame) -> DataFrame:
    """Model rows of a raw listing stream, with each row's ``ingested_at``."""
    clean = clean_listings(raw)
    return clean.where(model_predicate(clean)).select(
        F.col("id").cast("bigint"), "ingested_at", *MODEL_COLUMNS)


def start_prepare_stream(raw: DataFrame, output: str, checkpoint: str,
                         trigger: Mapping[str, Any] | None = None) -> StreamingQuery:
    """Append the model rows of a raw listing stream to the parquet table at ``output``."""
    writer = (clean_listing_stream(raw).writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_score_stream(model: PipelineModel, features: DataFrame, output: str, checkpoint: str,
                       trigger: Mapping[str, Any] | None = None) -> StreamingQuery:
    """Append one prediction per feature row with present, non-NaN features.

    The model is loaded once by the caller and applied to every batch.
    """
    writer = (score_listings(model, features).writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


# --- repeated loads ------------------------------------------------------------------------------

def load_key(df: DataFrame, ignore: tuple[str, ...] = ("ingested_at",)) -> list:
    """Two independent hashes of every column but ``ignore`` (NULL equals NULL): 96 bits."""
    h1, h2 = row_hashes([c for c in df.columns if c not in ignore])
    return [h1.alias("__h1"), h2.alias("__h2")]


def first_loads(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The earliest row of each load in ``batch`` whose key is not in ``seen``.

    A load is a group of rows equal in every column except ``ingested_at``.
    Within the batch the earliest ``ingested_at`` wins (a partial aggregate per
    key); keys already emitted by earlier batches are removed with an anti join.
    """
    cols = batch.columns
    value_cols = [c for c in cols if c != "ingested_at"]
    keyed = batch.select(*load_key(batch), *cols)
    earliest = keyed.groupBy("__h1", "__h2").agg(
        F.min(F.struct("ingested_at", *value_cols)).alias("r"))
    if seen is not None:
        earliest = earliest.join(seen, ["__h1", "__h2"], "left_anti")
    return earliest.select("__h1", "__h2", "r.*")


# Files that a batch spreads the keys of one scrape run over.
SEEN_FILES = 8


def start_drop_repeated_loads(raw: DataFrame, output: str, checkpoint: str,
                              trigger: Mapping[str, Any] | None = None,
                              shared: str = "scrape_id") -> StreamingQuery:
    """Append each load's first row once; the seen-load keys live beside the checkpoint.

    Copies of one load agree on every column but ``ingested_at``, so they share
    the ``shared`` column (the scrape run). Seen keys are appended, with their
    batch id, under ``<checkpoint>/seen/<shared>=<v>``, and a join on the batch's
    own values prunes the partitions that each batch reads: its cost follows the
    scrape runs it touches, not the whole history.
    Batch ``b`` replaces its own output (``output/batch=b``) and reads only keys
    of earlier batches, so a replayed batch gives the same result (keys it
    appended before failing are ignored, and repeated keys are harmless).
    """
    columns = raw.columns
    seen_root = f"{checkpoint}/seen"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = _earlier_batches(spark, seen_root, batch_id)
        if seen is not None:
            touched = batch.select(F.col(shared).cast(seen.schema[shared].dataType)).distinct()
            seen = seen.join(touched, shared, "left_semi").select("__h1", "__h2")
        fresh = first_loads(batch, seen).persist()
        try:
            (fresh.select(shared, "__h1", "__h2", F.lit(batch_id).alias("batch"))
             .repartition(shared, F.pmod("__h1", F.lit(SEEN_FILES))).write.mode("append").partitionBy(shared).parquet(seen_root))
            fresh.select(*columns).write.mode("overwrite").parquet(_batch_path(output, batch_id))
        finally:
            fresh.unpersist()

    writer = raw.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/query")
    return _trigger(writer, trigger).start()


def _earlier_batches(spark: SparkSession, root: str, batch_id: int, keep_batch: bool = False) -> DataFrame | None:
    """Rows with a ``batch`` below ``batch_id`` under ``root``, or ``None`` if no earlier batch has written any."""
    if batch_id == 0:
        return None
    try:
        stored = spark.read.parquet(root)
    except AnalysisException as error:
        # The folder is missing, or holds no file as all batches were empty; anything else must not pass for an empty history.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    earlier = stored.where(F.col("batch") < batch_id)
    return earlier if keep_batch else earlier.drop("batch")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batch outputs written under ``root`` (the ``batch`` column removed)."""
    return spark.read.parquet(root).drop("batch")


# --- late rows ---------------------------------------------------------------------------------

LATE_AFTER_DAYS = 30


def flag_late(batch: DataFrame, mark: Mapping[str, Any] | None, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Add ``__event`` (last_scraped as a date), ``__before`` and ``__late``.

    A row is late when its event date is more than ``days`` before ``__before``, the newest
    event date among rows with a strictly earlier ``ingested_at``: rows of this
    batch (computed by :func:`tabfit.operators.ordered.max_before`) and of all
    earlier batches. ``mark`` sums those up: the newest load time, the newest event date, and
    the newest event date before that load, which counts for rows of the same load.
    """
    events = batch.withColumn("__event", F.col("last_scraped").try_cast("date"))
    with_prev = max_before(events, "ingested_at", "__event", "__before")
    if mark is not None:
        later = F.col("ingested_at") > F.lit(mark["loaded"]).cast(batch.schema["ingested_at"].dataType)
        earlier = F.when(later, F.lit(mark["newest"]).cast("date")).otherwise(F.lit(mark["newest_before"]).cast("date"))
        with_prev = with_prev.withColumn("__before", F.greatest("__before", earlier))
    late = F.coalesce(F.datediff("__before", F.col("__event")) > F.lit(days), F.lit(False))
    return with_prev.withColumn("__late", late)


def start_late_rows(raw: DataFrame, output: str, checkpoint: str,
                    trigger: Mapping[str, Any] | None = None) -> StreamingQuery:
    """Route late rows to ``output/late`` and count rows and late rows per city.

    What later batches need to know of earlier ones (see :func:`flag_late`) is kept per batch under
    ``<checkpoint>/watermark``; per-batch counts go to ``output/counts``. Batch
    ``b`` reads only the marks of earlier batches and replaces its own
    outputs, so a replay after a failure changes nothing.
    """
    columns = raw.columns
    marks = f"{checkpoint}/watermark"

    def process(batch: DataFrame, batch_id: int) -> None:
        mark = _last_mark(batch.sparkSession, marks, batch_id)
        flagged = flag_late(batch, mark).persist()
        try:
            flagged.where("__late").select(*columns).write.mode("overwrite") \
                .parquet(_batch_path(f"{output}/late", batch_id))
            flagged.groupBy("city").agg(
                F.count(F.lit(1)).alias("rows"), F.count_if("__late").alias("late_rows")
            ).write.mode("overwrite").parquet(_batch_path(f"{output}/counts", batch_id))
            loaded = flagged.agg(F.max("ingested_at").alias("loaded"), F.max("__event").alias("newest"),
                                 F.max_by("__before", "ingested_at").alias("newest_before"))
            if mark is not None:
                known = F.lit(mark["loaded"]).cast(batch.schema["ingested_at"].dataType)
                loaded = loaded.select(
                    F.greatest("loaded", known).alias("loaded"), F.greatest("newest", F.lit(mark["newest"]).cast("date")).alias("newest"),
                    F.when(F.col("loaded") >= known, F.col("newest_before")).otherwise(
                        F.greatest("newest", F.lit(mark["newest_before"]).cast("date"))).alias("newest_before"))
            loaded.write.mode("overwrite").parquet(_batch_path(marks, batch_id))
        finally:
            flagged.unpersist()

    writer = raw.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/query")
    return _trigger(writer, trigger).start()


def _last_mark(spark: SparkSession, marks: str, batch_id: int) -> Mapping[str, Any] | None:
    """The record of the newest batch before ``batch_id``; each one covers all before it."""
    earlier = _earlier_batches(spark, marks, batch_id, keep_batch=True)
    row = earlier.orderBy(F.desc("batch")).first() if earlier is not None else None
    return row.asDict() if row is not None and row.loaded is not None else None


def late_row_counts(spark: SparkSession, output: str) -> DataFrame:
    """Per city: rows and late rows over all batches of :func:`start_late_rows`."""
    counts = read_batches(spark, f"{output}/counts")
    return counts.groupBy("city").agg(F.sum("rows").cast("bigint").alias("rows"),
                                      F.sum("late_rows").cast("bigint").alias("late_rows"))


# --- running profiles and metrics: streaming aggregation state ------------------------------------

def start_missing_counts(raw: DataFrame, output: str, checkpoint: str,
                         trigger: Mapping[str, Any] | None = None) -> StreamingQuery:
    """Keep NULL, NaN and empty counts per column; the result table is replaced each batch."""
    columns = raw.columns
    aggs = missing_aggregates(raw)

    def process(totals: DataFrame, batch_id: int) -> None:
        unstack_counts(totals, columns).write.mode("overwrite").parquet(output)

    writer = (raw.agg(*aggs).writeStream.outputMode("complete").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def start_metrics_by_run(scored: DataFrame, output: str, checkpoint: str,
                         trigger: Mapping[str, Any] | None = None) -> StreamingQuery:
    """Keep per-run prediction metrics; the result table is replaced each batch."""
    running = scored.groupBy("run_id").agg(F.max("model").alias("model"), *metric_aggregates())

    def process(totals: DataFrame, batch_id: int) -> None:
        totals.write.mode("overwrite").parquet(output)

    writer = (running.writeStream.outputMode("complete").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


# --- current-state table -------------------------------------------------------------------------

def start_latest_state(raw: DataFrame, state_root: str, checkpoint: str,
                       trigger: Mapping[str, Any] | None = None) -> StreamingQuery:
    """Merge each batch into the current-state listing table (one row per id).

    Batch ``b`` merges the state left by batch ``b - 1`` with its rows and writes
    the result to slot ``b % 2``, then records ``b`` in that slot's one-row
    marker. Two slots suffice because a batch needs only the previous version:
    storage stays at twice the state whatever the number of batches, and a
    batch replayed after a failure rebuilds its slot from the other one.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _slot_state(spark, state_root, batch_id - 1) if batch_id > 0 else None
        slot = batch_id % 2
        merge_latest(previous, batch).write.mode("overwrite").parquet(f"{state_root}/slot={slot}")
        spark.createDataFrame([(batch_id,)], "version bigint").write.mode("overwrite") \
            .parquet(f"{state_root}/marker/slot={slot}")

    writer = raw.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def _slot_versions(spark: SparkSession, root: str) -> dict[int, int]:
    """Version recorded in each slot's marker (missing slots are left out)."""
    versions = {}
    for slot in (0, 1):
        try:
            row = spark.read.parquet(f"{root}/marker/slot={slot}").first()
        except AnalysisException:
            continue
        if row is not None:
            versions[slot] = row.version
    return versions


def _slot_state(spark: SparkSession, root: str, version: int) -> DataFrame | None:
    """The state written by batch ``version``, or ``None`` if no batch has written one."""
    slot = version % 2
    if _slot_versions(spark, root).get(slot) != version:
        raise ValueError(f"state version {version} is missing under {root}")
    return spark.read.parquet(f"{root}/slot={slot}")


def current_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The newest version of the current-state table written by :func:`start_latest_state`."""
    versions = _slot_versions(spark, state_root)
    if not versions:
        raise ValueError(f"no state table under {state_root}")
    slot = max(versions, key=versions.get)
    return spark.read.parquet(f"{state_root}/slot={slot}")
