"""Streaming jobs give the same final tables as their batch versions, across
batch boundaries, restarts and replays."""

from __future__ import annotations

import tempfile
import time
from datetime import datetime
import pandas as pd
import pytest
from comparison import diff
from pyspark.sql import functions as F

from tabfit.operators.metrics import metric_aggregates
from tabfit.operators.profiling import missing_value_report
from tabfit.plans.listings import prepare_listings
from tabfit.streaming import jobs, listings
from tabfit.streaming.sources import RAW_LISTING_SCHEMA, SCORED_SCHEMA, read_folder_stream


def land(df, order_col, folder, files=4):
    """Write ``df`` as ``files`` files in ``order_col`` order, one after another."""
    start = F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz")
    keyed = df.withColumn("__o", F.timestamp_diff("MICROSECOND", start, F.col(order_col).cast("timestamp_ntz")))
    bounds = sorted(set(keyed.approxQuantile("__o", [i / files for i in range(1, files)], 0.0)))
    edges = [None, *bounds, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = keyed
        if lo is not None:
            part = part.where(F.col("__o") >= lo)
        if hi is not None:
            part = part.where(F.col("__o") < hi)
        part.drop("__o").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.01)
    return folder


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/listing_scrapes.parquet")


@pytest.fixture(scope="module")
def landed(spark, raw):
    return land(raw, "ingested_at", tempfile.mkdtemp(prefix="tabfit-landed-") + "/scrapes")


def _stream(spark, folder, schema=RAW_LISTING_SCHEMA):
    return read_folder_stream(spark, folder, schema, max_files_per_trigger=1)


def _same(a, b, digits=6):
    only_a, only_b = diff([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], digits)
    assert not only_a and not only_b, (list(only_a.items())[:2], list(only_b.items())[:2])


def test_prepare_stream_equals_batch(spark, raw, landed, scratch):
    q = jobs.start_prepare_stream(_stream(spark, landed), f"{scratch}/out", f"{scratch}/ck")
    q.awaitTermination()
    assert len(q.recentProgress) >= 4
    got = spark.read.parquet(f"{scratch}/out")
    expected = prepare_listings(raw, extra=("ingested_at",)).select(got.columns)
    _same(got, expected)


def test_restart_from_checkpoint(spark, raw, landed, scratch):
    first = jobs.start_prepare_stream(_stream(spark, landed), f"{scratch}/out", f"{scratch}/ck",
                                      trigger={"processingTime": "0 seconds"})
    while len(first.recentProgress) < 1 and first.isActive:
        time.sleep(0.02)
    first.stop()
    jobs.start_prepare_stream(_stream(spark, landed), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    # A third run finds nothing new and must not add rows.
    jobs.start_prepare_stream(_stream(spark, landed), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    _same(got, prepare_listings(raw, extra=("ingested_at",)).select(got.columns))


def test_drop_repeated_loads(spark, raw, landed, scratch):
    jobs.start_drop_repeated_loads(_stream(spark, landed), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = jobs.read_batches(spark, f"{scratch}/out")
    cols = raw.columns
    t = cols.index("ingested_at")
    first = {}
    for row in raw.collect():
        key = tuple(v for i, v in enumerate(row) if i != t)
        if key not in first or row[t] < first[key][t]:
            first[key] = tuple(row)
    assert got.count() == len(first) < raw.count()
    only_got, only_expected = diff([tuple(r) for r in got.select(cols).collect()], list(first.values()))
    assert not only_got and not only_expected


def test_late_rows(spark, raw, landed, scratch):
    jobs.start_late_rows(_stream(spark, landed), scratch, f"{scratch}/ck").awaitTermination()
    got = {r.city: (r.rows, r.late_rows) for r in jobs.late_row_counts(spark, scratch).collect()}
    pdf = raw.select("city", "ingested_at", "last_scraped").toPandas()
    pdf["d"] = pd.to_datetime(pdf["last_scraped"], errors="coerce")
    per_t = pdf.groupby("ingested_at")["d"].max().sort_index()
    before = per_t.cummax().shift(1)
    pdf["before"] = pdf["ingested_at"].map(before)
    pdf["late"] = (pdf["before"] - pdf["d"]).dt.days > 30
    expected = {c: (len(g), int(g["late"].sum())) for c, g in pdf.groupby("city")}
    assert got == expected
    assert sum(v[1] for v in got.values()) > 0
    late = spark.read.parquet(f"{scratch}/late").drop("batch")
    assert late.count() == sum(v[1] for v in expected.values())


def test_missing_counts(spark, raw, landed, scratch):
    jobs.start_missing_counts(_stream(spark, landed), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    _same(spark.read.parquet(f"{scratch}/out"), missing_value_report(raw))


def test_metrics_by_run(spark, data_root, scratch):
    scored = spark.read.parquet(f"{data_root}/odd/scored_listings.parquet")
    folder = land(scored, "scored_at", f"{scratch}/landed")
    q = jobs.start_metrics_by_run(_stream(spark, folder, SCORED_SCHEMA), f"{scratch}/out", f"{scratch}/ck")
    q.awaitTermination()
    expected = scored.groupBy("run_id").agg(F.max("model").alias("model"), *metric_aggregates())
    _same(spark.read.parquet(f"{scratch}/out"), expected, digits=4)


def test_score_stream_equals_batch(spark, data_root, scratch):
    from tabfit.plans.modeling import fit_scoring_model, load_model, score_listings
    from tabfit.streaming.sources import FEATURE_SCHEMA

    tables = f"{data_root}/odd"
    model = load_model(spark, fit_scoring_model(spark, tables, f"{scratch}/model"))
    feats = spark.read.parquet(f"{tables}/listing_features.parquet")
    folder = land(feats, "snapshot_date", f"{scratch}/landed")
    jobs.start_score_stream(model, _stream(spark, folder, FEATURE_SCHEMA), f"{scratch}/out",
                            f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    _same(got, score_listings(model, feats))
    assert got.count() == got.select("feature_id").distinct().count()


def test_repeated_loads_after_an_empty_first_batch(spark, raw, scratch):
    for part in (raw.limit(0), raw.where("id % 2 = 0"), raw):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        jobs.start_drop_repeated_loads(_stream(spark, f"{scratch}/landed"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    values = [c for c in raw.columns if c != "ingested_at"]
    assert jobs.read_batches(spark, f"{scratch}/out").count() == raw.select(*values).distinct().count()


def test_presence_periods_of_late_and_repeated_days(spark, scratch):
    # Made-up listings: 1 has a gap that a later load closes, 2 is seen twice a day and vanishes for 46 days.
    loads = [[(1, "2024-01-01"), (1, "2024-03-01"), (2, "2024-01-01"), (2, "2024-01-01"), (3, "no date")], [(1, "2024-02-01"), (2, "2024-02-16")], [(2, "2024-01-01"), (1, "2023-11-17")]]
    for i, load in enumerate(loads):
        spark.createDataFrame(load, "id long, last_scraped string").coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        stream = spark.readStream.schema("id long, last_scraped string").parquet(f"{scratch}/landed")
        listings.start_sightings(stream, f"{scratch}/days", f"{scratch}/ck").awaitTermination()
        if i == 0:
            assert listings.listing_presence(spark, f"{scratch}/days").where("id = 1").count() == 2
    got = {tuple(map(str, r)) for r in listings.listing_presence(spark, f"{scratch}/days").collect()}
    assert got == {("1", "2023-11-17", "2024-03-01", "4"), ("2", "2024-01-01", "2024-01-01", "1"), ("2", "2024-02-16", "2024-02-16", "1")}


def test_outcomes_of_predictions_do_not_depend_on_the_batches(spark, data_root, scratch):
    scored, raw = (spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("scored_listings", "listing_scrapes"))
    expected = listings.first_outcomes(listings.join_outcomes(scored, raw))
    ahead, behind = land(scored, "scored_at", f"{scratch}/scored", files=2), land(raw, "ingested_at", f"{scratch}/raw", files=5)
    for _ in range(2):  # the second run finds nothing new
        listings.start_outcomes(_stream(spark, ahead, SCORED_SCHEMA), _stream(spark, behind), f"{scratch}/pairs", f"{scratch}/ck").awaitTermination()
    _same(listings.first_outcomes(spark.read.parquet(f"{scratch}/pairs")), expected)
    assert expected.count() > 10
