"""Rows that differ only in which column is NULL are different rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabfit.functions.util import row_hashes
from tabfit.operators.ordered import max_before
from tabfit.operators.selection import candidates_for, expand_grid, in_grid_order
from tabfit.plans.exports import land_csv_files
from tabfit.streaming.jobs import flag_late

TIME = dt.datetime(2024, 1, 1)


def test_null_positions_tell_rows_apart(spark):
    rows = spark.createDataFrame([("2", None), (None, "2"), ("2", None)], "bedrooms string, beds string")
    assert rows.select(*row_hashes(rows.columns)).distinct().count() == 2


def test_max_before_needs_no_shared_shuffle(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(500).select((F.lit(TIME) + F.make_dt_interval(hours=(F.col("id") * 7 % 400).cast("int"))).alias("t"), (F.col("id") * 31 % 97).alias("v"))
        got = max_before(rows, "t", "v", "before").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert all(r.before == max((x.v for x in got if x.t < r.t), default=None) for r in got)


def test_rows_of_one_load_do_not_see_each_other_across_batches(spark):
    batch = spark.createDataFrame([("2024-01-01", TIME)], "last_scraped string, ingested_at timestamp_ntz")
    mark = {"loaded": TIME, "newest": dt.date(2024, 6, 1), "newest_before": dt.date(2024, 1, 5)}
    assert not flag_late(batch, mark).first()["__late"]
    assert flag_late(batch, mark | {"loaded": TIME - dt.timedelta(hours=1)}).first()["__late"]


def test_exports_are_read_by_header_name(spark, scratch):
    files = spark.createDataFrame([(1, "a/x.csv", "id,price,beds\n1,$5,2\n"), (2, "b/y.csv", "id,beds,price\n2,3,$7\n"), (3, "c/z.csv", "id,price\n3,$9\n")],
                                  "file_id long, file_name string, content string")
    rows = {r.id: (r.price, r.beds, r.source_file) for r in land_csv_files(spark, files, scratch + "/landed").collect()}
    assert rows == {"1": ("$5", "2", "a/x.csv"), "2": ("$7", "3", "b/y.csv"), "3": ("$9", None, "c/z.csv")}


def test_grids_vary_any_parameter_and_ignore_row_order():
    found = candidates_for(params={"maxIter": [10, 100], "family": ["gaussian", "poisson"]})
    assert [c.params_text for c in found if c.family == "GeneralizedLinearRegression"][0] == "family=gaussian, maxIter=10.0"
    rows = [(None, "regParam", 1.0), ("DecisionTreeRegressor", "maxDepth", 3.0), ("LinearRegression", "regParam", 0.5)]
    texts = lambda r: [(c.number, c.family, c.params_text) for c in expand_grid(in_grid_order(r))]
    assert texts(rows) == texts(rows[::-1]) == [(1, "LinearRegression", "regParam=0.5"), (2, "LinearRegression", "regParam=1.0"), (3, "DecisionTreeRegressor", "maxDepth=3.0")]
