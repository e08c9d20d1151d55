"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from tabfit.sources.workspace import shared_dir, work_path


def test_work_paths_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert base == (spark.sparkContext.getCheckpointDir() or "").rstrip("/")
    a, b = work_path(spark, "tables", "x", unique=True), work_path(spark, "tables", "x", unique=True)
    assert a.startswith(base + "/tabfit/tables/x/") and a != b
    assert work_path(spark, "tables", "x") == base + "/tabfit/tables/x"
