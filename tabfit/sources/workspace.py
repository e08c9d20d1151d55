"""The shared folder that jobs write intermediate and result tables to.

Jobs write under the cluster's checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach; Spark gives each application its own subfolder
there, so concurrent applications do not share output paths. When that setting
is missing on a local master (tests, laptops) one is created; on a cluster a
missing setting is an error, because a machine-local folder would not survive a
lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up locally when missing."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder on shared storage")
    if not sc.getCheckpointDir() and configured:
        sc.setCheckpointDir(configured)
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    local = tempfile.mkdtemp(prefix="tabfit-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under ``<shared_dir>/tabfit``; ``unique`` adds a fresh run folder."""
    pieces = [shared_dir(spark), "tabfit", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)
