"""Count the tokens of each document in flat token files that have no index.

A token file holds the ids of its documents one after another, as little-endian numbers of 16 or 32 bits, each document closed by an
end-of-document id. Files are cut into blocks that are searched for this id in parallel. A document may reach over
several blocks; running totals over a file's blocks tell each of them how many tokens precede it and where the last
document before it ended.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

BLOCK_TOKENS = 1 << 20
TASK_BYTES = 1 << 25


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it (``file:/a b``), and the path within."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def _opens(path: str) -> bool:
    try:
        system, inside = _locate(path)
        return system.get_file_info(inside).type == fs.FileType.File
    except (OSError, ValueError, NotImplementedError):
        return False


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each block, from rows (file, block, path, first, size)."""
    for batch in batches:
        for row, (path, first, size) in enumerate(zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))):
            system, inside = _locate(path)
            with system.open_input_file(inside) as source:
                content = source.read_at(size, first)
            if len(content) != size:
                raise OSError(f"{path} ends before byte {first + size}")
            yield pa.RecordBatch.from_arrays([batch.column(0)[row : row + 1], batch.column(1)[row : row + 1], pa.array([content], pa.binary())], ["file", "block", "content"])


def _find_ends(end_id: int, width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                raw = batch.column(2)[row].as_buffer()
                ids = np.frombuffer(raw, f"<u{width}")
                ends = np.flatnonzero(ids == end_id)
                yield pa.RecordBatch.from_arrays([batch.column(0)[row : row + 1], batch.column(1)[row : row + 1], pa.array([len(ids)], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "tokens", "ends"])

    return find


def token_counts(spark: SparkSession, folder: str, end_id: int, width: int = 4, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``document`` (from 0), ``start``, ``n_tokens`` (without the end id) and ``complete`` of every document in a folder's files.

    ``width`` is the number of bytes of an id. Tokens after the last end id of a file are a document that is not complete. An empty file has no rows, and bytes
    beyond the last whole id are not read. Each task reads only its own blocks, so files may have any size. Where the files are in a
    store that only Spark reads, one task loads a whole file, which Spark allows up to 2 GB.
    """
    size = width * block_tokens
    listed = spark.read.format("binaryFile").load(folder).withColumn("file", F.element_at(F.split("path", "/"), -1)).withColumn("bytes", F.expr(f"length div {width} * {width}")).where("bytes > 0")
    total = listed.agg(F.sum("bytes").alias("bytes"), F.min("path").alias("path")).first()
    find = _find_ends(end_id, width)
    if total.path is None or _opens(total.path):
        ranges = listed.select("file", F.expr(f"explode(sequence(0, int((bytes - 1) div {size})))").alias("block"), "path", "bytes")
        ranges = ranges.selectExpr("file", "block", "path", f"block * {size}L AS first", f"least({size}L, bytes - block * {size}L) AS size")
        read = lambda batches: find(_read_blocks(batches))
        found = ranges.repartition(-(-(total.bytes or 1) // TASK_BYTES)).mapInArrow(read, "file string, block int, tokens long, ends array<long>")
    else:
        blocks = listed.select("file", F.posexplode(F.expr(f"transform(sequence(0, (bytes - 1) div {size}), i -> substring(content, int(i * {size} + 1), {size}))")).alias("block", "content"))
        found = blocks.mapInArrow(find, "file string, block int, tokens long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.withColumn("offset", F.coalesce(F.sum("tokens").over(before), F.lit(0))).withColumn("documents", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
    stitched = (placed.withColumn("after_last", F.col("offset") + F.array_max("ends") + 1).withColumn("open_from", F.coalesce(F.max("after_last").over(before), F.lit(0)))
                .withColumn("is_last", F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull())
                .withColumn("ends", F.transform("ends", lambda x: x + F.col("offset"))))
    stops = F.when(F.col("is_last") & (F.coalesce("after_last", "open_from") < F.col("offset") + F.col("tokens")), F.concat("ends", F.array(F.col("offset") + F.col("tokens")))).otherwise(F.col("ends"))
    return (stitched.withColumn("stops", stops).select("file", "documents", "open_from", "stops", F.size("ends").alias("closed"), F.posexplode("stops").alias("i", "stop"))
            .withColumn("start", F.when(F.col("i") == 0, F.col("open_from")).otherwise(F.expr("stops[i - 1] + 1")))
            .select("file", (F.col("documents") + F.col("i")).alias("document"), "start", (F.col("stop") - F.col("start")).alias("n_tokens"), (F.col("i") < F.col("closed")).alias("complete")))
