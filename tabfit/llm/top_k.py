"""Exact top-k inner-product search with a uniform threshold in three phases.

The components of the vectors fall into lists: list j scores a candidate by the part of the inner product
that its components add. First every list reports its k best candidates for each query; the k-th best full score among
them is a cutoff that the result cannot fall below. A candidate that reaches the cutoff must reach an equal
share of it in at least one list, so the second phase collects just those candidates, and the third resolves their full
scores and ranks them.

Queries and candidates travel in blocks, and each pair of blocks is one small matrix product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tabfit.llm.storage import stored
from tabfit.llm.texts import read_table

BLOCK = 1024


def _blocks(vectors: DataFrame) -> DataFrame:
    """Pack (id, vector) rows into blocks: ``ids`` and ``parts`` hold the numbers of up to ``BLOCK`` rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                sizes = part.column(1).value_lengths().to_numpy()
                for size in np.unique(sizes):  # vectors of unequal length have no inner product
                    rows = part.filter(pa.array(sizes == size))
                    yield pa.RecordBatch.from_arrays([pa.array([int(size)], pa.int32()), pa.array([rows.column(0).to_numpy().tobytes()]), pa.array([rows.column(1).flatten().to_numpy().tobytes()])], ["size", "ids", "parts"])

    return vectors.mapInArrow(pack, "size int, ids binary, parts binary")


def _each_pair(pairs: DataFrame, score: Callable, schema: str) -> DataFrame:
    """Apply ``score(query ids, queries, cutoffs, ids, vectors)`` to each pair of blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, query_ids, queries, cutoffs, ids, parts in zip(*(c.to_pylist() for c in batch.columns)):
                q, v = (np.frombuffer(x, np.int64).reshape(len(i) // 8, size) for x, i in ((queries, query_ids), (parts, ids)))
                if size * float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) < 2**53:
                    q, v = q.astype(float), v.astype(float)  # exact in this range, and much faster
                columns = score(np.frombuffer(query_ids, np.int64), q, np.frombuffer(cutoffs or b"", np.int64), np.frombuffer(ids, np.int64), v)
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, schema)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest scores of each row; ties go to the smaller id. ``ids`` ascend."""
    k = min(k, scores.shape[1])
    if not k:
        return np.zeros(0, int), np.zeros(0, int)
    edge = np.partition(scores, -k, axis=1)[:, -k]
    row, column = np.nonzero(scores >= edge[:, None])
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def search(queries: DataFrame, vectors: DataFrame, k: int = 5, lists: int = 2) -> DataFrame:
    """The ``k`` highest integer inner products of each query with every vector but its own.

    Both tables have ``id`` (long) and ``vector`` (array of long, no nulls). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``, and a query with fewer than ``k`` partners returns all. Vectors
    of different lengths are no partners; empty ones have a score of 0 with each other.
    """
    schema = "query_id long, vec_id long, score long"
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = stored(_blocks(vectors.select("id", "vector").sortWithinPartitions("id")), "vectors")
    asked = stored(_blocks(queries.select("id", "vector").sortWithinPartitions("id")).withColumn("block", F.monotonically_increasing_id()), "queries")

    def paired(with_cutoffs: DataFrame) -> DataFrame:
        """Each query block beside each candidate block of its size; candidates are dealt to all tasks.

        The sizes are compared by range: an equality would make Spark gather all blocks of one size in one task.
        """
        ready = with_cutoffs.select(F.col("size").alias("query_size"), F.col("ids").alias("query_ids"), F.col("parts").alias("queries"), "cutoffs")
        return (candidates.repartition(parts).join(ready, F.col("size").between(F.col("query_size"), F.col("query_size")))
                .select("size", "query_ids", "queries", "cutoffs", "ids", "parts"))

    def first_lists(query_ids, q, _, ids, v):
        own = query_ids[:, None] == ids[None, :]
        found = []
        for part in np.array_split(np.arange(q.shape[1]), lists):
            partial = (q[:, part] @ v[:, part].T).astype(float)
            partial[own] = -np.inf
            found.append(np.stack(_best(partial, ids, k)))
        row, column = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), int)
        keep = ~own[row, column]
        row, column = row[keep], column[keep]
        return query_ids[row], ids[column], np.einsum("ij,ij->i", q[row], v[column])

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    reported = _each_pair(paired(asked.withColumn("cutoffs", F.lit(None).cast("binary"))), first_lists, schema)
    cutoffs = reported.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))

    # The cutoffs return to the blocks of their queries, in the order of the ids in the block.
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), block)), pa.array(np.arange(len(ids))), pa.array(ids)], ["block", "place", "query_id"])

    lowest = -(2**63)
    by_block = (asked.select("block", "ids").mapInArrow(spread, "block long, place long, query_id long").join(cutoffs, "query_id", "left")
                .groupBy("block").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", F.coalesce("cutoff", F.lit(lowest)).alias("cutoff")))), lambda x: x.cutoff).alias("values")))

    def as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([np.array(x, np.int64).tobytes() for x in batch.column(1).to_pylist()], pa.binary())], ["block", "cutoffs"])

    def above_cutoff(query_ids, q, cutoff, ids, v):
        share = np.where(cutoff == lowest, -np.inf, cutoff / lists)[:, None]
        reach = np.zeros((len(query_ids), len(ids)), bool)
        for part in np.array_split(np.arange(q.shape[1]), lists):
            reach |= q[:, part] @ v[:, part].T >= share
        reach &= query_ids[:, None] != ids[None, :]
        some = np.flatnonzero(reach.any(axis=0))
        full = np.where(reach[:, some], (q @ v[some].T).astype(float), -np.inf)
        row, column = _best(full, ids[some], k)
        keep = reach[row, some[column]]
        row, column = row[keep], some[column[keep]]
        return query_ids[row], ids[column], np.einsum("ij,ij->i", q[row], v[column])

    with_cutoffs = stored(asked.join(by_block.mapInArrow(as_bytes, "block long, cutoffs binary"), "block"), "cutoffs")
    collected = _each_pair(paired(with_cutoffs), above_cutoff, schema)
    return collected.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``id`` and ``vector`` (256 times each component, rounded down); vectors with a null or non-finite component are left out."""
    usable = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return embeddings.where(usable).selectExpr("vec_id AS id", "transform(embedding, x -> floor(256 * double(x))) AS vector")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector among all ``embeddings``."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return search(vectors.where("id % 50 = 0"), vectors)
