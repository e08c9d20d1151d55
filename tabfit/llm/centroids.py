"""Cluster vectors around centroids, finding each nearest centroid with the threshold algorithm.

Every dimension keeps its centroids sorted by their value there. From a vector's own value the search walks
outward in all these lists at once and computes the exact distance of each centroid when it first meets it. A centroid not
met yet is at least as far away, in every dimension, as the next entry of that dimension's list. Once the sum of these
squared gaps exceeds the best exact distance, no further centroid can be nearer or tie.

Vectors are whole numbers, so distances, sums and means are exact and do not depend on how the rows are spread over tasks.
Only the centroids and their sums, one row per cluster, pass through Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabfit.llm.storage import stored
from tabfit.llm.texts import read_table

BLOCK_VECTORS = 512
#: Components up to this size keep squared distances of up to 2**12 dimensions within 63 bits.
LARGEST = 2**24
_FAR = np.iinfo(np.int64).max


def whole_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors with ``dimensions`` components, none of them null or non-finite."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.select("vec_id", "embedding").where((F.size("embedding") == dimensions) & usable)


class SortedCentroids:
    """Centroids with one list per dimension, sorted by the value there."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable").T
        values = np.take_along_axis(centroids.T, self.order, axis=1)
        edge = np.full((len(values), 1), 4 * LARGEST)
        self.values = np.concatenate([-edge, values, edge], axis=1)  # an edge lies further out than any entry

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; of equally near ones, the smaller number."""
        k, dims = len(self.centroids), np.arange(len(self.values))
        above = np.stack([np.searchsorted(row[1:-1], column) for row, column in zip(self.values, vectors.T)], axis=1) + 1
        below = above - 1
        best, number = np.full(len(vectors), _FAR), np.zeros(len(vectors), np.int64)
        met, rows = np.zeros((len(vectors), k), bool), np.arange(len(vectors))
        while len(rows):
            here = vectors[rows]
            down, up = here - self.values[dims, below], self.values[dims, above] - here
            frontier = np.minimum(down, up)
            going = (np.einsum("ij,ij->i", frontier, frontier) <= best[rows]) & ~met[rows].all(axis=1)
            rows, here, below, above, lower = rows[going], here[going], below[going], above[going], (down <= up)[going]
            entry = np.where(lower, below, above)
            below, above = np.maximum(below - lower, 0), np.minimum(above + ~lower, k + 1)
            line, dim = np.nonzero((entry > 0) & (entry <= k))
            new = np.zeros((len(rows), k), bool)
            new[line, self.order[dim, entry[line, dim] - 1]] = True
            new &= ~met[rows]
            met[rows] |= new
            line, centroid = np.nonzero(new)
            apart = here[line] - self.centroids[centroid]
            distance = np.full(new.shape, _FAR)
            distance[line, centroid] = np.einsum("ij,ij->i", apart, apart)
            first = distance.argmin(axis=1)
            least = distance[np.arange(len(rows)), first]
            better = (least < best[rows]) | ((least == best[rows]) & (first < number[rows]))
            best[rows[better]], number[rows[better]] = least[better], first[better]
        return number, best


def _blocks(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors (``floor(scale * x)``) of up to ``BLOCK_VECTORS`` rows at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_VECTORS):
            part = batch.slice(first, BLOCK_VECTORS)
            values = np.floor(part.column(1).flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
            if np.abs(values).max() > LARGEST:
                raise ValueError(f"vector components must not exceed {LARGEST // scale} in size")
            yield part.column(0), values.astype(np.int64).reshape(part.num_rows, -1)


def first_centroids(vectors: DataFrame, k: int, seed: int, scale: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256 with this seed; fewer if there are fewer vectors. A row without an id is never one."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.where("vec_id is not null").select(key.alias("key"), "embedding").orderBy("key", "embedding").limit(k).collect()
    return np.floor(np.array([r["embedding"] for r in chosen], float) * scale).astype(np.int64)


def move_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """One round: every centroid becomes the floor of the mean of the vectors nearest to it; one without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = SortedCentroids(centroids)
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, block in _blocks(batches, scale):
            number, _ = search.nearest(block)
            np.add.at(sums, number, block)
            sizes += np.bincount(number, minlength=len(sizes))
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "size", "sums"])

    parts = vectors.mapInArrow(add_up, "cluster long, size long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("size"), F.array(*[F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])]))
    moved = centroids.copy()
    for cluster, size, sums in totals.collect():
        moved[cluster] = np.array(sums) // size
    return moved


def cluster_vectors(embeddings: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Assign every usable vector to one of ``k`` clusters after ``rounds`` rounds.

    Components are taken as ``floor(scale * x)``. Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid_sha256`` (digest of the centroid's components, joined by commas).
    Vectors that are null, have another length or hold null or non-finite components are left out. Repeated rows count as often as they occur. With fewer
    vectors than ``k`` there are fewer clusters, and without vectors the result is empty.
    """
    vectors = whole_vectors(embeddings, dimensions)
    centroids = first_centroids(vectors, k, seed, scale)
    if not len(centroids):
        return vectors.where("false").selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    for _ in range(rounds):
        centroids = move_centroids(vectors, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = SortedCentroids(centroids)
        for ids, block in _blocks(batches, scale):
            number, distance = search.nearest(block)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    assigned = stored(vectors.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    clusters = assigned.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the ``embeddings`` table."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
