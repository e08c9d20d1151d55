"""Clusters against a plain version that measures every distance, on made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tabfit.llm.centroids import SortedCentroids, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def plain_clusters(rows: list[tuple[int, list[float]]], k: int, rounds: int, scale: int, seed: int) -> set[tuple]:
    """Every distance and mean in plain whole numbers."""
    whole = [(i, [int(np.floor(scale * float(np.float32(x)))) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(whole, key=lambda row: hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest())[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members: dict[int, list] = {}
        for _, v in whole:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else c for n, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in whole]
    digest = lambda n: hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()
    return {(i, n, d, sum(e for _, e, m in found if m == n), sum(e for _, e, _ in found), digest(n)) for i, d, n in found}


@pytest.mark.parametrize("k", [1, 7, 500])
def test_clusters(spark, k):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=6) + i % 5).round(1).tolist()) for i in range(120)] + [(i, [0.5] * 6) for i in range(200, 230)]
    odd = [(300, None), (301, []), (302, [1.0]), (303, [1.0] * 7), (304, [None] * 6), (305, [1.0] * 5 + [float("nan")]), (306, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v, None, 1) for i, v in rows + odd], SCHEMA).repartition(4)
    got = cluster_vectors(table, k=k, rounds=3, dimensions=6, scale=4)
    assert {tuple(r) for r in got.collect()} == plain_clusters(rows, k, 3, 4, 2)
    assert got.count() == len(rows)


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, None, 1)], SCHEMA)
    full = spark.createDataFrame([(1, [1.0, 2.0], None, 1)], SCHEMA)
    assert cluster_vectors(table).schema.simpleString() == cluster_vectors(full, dimensions=2).schema.simpleString()
    assert not cluster_vectors(table).count() and not cluster_vectors(full.limit(0), dimensions=2).count()


def test_nearest_centroid_with_ties():
    rng = np.random.default_rng(1)
    for _ in range(200):
        k, dimensions, spread = rng.integers(1, 12), rng.integers(1, 9), rng.integers(1, 6)
        centroids, vectors = rng.integers(-spread, spread + 1, (k, dimensions)), rng.integers(-spread - 2, spread + 3, (50, dimensions))
        number, distance = SortedCentroids(centroids).nearest(vectors)
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (number == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
