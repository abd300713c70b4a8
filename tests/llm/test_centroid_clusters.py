"""Vector clustering against plain whole-number arithmetic; all vectors are made up for the tests."""

import hashlib
import math

import numpy as np

from tabspark.llm.centroid_clusters import cluster_vectors, nearest_centroids

SCHEMA = "id long, vector array<double>, cluster string, key int"  # the last two clash with names used inside


def _expected(rows, dims, clusters, rounds):
    """Clusters by measuring every centroid."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    rank = lambda i: "~" if i is None else hashlib.sha256(f"1:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (rank(r[0]), r[1]))[:clusters]]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((squared(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, c) in zip(kept, found) if c == n]
            centroids[n] = [sum(x) // len(mine) for x in zip(*mine)] if mine else centroids[n]
    found = assign()
    spread = [sum(d for d, c in found if c == n) for n in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, spread[c], sum(spread), digest[c]) for (i, _), (d, c) in zip(kept, found)), key=str)


def _rows(df, dims, clusters, rounds):
    return sorted(map(tuple, cluster_vectors(df, "id", "vector", dims, clusters, rounds).collect()), key=str)


def test_search_equals_measuring_all():
    rng = np.random.default_rng(1)
    points, centroids = rng.integers(-9, 10, (3000, 6)), rng.integers(-9, 10, (40, 6))
    centroids[7] = centroids[3]  # a tie
    distance = np.square(points[:, None] - centroids[None]).sum(axis=2)
    number, best = nearest_centroids(points, centroids)
    assert (number == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    vectors = [*rng.normal(size=(300, 8)).tolist(), *[[0.5] * 8] * 150]  # a third of the rows is equal
    odd = [None, [], [1.0] * 7, [1.0] * 7 + [None], [1.0] * 7 + [math.nan], [math.inf] * 8, [1e4, -1e4] * 4]
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors + odd)] + [(3, vectors[3], "x", 1), (3, vectors[9], "x", 1), (None, vectors[5], None, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert _rows(df, 8, 12, 3) == _expected(rows, 8, 12, 3)


def test_few_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0], None, None), (2, [1.0, 2.0], None, None)]
    assert _rows(spark.createDataFrame(rows, SCHEMA), 2, 16, 3) == _expected(rows, 2, 16, 3)
    assert _rows(spark.createDataFrame([], SCHEMA), 2, 16, 3) == []
    huge = cluster_vectors(spark.createDataFrame([(1, [1e300, -1e300], None, None), (2, [0.0, 0.0], None, None)], SCHEMA), "id", "vector", 2, 1, 1)
    assert huge.count() == 2
