"""Clustering of vectors around centroids, in whole numbers, so that every run gives the same clusters.

The nearest centroid is searched without measuring them all.  Centroids are
sorted by the mean of their components, and a vector looks at them outward from
its own mean.  With d components, means m and deviations v (the length of a
vector less its mean), the squared distance of x and c is at least

    d * (m_x - m_c) ** 2 + (v_x - v_c) ** 2.

The first term alone grows outward and ends the search; both together skip a
single centroid.  The rest are measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.workers import frees_memory
from tabspark.session import ship_package

LARGEST = 1 << 27  # squared distances of up to 64 such components fit 64 bits
SLACK = 1e-9  # the bounds are taken in floating point: by so much they must exceed the best distance
COUNT, DISTANCE = -1, -2  # places of these sums beside those of the components


def whole_vectors(column: pa.Array, dims: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows holding ``dims`` finite components, and those as floor(scale * x), kept within +-LARGEST."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dims), False).to_numpy(zero_copy_only=False))
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = flat.reshape(len(rows), dims)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], np.clip(np.floor(scale * values[finite]), -LARGEST, LARGEST).astype(np.int64)


def _deviation(points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - points.mean(axis=1, keepdims=True)).sum(axis=1))


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each point (ties: the smaller) and the squared distance to it."""
    dims = points.shape[1]
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    sorted_centroids = centroids[order]
    sums, deviations = sorted_centroids.sum(axis=1), _deviation(sorted_centroids)
    # a sentinel at either end, farther than any point
    edges = np.concatenate([[-np.inf], sums, [np.inf]])
    total, deviation = points.sum(axis=1), _deviation(points)
    size = np.square(points.astype(np.float64)).sum(axis=1) + np.square(sorted_centroids.astype(np.float64)).sum(axis=1).max()
    above = np.searchsorted(sums, total) + 1
    below = above - 1
    best = np.full(len(points), np.iinfo(np.int64).max)
    number = np.full(len(points), len(centroids))
    active = np.arange(len(points))
    while len(active):
        down, up = total[active] - edges[below[active]], edges[above[active]] - total[active]
        gap = np.minimum(down, up)
        limit = best[active] + SLACK * size[active]
        near = np.isfinite(gap) & (gap * gap / dims <= limit)
        active, gap, limit, lower = active[near], gap[near], limit[near], (down <= up)[near]
        place = np.where(lower, below[active], above[active]) - 1
        below[active[lower]] -= 1
        above[active[~lower]] += 1
        close = gap * gap / dims + np.square(deviation[active] - deviations[place]) <= limit
        rows, place = active[close], place[close]
        distance = np.square(points[rows] - sorted_centroids[place]).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (order[place] < number[rows]))
        rows = rows[better]
        best[rows], number[rows] = distance[better], order[place[better]]
    return number, best


def _first_centroids(vectors: DataFrame, dims: int, clusters: int, scale: float) -> np.ndarray:
    @frees_memory
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = whole_vectors(batch.column("vector"), dims, scale)
            rank = batch.column("rank").take(pa.array(rows))
            first = pc.select_k_unstable(rank, clusters, sort_keys=[("", "ascending")]) if len(rows) > clusters else pa.array(np.arange(len(rows)))
            # rows that share the last rank must all be compared
            if len(first) and len(first) < len(rows):
                first = pa.array(np.flatnonzero(pc.less_equal(rank, pc.max(rank.take(first))).to_numpy(zero_copy_only=False)))
            chosen = values[first.to_numpy()]
            yield pa.RecordBatch.from_arrays([rank.take(first), pa.array(list(chosen), pa.list_(pa.int64()))], ["rank", "vector"])

    rows = vectors.select("rank", "vector").mapInArrow(smallest, "rank string, vector array<long>").orderBy("rank", "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], np.int64).reshape(len(rows), dims)


def _sums(vectors: DataFrame, centroids: np.ndarray, scale: float) -> dict[tuple[int, int], int]:
    """Per cluster: components, rows and squared distances summed over its vectors, as {(cluster, place): sum}."""
    clusters, dims = centroids.shape

    @frees_memory
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            _, points = whole_vectors(batch.column("vector"), dims, scale)
            number, distance = nearest_centroids(points, centroids)
            for c in np.unique(number).tolist():
                mine = number == c
                total[c] = total.get(c, 0) + np.concatenate([points[mine].sum(axis=0), [distance[mine].sum(), mine.sum()]])
        if total:
            place = [*range(dims), DISTANCE, COUNT]
            columns = [np.repeat(list(total), dims + 2), np.tile(place, len(total)), np.concatenate(list(total.values()))]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.int32(), pa.int64()))], ["cluster", "place", "value"])

    parts = vectors.select("vector").mapInArrow(add, "cluster int, place int, value long")
    # clusters * (dims + 2) rows, whatever the number of vectors
    return {(r["cluster"], r["place"]): int(r["value"]) for r in parts.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()}


def cluster_vectors(df: DataFrame, key: str, vector: str, dims: int = 64, clusters: int = 16, rounds: int = 3, scale: float = 64.0, seed: int = 1) -> DataFrame:
    """Cluster the rows of ``df`` by a column of float arrays.

    Components become floor(scale * x).  Rows whose array is null, has another
    length than ``dims`` or holds a null or a value that isn't finite are left
    out; larger values than 2 ** 27 count as that.  The first centroids are the
    vectors whose keys have the least SHA-256 of ``seed:key`` (equal keys: the
    least vector; null keys last); fewer vectors give fewer clusters.  A round
    assigns each vector to its nearest centroid (ties: the smaller number) and
    moves each centroid that has vectors to their mean, rounded down.

    Gives for each vector its key, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all; null beyond 64 bits) and ``centroid_sha256``.  Repeated rows stay.
    """
    ship_package(df.sparkSession)
    rank = F.coalesce(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256), F.lit("~"))
    vectors = df.select(F.col(key).alias("key"), rank.alias("rank"), F.col(vector).alias("vector"))
    centroids = _first_centroids(vectors, dims, clusters, scale)
    for _ in range(rounds if len(centroids) else 0):
        sums = _sums(vectors, centroids, scale)
        for c in {c for c, _ in sums}:
            centroids[c] = [sums[c, i] // sums[c, COUNT] for i in range(dims)]
    sums = _sums(vectors, centroids, scale) if len(centroids) else {}
    spread = {c: value for (c, place), value in sums.items() if place == DISTANCE}

    @frees_memory
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, points = whole_vectors(batch.column("vector"), dims, scale)
            if len(rows):
                number, distance = nearest_centroids(points, centroids)
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows)), pa.array(number.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    fits = lambda n: n if n < 1 << 63 else None
    known = df.sparkSession.createDataFrame([(c, fits(n), fits(sum(spread.values())), digest[c]) for c, n in sorted(spread.items())],
                                            "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    made = vectors.select("key", "vector").mapInArrow(assign, f"key {df.schema[key].dataType.simpleString()}, cluster int, distance long")
    return made.join(F.broadcast(known), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings around 16 centroids in three rounds."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
