"""Exact k-means of integer vectors whose nearest centroids are found along sorted lists of neighbouring centroids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Centroids:
    """Some centroids and, for each, all of them by rising distance."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.apart = np.stack([((points - point) ** 2).sum(1) for point in points]) if len(points) else np.zeros((0, 0), np.int64)
        self.neighbours = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to each vector's nearest centroid; of equally near ones, the first.

        All vectors walk in step, each along the list of the nearest centroid it has seen. A nearer one found there
        continues with its own list. A centroid more than twice as far from the current one as the vector is cannot be
        nearer, nor can those after it; one exactly twice as far may be as near, so the walk ends only beyond it.
        """
        current = np.zeros(len(vectors), np.int64)
        distance = ((vectors - self.points[0]) ** 2).sum(1)
        place = np.zeros(len(vectors), np.int64)
        visited = np.zeros((len(vectors), len(self.points)), bool)
        visited[:, 0] = True
        walking = np.arange(len(vectors))
        while len(walking):
            found = self.neighbours[current[walking], place[walking]]
            within = self.apart[current[walking], found] <= 4 * distance[walking]
            walking, found = walking[within], found[within]
            place[walking] += 1
            new = ~visited[walking, found]
            tried, found = walking[new], found[new]
            visited[tried, found] = True
            away = ((vectors[tried] - self.points[found]) ** 2).sum(1)
            nearer = (away < distance[tried]) | ((away == distance[tried]) & (found < current[tried]))
            moved = tried[nearer]
            current[moved], distance[moved], place[moved] = found[nearer], away[nearer], 0
            walking = walking[place[walking] < len(self.points)]
        return current, distance


def whole_numbers(embeddings: pa.Array, scale: int, size: int) -> np.ndarray:
    """A column of vectors as a matrix of floor(scale * x)."""
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).astype(np.int64).reshape(-1, size)


def totals(vectors: DataFrame, points: np.ndarray, scale: int) -> dict[int, tuple[int, int, list[int]]]:
    """Per cluster, its number of vectors, their squared distances and their components, each summed exactly."""
    size = points.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(points)
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = whole_numbers(batch.column(0), scale, size)
            cluster, distance = centroids.nearest(whole)
            rows = [(c, (cluster == c).sum(), distance[cluster == c].sum(), *whole[cluster == c].sum(0)) for c in np.unique(cluster)]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    names = ["cluster", "n", "distance", *(f"x{i}" for i in range(size))]
    parts = vectors.select("embedding").mapInArrow(sums, ", ".join(f"{name} bigint" for name in names))
    rows = parts.groupBy("cluster").agg(*(F.sum(name) for name in names[1:])).collect()
    return {row[0]: (row[1], row[2], list(row[3:])) for row in rows}


def clustered(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, size: int = 64, seed: int = 1) -> DataFrame:
    """vec_id, cluster and squared distance of the vectors in `vectors` (vec_id, embedding), after `rounds` of k-means.

    Only vectors of `size` components take part, none of them null or infinite or NaN; each component x counts as the
    whole number floor(scale * x), so that all sums are exact and results don't depend on how the rows are spread.
    Squared distances must fit a long. The first centroids are the k vectors with the smallest SHA-256 of
    "seed:vec_id". Every round assigns all vectors and moves each centroid to the rounded-down mean of its own; a
    centroid without vectors stays. cluster_inertia and inertia add up the distances in the vector's cluster and in
    all, and centroid_sha256 names the final centroid.

    Only the k centroids and their sums reach Spark's driver. Repeated rows count each, and rows without a vec_id come
    last as first centroids; with fewer than k vectors there are fewer clusters; an empty table gives an empty one.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vectors = vectors.select("vec_id", "embedding").where((F.size("embedding") == size) & finite)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = vectors.orderBy(order, "embedding").limit(k).select("embedding").collect()
    points = np.floor(scale * np.array([row.embedding for row in first], np.float64)).astype(np.int64).reshape(-1, size)
    for _ in range(rounds):
        for cluster, (n, _, sums) in totals(vectors, points, scale).items():
            points[cluster] = [total // n for total in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(points)
        for batch in batches:
            if batch.num_rows:
                found = centroids.nearest(whole_numbers(batch.column(1), scale, size))
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found)], ["vec_id", "cluster", "distance"])

    last = totals(vectors, points, scale)
    inertia = sum(distance for _, distance, _ in last.values())
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in points.tolist()]
    rows = [(cluster, distance, inertia, digests[cluster]) for cluster, (_, distance, _) in last.items()]
    names = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    clusters = vectors.sparkSession.createDataFrame(rows, names)
    assigned = vectors.mapInArrow(assign, "vec_id bigint, cluster bigint, distance bigint").withColumn("cluster", F.col("cluster").cast("int"))
    found = assigned.join(F.broadcast(clusters), "cluster")  # one row per cluster
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
