"""Cluster vectors around centroids in exact integers.

Vectors become integers on a grid. Which of two centroids is nearer is the sign of one linear form, so every pair of
centroids gets its bisector, a normal and a threshold, before any vector is read. A vector's nearest centroid comes out
of a tournament: the leader meets each further centroid once, and one sign decides who stays. Only the winner's distance
is worked out. Each round sums the vectors of every cluster in the tasks; the driver holds the centroids alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import batch, staged

#: Components below this size keep products and sums exact in doubles, and those below MOST in 64-bit integers.
EXACT_DOUBLE, MOST = 1 << 21, 1 << 26


class Bisectors:
    """The bisector of each centroid pair i < j: ``x @ normal - threshold`` is negative where j is nearer than i."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.int64)
        self.normals = 2 * (self.centroids[:, None] - self.centroids[None])
        squares = (self.centroids ** 2).sum(axis=1)
        self.thresholds = squares[:, None] - squares[None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid (ties: the smaller number) and its squared distance."""
        peak = max(abs(a).max(initial=0) for a in (vectors, self.centroids))
        if peak >= MOST:
            raise ValueError(f"a scaled component of {peak} is too large for exact distances")
        kind = np.float64 if peak < EXACT_DOUBLE else np.int64
        rows, normals = vectors.astype(kind), self.normals.astype(kind)
        winner = np.zeros(len(rows), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", rows, normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side < 0] = rival
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def _usable(vector: Column, size: int) -> Column:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) == size) & ~F.exists(vector, bad), F.lit(False))


def _grid(column: pa.Array, size: int, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).astype(np.int64).reshape(-1, size)


def fit_centroids(vectors: DataFrame, *, size: int, k: int = 16, rounds: int = 3, scale: int = 64,
                  seed: int = 1) -> np.ndarray:
    """Centroids of the columns id and vector, whose vectors all have ``size`` finite components.

    The first ones are the ``k`` vectors whose ids have the smallest sha256 with the seed. Every round moves each
    centroid to the floor of its vectors' mean; one without vectors stays.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = vectors.select(draw.alias("draw"), "vector").orderBy("draw", "vector").limit(k).toArrow()
    centroids = _grid(first["vector"].combine_chunks(), size, scale) if len(first) else np.empty((0, size), np.int64)

    def totals(bisectors: Bisectors) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # One row of sums for each cluster, with the number of its vectors behind them.
            sums = np.zeros((len(bisectors.centroids), size + 1), np.int64)
            for rows in batches:
                points = _grid(rows.column(0), size, scale)
                winner = bisectors.nearest(points)[0]
                order = np.argsort(winner, kind="stable")
                filled, firsts = np.unique(winner[order], return_index=True)
                counted = np.hstack([points, np.ones((len(points), 1), np.int64)])
                if len(filled):
                    sums[filled] += np.add.reduceat(counted[order], firsts)
            held = np.flatnonzero(sums)
            yield batch(["cell", "total"], [held, sums.ravel()[held]])
        return run

    for _ in range(rounds if len(centroids) else 0):
        summed = vectors.select("vector").mapInArrow(totals(Bisectors(centroids)), "cell long, total long")
        sums = np.zeros((len(centroids), size + 1), np.int64)
        for cell, total in summed.groupBy("cell").agg(F.sum("total")).collect():
            sums.ravel()[cell] = total
        filled = sums[:, -1] > 0
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]
    return centroids


def cluster_vectors(table: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64,
                    k: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Each usable vector's id, cluster and squared distance to the centroid, and the centroids themselves.

    Vectors of another size and those with a null or non-finite component are left out, null vectors too. Components
    are floor(scale * x). Repeated rows each count; null ids count as empty text. Fewer than ``k`` vectors give as many
    clusters as there are vectors, none an empty result. Further columns of the table play no part.
    """
    vector = F.col(vector_column)
    vectors = table.where(_usable(vector, size)).select(F.col(id_column).alias("id"), vector.alias("vector"))
    centroids = fit_centroids(vectors, size=size, k=k, rounds=rounds, scale=scale, seed=seed)
    bisectors = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            cluster, distance = bisectors.nearest(_grid(rows.column(1), size, scale))
            yield batch(["id", "cluster", "distance"], [rows.column(0), cluster.astype(np.int32), distance])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, tables_root: str) -> DataFrame:
    """Sixteen clusters of the 64-component embeddings: each vector's cluster and distance, with the sums of distances."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{tables_root}/embeddings.parquet"))
    assigned = staged(assigned, "clusters")
    inertia = [0] * len(centroids)
    for cluster, total in assigned.groupBy("cluster").agg(F.sum("distance")).collect():
        inertia[cluster] = total
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return assigned.select(F.col("id").alias("vec_id"), "cluster", "distance",
                           of_cluster(inertia, "bigint").alias("cluster_inertia"),
                           F.lit(sum(inertia)).cast("long").alias("inertia"),
                           of_cluster(names, "string").alias("centroid_sha256"))
