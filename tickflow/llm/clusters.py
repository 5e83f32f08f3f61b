"""Groups embedding vectors around centroids, in whole numbers throughout.

The plane halfway between two centroids splits the space into the points
nearer to either. Each vector runs a tournament: its best centroid so far
meets the next one, and the sign of one linear form tells which stays. Normals
and offsets of all planes are computed once a round, so k centroids take k - 1
such tests for a vector, and only the winner's distance is computed. Whole
numbers make every result exact, whatever the order of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.storage import stored, table

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
#: Steps between two whole numbers of a component.
SCALE = 1024
SEED = 3


class Bisectors:
    """The planes between every two of the given centroids."""

    def __init__(self, centroids: np.ndarray) -> None:
        squares = (centroids**2).sum(axis=1)
        self.centroids = centroids
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.offsets = squares[None] - squares[:, None]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's nearest centroid, the smaller one where two are as near."""
        best = np.zeros(len(points), np.int32)
        for rival in range(1, len(self.centroids)):
            for holder in range(rival):
                rows = np.flatnonzero(best == holder)
                side = points[rows] @ self.normals[holder, rival] - self.offsets[holder, rival]
                best[rows[side > 0]] = rival
        return best


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and point, the components times ``scale`` rounded down, of every usable vector.

    A vector is usable if it has ``dimensions`` components, all of them finite.
    """
    # Squared distances of smaller components fit a long.
    limit = math.isqrt(2**60 // dimensions)
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    points = vectors.where(F.col("embedding").isNotNull()).where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point")
    )
    inside = F.forall("point", lambda x: x.between(-limit, limit))
    return points.select("vec_id", F.when(inside, F.col("point")).otherwise(F.raise_error(F.lit("vector components are too large for exact distances"))).alias("point"))


def _points(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def cluster_totals(points: DataFrame, planes: Bisectors) -> np.ndarray:
    """For each centroid the sum of the points nearest to it, followed by their number."""
    k, dimensions = planes.centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, dimensions + 1), np.int64)
        for batch in batches:
            own = _points(batch, dimensions)
            best = planes.nearest(own)
            for i in range(k):
                mine = own[best == i]
                totals[i, :-1] += mine.sum(axis=0)
                totals[i, -1] += len(mine)
        yield pa.record_batch([pa.array(range(totals.size), pa.int32()), pa.array(totals.ravel())], ["slot", "total"])

    added = points.select("point").mapInArrow(add, "slot int, total long").groupBy("slot").agg(F.sum("total").alias("total"))
    totals = np.zeros(k * (dimensions + 1), np.int64)
    for slot, total in added.collect():  # k * (dimensions + 1) rows at most
        totals[slot] = total
    return totals.reshape(k, dimensions + 1)


def assigned(points: DataFrame, planes: Bisectors) -> DataFrame:
    """vec_id, the number of the nearest centroid and the squared distance to it."""
    dimensions = planes.centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _points(batch, dimensions)
            best = planes.nearest(own)
            distance = ((own - planes.centroids[best]) ** 2).sum(axis=1)
            yield pa.record_batch([batch.column("vec_id"), pa.array(best), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return points.mapInArrow(assign, f"vec_id {points.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED) -> DataFrame:
    """The cluster of every usable vector after ``rounds`` rounds of moving centroids to their means.

    ``vectors`` has vec_id and embedding; other columns are ignored. Vectors
    of another length or with null or non-finite components are left out; one
    with components of 10**5 or more stops the job with an error. Centroids
    start as the vectors that come first by a seeded hash of their vec_id
    (fewer vectors: fewer centroids). A centroid without vectors stays where
    it is. Returns one row for each usable row, repeated ones included:
    vec_id, cluster, distance (squared), cluster_inertia and inertia (the sum
    of distances in the cluster and in all), and centroid, the cluster's
    final one. An empty table gives an empty result.
    """
    points = stored(whole_vectors(vectors, dimensions), "whole-vectors")
    by_hash = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id")), 256)
    first = points.orderBy(by_hash, "point").limit(clusters).collect()
    planes = Bisectors(np.array([r.point for r in first], np.int64).reshape(-1, dimensions))
    for _ in range(rounds if first else 0):
        totals = cluster_totals(points, planes)
        filled = totals[:, -1:] > 0
        planes = Bisectors(np.where(filled, totals[:, :-1] // np.maximum(totals[:, -1:], 1), planes.centroids))

    found = stored(assigned(points, planes), "vector-clusters")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # a row for each cluster
    inertia = sum(r.cluster_inertia for r in sums)
    facts = [(r.cluster, r.cluster_inertia, inertia, planes.centroids[r.cluster].tolist()) for r in sums]
    facts = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Eight clusters of the embeddings, each with a digest of its centroid."""
    found = cluster_vectors(table(spark, base, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
