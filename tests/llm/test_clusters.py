import hashlib
import math
import random

import numpy as np
import pytest

from tickflow.llm.clusters import Bisectors, cluster_vectors, vector_clusters


def by_hand(vectors, clusters=8, rounds=10, dimensions=64):
    """Compares every vector with every centroid, in Python's whole numbers."""
    points = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in vectors
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in first[:clusters]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        held = [[] for _ in centroids]
        for _, point in points:
            held[nearest(point)[1]].append(point)
        centroids = [[sum(x) // len(own) for x in zip(*own)] if own else c for own, c in zip(held, centroids)]
    found = [(i, *nearest(point)[::-1]) for i, point in points]
    inertia = {c: sum(d for _, own, d in found if own == c) for _, c, _ in found}
    return sorted((i, c, d, inertia[c], sum(inertia.values()), centroids[c]) for i, c, d in found)


def test_equals_comparing_all_centroids(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.choice([-0.5, 0.1, 0.7]) + rng.gauss(0, 0.2) for _ in range(4)]) for i in range(300)]
    vectors += [(400 + i, [0.25, 0.25, 0.25, 0.25]) for i in range(150)]  # one vector many times
    vectors += [(7, [1.0, 1.0, 1.0, 1.0]), (7, [1.0, 1.0, 1.0, 1.0])]
    vectors += [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 1.0, 1.0]), (904, [math.nan, 1.0, 1.0, 1.0]), (905, [math.inf, 1.0, 1.0, 1.0])]
    frame = spark.createDataFrame([(*v, 0, "x") for v in vectors], "vec_id long, embedding array<double>, cluster int, point string")
    found = cluster_vectors(frame.repartition(5), dimensions=4)
    assert sorted(map(tuple, found.collect())) == by_hand(vectors, dimensions=4)


def test_stored_embeddings(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected = [(*r[:5], hashlib.sha256(",".join(map(str, r[5])).encode()).hexdigest()) for r in by_hand([tuple(r) for r in rows])]
    assert sorted(map(tuple, vector_clusters(spark, small).collect())) == expected


def test_tied_centroids_and_few_vectors(spark):
    planes = Bisectors(np.array([[0, 0], [4, 0], [0, 0], [2, 2]]))
    assert planes.nearest(np.array([[2, 0], [0, 0], [4, 0], [2, 1], [3, 9]])).tolist() == [0, 0, 1, 3, 3]
    one = spark.createDataFrame([(None, [0.5, -0.0001])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in cluster_vectors(one, dimensions=2).collect()] == [(None, 0, 0, 0, 0, [512, -1])]
    assert cluster_vectors(one.limit(0), dimensions=2).collect() == []


def test_components_too_large_for_exact_distances(spark):
    frame = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(frame).collect()
