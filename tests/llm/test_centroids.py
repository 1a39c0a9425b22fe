"""Clustering against brute force with Python integers on made-up vectors."""

import hashlib
import math
import random

from clickstar.llm.centroids import cluster_vectors, nearest

import numpy as np


def brute_force(vectors, clusters, rounds):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors]
    centroids = [v for _, v in sorted(whole, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]
    best = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = [[v for _, v in whole if best(v)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, centroids)]
    return sorted((i, best(v)[1], best(v)[0]) for i, v in whole), centroids


def test_equals_brute_force(spark):
    rng = random.Random(5)
    good = [(i, [rng.gauss(i % 6, 0.4) for _ in range(4)]) for i in range(300)] + [(i, [0.5, -0.5, 0.0, 1e6]) for i in range(300, 330)]
    odd = [(400, None), (401, [1.0, 2.0]), (402, [1.0, None, 0.0, 0.0]), (403, [float("nan")] * 4), (404, [float("inf"), 0.0, 0.0, 0.0]), (405, [])]
    rows = spark.createDataFrame([(i, v, 1, 2) for i, v in good + odd], "vec_id long, embedding array<double>, cluster int, whole int").repartition(4)
    found, centroids = cluster_vectors(rows, dimensions=4, clusters=9, rounds=4)
    expected, places = brute_force([(i, [min(x, (1 << 27) / 256) for x in v]) for i, v in good], 9, 4)
    assert sorted(map(tuple, found.collect())) == expected and centroids.tolist() == places


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<float>")
    found, centroids = cluster_vectors(rows, dimensions=2)
    assert len(centroids) == 3 and sorted((r.vec_id or 0, r.distance) for r in found.collect()) == [(0, 0), (1, 0), (1, 0)]
    found, centroids = cluster_vectors(rows.where("false"), dimensions=2)
    assert found.count() == 0 and len(centroids) == 0


def test_equally_near_vectors_take_the_first_centroid():
    best, distance = nearest(np.array([[0], [5]]), np.array([[2], [-2], [8]]))
    assert best.tolist() == [0, 0] and distance.tolist() == [4, 9]
