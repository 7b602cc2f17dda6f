"""Neighbour counts and DBSCAN where points are dense, far out or on the edge of the radius."""

import math
import random
import time
from collections import Counter

import numpy as np
import pytest

from loglode.operators import neighbors

DISTANCES = {
    "euclidean": lambda a, b: math.sqrt(sum((x - y) ** 2 for x, y in zip(a, b))),
    "manhattan": lambda a, b: sum(abs(x - y) for x, y in zip(a, b)),
    "chebyshev": lambda a, b: max(abs(x - y) for x, y in zip(a, b)),
}


def table(spark, points):
    return spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "point_id long, features array<double>")


def plain_dbscan(points, eps, min_pts, distance):
    near = [[j for j, q in enumerate(points) if distance(p, q) <= eps] for p in points]
    core = [len(n) >= min_pts for n in near]
    label, current = [0] * len(points), 0
    for i in range(len(points)):
        if core[i] and not label[i]:
            current += 1
            label[i], stack = current, [i]
            while stack:
                for j in near[stack.pop()]:
                    if core[j] and not label[j]:
                        label[j] = current
                        stack.append(j)
    for i in range(len(points)):
        if not core[i]:
            label[i] = min((label[j] for j in near[i] if core[j]), default=0)
    return {i: (len(near[i]), core[i], label[i]) for i in range(len(points))}


def crowds(dim, seed):
    rng = random.Random(seed)
    points = [[c + rng.gauss(0, s) for _ in range(dim)] for c, s, n in ((0, .05, 150), (3, .4, 120), (4.2, .3, 60)) for _ in range(n)]
    points += [[rng.uniform(-2, 8) for _ in range(dim)] for _ in range(40)] + [[x / 2] + [0.0] * (dim - 1) for x in range(-9, 9)]
    return points + points[:5]


def test_many_points_on_the_edge_of_the_radius(spark):
    rng = random.Random(2)
    points = np.array([(rng.random() * 8, rng.random() * 8) for _ in range(100_000)])
    pts = table(spark, points.tolist()).persist()
    pts.count()
    start = time.time()
    counts = {r.point_id: r.n_neighbors for r in neighbors.neighbor_counts(pts, 1.0).collect()}
    assert time.time() - start < 60         # 700 million pairs lie in neighbouring cells
    for i in range(0, 100_000, 10_000):
        assert counts[i] == (np.sqrt(((points - points[i]) ** 2).sum(axis=1)) <= 1.0).sum()


def test_twenty_thousand_points_within_a_relative_radius(spark):
    """Canberra distances around the origin, and a crowd of which every point is near every other."""
    rng = random.Random(3)
    some = [(0, 0), (0, 1), (0, 1.01), (-5, 1), (5, 1), (1e300, -1e-300), (1.001e300, -1e-300), (99, 101), (101, 99)] \
        + [(rng.choice((-1, 1)) * math.exp(rng.gauss(0, .05)), rng.gauss(3, .1)) for _ in range(300)]
    near = [sum(sum(abs(x - y) / (abs(x) + abs(y)) if x or y else 0 for x, y in zip(p, q)) <= .02 for q in some) for p in some]
    assert {r.point_id: r.n_neighbors for r in neighbors.neighbor_counts(table(spark, some), .02, "canberra").collect()} == dict(enumerate(near))
    crowd = table(spark, [(100 + rng.random(), -100 - rng.random()) for _ in range(20_000)]).persist()
    crowd.count()
    start = time.time()
    assert Counter(r.n_neighbors for r in neighbors.neighbor_counts(crowd, .02, "canberra").collect()) == {20_000: 20_000}
    assert time.time() - start < 60         # the list of pairs would hold 200 million


def test_points_that_agree_in_the_first_dimensions_do_not_meet(spark):
    pts = table(spark, [(0, 0, 0, i // 200, i % 200) for i in range(40_000)]).persist()
    pts.count()
    start = time.time()
    assert Counter(r.n_neighbors for r in neighbors.neighbor_counts(pts, 0.1, "euclidean", 5).collect()) == {1: 40_000}
    assert time.time() - start < 60         # the first three dimensions leave 800 million pairs
