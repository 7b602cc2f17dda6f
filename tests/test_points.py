"""Neighbour joins, DBSCAN and prediction against hand-worked cases and brute force."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglode.operators import neighbors
from loglode.sources import points as point_sources

FIXTURE = [(0, (0, 0)), (1, (-0.5, 0)), (2, (-0.5, 0.5)), (3, (-0.5, -0.5)), (4, (1, 0)), (5, (2, 0)),
           (6, (2.5, 0)), (7, (2.5, 0.5)), (8, (2.5, -0.5)), (9, (10, 10)), (10, (10.5, 10)), (11, (10, 10.5)),
           (12, (20, 20))]


def frame(spark, pts):
    return spark.createDataFrame([(i, [float(x) for x in p]) for i, p in pts], "point_id long, features array<double>")


def test_fixture_neighbor_counts_and_pairs(spark):
    pts = frame(spark, FIXTURE)
    counts = dict(neighbors.neighbor_counts(pts, 1.0, "euclidean", 2).collect())
    assert counts == {0: 5, 1: 4, 2: 4, 3: 4, 4: 3, 5: 5, 6: 4, 7: 4, 8: 4, 9: 3, 10: 3, 11: 3, 12: 1}
    pairs = neighbors.distance_pairs(pts.withColumnRenamed("point_id", "a"), pts.withColumnRenamed("point_id", "b"),
                                     1.0, "euclidean", 2, "a", "b", same_table=True)
    assert pairs.count() == 17


def test_fixture_nearest_neighbors(spark):
    pts = frame(spark, FIXTURE + [(13, (20, 20))])
    got = {r["point_id"]: (r["nn_distance"], r["nn_point_id"]) for r in neighbors.nearest_neighbors(pts, 2).collect()}
    assert got[0] == (0.5, 1) and got[4] == (1.0, 0)
    assert got[12] == (0.0, 13) and got[13] == (0.0, 12)
    assert math.isclose(got[9][0], 0.5) and got[9][1] == 10


def brute_pairs(xy, radius, measure):
    out = {}
    for i, j in itertools.combinations(range(len(xy)), 2):
        a, b = xy[i], xy[j]
        if measure == "euclidean":
            d = math.sqrt(sum((p - q) ** 2 for p, q in zip(a, b)))
        elif measure == "manhattan":
            d = sum(abs(p - q) for p, q in zip(a, b))
        elif measure == "chebyshev":
            d = max(abs(p - q) for p, q in zip(a, b))
        else:
            d = sum(0.0 if abs(p) + abs(q) == 0 else abs(p - q) / (abs(p) + abs(q)) for p, q in zip(a, b))
        if d <= radius:
            out[(i, j)] = d
    return out


@pytest.mark.parametrize("measure,radius", [("euclidean", 0.3), ("manhattan", 0.35), ("chebyshev", 0.2),
                                            ("canberra", 0.05)])
def test_grid_join_equals_brute_force(spark, measure, radius):
    rng = np.random.default_rng(3)
    xy = np.round(rng.normal(0, 1, size=(250, 2)), 2)
    xy[:10] = xy[10:20]            # repeated coordinates
    xy[20:25, 0] = 0.0             # zeros (Canberra's 0/0 term)
    pts = frame(spark, list(enumerate(xy.tolist())))
    a, b = pts.withColumnRenamed("point_id", "a"), pts.withColumnRenamed("point_id", "b")
    got = {(r["a"], r["b"]): r["distance"] for r in
           neighbors.distance_pairs(a, b, radius, measure, 2, "a", "b", same_table=True).collect()}
    want = brute_pairs(xy.tolist(), radius, measure)
    assert set(got) == set(want)
    counts = dict(neighbors.neighbor_counts(pts.repartition(7), radius, measure, 2).collect())
    for i in range(len(xy)):
        assert counts[i] == 1 + sum(1 for p in want if i in p)


def test_parse_points_csv(spark):
    rows = [(1, "1.5,2"), (2, " 2.4351 , -7.9867 "), (3, "1.234500e+01,0"), (4, "1,2,3"), (5, "x,y"),
            (6, None), (7, "NaN,1"), (8, ""), (9, "n/a,2"), (10, "1e999,1"), (1, "1.5,2")]
    df = spark.createDataFrame(rows, "point_id long, csv string")
    got = {r["point_id"]: (r["features"], r["reason"]) for r in point_sources.parse_point_csv(df).collect()}
    assert got[1] == ([1.5, 2.0], None) and got[2] == ([2.4351, -7.9867], None) and got[3] == ([12.345, 0.0], None)
    assert got[4][1] == "width" and got[5][1] == "number" and got[6][1] == "null"
    assert got[7][1] == "number" and got[8][1] == "width" and got[9][1] == "number" and got[10][1] == "number"
    assert len(got) == 10


def test_approximate_pairs_are_true_and_most(spark):
    rng = np.random.default_rng(11)
    xy = rng.uniform(0, 3, size=(600, 2))
    pts = frame(spark, list(enumerate(xy.tolist())))
    want = brute_pairs(xy.tolist(), 0.1, "euclidean")
    got = {(r["id_a"], r["id_b"]) for r in neighbors.approx_self_pairs(pts, 0.1, 2).collect()}
    assert got <= set(want)
    assert len(got) >= 0.95 * len(want)
    assert F is not None


def test_custom_measure_uses_the_grid(spark):
    from loglode.operators.neighbors import custom_measure

    def l3(a, b, dim):
        total = F.lit(0.0)
        for i in range(dim):
            total = total + F.pow(F.abs(a[i] - b[i]), 3)
        return F.pow(total, 1.0 / 3)

    rng = np.random.default_rng(8)
    xy = rng.uniform(0, 2, size=(200, 2))
    pts = frame(spark, list(enumerate(xy.tolist())))
    a, b = pts.withColumnRenamed("point_id", "a"), pts.withColumnRenamed("point_id", "b")
    got = {(r["a"], r["b"]) for r in neighbors.distance_pairs(a, b, 0.2, custom_measure("l3", l3), 2, "a", "b",
                                                                 same_table=True).collect()}
    want = {(i, j) for i, j in itertools.combinations(range(len(xy)), 2)
            if (np.abs(xy[i] - xy[j]) ** 3).sum() ** (1 / 3) <= 0.2}
    assert got == want


def test_coordinates_of_any_size_and_a_far_outlier(spark):
    """Coordinates beyond the range of a long, and one point far from a dense crowd (all made up)."""
    rng = np.random.default_rng(5)
    rows = [(i, [float(x), float(y)]) for i, (x, y) in enumerate(rng.normal(0, 1, (3000, 2)))]
    rows += [(3000, [1e6, 1e6]), (3001, [1e19, 0.0]), (3002, [1e19, 0.05]), (3003, [-1e300, 1.0])]
    pts = spark.createDataFrame(rows, "point_id bigint, features array<double>").repartition(4)
    xy = np.array([f for _, f in rows])
    with np.errstate(over="ignore"):
        dist = np.sqrt(((xy[:, None] - xy[None]) ** 2).sum(-1))
    counts = {r["point_id"]: r["n_neighbors"] for r in neighbors.neighbor_counts(pts, 0.1).collect()}
    assert counts == {i: int(n) for i, n in enumerate((dist <= 0.1).sum(1))}
    np.fill_diagonal(dist, np.inf)
    nearest = {r["point_id"]: r["nn_distance"] for r in neighbors.nearest_neighbors(pts.where("point_id < 3001")).collect()}
    assert nearest == pytest.approx({i: d for i, d in enumerate(dist[:3001, :3001].min(1))})
