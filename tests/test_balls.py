"""Counts and DBSCAN over blocks of points in many dimensions, against plain comparisons of all pairs."""

import numpy as np
import pytest

from loglode.operators import balls
from loglode.plans import model_queries, point_queries
from tests.test_dense_points import DISTANCES, plain_dbscan


def clouds(seed, dim=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (5, dim))
    x = np.concatenate([c + rng.normal(0, s, (60, dim)) for c, s in zip(centres, (.05, .1, .2, .3, .4))])
    return np.concatenate([x, x[:4], rng.normal(0, 9, (6, dim))])


def table(spark, x):
    return spark.createDataFrame([(i * 3, [float(v) for v in p], 1 + i % 3) for i, p in enumerate(x)],
                                 "id long, features array<double>, weight long")


@pytest.mark.parametrize("strict", [False, True])
def test_counts_equal_all_pairs(spark, monkeypatch, strict):
    monkeypatch.setattr(balls, "BLOCK", 16)
    monkeypatch.setattr(balls, "PIVOTS", 7)
    x = np.round(clouds(1), 2)
    radii = (0.5, 1.5, float(np.sqrt(((x[0] - x[100]) ** 2).sum())), 60.0)        # one radius that a pair meets exactly
    radii = tuple(sorted(radii))
    points = balls.in_blocks(table(spark, x))
    got = {r.id: r.within for r in balls.counts_within(points, radii, strict).collect()}
    far = np.sqrt(((x[:, None] - x) ** 2).sum(2))
    weight = 1 + np.arange(len(x)) % 3
    for i in range(len(x)):
        assert got[i * 3] == [int(weight[far[i] < r if strict else far[i] <= r].sum()) for r in radii]


def test_dbscan_roles_and_clusters_equal_plain_code(spark, monkeypatch):
    monkeypatch.setattr(balls, "BLOCK", 25)
    monkeypatch.setattr(balls, "PIVOTS", 6)
    x = clouds(2)
    points = table(spark, x).selectExpr("id", "features", "1L as weight")
    rows = balls.dbscan_roles(points, (0.4, 0.8, 1.3), 4).collect()
    for eps in (0.4, 0.8, 1.3):
        want = plain_dbscan(x.tolist(), eps, 4, DISTANCES["euclidean"])
        got = {r.id // 3: r for r in rows if r.eps == eps}
        assert {i: (r.n_neighbors, r.role) for i, r in got.items()} \
            == {i: (n, "core" if core else "border" if label else "noise") for i, (n, core, label) in want.items()}
        pairs = {(got[i].component, label) for i, (_, core, label) in want.items() if core}
        assert len(pairs) == len({c for c, _ in pairs}) == len({label for _, label in pairs})


def test_vector_neighbors_hold_their_laws_and_equal_all_pairs(spark, data_root):
    rows = model_queries.tfidf_vector_neighbors(spark, f"{data_root}/sf0.001").collect()
    vectors = model_queries._distinct(spark, f"{data_root}/sf0.001")[1].select("vec_id", "tfidf", "n_lines").collect()
    x, n = np.array([v.tfidf for v in vectors]), np.array([v.n_lines for v in vectors])
    square = ((x[:, None] - x) ** 2).sum(2)
    want = {v.vec_id: (v.n_lines, *(int(n[square[i] < t].sum()) for t in (1, 5, 20))) for i, v in enumerate(vectors)}
    assert {r.vec_id: tuple(r[1:]) for r in rows} == want


def test_embedding_sweep_equals_plain_code(spark, data_root):
    folder = f"{data_root}/sf0.001"
    x = [r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    rows = {r.eps: tuple(r[1:]) for r in point_queries.dbscan_on_embeddings_sweep(spark, folder).collect()}
    far = np.sqrt(((np.array(x, float)[:, None] - np.array(x, float)) ** 2).sum(2))
    assert len(rows) == 5
    for eps, (clusters, core, border, noise) in rows.items():
        near = far <= eps
        cores = near.sum(1) >= 3
        linked, groups = cores.copy(), 0
        while linked.any():
            groups, front = groups + 1, np.arange(len(x)) == linked.argmax()
            while front.any():
                linked &= ~front
                front = near[front].any(0) & linked
        borders = int((~cores & (near & cores).any(1)).sum())
        assert (clusters, core, border, noise) == (groups, int(cores.sum()), borders, len(x) - int(cores.sum()) - borders)
