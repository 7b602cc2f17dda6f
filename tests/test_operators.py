"""Histograms, indexing, labels, sinks, linear algebra and sketches."""

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglode.operators import features, histogram, labels, linalg, sketches
from loglode.operators.indexing import dense_index


# Log lines, hosts and addresses below are made up for the tests.


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 3, 4, 5, 5, 5, 5, 5, 4, 4, 3]], "v double")
    rows = histogram.equal_width(df, "v", 4).orderBy("bucket").collect()
    assert [(r["lower"], r["upper"]) for r in rows] == [(1, 2), (2, 3), (3, 4), (4, 5)]
    assert [r["count"] for r in rows] == [1, 1, 3, 8]


def test_histogram_constant_empty_and_nan(spark):
    rows = histogram.equal_width(spark.createDataFrame([(7.0,)] * 3, "v double"), "v").collect()
    assert [(r["bucket"], r["lower"], r["upper"], r["count"]) for r in rows] == [(0, 7.0, 7.0, 3)]
    with pytest.raises(ValueError):
        histogram.equal_width(spark.createDataFrame([], "v double"), "v")
    with pytest.raises(ValueError):
        histogram.equal_width(spark.createDataFrame([(1.0,), (float("nan"),)], "v double"), "v")


def test_dense_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 3).select((F.col("id") * 7 % 5000).alias("k")).repartition(13)
    got = sorted((r["k"], r["row_index"]) for r in dense_index(df, ["k"], "row_index", num_partitions=6).collect())
    assert [i for _, i in got] == list(range(len(got)))


def test_labels_examples(spark):
    rows = [(0, 1, "Jul 6 04:02:01 h a b a c"), (0, 2, "Jul 6 04:02:02 h a a c"),
            (1, 3, "Jul 6 04:02:01 h x y"), (1, 4, "Jul 6 04:02:01 h z"),
            (2, 5, "Jul 6 04:02:01 h eth0 q"), (2, 6, "Jul 6 04:02:01 h eth0 r"),
            (3, 7, "Jul 6 04:02:01 h 10.0.0.7 port x"), (3, 8, "Jul 6 04:02:01 h port 22 x")]
    df = spark.createDataFrame(rows, "cluster_id int, line_id long, line string")
    got = dict((r["cluster_id"], r["label"]) for r in labels.cluster_labels(df, []).collect())
    assert got == {0: "a_a_c", 1: "unidentified_group", 2: "", 3: "port_x"}


def test_fixture_lines_labels(spark):
    lines = ["Jul  6 04:02:01 10.0.0.1 sshd[101]: Failed password for root from 10.0.0.7 port 22",
             "Jul  6 04:02:05 10.0.0.2 sshd[102]: Failed password for admin from 10.0.0.8 port 22",
             "Jul  6 04:02:05 10.0.0.1 kernel: eth0 link is down, waiting for carrier",
             "Jul 16 23:59:59 10.0.0.3 kernel: eth1 link is down, waiting for carrier"]
    df = spark.createDataFrame([(c, i, lines[i]) for c, i in [(0, 0), (0, 1), (1, 2), (1, 3), (2, 0), (2, 2)]],
                               "cluster_id int, line_id long, line string")
    got = dict((r["cluster_id"], r["label"]) for r in labels.cluster_labels(df, []).collect())
    assert got == {0: "failed_password_for_from_port", 1: "kernel_link_is_down_waiting_for_carrier", 2: "for"}


def test_seeded_sample_is_reproducible(spark):
    df = spark.range(0, 2000).select((F.col("id") % 7).alias("cluster_id"), F.col("id").alias("line_id"))
    a = sorted(tuple(r) for r in labels.sample_per_cluster(df.repartition(3), seed=9).collect())
    b = sorted(tuple(r) for r in labels.sample_per_cluster(df.repartition(11).orderBy(F.rand(1)), seed=9).collect())
    assert a == b and len(a) == 35


def test_pseudo_inverse(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "row_id long, features array<double>")
    got = {r["row_id"]: r["pinv_t"] for r in linalg.pseudo_inverse_transpose(df, 2).collect()}
    assert np.allclose(got[0], [2 / 3, -1 / 3]) and np.allclose(got[1], [-1 / 3, 2 / 3])
    assert np.allclose(got[2], [1 / 3, 1 / 3])
    bad = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 4.0])], "row_id long, features array<double>")
    with pytest.raises(ValueError):
        linalg.pseudo_inverse_transpose(bad, 2).collect()


def test_idf_formula(spark):
    tf = spark.createDataFrame([(i, v) for i, v in enumerate([[1, 0], [2, 0], [1, 0], [0, 1]])],
                               "line_id long, tf array<bigint>")
    got = {r["bucket"]: r["idf"] for r in features.idf_table(tf, 2).collect()}
    assert abs(got[0] - 0.223144) < 1e-6 and abs(got[1] - 0.916291) < 1e-6


def test_vocabulary_ties_by_term(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "term string, count long")
    got = [(r["term"], r["term_id"]) for r in features.vocabulary(counts, 3).orderBy("term_id").collect()]
    assert got == [("c", 0), ("a", 1), ("b", 2)]
    everything = [(r["term"], r["term_id"]) for r in features.vocabulary(counts, -1).orderBy("term_id").collect()]
    assert everything == [("c", 0), ("a", 1), ("b", 2), ("d", 3)]


def test_heavy_terms_bounds(spark):
    rng = np.random.default_rng(4)
    words = [[f"w{int(x)}" for x in rng.zipf(1.3, size=50)] for _ in range(400)]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "line_id long, words array<string>").repartition(5)
    got = dict(sketches.heavy_terms(df, support=0.01, error=0.005).collect())
    flat = [w for ws in words for w in ws]
    total = len(flat)
    true = {w: flat.count(w) for w in set(flat)}
    for w, c in true.items():
        if c > 0.01 * total:
            assert w in got
        if c < 0.005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(true[w] - est) <= 0.005 * total


def test_density_boxes_laws(spark):
    from loglode.operators import boxes

    rng = np.random.default_rng(6)
    xy = np.vstack([rng.normal(0, 0.2, size=(600, 2)), rng.uniform(-5, 5, size=(200, 2)), [[5.0, 5.0], [-5.0, -5.0]]])
    pts = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(xy)],
                                "point_id long, features array<double>")
    leaves, assignment = boxes.density_boxes(pts, eps=0.05, max_points=100, levels=8)
    rows = leaves.collect()
    assert sum(r["n_points"] for r in rows) == len(xy)
    got = {r["point_id"]: r["box_id"] for r in assignment.collect()}
    assert len(got) == len(xy)
    by_id = {r["box_id"]: r for r in rows}
    lo, hi = xy.min(axis=0), xy.max(axis=0)
    area = sum((r["upper"][0] - r["lower"][0]) * (r["upper"][1] - r["lower"][1]) for r in rows)
    assert abs(area - (hi[0] - lo[0]) * (hi[1] - lo[1])) < 1e-6
    for pid, box in got.items():
        r = by_id[box]
        for d in range(2):
            assert r["lower"][d] - 1e-9 <= xy[pid][d] <= r["upper"][d] + 1e-9
    counts = {}
    for box in got.values():
        counts[box] = counts.get(box, 0) + 1
    assert all(counts.get(b, 0) == r["n_points"] for b, r in by_id.items())
    assert max(r["depth"] for r in rows) > 0
