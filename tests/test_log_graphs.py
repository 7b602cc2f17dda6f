"""Leader clustering, close-vector pairs and linkage groups of real lines against sequential code."""

import numpy as np

from loglode.plans import log_queries, model_queries


def _distinct(spark, folder):
    rows = log_queries.distinct_tfidf_vectors(spark, folder).collect()
    ids = np.array([r["vec_id"] for r in rows])
    order = np.argsort(ids)
    return ids[order], np.array([r["tfidf"] for r in rows])[order], np.array([r["n_lines"] for r in rows])[order]


def test_leader_pairs_and_linkage_on_lines(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ids, x, n = _distinct(spark, folder)
    sq = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    close = sq < 20.0

    # Sequential leader clustering over vectors in id order.
    cluster = -np.ones(len(ids), dtype=int)
    leaders, next_id = set(), 1
    for i in range(len(ids)):
        if cluster[i] >= 0:
            continue
        leaders.add(ids[i])
        take = (cluster < 0) & close[i]
        take[i] = True
        cluster[take] = next_id
        next_id += 1
    vec_cluster = dict(zip(ids.tolist(), cluster.tolist()))
    lines = model_queries.logs_tfidf_leader(spark, folder).collect()
    tf_of = {r["line_id"]: tuple(r["tf"]) for r in log_queries.hashing_tf(spark, folder).collect()}
    rep_of = {}
    for line_id in sorted(tf_of):
        rep_of.setdefault(tf_of[line_id], line_id)
    for r in lines:
        rep = rep_of[tf_of[r["line_id"]]]
        assert r["cluster_id"] == vec_cluster[rep]
        assert r["is_leader"] == (r["line_id"] in leaders)

    # Close pairs of distinct vectors.
    pairs = model_queries.sparse_distance_pairs(spark, folder).select("vec_a", "vec_b").collect()
    got = {(r[0], r[1]) for r in pairs}
    iu = np.triu_indices(len(ids), 1)
    want = {(int(ids[i]), int(ids[j])) for i, j in zip(*iu) if close[i, j]}
    assert got == want

    # Linkage groups: union-find over the same pairs.
    parent = {int(i): int(i) for i in ids}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in want:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {r["line_id"]: r["component_id"] for r in model_queries.tfidf_linkage_components(spark, folder).collect()}
    for line_id, comp in comps.items():
        assert comp == find(rep_of[tf_of[line_id]])
