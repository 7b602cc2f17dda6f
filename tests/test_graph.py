"""Connected components and leader clustering against plain sequential code."""

import numpy as np

from loglode.operators import graph


def union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: min(j for j in range(n) if find(j) == find(i)) for i in range(n)}


def test_components_match_union_find(spark):
    rng = np.random.default_rng(1)
    n = 300
    edges = [(int(a), int(b)) for a, b in rng.integers(0, n, size=(260, 2)) if a != b]
    edges += [(i, i + 1) for i in range(200, 240)]          # a long chain
    df = spark.createDataFrame(edges, "src long, dst long")
    got = dict(graph.connected_components(df).collect())
    want = union_find(n, edges)
    for node, comp in got.items():
        assert comp == want[node]
    assert set(got) == {x for e in edges for x in e}


def sequential_leaders(values, threshold):
    cluster, next_id = {}, 1
    for i in sorted(values):
        if i in cluster:
            continue
        cluster[i] = next_id
        for j in sorted(values):
            if j not in cluster and sum((a - b) ** 2 for a, b in zip(values[i], values[j])) < threshold:
                cluster[j] = next_id
        next_id += 1
    return cluster


def test_components_of_small_random_graphs(spark):
    known = [(0, 3), (4, 3), (2, 5), (2, 4), (1, 5), (4, 0), (4, 2)]       # needs more rounds than its size suggests
    rng = np.random.default_rng(4)
    graphs = [known] + [[(int(a), int(b)) for a, b in rng.integers(0, 8, size=(9, 2)) if a != b] for _ in range(300)]
    # All graphs at once, each on node ids of its own.
    edges = [(100 * k + a, 100 * k + b) for k, g in enumerate(graphs) for a, b in g]
    rows = graph.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    want = {100 * k + n: 100 * k + union_find(8, g)[n] for k, g in enumerate(graphs) for n in {x for e in g for x in e}}
    assert len(rows) == len(want) and dict(rows) == want
