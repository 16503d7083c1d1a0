import numpy as np
from pyspark.sql import functions as F

from touchdown.operators.graph import connected_components, weighted_pagerank


def _pagerank_numpy(edges, d=0.85, iters=3000):
    ids = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[ix[a], ix[b]] += x
    out = w.sum(1)
    r = np.ones(n) / n
    for _ in range(iters):
        flow = sum(r[i] * w[i] / out[i] for i in range(n) if out[i] > 0)
        r = (1 - d) / n + d * (flow + r[out == 0].sum() / n)
    return {v: r[ix[v]] for v in ids}


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 3, 1), (4, 1, 5), (2, 5, 2), (1, 2, 1)]
    df = spark.createDataFrame(edges, "src int, dst int, weight long")
    got = {r.node: r.rank for r in weighted_pagerank(df).collect()}
    want = _pagerank_numpy(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-12
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_pagerank_derives_its_edges_once(spark):
    derived = spark.sparkContext.accumulator(0)

    def counted(weight):
        derived.add(1)
        return weight

    edges = spark.createDataFrame([(1, 2, 3), (2, 3, 1), (3, 1, 2)], "src int, dst int, w long")
    weighted_pagerank(edges.withColumn("weight", F.udf(counted, "long")("w"))).collect()
    assert derived.value == 3


def test_components_match_union_find(spark):
    pairs = [(1, 2), (2, 3), (5, 6), (7, 7), (3, 1), (8, 9), (9, 10)]
    verts = sorted({x for p in pairs for x in p} | {11})
    parent = {v: v for v in verts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {v: min(u for u in verts if find(u) == find(v)) for v in verts}
    vdf = spark.createDataFrame([(v,) for v in verts], "vid int")
    edf = spark.createDataFrame(pairs, "a int, b int")
    got = {r.vid: r.component for r in connected_components(vdf, edf).collect()}
    assert got == want


def test_components_of_a_long_chain_are_whole(spark):
    vertices = spark.range(1500).selectExpr("(id * 7) % 1500 AS vid")
    edges = spark.range(1499).selectExpr("(id * 7) % 1500 AS a", "((id + 1) * 7) % 1500 AS b")
    labels = connected_components(vertices, edges)
    assert [tuple(r) for r in labels.groupBy("component").count().collect()] == [(0, 1500)]
