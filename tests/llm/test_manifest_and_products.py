"""The Merkle manifest, the search for highest products and hard negatives, each against a plain version."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchdown.llm import hard_negatives, merkle, voronoi_join

DOCS = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree string"
VECTORS = "vec_id long, embedding array<double>, label int, score string, cell string"


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _tree(level):
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([_h("".join(levels[-1][k : k + 3])) for k in range(0, len(levels[-1]), 3)])
    return levels


def _fold(levels, nth, digest):
    siblings = ""
    for level in levels[:-1]:
        run = level[nth // 3 * 3 : nth // 3 * 3 + 3]
        siblings += "".join(run[: nth % 3] + run[nth % 3 + 1 :])
        run[nth % 3] = digest
        digest, nth = _h("".join(run)), nth // 3
    return siblings, digest


def _expected(before, after):
    """doc_id, leaf, subroot, root, proof, folded root and verdict of every row of ``before``."""
    sources = sorted({r[1] for r in before}, key=lambda s: (s is not None, (s or "").encode()))
    order = {s: sorted((r for r in before if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))) for s in sources}
    trees = {s: _tree([_leaf(r) for r in order[s]]) for s in sources}
    top = _tree([trees[s][-1][0] for s in sources])
    rows = []
    for k, s in enumerate(sources):
        for nth, r in enumerate(order[s]):
            below, subroot = _fold(trees[s], nth, _leaf(after.get(r[0], r)))
            above, root = _fold(top, k, subroot)
            rows.append((r[0], _leaf(r), trees[s][-1][0], top[-1][0], _h(below + above), root, root == top[-1][0]))
    return rows


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_equals_plain_trees(spark, height):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "é", "B"]), "en", i, f"line\n{i}", "x", None) for i in range(60)]
    rows += [(60, None, None, None, None, None, "x"), (61, "lone", "de", 0, "", None, None), (None, "a", "en", 1, "no id", None, None)]
    changed = {i: (i, *rows[i][1:4], rows[i][4].replace("\n", ""), None, None) for i in range(0, 60, 7)}
    now = [changed.get(r[0], r) for r in rows]
    manifest = merkle.build_manifest(spark.createDataFrame(rows, DOCS).repartition(5), height)
    got = merkle.verify(manifest, spark.createDataFrame(now, DOCS)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _expected(rows, changed)))
    assert {r.doc_id for r in got if not r.verified} == set(changed)


def test_manifest_of_repeated_missing_and_no_rows(spark):
    rows = [(1, "a", "en", 1, "same", None, None)] * 4 + [(2, "a", "en", 1, "gone", None, None)]
    manifest = merkle.build_manifest(spark.createDataFrame(rows, DOCS))
    got = merkle.verify(manifest, spark.createDataFrame(rows[:4], DOCS)).collect()
    assert sorted((r.doc_id, r.verified, r.folded_root is None) for r in got) == [(1, True, False)] * 4 + [(2, False, True)]
    empty = spark.createDataFrame([], DOCS)
    assert merkle.build_manifest(empty).root is None
    assert merkle.verify(merkle.build_manifest(empty), empty).count() == 0


def _vectors(clusters, n=400, size=6):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(clusters, size)) * 5
    points = centres[rng.integers(clusters, size=n)] + rng.normal(size=(n, size)) * 0.05
    points[7], points[8] = points[20], points[20]  # ties
    return [(i, p.tolist(), int(i % 4), "x", None) for i, p in enumerate(points)]


ODD = [
    (900, None, 1, None, None),
    (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, None, None),
    (902, [float("nan")] * 6, 1, None, None),
    (903, [float("-inf")] * 6, 1, None, None),
    (904, [9.0, 9.0], 1, None, None),  # shorter than the others
    (905, [], 1, None, None),
    (None, [1.0] * 6, 1, None, None),
]


def _scores(rows, scale):
    usable = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    whole = np.array([np.floor(np.array([*r[1], *[0.0] * (6 - len(r[1]))]) * scale) for r in usable]).astype(np.int64)
    return [r[0] for r in usable], [r[2] for r in usable], whole @ whole.T


@pytest.mark.parametrize("clusters", [1, 12])
def test_highest_products_equal_brute_force(spark, clusters):
    rows = _vectors(clusters) + ODD
    ids, _, scores = _scores(rows, 1024)
    expected = set()
    for q, query in enumerate(ids):
        if query % 10 == 0:
            best = sorted((-int(s), i) for s, i in zip(scores[q], ids, strict=True) if i != query)[:10]
            expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    # Small groups and parts, so that cells share groups, split and spare vectors.
    df = spark.createDataFrame(rows, VECTORS)
    got = voronoi_join.highest_products(df, F.col("vec_id") % 10 == 0, pivots=16, group_queries=5, part_vectors=150)
    assert set(map(tuple, got.collect())) == expected


def test_cells_spare_vectors_that_cannot_matter(spark):
    rows = voronoi_join.whole_vectors(spark.createDataFrame(_vectors(12), VECTORS), 1024).withColumn("is_query", F.col("vec_id") % 10 == 0)
    pivots = np.unique(np.array([r.vector for r in rows.orderBy("vec_id").limit(40).collect()], dtype=float), axis=0)
    reach, count = voronoi_join._reach(voronoi_join._in_cells(rows, pivots), len(pivots), 10)
    assert count.sum() == 40
    assert np.isfinite(reach[count > 0]).all()
    placed = [(r.cell, r.distance) for r in voronoi_join._in_cells(rows, pivots).collect()]
    sent = sum(d >= reach[c, cell] for c in np.flatnonzero(count) for cell, d in placed)
    assert sent < 0.5 * len(placed) * (count > 0).sum()


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (100, 37, 129), (65, 130, 67)])
def test_strassen_equals_the_plain_product(shape):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**30), 2**30, shape[:2]), rng.integers(-(2**30), 2**30, shape[1:])
    assert (hard_negatives.strassen(a, b) == a @ b).all()


@pytest.mark.parametrize("sent", [1 << 20, 60])
def test_hard_negatives_equal_brute_force(spark, sent):
    rows = _vectors(3, n=150) + ODD + [(910, [1.0] * 6, None, None, None)]
    ids, labels, scores = _scores([r for r in rows if r[2] is not None], 256)
    expected = set()
    for a, anchor in enumerate(ids):
        if anchor % 10:
            continue
        order = sorted((b for b in range(len(ids)) if b != a), key=lambda b: (-scores[a, b], ids[b]))
        for p in [b for b in order if labels[b] == labels[a]][:5]:
            hard = [b for b in order if labels[b] != labels[a] and 30 * scores[a, p] <= 100 * scores[a, b] <= 90 * scores[a, p]][:10]
            expected |= {(anchor, ids[p], rank, ids[b], int(scores[a, p]), int(scores[a, b])) for rank, b in enumerate(hard, 1)}
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, sent=sent)
    assert expected and set(map(tuple, got.collect())) == expected


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert voronoi_join.highest_products(empty, F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
