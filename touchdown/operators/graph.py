"""Graph algorithms over DataFrames: weighted PageRank and connected components.

Both iterate joins and aggregations until they converge; lineage is cut
with ``checkpoint()`` into the session's shared checkpoint folder every few
rounds so that plans stay small and a lost executor recomputes little.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.settings import shared_dir


def _matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sparse product of matrices stored as (i, j, a) rows."""
    left = a.select("i", F.col("j").alias("k"), F.col("a").alias("_l"))
    right = b.select(F.col("i").alias("k"), "j", F.col("a").alias("_r"))
    return left.join(right, "k").groupBy("i", "j").agg(F.sum(F.col("_l") * F.col("_r")).alias("a"))


def _matvec(a: DataFrame, x: DataFrame) -> DataFrame:
    """Sparse matrix (i, j, a) times vector (node, x); rows without entries give no row."""
    return (
        a.join(x.withColumnRenamed("node", "j"), "j")
        .groupBy("i")
        .agg(F.sum(F.col("a") * F.col("x")).alias("x"))
        .withColumnRenamed("i", "node")
    )


def weighted_pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-15,
) -> DataFrame:
    """PageRank of the nodes of a weighted directed graph, summing to 1.

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) w(u,v)/W(u) + sum over
    dangling u of rank(u)/N), where W(u) is u's total outgoing weight.

    The teleport and dangling terms add the same amount to every node, so
    rank is proportional to x = sum over k of A^k 1, with A[v, u] = d w(u,v)/W(u)
    over the real edges only. The series is summed by doubling
    (S <- S + M S, M <- M M, starting from S = 1 and M = A), so 2^r terms
    take r rounds of sparse matrix products instead of 2^r power-iteration
    steps; the remainder after r rounds is below d^(2^r)/(1 - d). The matrix
    has at most N^2 entries, N being the number of nodes, whatever the
    volume of flights behind the edges. Each round is checkpointed; the loop
    stops when the last added terms are all below ``tol``. Returns ``node``
    and ``rank``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1, or the ranks don't converge")
    spark = edges.sparkSession
    shared_dir(spark)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
    e = e.groupBy("u", "v").agg(F.sum("w").alias("w")).checkpoint()  # whatever the edges are derived from is read once
    out_w = e.groupBy("u").agg(F.sum("w").alias("out_weight"))
    nodes = e.select(F.col("u").alias("node")).union(e.select(F.col("v").alias("node"))).distinct().checkpoint()
    m = e.join(out_w, "u").select(
        F.col("v").alias("i"), F.col("u").alias("j"), (F.lit(damping) * F.col("w") / F.col("out_weight")).alias("a")
    ).checkpoint()
    total = nodes.withColumn("x", F.lit(1.0)).checkpoint()
    for r in count():
        added = _matvec(m, total).cache()
        largest = added.agg(F.max(F.abs("x"))).first()[0]
        total = total.join(added.withColumnRenamed("x", "_add"), "node", "left").select(
            "node", (F.col("x") + F.coalesce("_add", F.lit(0.0))).alias("x")
        )
        total = total.checkpoint() if r % 3 == 2 else total.cache()
        if largest is None or largest < tol:
            break
        m = _matmul(m, m)
        m = m.checkpoint() if r % 3 == 2 else m.cache()
    norm = total.agg(F.sum("x")).first()[0]
    return total.select("node", (F.col("x") / F.lit(norm)).alias("rank"))


def _hang(links: DataFrame, moved: Column | None = None) -> DataFrame:
    """Replace each vertex v's links to its neighbours u by links to the smallest of v and them.

    Only neighbours that satisfy ``moved`` are hung anew; without it, v itself
    is hung on the smallest too.
    """
    lowest = links.groupBy("v").agg(F.min("u").alias("m"))
    lowest = lowest.select(F.col("v"), F.when(F.col("m") < F.col("v"), F.col("m")).otherwise(F.col("v")).alias("m"))
    chosen = links if moved is None else links.where(moved)
    hung = chosen.join(lowest, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
    if moved is None:
        hung = hung.union(lowest.select("v", F.col("m").alias("u")))
    return hung.where(F.col("v") != F.col("u")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, vid: str = "vid") -> DataFrame:
    """Label every vertex with the smallest vertex id in its connected component.

    ``edges`` has columns ``a`` and ``b`` (undirected). Two steps alternate
    until they change nothing: every vertex hangs its larger neighbours, then
    its smaller ones, on the smallest vertex it knows. Paths at least halve, so
    a chain of n vertices takes about log n rounds, and the edges never grow
    in number. Each round is checkpointed. Returns ``vid`` and ``component``.
    """
    shared_dir(vertices.sparkSession)
    links = edges.where(F.col("a") != F.col("b")).select(
        F.when(F.col("a") > F.col("b"), F.col("a")).otherwise(F.col("b")).alias("v"),
        F.when(F.col("a") > F.col("b"), F.col("b")).otherwise(F.col("a")).alias("u"),
    )
    links = links.distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("u", "v"))
        links = _hang(both, F.col("u") > F.col("v"))
        links = _hang(links).checkpoint()
    roots = links.select(F.col("v").alias(vid), F.col("u").alias("_root"))
    return vertices.select(vid).join(roots, vid, "left").select(vid, F.coalesce("_root", vid).alias("component"))
