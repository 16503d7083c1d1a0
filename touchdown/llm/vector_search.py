"""Exact nearest neighbours by matrix products.

Every query is compared with every vector. The queries go to the tasks, at
most ``SENT`` numbers at a time, and each task reads its share of the vectors
once, holding the best found so far for each query. A product in single
precision finds the few vectors that can still be among the best; only those
are scored in double precision. The margin between the two covers the largest
possible rounding error, so no neighbour is lost.

The work is the number of queries times the number of vectors. Among vectors
without clusters an index saves nothing: it has to look at most of them to
find the true neighbours.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.corpus import small_batches, staged

SENT = 1 << 22  # numbers in the queries that are sent to the tasks at a time
TILE = 1024  # queries in one matrix product
RESCORED = 1 << 22  # numbers in the vectors that are scored exactly at a time
_NO_ID = np.iinfo(np.int64).max


class Ranking:
    """The ``keep`` vectors of largest cosine among those seen, for each query; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, keep: int):
        self.queries, self.keep = queries, keep
        self.single = queries.astype(np.float32)
        self.margin = (queries.shape[1] + 2) * np.finfo(np.float32).eps
        self.scores = np.full((len(queries), keep), -np.inf)
        self.ids = np.full((len(queries), keep), _NO_ID)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """See some more unit vectors."""
        single = vectors.astype(np.float32).T
        for at in range(0, len(self.queries), TILE):
            rough = self.single[at : at + TILE] @ single
            least = self.scores[at : at + TILE, -1]
            if len(ids) > self.keep and np.isneginf(least).any():
                least = np.maximum(least, np.partition(rough, -self.keep, axis=1)[:, -self.keep])
            query, found = np.nonzero(rough >= (least - self.margin).astype(np.float32)[:, None])
            if len(query):
                self._merge(query + at, ids[found], self._cosines(query + at, vectors, found))

    def _cosines(self, query: np.ndarray, vectors: np.ndarray, found: np.ndarray) -> np.ndarray:
        step = max(RESCORED // vectors.shape[1], 1)
        parts = [slice(k, k + step) for k in range(0, len(query), step)]
        return np.concatenate([(self.queries[query[p]] * vectors[found[p]]).sum(axis=1) for p in parts])

    def _merge(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(query)
        query = np.concatenate([np.repeat(changed, self.keep), query])
        ids = np.concatenate([self.ids[changed].ravel(), ids])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        order = np.lexsort((ids, -scores, query))
        first = np.searchsorted(query[order], changed)
        best = order[first[:, None] + np.arange(self.keep)]
        self.ids[changed], self.scores[changed] = ids[best], scores[best]


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part, shorter ones with zeros up to the longest."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where("vec_id IS NOT NULL").where(finite & F.exists("embedding", lambda x: x != 0))
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast(rows.schema["embedding"].dataType.elementType), F.lit(longest) - F.size("embedding"))
    return rows.withColumn("embedding", F.concat("embedding", zeros))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ranked neighbours of as many queries as fit into one broadcast."""
    asked = queries.select("vec_id", "embedding").toArrow().combine_chunks()
    units = _unit(_matrix(asked["embedding"].combine_chunks())) if len(asked) else np.zeros((0, 1))
    sent = vectors.sparkSession.sparkContext.broadcast((np.asarray(asked["vec_id"]), units))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = sent.value
        ranking = Ranking(queries, k + 1)
        for batch in batches:
            if batch.num_rows and len(queries):
                ranking.add(np.asarray(batch["vec_id"]), _unit(_matrix(batch["embedding"])))
        asking, ids, scores = np.repeat(query_ids, k + 1), ranking.ids.ravel(), ranking.scores.ravel()
        real = (ids != asking) & np.isfinite(scores)
        rows = pa.RecordBatch.from_arrays([pa.array(c[real]) for c in (asking, ids, scores)], ["query_id", "vec_id", "score"])
        yield from (rows.slice(at, 10_000) for at in range(0, len(rows), 10_000))

    scored = vectors.mapInArrow(compare, "query_id long, vec_id long, score double")
    best = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = best.selectExpr("query_id", "int(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)) AS rank", "vec_id", "score")
    ranked = staged(best.where(F.col("rank") <= k), "neighbours")
    sent.destroy()
    return ranked


def nearest(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query, among all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    its rows. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    ties go to the smaller ``vec_id``. Vectors that are null, zero or hold a
    null or non-finite component take no part; shorter ones end in zeros.
    Rows that repeat an id and vector are one. No rows give no rows.

    Of equal vectors only the k + 1 smallest ids are compared: the others rank
    behind them for every query, so leaving them out changes no result.
    """
    spark = small_batches(vectors.sparkSession)
    usable = staged(_usable(vectors).distinct(), "vectors")
    copies = usable.selectExpr("*", "row_number() OVER (PARTITION BY embedding ORDER BY vec_id) AS nth").where(F.col("nth") <= k + 1)
    compared = staged(copies.drop("nth"), "compared-vectors")
    queries = usable.where(is_query)
    numbers = queries.agg(F.sum(F.size("embedding").cast("long"))).first()[0] or 0
    rounds = -(-numbers // SENT) or 1
    parts = [_neighbours(compared, queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == n), k) for n in range(rounds)]
    return functools.reduce(DataFrame.union, parts)
