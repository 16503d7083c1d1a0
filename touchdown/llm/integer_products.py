"""Vectors of whole numbers, and the highest of their inner products seen so far."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.corpus import staged

LEAST = np.iinfo(np.int64).min  # the score of a place that nothing has taken
NO_ID = np.iinfo(np.int64).max


def whole_vectors(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """``vec_id``, ``vector`` and the named columns, with each component x of ``embedding`` as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out,
    and rows without an id. Shorter vectors end in zeros up to the longest. Of
    rows that share an id, the one with the largest vector counts.
    """
    finite = F.forall("x", lambda x: F.abs(x) < float("inf"))  # false for NaN, null for null
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"), *others)
    rows = rows.where(finite).where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max(F.struct("x", *others)).alias("row"))
    rows = staged(rows.select("vec_id", F.transform("row.x", lambda x: F.floor(x * scale)).alias("vector"), *[f"row.{c}" for c in others]), "vectors")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("vector"))
    return rows.withColumn("vector", F.concat("vector", zeros))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long integer vectors as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.int64).reshape(len(column), -1 if len(column) and len(column.flatten()) else 0)


class Highest:
    """The ``keep`` highest scores of each of some queries, best first; ties go to the smaller id.

    Ids are seen once each. Two of these merge by adding one's rows to the other.
    """

    def __init__(self, queries: int, keep: int) -> None:
        self.keep = keep
        self.scores = np.full((queries, keep), LEAST)
        self.ids = np.full((queries, keep), NO_ID)

    def add(self, scores: np.ndarray, ids: np.ndarray, first: int = 0) -> None:
        """See a matrix of scores, a row a query from ``first`` on and a column an id; ``LEAST`` is no score."""
        least = self.scores[first : first + len(scores), -1]
        if len(ids) > self.keep and (least == LEAST).any():
            least = np.maximum(least, np.partition(scores, -self.keep, axis=1)[:, -self.keep])
        query, found = np.nonzero((scores >= least[:, None]) & (scores > LEAST))
        if not len(query):
            return
        changed = np.unique(query)
        rows = changed + first
        each = np.concatenate([np.repeat(changed, self.keep), query])
        all_scores = np.concatenate([self.scores[rows].ravel(), scores[query, found]])
        all_ids = np.concatenate([self.ids[rows].ravel(), ids[found]])
        order = np.lexsort((all_ids, ~all_scores, each))  # ~ turns the order round without overflow
        best = order[np.searchsorted(each[order], changed)[:, None] + np.arange(self.keep)]
        self.scores[rows], self.ids[rows] = all_scores[best], all_ids[best]

    def taken(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query numbers, ids and scores of all places that are taken."""
        query, place = np.nonzero(self.scores > LEAST)
        return query, self.ids[query, place], self.scores[query, place]
