"""Hard negatives for contrastive training, from exact integer products.

An anchor's positives are the best vectors of its own label. Its hard negatives
are vectors of another label whose score lies in a window below a positive's:
close enough to be hard, not so close as to be a mislabelled positive.

Every task multiplies tiles of anchors and candidates by Strassen's recursion.
It adds and multiplies 64-bit integers only, so the scores are exact, and it
keeps a bounded heap for each anchor, later for each window. Heaps of different
tasks merge by taking the best of both.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.corpus import small_batches, staged
from touchdown.llm.integer_products import LEAST, Highest, matrix, whole_vectors

SENT = 1 << 20  # numbers in the anchors that are sent to the tasks at a time
TILE = 512  # anchors in one tile
SMALLEST = 32  # a product with a side of at most this length isn't divided further


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's seven recursive products.

    Odd sides are padded with a row or column of zeros. Sums that leave the
    range of 64 bits wrap around, so the result is right whenever it fits.
    """
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= SMALLEST:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def _best(rows: DataFrame, anchors: tuple, see: Callable, width: int, keep: int) -> DataFrame:
    """The ``keep`` best candidates in each of an anchor's ``width`` heaps, over all rows.

    ``see(scores, same, at)`` gets the scores of the anchors from ``at`` on with
    a batch of candidates, and which of them share a label; it returns the scores
    that count, ``width`` rows an anchor. Returns ``slot`` (anchor times width
    plus heap), ``nth``, ``vec_id`` and ``score``.
    """
    sent = rows.sparkSession.sparkContext.broadcast(anchors)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, labels = sent.value[:3]
        heaps = Highest(len(ids) * width, keep)
        for batch in batches:
            candidates, found, of = matrix(batch["vector"]).T, np.asarray(batch["vec_id"]), np.asarray(batch["label"])
            for at in range(0, len(ids) if batch.num_rows else 0, TILE):
                tile = slice(at, at + TILE)
                scores = strassen(vectors[tile], candidates)
                scores[ids[tile, None] == found] = LEAST
                heaps.add(see(scores, labels[tile, None] == of, tile, sent.value), found, at * width)
        slot, found, scores = heaps.taken()
        best = pa.RecordBatch.from_arrays([pa.array(c) for c in (slot, found, scores)], ["slot", "vec_id", "score"])
        yield from (best.slice(at, 10_000) for at in range(0, len(best), 10_000))

    merged = rows.mapInArrow(compare, "slot long, vec_id long, score long")
    ranked = merged.selectExpr("slot", "int(row_number() OVER (PARTITION BY slot ORDER BY score DESC, vec_id)) AS nth", "vec_id", "score")
    best = staged(ranked.where(F.col("nth") <= keep), "anchor-heaps")
    sent.destroy()
    return best


def _same_label(scores: np.ndarray, same: np.ndarray, tile: slice, sent: tuple) -> np.ndarray:
    return np.where(same, scores, LEAST)


def _in_windows(scores: np.ndarray, same: np.ndarray, tile: slice, sent: tuple) -> np.ndarray:
    low, high = sent[3][tile, :, None], sent[4][tile, :, None]
    hundredfold = np.where(same | (scores == LEAST), LEAST, scores * 100)[:, None]
    inside = (hundredfold >= low) & (hundredfold <= high) & (hundredfold > LEAST)
    return np.where(inside, scores[:, None], LEAST).reshape(-1, scores.shape[1])


def _negatives(rows: DataFrame, asked: DataFrame, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """The hard negatives of as many anchors as fit into one broadcast."""
    table = asked.select("vec_id", "vector", "label").toArrow()
    ids, vectors, labels = np.asarray(table["vec_id"]), matrix(table["vector"]), np.asarray(table["label"])
    near = _best(rows, (ids, vectors, labels), _same_label, 1, positives).toArrow()
    slot, nth, score = np.asarray(near["slot"]), np.asarray(near["nth"]) - 1, np.asarray(near["score"])
    # Where an anchor has fewer positives, the window stays empty: its low end is above its high end.
    low, high = np.ones((len(ids), positives), dtype=np.int64), np.zeros((len(ids), positives), dtype=np.int64)
    low[slot, nth], high[slot, nth] = window[0] * score, window[1] * score
    hard = _best(rows, (ids, vectors, labels, low, high), _in_windows, positives, negatives)
    columns = [pa.array(ids[slot]), near["vec_id"], near["score"], pa.array(slot * positives + nth)]
    of = rows.sparkSession.createDataFrame(pa.table(columns, ["anchor_id", "positive_id", "positive_score", "slot"]))
    return hard.join(of, "slot").selectExpr("anchor_id", "positive_id", "nth AS rank", "vec_id AS negative_id", "positive_score", "score AS negative_score")


def hard_negatives(
    vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256, sent: int = SENT
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within a window of the positive's score.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``vec_id``. Components are scaled and rounded down to whole
    numbers. ``window`` is in per cent of the positive's score, both ends
    included; a positive with a negative score has no negatives. Ties go to the
    smaller ``vec_id``. Rows without a label take no part; ``whole_vectors`` tells
    how other nulls, repeated ids and vectors of other lengths count.
    """
    spark = small_batches(vectors.sparkSession)
    labelled = vectors.withColumn("label", F.col("label").cast("long")).where("label IS NOT NULL")
    rows = staged(whole_vectors(labelled, scale, "label"), "labelled-vectors")
    anchors = rows.where(is_anchor)
    numbers = anchors.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0
    rounds = max(-(-numbers // sent), 1)
    parts = [anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == n) for n in range(rounds)]
    return functools.reduce(DataFrame.union, [_negatives(rows, part, positives, negatives, window) for part in parts])
