"""Exact search for the highest inner products, as a kNN join of Voronoi cells.

Vectors and queries fall into the cells of common pivots. A product q·x lies
within |q| times x's distance from its pivot p of q·p. So a summary of each
cell bounds, for all queries of another, how high the k-th best product is at
least, and how near its pivot a vector can be and still reach that. Vectors
nearer than that aren't sent to those queries. Each group of queries is then
answered by itself, in parts of bounded size.

No result is lost to a bound. How much is spared depends on the data: vectors
without clusters may all be needed everywhere, and the work is then that of
comparing every query with every vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.corpus import small_batches, staged
from touchdown.llm.integer_products import LEAST, Highest, matrix, whole_vectors

PIVOTS = 64  # cells; their pivots are vectors chosen by the hash of their id
GROUP_QUERIES = 2048  # queries answered together
PART_VECTORS = 1 << 15  # vectors compared with them in one task, on average
TILE = 1024  # vectors in one matrix product
_SLACK = 1e-9  # relative; covers the rounding of distances and bounds


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; those beyond 64 bits wrap around."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:  # then every sum is exact in double precision, which is much faster
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _in_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's nearest pivot and its distance, and for queries the products with all pivots."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"]).astype(np.float64)
            distances = np.stack([np.linalg.norm(vectors - p, axis=1) for p in pivots], axis=1) if batch.num_rows else np.zeros((0, 1))
            cell = distances.argmin(axis=1) if batch.num_rows else np.zeros(0, dtype=int)
            towards = [p.tolist() if q else None for p, q in zip(vectors @ pivots.T, batch["is_query"].to_pylist(), strict=True)]
            columns = [pa.array(cell, pa.int32()), pa.array(distances[np.arange(len(cell)), cell]), pa.array(np.linalg.norm(vectors, axis=1))]
            added = [*columns, pa.array(towards, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "cell", "distance", "length", "towards"])

    schema = "vec_id long, vector array<long>, is_query boolean, cell int, distance double, length double, towards array<double>"
    return rows.mapInArrow(assign, schema)


def _reach(placed: DataFrame, cells: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distance from which on vectors of a cell matter to queries of another, and the queries in each cell.

    Only summaries of cells reach the driver: the k + 1 smallest distances in
    each, and the range of products between its queries and each pivot.
    """
    queries = placed.where("is_query")
    low, high = np.full((cells, cells), np.inf), np.full((cells, cells), -np.inf)
    for r in queries.selectExpr("cell", "posexplode(towards) AS (pivot, x)").groupBy("cell", "pivot").agg(F.min("x"), F.max("x")).collect():
        low[r[0], r[1]], high[r[0], r[1]] = r[2], r[3]
    length, count = np.zeros(cells), np.zeros(cells, dtype=np.int64)
    for r in queries.groupBy("cell").agg(F.max("length"), F.count("*")).collect():
        length[r[0]], count[r[0]] = r[1], r[2]
    near = placed.selectExpr("cell", "distance", "row_number() OVER (PARTITION BY cell ORDER BY distance) AS nth").where(F.col("nth") <= k + 1)
    nearest = near.select("cell", "distance").toArrow()
    cell, distance = np.asarray(nearest["cell"]), np.asarray(nearest["distance"])
    reach = np.full((cells, cells), np.inf)
    for c in np.flatnonzero(count):
        slack = _SLACK * (np.abs(high[c]).max() + np.abs(low[c]).max() + length[c] * distance.max())
        sure = np.sort(low[c, cell] - length[c] * distance)[::-1]  # the queries' own vectors are among them, so k + 1 count
        least = sure[k] - slack if len(sure) > k else -np.inf
        short = least - slack - high[c]
        reach[c] = np.where(short <= 0, 0, short / max(length[c], np.finfo(float).tiny))
    return reach, count


def _groups(count: np.ndarray, pivots: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """(cell, first group, number of groups) of every cell with queries.

    Small cells share a group with cells near them; one with many queries has several groups.
    """
    left, at, groups, group, filled = set(np.flatnonzero(count)), 0, [], 0, 0
    while left:
        at = min(left, key=lambda c: (np.linalg.norm(pivots[c] - pivots[at]), c))
        left.remove(at)
        if filled and filled + count[at] > size:
            group, filled = group + 1, 0
        number = int(-(-count[at] // size))
        groups.append((int(at), group, number))
        group, filled = (group + number, 0) if number > 1 else (group, filled + count[at])
    return groups


def highest_products(
    vectors: DataFrame, is_query, k: int = 10, scale: int = 1024, pivots: int = PIVOTS, group_queries: int = GROUP_QUERIES, part_vectors: int = PART_VECTORS
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, among all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components are scaled and
    rounded down to whole numbers; ``is_query`` is a condition on ``vec_id``.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``. ``whole_vectors`` tells how nulls, repeated ids and
    vectors of other lengths count. No rows give no rows.
    """
    spark = small_batches(vectors.sparkSession)
    rows = staged(whole_vectors(vectors, scale).withColumn("is_query", F.coalesce(is_query, F.lit(False))), "whole-vectors")
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").toArrow()
    centres = np.unique(matrix(chosen["vector"]), axis=0).astype(np.float64) if len(chosen) else np.zeros((1, 0))
    placed = staged(_in_cells(rows, centres), "vectors-in-cells")
    reach, count = _reach(placed, len(centres), k)
    groups = _groups(count, centres, group_queries)
    parts = max(-(-placed.count() // part_vectors), 1)

    of_cell = spark.createDataFrame(groups, "cell int, first int, number int")
    asked = placed.where("is_query").join(of_cell, "cell").selectExpr(
        "first + pmod(xxhash64(vec_id), number) AS query_group", f"explode(sequence(0, {parts - 1})) AS part", "vec_id AS query_id", "vector AS query"
    )
    # The least distance that matters to any cell of a group, for each cell of vectors.
    least: dict[tuple[int, int], float] = {}
    for cell, first, number in groups:
        for group in range(first, first + number):
            for other, distance in enumerate(reach[cell]):
                least[group, other] = min(distance, least.get((group, other), np.inf))
    wanted = spark.createDataFrame([(g, c, float(d)) for (g, c), d in least.items()], "query_group long, cell int, least double")
    needed = placed.join(wanted, "cell").where("distance >= least").selectExpr(
        "query_group", f"int(pmod(xxhash64(vec_id), {parts})) AS part", "vec_id", "vector"
    )

    def answer(queries: pa.Table, data: pa.Table) -> pa.Table:
        query_ids, ids = np.asarray(queries["query_id"]), np.asarray(data["vec_id"])
        asking, compared, best = matrix(queries["query"]), matrix(data["vector"]), Highest(len(query_ids), k)
        for at in range(0, len(ids), TILE):
            scores = products(asking, compared[at : at + TILE])
            scores[query_ids[:, None] == ids[at : at + TILE]] = LEAST
            best.add(scores, ids[at : at + TILE])
        query, found, scores = best.taken()
        return pa.table([query_ids[query], found, scores], ["query_id", "vec_id", "score"])

    keys = ["query_group", "part"]
    scored = asked.groupBy(*keys).cogroup(needed.groupBy(*keys)).applyInArrow(answer, "query_id long, vec_id long, score long")
    ranked = scored.selectExpr("query_id", "int(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)) AS rank", "vec_id", "score")
    return ranked.where(F.col("rank") <= k)
