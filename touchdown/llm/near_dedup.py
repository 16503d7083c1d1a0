"""Near duplicates found with SetSketch registers and verified on full sets.

A document's set holds its distinct word shingles, as 64-bit hashes. Each
register of its sketch keeps the minimum of one hash function over the set, on
an exponential scale cut off at both ends. Registers of a union are the minima
of the registers, and equal registers point to overlapping sets.

Documents that agree on a whole band of registers become candidates. The
similarity of a candidate pair is first estimated from all registers jointly,
by maximum likelihood; pairs that could be similar are verified on their full
sets, and verified links make the groups.

Only links that can change a group are looked for. Documents with equal sets
are one node from the start. Each bucket of a band then compares its members
with a few pivots; members that this leaves outside the bucket's largest group
are compared with every member of the other groups. No link between groups is
missed that way, and a bucket of near copies costs a few comparisons a member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.corpus import in_filter, membership_filter, row_key, small_batches, staged, without_rows
from touchdown.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent of the union that two sets share at least
BANDS, ROWS = 25, 5  # a pair at similarity 0.8 misses all bands with a chance of 5 in 100,000
PIVOTS = 3

# Sketch parameters: the scale's base, its rate and its largest register.
BASE, RATE, LIMIT = 1.001, 20.0, (1 << 16) - 2

PART = 500  # members of a bucket that one task compares with as many others

_REGISTERS = BANDS * ROWS
_SLICE_BYTES = 1 << 18  # text hashed at once; a longer text is hashed whole


def _random(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, n, dtype=np.uint64) | np.uint64(1)


_BYTE_VALUES = _random(256, 1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACES = _random(64, 2)
_MULTIPLY = _random(_REGISTERS, 3).astype(np.uint32) | np.uint32(1)
_FLIP = _random(_REGISTERS, 4).astype(np.uint32)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Letters A to Z are lower-cased, and words are separated by ASCII white
    space. A text of fewer words is one shingle; one without words has none.
    All texts are hashed together: a word's hash is a difference of running
    sums over bytes, a shingle's a weighted sum of its words.
    """
    lowered = [(t or b"").lower() for t in texts]  # of bytes, lower() changes A to Z only
    data = np.frombuffer(b" ".join([*lowered, b""]), dtype=np.uint8)
    space = _SPACE[data]
    inside = np.concatenate([[False], ~space, [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    with np.errstate(over="ignore"):
        powers = np.full(len(data) + 1, _STEP)
        powers[:1] = 1
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[data] * np.cumprod(powers)[:-1])])
        back = np.full(len(data) + 1, _BACK)
        back[:1] = 1
        hashed = _mix((sums[ends] - sums[starts]) * np.cumprod(back)[starts] + (ends - starts).astype(np.uint64))
        sizes = np.array([len(t) + 1 for t in lowered])
        first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
        count = max(len(hashed) - words + 1, 0)
        sums = sum((hashed[i : i + count] * _PLACES[i] for i in range(words)), np.zeros(count, np.uint64))
        shingles = _mix(sums)
        sets = []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= words:
                sets.append(np.unique(shingles[a : b - words + 1]))
            else:
                sets.append(_mix((hashed[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else hashed[:0])
    return sets


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set, as 16-bit integers; larger means a smaller minimum."""
    low = shingles.astype(np.uint32)
    lowest = np.full(_REGISTERS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(low), 4096):
        part = (low[None, at : at + 4096] ^ _FLIP[:, None]) * _MULTIPLY[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LIMIT + 1).astype("<u2")


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs, given their registers (one row a pair) and set sizes.

    With shares u and v of the two sizes, a register of the first is the larger
    one with probability p(u - vJ), one of the second with p(v - uJ).
    """
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = np.atleast_1d(size_a / (size_a + size_b))[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    p = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = np.clip(p(u - v * j), 1e-12, 1), np.clip(p(v - u * j), 1e-12, 1)
    same = np.clip(1 - up - down, 1e-12, 1)
    likelihood = more * np.log(up) + less * np.log(down) + (_REGISTERS - more - less) * np.log(same)
    return np.take_along_axis(j, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def _sliced(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes | None]]]:
    """Runs of a batch's texts of about ``_SLICE_BYTES`` each, with the row each run starts at."""
    run: list[bytes | None] = []
    size, start = 0, 0
    for row, text in enumerate(batch["text"]):
        run.append(text.as_py())
        size += len(run[-1] or b"")
        if size >= _SLICE_BYTES:
            yield start, run
            run, size, start = [], 0, row + 1
    if run:
        yield start, run


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketches(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``registers`` of each row."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, texts in _sliced(batch) for s in _summaries(texts)]
            size, key, registers = zip(*sets, strict=True) if sets else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], pa.array(size, pa.int64()), pa.array(key, pa.binary()), pa.array(registers, pa.binary())],
                ["doc_id", "row_key", "n_shingles", "set_key", "registers"],
            )

    def _summaries(texts: list[bytes | None]) -> Iterator[tuple[int, bytes, bytes | None]]:
        for s in shingle_sets(texts, words):
            yield len(s), _set_key(s), sketch(s).tobytes() if len(s) else None

    rows = docs.select("doc_id", row_key().alias("row_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(make, "doc_id long, row_key long, n_shingles long, set_key binary, registers binary")


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``node`` and its full set for the rows in ``wanted`` (node, row_key); other texts stay where they are."""
    sent = small_batches(docs.sparkSession).sparkContext.broadcast(membership_filter(wanted.select("row_key")))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = pa.array(np.flatnonzero(in_filter(sent.value, np.asarray(batch["row_key"]))))
            batch = pa.RecordBatch.from_arrays([c.take(chosen) for c in batch.columns], batch.schema.names)
            sets = [s.tobytes() for _, texts in _sliced(batch) for s in shingle_sets(texts, words)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(sets, pa.binary())], ["node", "row_key", "shingles"])

    rows = docs.select("doc_id", row_key().alias("row_key"), F.col("text").cast("binary").alias("text"))
    found = rows.mapInArrow(make, "node long, row_key long, shingles binary")
    return found.join(wanted, ["node", "row_key"], "left_semi").dropDuplicates(["node"]).drop("row_key")


def _links_of(batch: dict[str, list], similarity: int) -> Iterator[tuple[int, int]]:
    """Links between the left and right members of one part of a bucket, at most one a left member and component."""
    left = [k for k, side in enumerate(batch["side"]) if side == 0]
    right = np.array([k for k, side in enumerate(batch["side"]) if side == 1], dtype=np.int64)
    if not left or not len(right):
        return
    sets = [np.frombuffer(s, np.uint64) for s in batch["shingles"]]
    sizes = np.array([len(s) for s in sets])
    registers = np.frombuffer(b"".join(batch["registers"]), "<u2").reshape(-1, _REGISTERS)
    components = np.array(batch["component"])
    # Four standard errors of the estimate below the threshold: as rare a miss as one of all bands.
    floor = similarity / 100 - 4 * np.sqrt(0.16 / _REGISTERS)
    for x in left:
        fits = 100 * np.minimum(sizes[right], sizes[x]) >= similarity * np.maximum(sizes[right], sizes[x])
        others = right[fits & (components[right] != components[x])]
        if not len(others):
            continue
        estimate = estimate_similarity(registers[x][None, :], registers[others], sizes[x], sizes[others])
        others = others[estimate >= floor]
        if not len(others):
            continue
        joined = np.concatenate([sets[k] for k in others])
        at = np.searchsorted(sets[x], joined)
        hit = sets[x][np.minimum(at, len(sets[x]) - 1)] == joined
        shared = np.add.reduceat(hit, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        linked = others[100 * shared >= similarity * (sizes[x] + sizes[others] - shared)]
        first = np.unique(components[linked], return_index=True)[1]
        yield from ((batch["node"][x], batch["node"][k]) for k in linked[first].tolist())


def _links(left: DataFrame, right: DataFrame, profiles: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between members of different components that share a bucket.

    ``left`` and ``right`` have ``bucket``, ``node`` and ``component``. Both
    sides of a large bucket are cut into parts, and every part of one side
    meets every part of the other in a task of bounded size. Pairs are tested
    there and only links come out.
    """
    sizes = left.groupBy("bucket").count().withColumnRenamed("count", "n").join(right.groupBy("bucket").count(), "bucket")
    parts = sizes.selectExpr("bucket", f"int(ceil(n / {PART})) AS lefts", f"int(ceil(count / {PART})) AS rights")
    meet = "bucket", "node", "component", "side", "l", "r"
    one = left.join(parts, "bucket").selectExpr("*", "0 AS side", "pmod(hash(node), lefts) AS l", "explode(sequence(0, rights - 1)) AS r")
    two = right.join(parts, "bucket").selectExpr("*", "1 AS side", "pmod(hash(node), rights) AS r", "explode(sequence(0, lefts - 1)) AS l")
    rows = one.select(*meet).union(two.select(*meet)).join(profiles, "node")

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list] = {}
        for batch in chain(batches, [None]):
            keys: list = []
            if batch is not None:
                columns = {n: batch[n].to_pylist() for n in batch.schema.names}
                keys = list(zip(columns["bucket"], columns["l"], columns["r"], strict=True))
            found: list[tuple[int, int]] = []
            start = 0
            for end in range(1, len(keys) + 1):
                if end < len(keys) and keys[end] == keys[start]:
                    continue
                rows = {n: c[start:end] for n, c in columns.items()}
                if waiting and keys[start] == waiting["key"]:
                    rows = {n: waiting["rows"][n] + c for n, c in rows.items()}
                elif waiting:
                    found += _links_of(waiting["rows"], similarity)
                waiting, start = {"key": keys[start], "rows": rows}, end
            if batch is None and waiting:
                found += _links_of(waiting["rows"], similarity)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    ordered = rows.repartition("bucket", "l", "r").sortWithinPartitions("bucket", "l", "r")
    return ordered.mapInArrow(test, "a long, b long").distinct()


def _join_groups(rest: DataFrame, members: DataFrame, links: DataFrame) -> DataFrame:
    """``rest`` with the components that the links between ``members`` make."""
    merged = connected_components(members.select("node").distinct(), links, "node")
    return rest.drop("component").join(merged, "node").select("bucket", "node", "component")


def group_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The group of near copies that each document belongs to.

    ``docs`` has ``doc_id`` (long) and ``text``. Two documents are linked when
    their shingle sets share at least ``similarity`` percent of their union,
    and a group is all that links reach. Returns a row for each row of
    ``docs``: ``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` (the
    group's smallest ``doc_id``) and ``kept`` (true for that document).
    Documents without words are linked with nothing. Rows without an id get no
    component and are kept. No rows give no rows.
    """
    small_batches(docs.sparkSession)
    every = staged(sketches(docs, words), "sketches")
    named = every.where("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = named.groupBy("set_key").agg(F.min(F.struct("doc_id", "row_key", "registers")).alias("n")).select("set_key", "n.*")
    nodes = staged(nodes.withColumnRenamed("doc_id", "node"), "sketched-sets")
    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("registers", i * (2 * ROWS) + 1, F.lit(2 * ROWS)))))
    buckets = nodes.select("node", band.alias("band", "bucket")).select("bucket", "node")
    # Near copies mostly meet in several bands; of buckets with the same members, one is enough.
    same = [F.count(F.lit(1)).alias("n"), *[F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"x{k}") for k in range(2)]]
    shared = buckets.groupBy("bucket").agg(*same).where("n > 1").groupBy("n", "x0", "x1").agg(F.min("bucket").alias("bucket")).select("bucket")
    members = staged(buckets.join(shared, "bucket").withColumn("component", F.col("node")), "shared-buckets")

    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi")
    wanted = staged(wanted.select("node", "row_key", "registers"), "candidates")
    full = _full_sets(docs, wanted.select("node", "row_key"), words)
    profiles = staged(wanted.select("node", "registers").dropDuplicates(["node"]).join(full, "node"), "candidate-sets")

    chosen = F.array(*[F.min(F.struct(F.xxhash64("bucket", "node", F.lit(k)), "node")) for k in range(PIVOTS)])
    pivots = members.groupBy("bucket").agg(F.array_distinct(chosen["node"]).alias("nodes")).select("bucket", F.explode("nodes").alias("node"))
    pivots = staged(pivots.withColumn("component", F.col("node")), "pivots")
    first = staged(_links(pivots, members, profiles, similarity), "links")
    # The pivots have met all members of their buckets; what is left to compare is the rest.
    members = staged(_join_groups(members.join(pivots, ["bucket", "node"], "left_anti"), members, first), "grouped-buckets")

    sizes = members.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("top"), F.count(F.lit(1)).alias("groups"))
    outside = members.join(largest.where("groups > 1"), "bucket").where("component <> top.component").select("bucket", "node", "component")
    second = staged(_links(outside, members, profiles, similarity), "links")

    labels = connected_components(nodes.select("node").distinct(), first.union(second), "node")
    groups = nodes.select("set_key", "node").join(labels, "node").select("set_key", "component")
    found = every.join(groups, "set_key", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component"))
    return found.select(
        "doc_id", "row_key", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group of near copies, with its own columns.

    Rows that repeat both the id and the text of another row go too.
    """
    gone = group_near_copies(docs, words, similarity).where("NOT kept").select("doc_id", "row_key").distinct()
    return without_rows(docs, staged(gone, "near-copies"))
