"""A Merkle manifest of a corpus: one root digest that every document can be checked against.

Documents of one source form a tree, ordered by id; the roots of all sources
form another. A parent hashes the digests of up to three consecutive children.
While it does, it keeps a copy of the hash state before each child. To see what
root a changed document would give, folding resumes that state with the new
digest and the siblings on its right; those on its left aren't hashed again.

The tree is built in chunks of at most ``FANOUT**HEIGHT`` consecutive nodes, each the work of
one group, so a source of any size is spread over the cluster. A chunk's root
is one node of the next pass.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from touchdown.llm.corpus import staged
from touchdown.settings import shared_dir

FANOUT = 3  # children of a parent
HEIGHT = 8  # levels that one chunk spans: 6561 leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "path array<struct<left: string, right: string>>"
_NODES = "tree string, position long, digest string"
_PLACES = f"tree string, position long, subroot string, {_PATH}"


@dataclass
class Slot:
    """A child's place under its parent: the hash state before it, and the digests on both sides."""

    state: object
    left: bytes
    right: bytes

    def fold(self, digest: bytes) -> bytes:
        """The parent's digest with another one in this place."""
        resumed = self.state.copy()
        resumed.update(digest + self.right)
        return resumed.hexdigest().encode()


@dataclass
class Manifest:
    """What a corpus looked like: its leaves, the path from each chunk of leaves to the root, and the root."""

    leaves: DataFrame  # doc_id, tree (the source), position, digest
    paths: DataFrame  # tree, position (of the chunk), subroot, path
    root: str | None  # None for an empty corpus
    height: int = HEIGHT  # levels of a chunk


def leaf_digest() -> Column:
    """SHA-256 of a document's fields; the byte count before each value keeps neighbours apart."""
    values = [F.col(c).cast("string") for c in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def levels_above(digests: list[bytes], chunk: int, height: int) -> tuple[bytes, list[list[Slot]]]:
    """The root of one chunk of nodes, and the slots of every level below it.

    A tree that fits into its first chunk ends where one node is left; any
    other chunk climbs all its levels, also with one node.
    """
    levels: list[list[Slot]] = []
    alone = chunk == 0 and len(digests) < FANOUT**height
    while len(digests) > 1 if alone else len(levels) < height:
        slots, parents = [], []
        for at in range(0, len(digests), FANOUT):
            run, state = digests[at : at + FANOUT], hashlib.sha256()
            for k, child in enumerate(run):
                slots.append(Slot(state.copy(), b"".join(run[:k]), b"".join(run[k + 1 :])))
                state.update(child)
            parents.append(state.hexdigest().encode())
        levels.append(slots)
        digests = parents
    return digests[0], levels


def _way_up(levels: list[list[Slot]], nth: int) -> list[Slot]:
    return [slots[nth // FANOUT**k] for k, slots in enumerate(levels)]


def _resumed(path: list[dict]) -> list[Slot]:
    """The slots of a stored path; its states are computed once for all nodes below."""
    sides = [(step["left"].encode(), step["right"].encode()) for step in path]
    return [Slot(hashlib.sha256(left), left, right) for left, right in sides]


def _in_chunks(nodes: DataFrame, height: int):
    return nodes.withColumn("chunk", F.floor(F.col("position") / FANOUT**height)).groupBy("tree", "chunk")


def _sorted_digests(nodes: pa.Table) -> tuple[pa.Table, list[bytes]]:
    nodes = nodes.sort_by("position")
    return nodes, [d.encode() for d in nodes["digest"].to_pylist()]


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``position`` in its tree, from 0 in the given order.

    Rows are sorted over all partitions. Only the first tree of a partition can
    have begun in an earlier one, so one number a partition is all that goes to
    the tasks.
    """
    shared_dir(nodes.sparkSession)
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).checkpoint()
    sizes = ranged.select("tree", F.spark_partition_id().alias("part")).groupBy("tree", "part").count()
    earlier = "sum(count) OVER (PARTITION BY tree ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    begun = {r.part: r.n for r in sizes.selectExpr("part", f"{earlier} AS n").where("n > 0").collect()}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, position = None, begun.get(TaskContext.get().partitionId(), 0)
        for nth, batch in enumerate(b for b in batches if b.num_rows):
            positions: list[int] = []
            for found, run in groupby(batch["tree"].to_pylist()):
                if found != tree and (nth or positions):
                    position = 0
                tree, n = found, sum(1 for _ in run)
                positions += range(position, position + n)
                position += n
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(positions, pa.int64())], [*batch.schema.names, "position"])

    return ranged.mapInArrow(number, StructType([*ranged.schema, StructField("position", LongType())]))


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes of every pass, from the given ones to one a tree."""

    def climb(key: tuple, nodes: pa.Table) -> pa.Table:
        root, _ = levels_above(_sorted_digests(nodes)[1], key[1].as_py(), height)
        return pa.table({"tree": key[:1], "position": key[1:], "digest": [root.decode()]})

    passes = [nodes.select("tree", "position", "digest")]
    while True:
        passes.append(staged(_in_chunks(passes[-1], height).applyInArrow(climb, _NODES), "manifest-nodes"))
        if not passes[-1].where("position > 0").take(1):
            return passes


def _descend(passes: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """From the paths of the trees' tops, the paths of the nodes of the first pass."""

    def extend(key: tuple, nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, digests = _sorted_digests(nodes)
        _, levels = levels_above(digests, key[1].as_py(), height)
        upper, subroot = above["path"][0].as_py(), above["subroot"][0].as_py()
        own = [[{"left": s.left.decode(), "right": s.right.decode()} for s in _way_up(levels, k)] for k in range(len(digests))]
        columns = [nodes["tree"], nodes["position"], pa.array([subroot] * len(own), pa.string())]
        path = pa.array([steps + upper for steps in own], above.schema.field("path").type)
        return pa.table([*columns, path], ["tree", "position", "subroot", "path"])

    for nodes in reversed(passes):
        tops = _in_chunks(nodes, height).cogroup(tops.groupBy("tree", "position")).applyInArrow(extend, _PLACES)
    return tops


def build_manifest(docs: DataFrame, height: int = HEIGHT) -> Manifest:
    """The manifest of a corpus with the columns ``FIELDS``.

    Leaves of one source are ordered by ``doc_id``, null first; rows that repeat
    an id are ordered by their digests. Sources are ordered by their bytes, null
    first. An empty corpus has no root.
    """
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("tree"), leaf_digest().alias("digest"))
    leaves = staged(_numbered(staged(leaves, "leaves"), "doc_id", "digest"), "numbered-leaves")
    passes = _climb(leaves, height)
    subroots = passes[-1].select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("source"), F.col("digest"))
    # Trees have different names, so their order is that of the sources.
    sources = staged(_numbered(subroots, "source"), "manifest-sources")
    over = _climb(sources, height)
    top = over[-1].first()
    ends = over[-1].selectExpr("tree", "position", "digest AS subroot", f"CAST(array() AS {_PATH.removeprefix('path ')}) AS path")
    ways = _descend(over[:-1], ends, height).select("position", "path")
    tops = sources.join(ways, "position").selectExpr("source AS tree", "0L AS position", "digest AS subroot", "path")
    return Manifest(leaves, staged(_descend(passes[1:-1], tops, height), "manifest-paths"), top and top.digest, height)


def _nth_copy(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "row_number() OVER (PARTITION BY doc_id ORDER BY digest) AS copy")


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check documents as they are now against the manifest, a row a recorded document.

    ``folded_root`` is the root that the present document gives with all others
    as recorded; ``verified`` says whether that is the manifest's. A document
    that is gone has no folded root and isn't verified; documents that were
    added since aren't reported. ``proof_sha256`` digests the siblings on the
    way to the root. Rows that repeat an id are matched in the order of their digests.
    """
    root, height = manifest.root, manifest.height

    def fold(key: tuple, leaves: pa.Table, above: pa.Table) -> pa.Table:
        leaves, digests = _sorted_digests(leaves)
        _, levels = levels_above(digests, key[1].as_py(), height)
        upper, subroot = _resumed(above["path"][0].as_py()), above["subroot"][0].as_py()
        upper_siblings = b"".join(s.left + s.right for s in upper)
        proofs, folded = [], []
        for nth, now in enumerate(leaves["now"].to_pylist()):
            way = _way_up(levels, nth)
            proofs.append(hashlib.sha256(b"".join(s.left + s.right for s in way) + upper_siblings).hexdigest())
            folded.append(now and functools.reduce(lambda digest, slot: slot.fold(digest), [*way, *upper], now.encode()).decode())
        n = len(digests)
        columns = [leaves["doc_id"], leaves["digest"], [subroot] * n, [root] * n, proofs, pa.array(folded, pa.string()), [f == root for f in folded]]
        return pa.table(columns, ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    present = _nth_copy(docs.select(F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("digest")))
    recorded = _nth_copy(manifest.leaves)
    same = recorded["doc_id"].eqNullSafe(present["doc_id"]) & (recorded["copy"] == present["copy"])
    both = recorded.join(present, same, "left").select(recorded["doc_id"], "tree", "position", recorded["digest"], present["digest"].alias("now"))
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _in_chunks(both, height).cogroup(manifest.paths.groupBy("tree", "position")).applyInArrow(fold, schema)
