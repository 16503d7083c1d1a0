"""Exact duplicates found by counting quotient filters.

Every partition counts its texts' 64-bit fingerprints in a quotient filter: a
fingerprint's high bits (the quotient) name a slot, and a slot holds the sorted
remainders with their counts. Filters merge without loss, slot by slot, by
merging sorted remainders and adding counts. Only texts whose fingerprint is
counted more than once are then compared byte by byte.

Texts are equal when they are the same after lower-casing the letters A to Z;
a null text counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.corpus import in_filter, membership_filter, row_key, small_batches, staged, without_rows

QUOTIENT_BITS = 12  # slots of the merged filter; at 10^10 texts a slot holds 2.4 million remainders


def normalise(text: bytes | None) -> bytes:
    return (text or b"").lower()  # of bytes, lower() changes A to Z only


def _digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key``, SHA-256 of the normalised text and its first 8 bytes as the fingerprint."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(normalise(t)).digest() for t in batch["text"].to_pylist()]
            prints = np.frombuffer(b"".join(d[:8] for d in found), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(found, pa.binary()), pa.array(prints)], ["doc_id", "row_key", "sha", "fingerprint"])

    rows = docs.select("doc_id", row_key().alias("row_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(digest, "doc_id long, row_key long, sha binary, fingerprint long")


def _count(fingerprints: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slots of a quotient filter: quotient, sorted remainders, and the sum of counts of each."""
    values, at = np.unique(fingerprints, return_inverse=True)
    total = np.bincount(at, weights=counts, minlength=len(values)).astype(np.int64)
    quotients = values >> np.uint64(64 - QUOTIENT_BITS)
    remainders = values & np.uint64((1 << 64 - QUOTIENT_BITS) - 1)
    borders = np.flatnonzero(np.diff(quotients)) + 1
    for q, r, n in zip(np.split(quotients, borders), np.split(remainders, borders), np.split(total, borders), strict=True):
        if len(q):
            yield int(q[0]), r, n


_SLOT = "quotient int, remainders binary, counts binary"


def _slots(found: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    rows = [(q, r.tobytes(), n.tobytes()) for q, r, n in found]
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)],
        ["quotient", "remainders", "counts"],
    )


def partition_filters(digests: DataFrame) -> DataFrame:
    """One quotient filter a partition, as rows of slots."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = [np.asarray(b["fingerprint"]).view(np.uint64) for b in batches]
        if prints:
            every = np.concatenate(prints)
            yield _slots(_count(every, np.ones(len(every))))

    return digests.select("fingerprint").mapInArrow(build, _SLOT)


def merged_filter(filters: DataFrame) -> DataFrame:
    """Merge the slots of all partitions; a slot's sorted remainders keep the sum of their counts.

    A fingerprint is in at most one entry of each partition's slot, so a text
    repeated a billion times adds one entry a partition.
    """

    def merge(key: tuple, slots: pa.Table) -> pa.Table:
        remainders = np.concatenate([np.frombuffer(r, np.uint64) for r in slots["remainders"].to_pylist()])
        counts = np.concatenate([np.frombuffer(n, np.int64) for n in slots["counts"].to_pylist()])
        values, at = np.unique(remainders, return_inverse=True)
        total = np.bincount(at, weights=counts).astype(np.int64)
        return pa.Table.from_batches([_slots(iter([(key[0].as_py(), values, total)]))])

    return filters.groupBy("quotient").applyInArrow(merge, _SLOT)


def repeated(filters: DataFrame) -> DataFrame:
    """Fingerprints that a merged filter counts more than once."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, r, n in zip(*(batch[c].to_pylist() for c in ("quotient", "remainders", "counts")), strict=True):
                often = np.frombuffer(r, np.uint64)[np.frombuffer(n, np.int64) > 1]
                whole = often | np.uint64(q << 64 - QUOTIENT_BITS)
                yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64))], ["fingerprint"])

    return filters.mapInArrow(unpack, "fingerprint long")


def _verified_groups(docs: DataFrame, often: DataFrame) -> DataFrame:
    """Groups of texts with equal bytes: SHA-256, number of documents, largest ``doc_id``.

    Only texts whose fingerprint may be repeated leave their partition.
    Grouping by the text itself compares the bytes, and copies in one
    partition are one row before the shuffle.
    """
    sent = small_batches(docs.sparkSession).sparkContext.broadcast(membership_filter(often))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [normalise(t) for t in batch["text"].to_pylist()]
            prints = np.frombuffer(b"".join(hashlib.sha256(t).digest()[:8] for t in texts), dtype=np.int64)
            chosen = np.flatnonzero(in_filter(sent.value, prints))
            ids = batch["doc_id"].take(pa.array(chosen))
            yield pa.RecordBatch.from_arrays([ids, pa.array([texts[i] for i in chosen], pa.binary())], ["doc_id", "text"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    same = rows.mapInArrow(suspects, "doc_id long, text binary").groupBy("text")
    groups = same.agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id"))
    return groups.where("group_size > 1").select(F.unhex(F.sha2("text", 256)).alias("sha"), "group_size", "keep_id")


def find_copies(docs: DataFrame) -> DataFrame:
    """Group the documents with equal texts; of each group the one with the largest ``doc_id`` stays.

    ``docs`` has ``doc_id`` (long) and ``text``. Returns a row for each of its
    rows: ``doc_id``, ``row_key``, ``keep_id``, ``group_size`` (rows with this
    text), ``kept`` and ``text_sha256``. Rows that repeat both id and text are
    all marked as kept. A row without an id is kept only when no row of its
    group has one. No rows give no rows.
    """
    small_batches(docs.sparkSession)
    digests = staged(_digests(docs), "text-digests")
    often = staged(repeated(merged_filter(partition_filters(digests))), "repeated-fingerprints")
    groups = _verified_groups(docs, often)
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "sha", "left").select(
        "doc_id",
        "row_key",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with its own columns.

    Rows that repeat both the id and the text of another row go too.
    """
    gone = staged(find_copies(docs).where("NOT kept").select("doc_id", "row_key").distinct(), "copies")
    return without_rows(docs, gone)
