"""Best-fit packing of documents into training sequences.

Documents are encoded, cut only where they are longer than a sequence, and
packed in bulk-synchronous rounds. A round takes all documents of one length,
longest first, and all gaps in ascending order; a sweep gives the documents
the smallest gaps that hold them, the k-th document taking the k-th free
place, and the gaps shrink for the next round.

Lengths are bounded by the sequence length, so documents and gaps of one size
are swept together as one range with a count. The sweep over ranges has a few
thousand steps for any corpus. Counting, ranking and placing the documents,
which is the work that grows, is distributed.
"""

from __future__ import annotations

import bisect
import functools
import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.corpus import row_key, small_batches, staged

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
CACHED_CHUNKS = 250_000  # a worker's cache of encoded chunks starts anew beyond so many
TEXTS_AT_ONCE = 500  # texts encoded together
SALTS = 64  # parts into which the documents of one length are split for ranking


class ChunkEncoder:
    """Token ids of texts, by way of a cache of their chunks.

    The tokenizer lower-cases, drops white space and never joins text across
    it, so the ids of a text are those of its chunks between ASCII white
    space, in order. New chunks that are one Latin word, perhaps with
    punctuation behind it, are encoded together by ``tiktoken``, which is
    several times faster and gives the same ids for single words; any other
    chunk is left to ``tokenizers``, and so are texts that name a special token,
    which becomes that token.
    """

    def __init__(self, tokenizer_json: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core

        self.cache: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        special = {t["content"] for t in spec["added_tokens"]}
        self.special = re.compile(b"|".join(re.escape(s.encode()) for s in special) or rb"(?!)")
        shown = byte_letters()  # a zero byte stands for the end-of-word mark; no word holds one
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in special:
                ends = token.endswith("</w>")
                ranks[bytes(shown[c] for c in token.removesuffix("</w>")) + b"\0" * ends] = rank
        self.words = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.is_last = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.is_last[[rank for token, rank in ranks.items() if token.endswith(b"\0")]] = True

    def _learn(self, chunks: set[bytes]) -> None:
        words: dict[bytes, None] = {}
        split: list[tuple[bytes, bytes, bytes]] = []
        others: list[bytes] = []
        for chunk in chunks:
            word = chunk.rstrip(b".,;:!?%$&*#")
            if not word.isalpha():  # of bytes, isalpha() knows a to z only
                letters = word.decode("utf-8", "replace").lower()
                if not letters.isalpha() or max(letters) >= "\u0250":
                    others.append(chunk)
                    continue
                plain = letters.encode()
            else:
                plain = word
            words[plain] = None
            split.append((chunk, plain, chunk[len(word) :]))
        tails = {tail for _, _, tail in split}.difference(self.cache, [b""])
        slow = [*others, *tails]
        for chunk, found in zip(slow, self._slowly(slow), strict=True):
            self.cache[chunk] = found
        joined = b"\0".join([*words, b""]).decode()
        ids = np.array(self.words.encode_ordinary(joined), dtype="<u4")
        ends = (4 * (np.flatnonzero(self.is_last[ids]) + 1)).tolist()
        packed = ids.tobytes()
        found = {w: packed[i:j] for w, i, j in zip(words, [0, *ends[:-1]], ends, strict=True)} if words else {}
        self.cache.update({chunk: found[w] + self.cache[tail] if tail else found[w] for chunk, w, tail in split})

    def _slowly(self, chunks: list[bytes]) -> list[bytes]:
        texts = [c.decode("utf-8", "replace") for c in chunks]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; null counts as empty."""
        if len(self.cache) > CACHED_CHUNKS:
            self.cache.clear()
        whole = {k: t for k, t in enumerate(texts) if t and self.special.search(t)}
        chunks = [b"" if k in whole else (t or b"") for k, t in enumerate(texts)]
        chunks = [t.lower().split() for t in chunks]  # of bytes, lower() changes A to Z only
        found = [list(map(self.cache.get, c)) for c in chunks]
        new: set[bytes] = set()
        for c, ids in zip(chunks, found, strict=True):
            new.update(compress(c, map(not_, ids)))
        self._learn(new)
        encoded = [b"".join([i or self.cache[k] for i, k in zip(ids, c, strict=True)]) for c, ids in zip(chunks, found, strict=True)]
        for k, ids in zip(whole, self._slowly(list(whole.values())), strict=True):
            encoded[k] = ids
        return encoded


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for their own code; the other bytes
    take the letters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


@functools.lru_cache(maxsize=1)
def chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_json)


def encode_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode whole texts and cut those longer than ``length`` tokens.

    Every document ends in the id 0; a null text is that id alone. Returns a
    row a piece: ``doc_id``, ``row_key``, ``piece``, ``start``, ``length`` and
    ``ids_crc32``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        sent = small_batches(docs.sparkSession).sparkContext.broadcast(f.read())
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(sent.value)
        for batch in batches:
            rows: list[tuple[int, int, int, int]] = []
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch["text"].slice(at, TEXTS_AT_ONCE).to_pylist()
                for row, ids in enumerate(encoder.encode(texts), at):
                    ids += end
                    for start in range(0, len(ids) // 4, length):
                        part = ids[4 * start : 4 * (start + length)]
                        rows.append((row, start, len(part) // 4, zlib.crc32(part)))
            row, start, size, crc = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True)) if rows else [pa.array([], pa.int64())] * 4
            piece = pa.array(np.asarray(start) // length, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(row), batch["row_key"].take(row), piece, start, size, crc],
                ["doc_id", "row_key", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, row_key long, piece int, start long, length long, ids_crc32 long")


@dataclass
class Placement:
    """Where documents of one length go: from rank ``first`` on, ``each`` to a sequence from ``sequence`` on."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def best_fit(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Pack ``counts[length]`` documents of each length, longest first, each into the smallest gap that holds it.

    All sequences with equal contents form one range (gap, first sequence,
    number). The document after one that went into a gap fits best into the
    rest of the same gap, as long as that holds it; so a sweep fills every gap
    it takes with as many documents of its length as fit.
    """
    placed: list[Placement] = []
    gaps: list[tuple[int, int, int]] = []  # ascending
    opened = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        shrunk: list[tuple[int, int, int]] = []
        while left:
            at = bisect.bisect_left(gaps, (length,))
            if at == len(gaps):  # no gap holds it: open as many sequences as the rest needs
                number = -(-left // (capacity // length))
                gaps.append((capacity, opened, number))
                opened += number
            gap, sequence, number = gaps.pop(at)
            each = min(gap // length, left)
            used = min(number, left // each)
            placed.append(Placement(length, rank, each, sequence, capacity - gap))
            rank += each * used
            left -= each * used
            if gap > each * length:
                shrunk.append((gap - each * length, sequence, used))
            if used < number:
                bisect.insort(gaps, (gap, sequence + used, number - used))
        for rest in shrunk:
            bisect.insort(gaps, rest)
    return placed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` has a ``length`` of 1 or more and columns that identify its
    rows. Each sequence is filled from 0 without holes. Documents of one length
    are ranked in ``SALTS`` parts, so a very frequent length isn't one task's.
    """
    spark = pieces.sparkSession
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "row_key", "piece"), F.lit(SALTS)).cast("int"))
    parts = salted.groupBy("length", "salt").count().collect()  # at most capacity * SALTS rows
    counts: dict[int, int] = {}
    offsets = np.zeros((capacity + 1, SALTS), dtype=np.int64)
    for row in sorted(parts):
        offsets[row.length, row.salt] = counts.get(row.length, 0)
        counts[row.length] = counts.get(row.length, 0) + row["count"]
    placed = sorted(best_fit(counts, capacity), key=lambda p: (p.length, p.first))
    table = np.array([(p.length, p.first, p.each, p.sequence, p.offset) for p in placed], dtype=np.int64).reshape(-1, 5)
    sent = spark.sparkContext.broadcast((table, offsets))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, salt, nth):
        import pandas as pd

        table, offsets = sent.value
        rank = offsets[length, salt] + nth - 1
        shift = 1 << 40  # more documents than a length ever has
        row = table[np.searchsorted(table[:, 0] * shift + table[:, 1], length * shift + rank, side="right") - 1]
        beyond = np.asarray(rank) - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + beyond // row[:, 2], "offset": row[:, 4] + beyond % row[:, 2] * np.asarray(length)})

    ranked = salted.selectExpr("*", "row_number() OVER (PARTITION BY length, salt ORDER BY doc_id, row_key, piece) AS nth")
    found = ranked.withColumn("place", place("length", "salt", "nth"))
    return found.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode, cut and pack documents; a row a piece with its place, no row is lost.

    Rows that repeat an id are packed each; nulls in other columns don't matter.
    """
    return pack(staged(encode_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)
