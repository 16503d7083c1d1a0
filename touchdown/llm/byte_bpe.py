"""Byte-level BPE encoding and decoding by recursive SQL inside each partition.

A text is split by a pattern, and each match is merged on its own. The merging
is a recursive DuckDB query over rows of (word, position, token): neighbours
join the merge table, every word contracts its leftmost pair of the lowest
rank, and a word without such a pair is finished. Decoding joins ids to their
bytes and aggregates them in order.

A worker keeps what it has encoded, so a word that comes up again costs one
look-up. Spark hands out the texts and carries the ids.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator
from itertools import compress
from operator import not_

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.corpus import small_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_CHUNKS = 450_000  # a worker's cache starts anew beyond so many
TEXTS_AT_ONCE = 500  # texts encoded or decoded by one query
LONG_WORD = 200  # bytes from which a word's equal pairs are contracted together

# A match of the pattern never joins white space to what stands before it, so
# white space with what follows it can be encoded on its own. Python's \s also
# holds the four separators U+001C to U+001F, which the pattern's doesn't.
_SPACE = r"[^\S\x1c-\x1f]"
_CHUNK = re.compile(rf"{_SPACE}*[\S\x1c-\x1f]+|{_SPACE}+")

# One window over all words is faster than one a word; a pair must lie within a word to be joined.
MERGE_WORDS = """
WITH RECURSIVE state(round, word, pos, token) AS (
    SELECT 0, word, pos, token FROM letters
    UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT s.*, lead(word) OVER ordered AS next_word, lead(token) OVER ordered AS next_token, lag(pos) OVER ordered AS pos_before
        FROM state s WINDOW ordered AS (ORDER BY word, pos)
    ), ranked AS MATERIALIZED (
        SELECT pairs.*, merged FROM pairs LEFT JOIN merges ON token = first AND next_token = second AND word = next_word
    ), best AS (
        SELECT word, min(merged::BIGINT << 32 | pos) AS pair FROM ranked GROUP BY word HAVING pair IS NOT NULL
    )
    SELECT round + 1, word, pos, CASE WHEN pos = pair & 4294967295 THEN (pair >> 32)::INTEGER ELSE token END
    FROM ranked JOIN best USING (word)
    WHERE pos = 0 OR pos_before <> pair & 4294967295)
)
SELECT word, token FROM state JOIN (SELECT word, max(round) AS round FROM state GROUP BY word) USING (word, round)
ORDER BY word, pos
"""

# One round for a single long word: every pair of the lowest rank at once, of overlapping ones every second.
MERGE_LONG_WORD = """
WITH pairs AS MATERIALIZED (
    SELECT pos, token, lead(token) OVER (ORDER BY pos) AS next_token FROM long_word
), ranked AS MATERIALIZED (
    SELECT pos, token, merged FROM pairs LEFT JOIN merges ON token = first AND next_token = second ORDER BY pos
), hits AS MATERIALIZED (
    SELECT *, coalesce(merged = (SELECT min(merged) FROM ranked), false) AS hit FROM ranked
), runs AS (
    SELECT *, hit AND (pos - coalesce(max(CASE WHEN NOT hit THEN pos END) OVER (ORDER BY pos), 0)) % 2 = 1 AS joined FROM hits
)
SELECT CASE WHEN joined THEN merged ELSE token END AS token, joined FROM runs
QUALIFY NOT coalesce(lag(joined) OVER (ORDER BY pos), false) ORDER BY pos
"""

DECODE = """
SELECT text, unhex(string_agg(bytes, '')) AS decoded
FROM (SELECT text, bytes FROM tokens JOIN vocabulary USING (token) ORDER BY pos)
GROUP BY text ORDER BY text
"""


class Codec:
    """A vocabulary in an in-memory database of one task, with a cache of encoded chunks."""

    def __init__(self, rank_file: bytes) -> None:
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        split = [
            (a, b, rank)
            for token, rank in self.ranks.items()
            for k in range(1, len(token))
            if (a := self.ranks.get(token[:k])) is not None and (b := self.ranks.get(token[k:])) is not None
        ]
        self.db = duckdb.connect(config={"threads": 1})
        self._table("merges", dict(zip(("first", "second", "merged"), np.array(split, dtype=np.int32).reshape(-1, 3).T, strict=True)))
        self._table("vocabulary", {"token": np.array([*self.ranks.values()], np.int32), "bytes": [t.hex() for t in self.ranks]})
        self.cache: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN)

    def _table(self, name: str, columns: dict) -> None:
        self._view(columns)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")

    def _view(self, columns: dict, name: str = "given") -> None:
        self.db.register(name, pa.table({k: pa.array(v) for k, v in columns.items()}))

    def _merge(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of each word as 32-bit integers, in order."""
        sizes = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        pos = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self._view({"word": word, "pos": pos, "token": self.letters[np.frombuffer(b"".join(words), np.uint8)]}, "letters")
        merged = self.db.sql(MERGE_WORDS).to_arrow_table()
        ids = np.asarray(merged["token"]).astype("<i4").tobytes()
        ends = 4 * np.searchsorted(np.asarray(merged["word"]), np.arange(len(words)), side="right")
        yield from (ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True))

    def _merge_long(self, word: bytes) -> bytes:
        tokens = self.letters[np.frombuffer(word, np.uint8)]
        while True:
            self._view({"pos": np.arange(1, len(tokens) + 1), "token": tokens}, "long_word")
            found = self.db.sql(MERGE_LONG_WORD).to_arrow_table()
            if len(found) == len(tokens):
                return tokens.astype("<i4").tobytes()
            tokens = np.asarray(found["token"])

    def _learn(self, chunks: set[str]) -> None:
        words = {c: self.split.findall(c) for c in chunks}
        new = list({w for ws in words.values() for w in ws}.difference(self.cache))
        short = []
        for w in new:
            encoded = w.encode()
            if (rank := self.ranks.get(encoded)) is not None:
                self.cache[w] = rank.to_bytes(4, "little")
            elif len(encoded) >= LONG_WORD:
                self.cache[w] = self._merge_long(encoded)
            else:
                short.append((w, encoded))
        if short:
            self.cache.update(zip([w for w, _ in short], self._merge([e for _, e in short]), strict=True))
        self.cache.update({c: b"".join([self.cache[w] for w in ws]) for c, ws in words.items()})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text as little-endian 32-bit integers; null counts as empty."""
        if len(self.cache) > CACHED_CHUNKS:
            self.cache.clear()
        chunks = [_CHUNK.findall(t or "") for t in texts]
        found = [list(map(self.cache.get, c)) for c in chunks]
        new: set[str] = set()
        for c, ids in zip(chunks, found, strict=True):
            new.update(compress(c, map(not_, ids)))
        if new:
            self._learn(new)
        return [b"".join([i or self.cache[k] for i, k in zip(ids, c, strict=True)]) for c, ids in zip(chunks, found, strict=True)]

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Bytes of each text, given all ids in a row and the number of ids of each text."""
        texts = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self._view({"text": texts, "pos": np.arange(len(ids), dtype=np.int64), "token": ids}, "tokens")
        found = self.db.sql(DECODE).to_arrow_table()
        decoded = dict(zip(found["text"].to_pylist(), found["decoded"].to_pylist(), strict=True))
        return [decoded.get(k, b"") for k in range(len(sizes))]


@functools.lru_cache(maxsize=1)
def _codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def _mapped(df: DataFrame, column: str, rank_path: str, make, kind: str, name: str) -> DataFrame:
    """Add a column that ``make(codec, array)`` derives from runs of another column."""
    with open(rank_path, "rb") as f:
        sent = small_batches(df.sparkSession).sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(sent.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*part.columns, make(codec, part[column])], [*batch.schema.names, name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
    return df.mapInArrow(run, ", ".join([*fields, f"`{name}` {kind}"]))


def encode(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id`` and the token ids of each whole text, as the array ``ids``.

    Null and empty texts have no ids; every row of ``docs`` gives one.
    """

    def ids(codec: Codec, texts: pa.Array) -> pa.Array:
        found = codec.encode(texts.to_pylist())
        offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return _mapped(docs.select("doc_id", F.col("text").cast("string")), "text", rank_path, ids, "array<int>", "ids").drop("text")


def decode(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add the bytes that the array ``ids`` stands for, as ``decoded``."""

    def texts(codec: Codec, ids: pa.Array) -> pa.Array:
        sizes = np.asarray(ids.value_lengths().fill_null(0))
        return pa.array(codec.decode(np.asarray(ids.flatten()), sizes), pa.binary())

    return _mapped(encoded, "ids", rank_path, texts, "binary", "decoded")
