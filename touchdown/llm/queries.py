"""The corpus operators applied to a folder of tables, one function a query."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm import (
    byte_bpe,
    chat_format,
    corpus,
    exact_dedup,
    html_text,
    language_id,
    near_dedup,
    packing,
    toxicity,
    vector_search,
    voronoi_join,
)
from touchdown.llm import token_counts as token_lengths


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, told from its text."""
    docs = corpus.documents(spark, tables_dir, "lang")
    model = language_id.learn_languages(docs.where(~corpus.is_held_out()))
    told = language_id.with_language(docs.select("doc_id", "text"), model)
    return told.select("doc_id", corpus.is_held_out().alias("held_out"), "language.lang_pred", "language.score")


def toxicity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that toxicity may be learned from."""
    return corpus.read_table(spark, tables_dir, "labels", {"doc_id": "long", "toxic": "int"}).where(~corpus.is_held_out())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether it counts as toxic."""
    docs = corpus.documents(spark, tables_dir)
    grammar = toxicity.learn_toxicity(docs, toxicity_labels(spark, tables_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.with_toxicity(docs, grammar, "score").select("doc_id", corpus.is_held_out().alias("held_out"), "score", predicted)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each stays."""
    return exact_dedup.find_copies(corpus.documents(spark, tables_dir)).drop("row_key")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    docs = corpus.documents(spark, tables_dir)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).drop("row_key")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return near_dedup.group_near_copies(corpus.documents(spark, tables_dir), words=4).drop("row_key")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode the ids again; digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(corpus.documents(spark, tables_dir), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, quantiles and truncated totals of the corpus for every context limit."""
    docs = corpus.documents(spark, tables_dir)
    return token_lengths.context_limits(token_lengths.length_histogram(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = corpus.read_table(spark, tables_dir, "pages", {"page_id": "long", "url": "string", "html": "string"})
    extracted = html_text.with_main_text(pages)
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return vector_search.nearest(vectors, F.col("vec_id") % 50 == 0)


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth one, in whole numbers."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return voronoi_join.highest_products(vectors, F.col("vec_id") % 100 == 0)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, then read them back and describe what was read.

    Windows come sorted to each task, which digests a conversation as it
    streams by, so a conversation may be longer than memory.
    """
    windows = chat_format.format_windows(turns, tokenizer_file("byte_bpe_50k.tiktoken"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, n, loss_chars, chars, turns_hash, loss_hash = None, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        done: list[tuple] = []
        for batch in batches:
            for row in batch.to_pylist():
                if n and row["conv_id"] != open_id:
                    done.append((open_id, n, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars))
                    n, loss_chars, chars, turns_hash, loss_hash = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                open_id, text = row["conv_id"], row["formatted"]
                chars += len(text)
                for role, body in chat_format.parse(text)[row["repeated"] :]:
                    n += 1
                    turns_hash.update(f"{role}\n{body}\n".encode())
                for start, end in row["loss"]:
                    body = chat_format.unescape(text[start:end])
                    loss_chars += len(body)
                    loss_hash.update(body.encode())
            if len(done) > 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done])
                done = []
        if n:
            done.append((open_id, n, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars))
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, d, strict=True)) for d in done])

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.mapInArrow(digest, schema)
