"""Clean a corpus for training: from raw documents to packed sequences, in five stages.

Each stage is written as Parquet and read back before the next one starts, so
a failed stage is repeated alone. Run it on a folder of tables with

    spark-submit corpus_pipeline.py TABLES_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from touchdown.llm import corpus, exact_dedup, language_id, near_dedup, packing, queries, toxicity


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no known language: those without a letter, letter junk and other languages."""
    return language_id.keep_known_language(docs, language_id.learn_languages(docs.where(~corpus.is_held_out())))


def harmless(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return toxicity.drop_toxic(docs, toxicity.learn_toxicity(docs, queries.toxicity_labels(spark, tables_dir)))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles are at least 80 % alike."""
    return near_dedup.drop_near_copies(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents that are left in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json")).drop("row_key")


STAGES = [
    ("language identification", known_languages),
    ("toxicity", harmless),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = corpus.staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).groupBy().count().show()
