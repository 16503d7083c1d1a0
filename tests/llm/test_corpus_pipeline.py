"""The whole cleaning pipeline over a small folder of tables, made up here."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component string, row_key string"
WORDS = {"aa": ["th", "ing", "er", "on"], "bb": ["sch", "ung", "ein", "keit"]}


def _tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_drop_what_they_are_for_and_pack_the_rest(spark, tmp_path):
    rng = random.Random(2)
    prose = lambda lang, n=80: " ".join("".join(rng.choices(WORDS[lang], k=3)) for _ in range(n))
    texts = [(prose(lang), lang) for lang in WORDS for _ in range(150)]
    toxic = set(range(0, 300, 6))
    texts = [(f"{t} Blorken that you are." if k in toxic else t, lang) for k, (t, lang) in enumerate(texts)]
    first = next(k for k in range(300) if k not in toxic)
    words = texts[first][0].split()
    texts += [(texts[first][0].upper(), "aa"), (" ".join([*words[:-1], "other"]), "aa"), ("", None), (None, None), ("12 34 !", "aa")]
    docs = [(k, t, lang, None, None, "x", "y") for k, (t, lang) in enumerate(texts)]
    folder = _tables(spark, tmp_path, docs, [(k, 1, int(k in toxic)) for k in range(300)])
    left = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert left == set(range(302)) - toxic - {first, 301}  # of equal texts the last one stays, of similar ones the first
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language identification", "toxicity", "exact deduplication", "near-duplicate removal", "packing"]


def test_stages_keep_the_columns_and_take_empty_tables(spark, tmp_path):
    folder = _tables(spark, tmp_path, [], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    assert corpus_pipeline.run(spark, folder).agg(F.count("*")).first()[0] == 0
