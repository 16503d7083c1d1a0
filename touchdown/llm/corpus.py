"""Helpers shared by the corpus operators: readers, folds, staging and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.settings import run_dir

FOLDS = 5  # a document is held out when crc32 of its id, as text, is divisible by this

SAMPLED_CHARS = 200_000  # characters of one text in a sample that a model is fitted to, at most

# Bits of the filter that membership_filter() builds: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26
_BUCKET_BITS = 1 << 15  # bits in one bucket of Spark's bitmap functions


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: dict[str, str]) -> DataFrame:
    """The named columns of a table, each cast to the type given for it."""
    table = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return table.select(*[F.col(c).cast(kind).alias(c) for c, kind in columns.items()])


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``doc_id`` and ``text`` of the documents table, and further columns if named."""
    kinds = {"doc_id": "long", "text": "string"} | dict.fromkeys(columns, "string")
    return read_table(spark, tables_dir, "documents", kinds)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of every training sample; null ids are held out too."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks only and nothing upstream runs twice.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> SparkSession:
    """Hand Python workers a thousand rows at a time, so that texts take little of their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that the DataFrame doesn't use yet."""
    taken = {c.lower() for c in df.columns}
    while wanted in taken:
        wanted = f"_{wanted}"
    return wanted


def sampled_texts(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int = SAMPLED_CHARS) -> list[tuple[str, str]]:
    """Different texts of at most ``per_label`` documents a label, as (label, text) pairs on the driver.

    ``labels`` has ``doc_id`` and ``label``; documents are chosen by the hash
    of their id, so the choice doesn't depend on partitioning. Only the chosen
    texts leave their partition, each up to ``max_chars``. Hashes are counted in
    ranges first, so that only documents in the lowest ranges are ranked.
    """
    known = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").selectExpr("doc_id", "string(label) AS label", "xxhash64(doc_id) AS hash")
    ranged = known.withColumn("range", F.shiftright("hash", 54))
    lower = "coalesce(sum(count) OVER (PARTITION BY label ORDER BY range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    lowest = ranged.groupBy("label", "range").count().selectExpr("label", "range", f"{lower} AS lower").where(F.col("lower") < per_label)
    near = ranged.join(F.broadcast(lowest), ["label", "range"])  # 1024 ranges a label at most
    ranked = near.selectExpr("doc_id", "label", "row_number() OVER (PARTITION BY label ORDER BY hash, doc_id) AS nth")
    chosen = F.broadcast(ranked.where(F.col("nth") <= per_label).drop("nth"))  # per_label rows a label at most
    rows = docs.select("doc_id", F.substring("text", 1, max_chars).alias("text")).where("text IS NOT NULL").join(chosen, "doc_id")
    return sorted({(r.label, r.text) for r in rows.select("label", "text").collect()})


def membership_filter(keys: DataFrame) -> bytes:
    """An 8 MB bitmap of the keys' slots: a key in ``keys`` is always found, few others are.

    ``keys`` has one long column. Its size doesn't depend on the number of
    keys, so it can be sent to every task; it only spares rows that can't
    match from being shuffled, and an exact join must follow.
    """
    slot = F.pmod(F.col(keys.columns[0]), F.lit(FILTER_BITS))
    parts = keys.select((slot / _BUCKET_BITS).cast("int").alias("bucket"), (slot % _BUCKET_BITS).alias("bit"))
    rows = parts.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    found = bytearray(FILTER_BITS // 8)
    for r in rows:
        at = r.bucket * _BUCKET_BITS // 8
        found[at : at + len(r.bits)] = r.bits
    return bytes(found)


def in_filter(found: bytes, keys):
    """Which of an int64 array's keys may be in the filter."""
    import numpy as np

    slot = np.asarray(keys, dtype=np.int64) % FILTER_BITS
    return (np.frombuffer(found, dtype=np.uint8)[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def row_key() -> Column:
    """With ``doc_id``, tells rows apart that repeat an id with another text."""
    return F.xxhash64("doc_id", "text")


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and row key are not in ``gone``, each once."""
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key())
    same = keyed["doc_id"].eqNullSafe(gone["doc_id"]) & (keyed[key] == gone["row_key"])
    return keyed.join(gone, same, "left_anti").dropDuplicates(["doc_id", key]).drop(key)
