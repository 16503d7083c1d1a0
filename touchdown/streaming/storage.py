"""Small helpers for per-batch outputs that make micro-batches idempotent."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def state_on_disk(spark: SparkSession) -> None:
    """Keep the state of streaming queries in RocksDB, so that it needn't fit in an executor's memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


@contextmanager
def few_state_parts(spark: SparkSession) -> Iterator[None]:
    """Split the state of a query started inside into two parts a core.

    Each trigger starts a Python worker and opens a store for every part, which
    takes longer than the work on its rows when there are many. A query that is
    resumed keeps the number it began with.
    """
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(min(int(usual), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def latest_complete(spark: SparkSession, folder: str) -> str | None:
    """The last name, in alphabetical order, among the ``v-*`` folders whose write is complete."""
    fs, p = _fs_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return max((n for n in names if n.startswith("v-") and exists(spark, f"{folder}/{n}/_SUCCESS")), default=None)


def write_batch_once(df: DataFrame, folder: str, batch_id: int) -> bool:
    """Write one micro-batch's rows to ``folder/batch_id=N`` unless that batch is already complete.

    A retried micro-batch recomputes the same rows, so a batch whose write
    finished (``_SUCCESS`` present) is skipped and readers never see it twice.
    Returns True when rows were written.
    """
    target = f"{folder}/batch_id={batch_id}"
    if exists(df.sparkSession, f"{target}/_SUCCESS"):
        return False
    df.write.mode("overwrite").parquet(target)
    return True
