"""Readers that apply the fixed schemas and conform column types.

Batch readers accept Parquet (the default) or any format Spark reads; the
JDBC case takes a URL and table through ``options``. Streaming readers read a
folder of Parquet files as they arrive, with a bounded number of files per
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _read(spark: SparkSession, path: str | None, schema, fmt: str, options: dict) -> DataFrame:
    reader = spark.read.format(fmt).options(**options)
    if fmt == "jdbc":
        return _conform(reader.load(), schema)
    if fmt in ("parquet", "orc"):
        return _conform(reader.load(path), schema)
    return _conform(reader.schema(schema).load(path), schema)


def read_messages(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """Feed messages: msg_seq, routing_key, published_at, ingest_ts, body."""
    return _read(spark, path, schemas.MESSAGES, fmt, options)


def read_state_vectors(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """The archive of decoded reports, one row per stored report."""
    return _read(spark, path, schemas.STATE_VECTORS, fmt, options)


def read_airports(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """The airport list, from Parquet or, with ``fmt="jdbc"``, from a database table."""
    return _read(spark, path, schemas.AIRPORTS, fmt, options)


def read_flight_data(spark: SparkSession, path: str | None = None, fmt: str = "parquet", **options) -> DataFrame:
    """The arrivals table."""
    return _read(spark, path, schemas.FLIGHT_DATA, fmt, options)


def stream_messages(spark: SparkSession, folder: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Feed messages read as an endless stream of Parquet files in a folder.

    The schema is fixed, so no file is sampled; progress is kept by the
    query's checkpoint and each trigger takes at most ``max_files_per_trigger``
    new files, oldest first.
    """
    return (
        spark.readStream.schema(schemas.MESSAGES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def clock_ticks(spark: SparkSession) -> DataFrame:
    """The wall clock as a stream: one row a second with nothing but ``ingest_ts``, the time."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("ingest_ts"))


def stream_state_vectors(spark: SparkSession, folder: str, max_files_per_trigger: int = 8) -> DataFrame:
    """The report archive read as a stream of Parquet files in a folder."""
    return (
        spark.readStream.schema(schemas.STATE_VECTORS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least the session's parallelism before CPU-heavy row work.

    A large feed arrives as many files and is already split; a single file
    with one row group is read by one task, and decoding its JSON would then
    run in that task alone. Only in that case the rows are redistributed
    round-robin.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
