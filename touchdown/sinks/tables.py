"""Idempotent table writes on plain Parquet folders.

Without a transactional table format, each write is shaped so that a rerun
or a retried task cannot leave duplicates: appends skip rows whose key is
already present, and a full replacement writes a new version folder, which
counts once it is complete. Tables kept by day are in :mod:`days`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.settings import run_dir
from touchdown.streaming.storage import exists, latest_complete, remove


def append_new(rows: DataFrame, path: str, key: list[str]) -> int:
    """Append the rows whose ``key`` is not in the table at ``path`` yet; returns how many were new.

    The new rows are staged to a fresh folder first, so the table is never
    read and written by the same job.
    """
    spark = rows.sparkSession
    known = exists(spark, path)
    fresh = rows
    if known:
        current = spark.read.schema(rows.schema).parquet(path).select(*key).distinct()
        fresh = rows.join(current, [rows[k].eqNullSafe(current[k]) for k in key], "left_anti")
    staging = run_dir(spark, "append-staging")
    fresh.write.parquet(staging)
    staged = spark.read.schema(rows.schema).parquet(staging)
    n = staged.count()
    if n or not known:
        staged.write.mode("append").parquet(path)
    return n


def write_version(rows: DataFrame, table_dir: str) -> str:
    """Replace a table atomically by writing its next version into a folder of its own.

    A version counts from the moment its write is complete; until then, and
    after a failed write, readers get the previous one.
    """
    latest = latest_complete(rows.sparkSession, table_dir)
    number = int(latest.split("-")[1]) + 1 if latest else 1
    version = f"v-{number:08d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{table_dir}/{version}")
    return version


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version of a table written by :func:`write_version`, or None before the first."""
    version = latest_complete(spark, table_dir)
    return spark.read.parquet(f"{table_dir}/{version}") if version else None


def drop_version(spark: SparkSession, table_dir: str, version: str) -> None:
    """Delete a version that this run wrote itself and that a later one has replaced."""
    remove(spark, f"{table_dir}/{version}")


def write_quarantine(rejects: DataFrame, path: str, key: list[str]) -> None:
    """Add rejected rows (with their reason) to a quarantine table, each ``key`` in one run only."""
    append_new(rejects.withColumn("quarantined_at", F.current_timestamp()), path, key)
