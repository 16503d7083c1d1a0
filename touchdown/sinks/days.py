"""Tables kept by day, whose days are replaced all at once.

Rows lie in ``data``, in a folder for each write and in it one for each day.
``days`` lists which write holds the current rows of a day, with the range of
batch keys among them. It is a versioned table of one row a day, so a write
counts when its list is complete: a job that stops half-way leaves the former
days as they were, and running it again makes up for it. Data that no list
names any more stays until you remove it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from touchdown.settings import run_dir
from touchdown.sinks.tables import read_current, write_version

DAY = "event_date"
_LIST = f"{DAY} date, written string, first_key long, last_key long"


def _listed(spark: SparkSession, table_dir: str) -> list[Row]:
    current = read_current(spark, f"{table_dir}/days")
    return [] if current is None else current.collect()


def _read(spark: SparkSession, table_dir: str, listed: Iterable[Row], schema=None) -> DataFrame | None:
    folders = [f"{table_dir}/data/written={r.written}/{DAY}={r[DAY] or '__HIVE_DEFAULT_PARTITION__'}" for r in listed]
    if not folders:
        return None if schema is None else spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", f"{table_dir}/data")
    rows = (reader if schema is None else reader.schema(schema)).parquet(*folders)
    return rows.withColumn(DAY, F.col(DAY).cast("date")).drop("written")


def read_days(spark: SparkSession, table_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame | None:
    """The current rows of all days or of some; None where the table has none."""
    return _read(spark, table_dir, [r for r in _listed(spark, table_dir) if _within(r[DAY], first_day, last_day)])


def _within(day: dt.date | None, first: dt.date | None, last: dt.date | None) -> bool:
    return (first is None and last is None) or (day is not None and (first is None or day >= first) and (last is None or day <= last))


def _publish(rows: DataFrame, table_dir: str, kept: list[Row], key: str) -> None:
    spark, written = rows.sparkSession, uuid.uuid4().hex
    folder = f"{table_dir}/data/written={written}"
    rows.write.partitionBy(DAY).parquet(folder)
    stored = spark.read.schema(rows.schema).parquet(folder)
    fresh = stored.groupBy(DAY).agg(F.lit(written).alias("written"), F.min(key).alias("first_key"), F.max(key).alias("last_key"))
    write_version(spark.createDataFrame(kept, _LIST).union(fresh).coalesce(1), f"{table_dir}/days")


def _staged(rows: DataFrame) -> tuple[DataFrame, set]:
    """The rows, computed once, and their days."""
    staging = run_dir(rows.sparkSession, "day-staging")
    rows.write.parquet(staging)
    staged = rows.sparkSession.read.schema(rows.schema).parquet(staging)
    return staged, {r[0] for r in staged.select(DAY).distinct().collect()}


def replace_days(rows: DataFrame, table_dir: str, key: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> None:
    """Replace the days from ``first_day`` to ``last_day``, or all; one that ``rows`` lacks ends up empty."""
    listed = _listed(rows.sparkSession, table_dir)
    _publish(rows, table_dir, [r for r in listed if not _within(r[DAY], first_day, last_day)], key)


def replace_batches(rows: DataFrame, batches: DataFrame, table_dir: str) -> None:
    """Replace everything the table holds of some batches, on whichever day it is.

    ``batches`` has one column, the batch key, which ``rows`` has too. A batch
    that now has fewer rows, none, or rows of another day leaves nothing behind.
    Only days whose keys overlap those of ``batches`` are searched.
    """
    spark, key = rows.sparkSession, batches.columns[0]
    staged, days = _staged(rows)
    listed = _listed(spark, table_dir)
    batches = batches.distinct()
    low, high = batches.agg(F.min(key), F.max(key)).first()
    near = [r for r in listed if low is not None and r.first_key <= high and r.last_key >= low]
    days |= {r[0] for r in _read(spark, table_dir, near, rows.schema).join(batches, key, "left_semi").select(DAY).distinct().collect()}
    others = _read(spark, table_dir, [r for r in listed if r[DAY] in days], rows.schema).join(batches, key, "left_anti")
    _publish(others.select(*rows.columns).union(staged), table_dir, [r for r in listed if r[DAY] not in days], key)
