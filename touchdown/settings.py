"""Job constants and session helpers shared by every module."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Timing constants of the landing job.
SESSION_GAP_SECONDS = 180  # silence that ends an aircraft session
WATERMARK_DELAY_SECONDS = 60  # how far the streaming watermark trails the feed clock
MESSAGE_TTL_SECONDS = 3600  # a message older than this when consumed has expired
FUTURE_TOLERANCE_SECONDS = 60  # reports dated further past their ingest time are quarantined
SESSION_SLICE_SECONDS = 3600  # time slice by which an aircraft's reports are split across tasks

# Subscription pattern of the feed: "state-vectors" followed by zero or more dot-separated words.
TOPIC_PATTERN = r"^state-vectors(\..*)?$"

# Labels of the numeric position source, indexed by code.
POSITION_SOURCES = ["ADS_B", "ASTERIX", "MLAT", "FLARM"]
UNKNOWN_POSITION_SOURCE = "UNKNOWN"

# Column limits of the arrivals table, in characters.
ARRIVAL_LIMITS = [("icao24", 6), ("callsign", 10), ("category", 255), ("origin_country", 50)]

# Column limits of the airport dimension, in characters.
AIRPORT_LIMITS = [("country_code", 2), ("iata", 3), ("icao", 4), ("region_name", 255), ("airport", 255)]

# Largest row count a dimension may have and still be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def session_conf(spark: SparkSession, key: str, default: str | None = None) -> str | None:
    """Return a Spark configuration value, or the default when it is unset."""
    try:
        value = spark.conf.get(key)
    except Exception:
        value = None
    return value if value not in (None, "") else default


def with_retries(action, retries: int = 5, backoff_seconds: float = 1.0):
    """Call ``action`` until it succeeds, waiting longer each time; the last failure is raised."""
    for attempt in range(retries + 1):
        try:
            return action()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_seconds * 2**attempt)


def estimated_bytes(df: DataFrame) -> int:
    """The size of a DataFrame's rows as Spark estimates it from its files, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shared_dir(spark: SparkSession) -> str:
    """Root folder for checkpoints and intermediate tables.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that folder is
    used as it is. Only when the setting is absent (local runs and tests) a
    fresh folder is made and registered, so every later call in the session
    finds it.
    """
    root = session_conf(spark, "spark.checkpoint.dir")
    if root is None:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if root is None:
        if not spark.sparkContext.master.startswith(("local[", "local-cluster")) and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="touchdown-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "touchdown", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", os.environ.get("TOUCHDOWN_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC times and dynamic partition overwrite."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run pandas functions.

    On a cluster the package is normally installed on every node; when it is
    only on the driver's path, a zip of it is added to the session once.
    """
    if session_conf(spark, "touchdown.package.shipped") == "true":
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="touchdown-package-"), "touchdown"), "zip", os.path.dirname(package_dir), os.path.basename(package_dir)
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("touchdown.package.shipped", "true")
