"""What aircraft do before and after they land.

A report has to meet the landing of its session, which may lie hours away. An
unset address hardly ever falls silent, so its sessions hold very many reports;
they meet their landing by time slice instead of by session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchdown.operators.sessions import ARRIVAL_ORDER, continued_stretches, session_stretches, with_stretches

ORDER = ["_t", *ARRIVAL_ORDER]


def with_landings(reports: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """The reports of sessions that land, with ``session_start`` and ``landing``: time (µs), msg_seq and pos of that report.

    ``reports`` has ``event_time`` and may hold copies, of which one is kept. Also
    adds the report's own time ``_t`` in µs and its time slice ``_b``.
    """
    stretches = continued_stretches(session_stretches(reports, bucket_seconds=bucket_seconds, drop_copies=True))
    landing = F.min("_landing").over(Window.partitionBy("icao24", "_session"))
    landed = stretches.select("icao24", "_b", "_start", "_session", landing.alias("_landing")).where("_landing IS NOT NULL")
    # Stretches are separated by gaps, so a slice has few of them.
    listed = F.collect_list(F.struct("_start", "_session", F.struct(*[f"_landing.{c}" for c in ORDER]).alias("landing")))
    slices = landed.groupBy("icao24", "_b").agg(listed.alias("_landed"))
    sliced, _ = with_stretches(reports, bucket_seconds=bucket_seconds, drop_copies=True)
    met = sliced.join(slices, ["icao24", "_b"])
    met = met.withColumn("_own", F.get(F.filter("_landed", lambda s: s["_start"] == F.col("_start")), F.lit(0)))
    met = met.where("_own IS NOT NULL").withColumn("session_start", F.timestamp_micros("_own._session"))
    return met.withColumn("landing", F.col("_own.landing")).select(*reports.columns, "_t", "_b", "session_start", "landing")


def ground_runs(reports: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """For each landing the reports that follow on the ground, until the aircraft takes off again or falls silent.

    Returns icao24, session_start, ``landing``, ``n_ground_reports`` (the landing
    report included) and ``last_t``, the time of the last one in µs.
    """
    landed = with_landings(reports, bucket_seconds).where(F.struct(*ORDER) >= F.col("landing"))
    so_far = Window.partitionBy("icao24", "_b").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flown = F.max(F.when(~F.col("on_ground"), F.col("session_start"))).over(so_far)
    landed = landed.withColumn("_flown", F.coalesce(flown == F.col("session_start"), F.lit(False)))
    parts = landed.groupBy("icao24", "session_start", "landing", "_b").agg(
        F.count_if(~F.col("_flown")).alias("_n"), F.max(F.when(~F.col("_flown"), F.col("_t"))).alias("_end"), F.max("_flown").alias("_flown")
    )
    earlier = Window.partitionBy("icao24", "session_start").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_gone", F.coalesce(F.max("_flown").over(earlier), F.lit(False))).where("NOT _gone")
    return parts.groupBy("icao24", "session_start", "landing").agg(F.sum("_n").alias("n_ground_reports"), F.max("_end").alias("last_t"))
