"""Flights: stretches in the air, with the ground reports just before and after them.

As in the sessionizer, no aircraft has to fit in one task and the reports are
read once. Each (aircraft, time bucket) is ordered and reduced to runs of linked
reports in the same state. Only the first and last run of a bucket can go on in
another one, so only these meet the aircraft's other buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchdown.operators.sessions import ARRIVAL_ORDER, time_slice

LINK_SECONDS = 3600  # a longer silence ends a flight
ORDER = ["_t", *ARRIVAL_ORDER]


def ordered_runs(reports: DataFrame, link_seconds: int, bucket_seconds: int | None) -> tuple[DataFrame, WindowSpec]:
    """Reports in time slices ``_b``, without copies, each with ``_run``: the order of the report that opened its run.

    A run holds linked reports in the same state, airborne or on the ground. Also
    returns the window that orders a slice.
    """
    df = reports.withColumn("_t", F.unix_micros("event_time")).where("icao24 IS NOT NULL AND _t IS NOT NULL")
    df = df.withColumn("_b", time_slice(df, "icao24", bucket_seconds))
    inside = Window.partitionBy("icao24", "_b").orderBy(*ORDER)
    same = (F.lag("msg_seq").over(inside) == F.col("msg_seq")) & (F.lag("pos").over(inside) == F.col("pos"))
    df = df.withColumn("_copy", F.coalesce(same, F.lit(False))).where("NOT _copy")
    linked = F.col("_t") - F.lag("_t").over(inside) <= link_seconds * 1_000_000
    goes_on = linked & F.lag("on_ground").over(inside).eqNullSafe(F.col("on_ground"))
    df = df.withColumn("_opens", F.when(~F.coalesce(goes_on, F.lit(False)), F.struct(*ORDER)))
    return df.withColumn("_run", F.max("_opens").over(inside)), inside


def linked_runs(runs: DataFrame, link_seconds: int) -> tuple[DataFrame, WindowSpec]:
    """Add ``_flight`` to runs with their ``_first`` and ``_last`` report: the first of the runs that they continue.

    Only runs at a slice's edge meet those of other slices. ``_part`` tells where
    a run's neighbours are, and the window returned orders them. ``_before``,
    ``_earlier``, ``_after`` and ``_later`` are the reports next to a run, in its slice or beyond.
    """
    beside = Window.partitionBy("icao24", "_b").orderBy("_run")
    runs = runs.withColumn("_before", F.lag("_last").over(beside)).withColumn("_after", F.lead("_first").over(beside))
    # Runs at a bucket's edge are merged across buckets; the others stay by themselves.
    at_edge = F.col("_before").isNull() | F.col("_after").isNull()
    runs = runs.withColumn("_part", F.when(~at_edge, F.col("_b")))
    across = Window.partitionBy("icao24", "_part").orderBy("_run")
    runs = runs.withColumn("_earlier", F.lag("_last").over(across)).withColumn("_later", F.lead("_first").over(across))
    joined = (
        F.col("_before").isNull()
        & (F.col("_first._t") - F.col("_earlier._t") <= link_seconds * 1_000_000)
        & F.col("_earlier.on_ground").eqNullSafe(F.col("_first.on_ground"))
    )
    return runs.withColumn("_flight", F.max(F.when(~F.coalesce(joined, F.lit(False)), F.col("_run"))).over(across)), across


def find_flights(reports: DataFrame, link_seconds: int = LINK_SECONDS, bucket_seconds: int | None = None, last: Sequence[str] = ()) -> DataFrame:
    """One row per flight: a longest run of airborne reports, each linked to the next.

    ``reports`` has ``event_time`` and may hold copies (equal msg_seq and pos).
    Returns icao24, msg_seq and pos of the flight's first report,
    ``first_airborne``, ``last_airborne``, ``callsign`` (the first known one),
    ``n_reports``, and ``origin`` and ``destination``: latitude and longitude of
    the ground report linked to either end, or NULL. With ``last``, columns of the
    reports, also ``last_report`` (position and these columns of the flight's last
    report) and ``silent_after`` (no report of the aircraft is linked to it). Reports
    without address or event time belong to no flight.
    """
    link = link_seconds * 1_000_000
    df, _ = ordered_runs(reports, link_seconds, bucket_seconds)
    report = F.struct(*ORDER, "on_ground", "latitude", "longitude", *last)
    named = F.when(F.col("callsign").isNotNull(), F.struct(*ORDER, "callsign"))
    runs = df.groupBy("icao24", "_b", "_run").agg(
        F.min(report).alias("_first"), F.max(report).alias("_last"), F.count(F.lit(1)).alias("_n"), F.min(named).alias("_named")
    )
    runs, _ = linked_runs(runs, link_seconds)
    ends = F.struct("_run", F.coalesce("_before", "_earlier").alias("before"), F.coalesce("_after", "_later").alias("after"))
    flights = runs.where("NOT _first.on_ground").groupBy("icao24", "_part", "_flight").agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("_n").alias("n_reports"),
        F.min("_named").alias("_named"),
        F.min(ends)["before"].alias("_before"),
        F.max(ends)["after"].alias("_after"),
    )

    def place(end: str, silence):
        return F.when(F.col(f"{end}.on_ground") & (silence <= link), F.struct(f"{end}.latitude", f"{end}.longitude"))

    silent = F.coalesce(F.col("_after._t") - F.col("_last._t") > link, F.lit(True))
    ending = [F.struct("_last.latitude", "_last.longitude", *[f"_last.{c}" for c in last]).alias("last_report"), silent.alias("silent_after")]
    return flights.select(
        "icao24",
        "_first.msg_seq",
        "_first.pos",
        F.timestamp_micros("_first._t").alias("first_airborne"),
        F.timestamp_micros("_last._t").alias("last_airborne"),
        "_named.callsign",
        "n_reports",
        place("_before", F.col("_first._t") - F.col("_before._t")).alias("origin"),
        place("_after", F.col("_after._t") - F.col("_last._t")).alias("destination"),
        *(ending if last else []),
    )
