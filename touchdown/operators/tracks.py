"""Flight tracks: where each aircraft was at every full minute of its flights, and how far it flew.

A flight's positions are its fixes, which may be seconds or many minutes
apart. Between two of them the aircraft is taken to move evenly.

The reports are read once. Every (aircraft, time slice) is ordered and gives the
minutes between its own fixes, at most as many as the slice has. What lies between
the last fix of one slice and the first of a later one follows from a row for each
run of reports, so no flight and no aircraft has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchdown.functions.geo import haversine_km
from touchdown.operators.flights import LINK_SECONDS, linked_runs, ordered_runs
from touchdown.operators.sessions import continued_stretches, with_stretches

MINUTE_US = 60_000_000


def even_longitude(start: Column, end: Column, share: Column) -> Column:
    """The longitude after a ``share`` of the shorter way from ``start`` to ``end``, from -180 up to, not including, 180.

    Where both ways are equally long it goes east.
    """
    way = end - start
    way = F.when(way > 180, way - 360).when(way <= -180, way + 360).otherwise(way)
    reached = start + share * way
    return F.when(reached >= 180, reached - 360).when(reached < -180, reached + 360).otherwise(reached)


def minutes_between(before: Column, fix: Column) -> Column:
    """The positions at the full minutes after the fix ``before``, up to and including ``fix``.

    Without ``before`` only a minute that ``fix`` lies on counts.
    """
    t, start = fix["_t"], before["_t"]
    last = t - F.pmod(t, F.lit(MINUTE_US))
    first = F.when(start.isNull(), t + F.pmod(-t, F.lit(MINUTE_US))).otherwise(start - F.pmod(start, F.lit(MINUTE_US)) + MINUTE_US)

    def position(minute: Column) -> Column:
        here = minute == t
        share = (minute - start) / (t - start)

        def even(c: str) -> Column:
            return F.when(here, fix[c]).otherwise(before[c] + share * (fix[c] - before[c]))

        longitude = F.when(here, F.when(fix["longitude"] == 180, F.lit(-180.0)).otherwise(fix["longitude"]))
        return F.struct(
            F.timestamp_micros(minute).alias("minute"),
            even("latitude").alias("latitude"),
            longitude.otherwise(even_longitude(before["longitude"], fix["longitude"], share)).alias("longitude"),
            even("baro_altitude").alias("baro_altitude"),
            F.when(here, F.lit(0.0)).otherwise((t - start) / F.lit(1_000_000.0)).alias("gap_s"),
        )

    return F.when(first <= last, F.transform(F.sequence(first, last, F.lit(MINUTE_US)), position))


def flight_minutes(reports: DataFrame, link_seconds: int = LINK_SECONDS, bucket_seconds: int | None = None) -> DataFrame:
    """One row for each flight and full minute (UTC) from its first to its last fix.

    ``reports`` are as :func:`touchdown.operators.flights.find_flights` takes them,
    and msg_seq and pos name the flight as they do there. A fix is a report with a
    latitude within ±90 and a longitude within ±180; of several at one time the
    first to arrive counts. ``gap_s`` is the time between the fixes on either side
    of the minute, or 0 where one lies on it. ``baro_altitude`` is NULL when a fix
    that it depends on has none.
    """
    df, inside = ordered_runs(reports, link_seconds, bucket_seconds)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = ~F.col("on_ground") & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    moment = F.struct("_run", "_t")
    df = df.withColumn("_placed", F.last(F.when(placed, moment), ignorenulls=True).over(earlier))
    counts = placed & ~F.coalesce(F.col("_placed") == moment, F.lit(False))
    df = df.withColumn("_fix", F.when(counts, F.struct("_t", "latitude", "longitude", "baro_altitude")))
    named = F.when(F.col("_fix").isNotNull(), F.struct("_run", "_fix"))
    df = df.withColumn("_prior", F.last(named, ignorenulls=True).over(earlier))
    df = df.withColumn("_before", F.when(F.col("_prior._run") == F.col("_run"), F.col("_prior._fix")))
    between = F.when(F.col("_before").isNotNull(), minutes_between(F.col("_before"), F.col("_fix")))
    report = F.struct("_t", "msg_seq", "pos", "on_ground")
    runs = df.groupBy("icao24", "_b", "_run").agg(
        F.min(report).alias("_first"),
        F.max(report).alias("_last"),
        F.min("_fix").alias("_first_fix"),
        F.max("_fix").alias("_last_fix"),
        F.flatten(F.collect_list(between)).alias("_minutes"),
    )
    runs, across = linked_runs(runs, link_seconds)
    named = F.when(F.col("_last_fix").isNotNull(), F.struct("_flight", "_last_fix"))
    runs = runs.withColumn("_prior", F.last(named, ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)))
    runs = runs.where("_first_fix IS NOT NULL")
    runs = runs.withColumn("_prior", F.when(F.col("_prior._flight") == F.col("_flight"), F.col("_prior._last_fix")))
    opening = F.coalesce(minutes_between(F.col("_prior"), F.col("_first_fix")), F.array())
    tracks = runs.select("icao24", "_flight.msg_seq", "_flight.pos", F.explode(F.concat(opening, "_minutes")).alias("_at"))
    return tracks.select("icao24", "msg_seq", "pos", "_at.*")


def session_distances(reports: DataFrame, bucket_seconds: int | None = None) -> DataFrame:
    """The length of the path through each session's positions, from one pass over the reports.

    ``reports`` has ``event_time`` and may hold copies. Returns icao24,
    ``session_start``, ``n_positions`` and ``distance_km``, 0 for fewer than two positions.
    """
    df, inside = with_stretches(reports, bucket_seconds=bucket_seconds, drop_copies=True)
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    df = df.withColumn("_at", F.when(placed, F.struct("_t", "msg_seq", "pos", "latitude", "longitude", "_start")))
    df = df.withColumn("_from", F.last("_at", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    stretches = df.groupBy("icao24", "_b", "_start").agg(
        F.max("_t").alias("_last"),
        F.count("_at").alias("_n"),
        F.sum(F.when(F.col("_from._start") == F.col("_start"), _leg("_from", "_at"))).alias("_km"),
        F.min("_at").alias("_first_at"),
        F.max("_at").alias("_last_at"),
    )
    joined = continued_stretches(stretches, events=())
    across = Window.partitionBy("icao24").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    joined = joined.withColumn("_from", F.last("_last_at", ignorenulls=True).over(across))
    between = F.when(F.col("_from._t") >= F.col("_session"), _leg("_from", "_first_at"))
    return joined.groupBy("icao24", F.timestamp_micros("_session").alias("session_start")).agg(
        F.sum("_n").alias("n_positions"),
        (F.coalesce(F.sum("_km"), F.lit(0.0)) + F.coalesce(F.sum(between), F.lit(0.0))).alias("distance_km"),
    )


def _leg(start: str, end: str) -> Column:
    return haversine_km(*[F.col(f"{at}.{c}") for at in (start, end) for c in ("latitude", "longitude")])
