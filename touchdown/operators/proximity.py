"""Pairs of aircraft that were too close to each other, without comparing all traffic with all traffic.

At each moment the sky is cut into boxes several times as large as the
smallest allowed distance. Every report is in one box, and a copy of it goes to
each further box that such a distance reaches, on average about two. So reports
only meet those of aircraft nearby, however much traffic there is elsewhere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchdown.functions.geo import EARTH_RADIUS_KM, haversine_km
from touchdown.settings import shared_dir

BOX_DEGREES = 0.25  # height of a box on the map; its width is about as long
BOX_LAYERS = 4  # height of a box in the air, in smallest allowed vertical distances


def _boxes_around() -> list[int]:
    """The number of boxes around the globe in each band of latitude, from south to north."""
    edges = [math.radians(-90 + i * BOX_DEGREES) for i in range(round(180 / BOX_DEGREES) + 1)]
    return [max(1, int(360 / BOX_DEGREES * min(math.cos(a), math.cos(b)))) for a, b in zip(edges, edges[1:])]


def _band(latitude: Column) -> Column:
    """The band of a latitude; the poles belong to the bands next to them."""
    band = F.floor((latitude + 90) / BOX_DEGREES)
    return F.greatest(F.lit(0), F.least(band, F.lit(round(180 / BOX_DEGREES) - 1))).cast("int")


def _column(longitude: Column, n: Column) -> Column:
    """Which of ``n`` equal parts of the globe, counted on beyond ±180, a longitude is in."""
    return F.floor((longitude + 180) * n / 360).cast("int")


def close_pairs(reports: DataFrame, moment: str, distance_km: float, vertical_m: float) -> DataFrame:
    """Two aircraft for each moment at which they were closer than both distances, with the smallest ``distance_km``.

    ``reports`` has icao24, latitude, longitude, baro_altitude and the column
    ``moment``, none of them NULL; repeated rows change nothing. icao24_a comes before icao24_b
    in code-point order. The search is exact, also across the 180° meridian and
    at the poles. Reports with one address are never a pair. Both sides of the
    search need the reports, so they are kept once in the shared folder.
    """
    shared_dir(reports.sparkSession)
    columns = [moment, "icao24", "latitude", "longitude", "baro_altitude"]
    seen = reports.select(*columns).distinct().checkpoint()
    around = F.lit(_boxes_around())
    layer_m = BOX_LAYERS * vertical_m
    latitude, longitude, altitude = F.col("latitude"), F.col("longitude"), F.col("baro_altitude")
    own = seen.withColumn("_band", _band(latitude)).withColumn("_n", F.get(around, F.col("_band")))
    own = own.withColumn("_column", F.pmod(_column(longitude, F.col("_n")), F.col("_n")))
    own = own.withColumn("_layer", F.floor(altitude / layer_m))
    first = own.select(moment, "_band", "_column", "_layer", *[F.col(c).alias(f"{c}_a") for c in columns[1:]])

    # A little more than the distance, so that rounding can't hide a pair.
    angle = distance_km / EARTH_RADIUS_KM * 1.000001
    reach = math.degrees(angle)
    near_pole = F.abs(latitude) + reach >= 90
    aside = F.when(near_pole, 180.0).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), math.sin(angle) / F.cos(F.radians(latitude)))))) * 1.000001
    copies = seen.withColumn("_band", F.explode(F.sequence(_band(latitude - reach), _band(latitude + reach))))
    copies = copies.withColumn("_n", F.get(around, F.col("_band"))).withColumn("_aside", aside)
    reached = F.sequence(_column(longitude - F.col("_aside"), F.col("_n")), _column(longitude + F.col("_aside"), F.col("_n")))
    copies = copies.withColumn("_column", F.explode(F.array_distinct(F.transform(reached, lambda c: F.pmod(c, F.col("_n"))))))
    layers = F.sequence(F.floor((altitude - vertical_m) / layer_m), F.floor((altitude + vertical_m) / layer_m))
    copies = copies.withColumn("_layer", F.explode(layers))
    second = copies.select(moment, "_band", "_column", "_layer", *[F.col(c).alias(f"{c}_b") for c in columns[1:]])

    apart = haversine_km("latitude_a", "longitude_a", "latitude_b", "longitude_b")
    met = first.join(second, [moment, "_band", "_column", "_layer"]).where(
        (F.col("icao24_a") < F.col("icao24_b")) & (F.abs(F.col("baro_altitude_a") - F.col("baro_altitude_b")) < vertical_m)
    )
    met = met.withColumn("distance_km", apart).where(F.col("distance_km") < distance_km)
    return met.groupBy("icao24_a", "icao24_b", moment).agg(F.min("distance_km").alias("distance_km"))


def encounters(pairs: DataFrame, moment: str, gap_seconds: int) -> DataFrame:
    """Join the moments at which two aircraft were close, at most ``gap_seconds`` apart, to one encounter.

    ``pairs`` is as :func:`close_pairs` returns it, ``moment`` in whole seconds. Each pair has at
    most one row a moment here, whatever the number of reports, so a pair stays small.
    """
    times = Window.partitionBy("icao24_a", "icao24_b").orderBy(moment)
    opens = F.when(F.coalesce(F.col(moment) - F.lag(moment).over(times) > gap_seconds, F.lit(True)), F.col(moment))
    met = pairs.withColumn("_opens", opens).withColumn("_encounter", F.max("_opens").over(times))
    return met.groupBy("icao24_a", "icao24_b", "_encounter").agg(
        F.min(moment).alias("first_time"),
        F.max(moment).alias("last_time"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.min("distance_km").alias("min_distance_km"),
    ).drop("_encounter")
