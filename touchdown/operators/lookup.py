"""Airport lookup: one airport per 0.1-degree cell, and a nearest-airport search.

The airport list is a dimension of bounded size, so it is broadcast, but only
after its row count has been checked; above the limit the same join runs as
a shuffle join instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchdown.functions.geo import EARTH_RADIUS_KM, grid_cell, haversine_km
from touchdown.settings import BROADCAST_ROW_LIMIT


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to a shuffle join."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def with_cells(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``lat_cell`` and ``lon_cell``, the grid cells of the coordinates."""
    return df.withColumn("lat_cell", grid_cell(lat)).withColumn("lon_cell", grid_cell(lon))


def airport_cells(airports: DataFrame) -> DataFrame:
    """One row per occupied cell: the smallest airport id in it and how many airports share it.

    Airports without both coordinates are left out; an airport at exactly
    (0, 0) is an ordinary airport.
    """
    placed = with_cells(airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    return placed.groupBy("lat_cell", "lon_cell").agg(
        F.min("id").alias("airport_id"),
        F.count(F.lit(1)).alias("n_airports"),
        F.sort_array(F.collect_list("id")).alias("airport_ids"),
    )


def lookup_listed_airport(df: DataFrame, lists: DataFrame, at: str) -> DataFrame:
    """Add ``airport_id`` from the airport list in force at each row's time ``at``.

    ``lists`` holds airports as :func:`lookup_airport` takes them. With a column
    ``valid_from`` it holds several lists; each is in force from that time on
    until the next one, and the first one (NULL) from the beginning.
    """
    if "valid_from" not in lists.columns:
        return lookup_airport(df, lists)
    since = [r[0] for r in lists.select(F.unix_micros("valid_from")).distinct().collect() if r[0] is not None]
    changes = F.lit(since).cast("array<long>")  # one entry a list
    listed = df.withColumn("_list", F.size(F.filter(changes, lambda t: t <= F.unix_micros(at))))
    placed = with_cells(lists.where("latitude IS NOT NULL AND longitude IS NOT NULL"))
    placed = placed.withColumn("_list", F.size(F.filter(changes, lambda t: t <= F.unix_micros("valid_from"))))
    placed = placed.withColumn("_list", F.when(F.col("valid_from").isNull(), 0).otherwise(F.col("_list")))
    cells = bounded_broadcast(placed.groupBy("_list", "lat_cell", "lon_cell").agg(F.min("id").cast("int").alias("airport_id")))
    return with_cells(listed).join(cells, ["_list", "lat_cell", "lon_cell"], "left").drop("_list", "lat_cell", "lon_cell")


def lookup_airport(df: DataFrame, airports: DataFrame, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``airport_id``: the airport of the row's grid cell, NULL when none or a coordinate is NULL.

    Same cell only, never nearest. A left join on the two cell keys keeps
    every row, and a cell holds at most one chosen airport, so the row count
    never changes.
    """
    cells = airport_cells(airports).select("lat_cell", "lon_cell", "airport_id")
    cells = bounded_broadcast(cells, max_broadcast_rows)
    keyed = with_cells(df)
    return keyed.join(cells, ["lat_cell", "lon_cell"], "left").drop("lat_cell", "lon_cell")


# Latitude bands of the nearest-airport search; a band is wider than the search radius.
BAND_DEGREES = 0.25


def _lon_cells(band: int, radius_km: float, band_degrees: float) -> int:
    """Number of longitude cells in a band so that a cell is at least as wide as any match can be."""
    lat_lo = -90 + (band - 1) * band_degrees
    lat_hi = -90 + (band + 2) * band_degrees
    phi = math.radians(min(90.0, max(abs(lat_lo), abs(lat_hi))))
    c = math.cos(phi)
    s = math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    if c <= s:
        return 1
    max_dlon = math.degrees(2 * math.asin(min(1.0, s / c)))
    return max(1, int(360.0 // (max_dlon * 1.000001)))


def _band_cells_table(spark, radius_km: float, band_degrees: float) -> DataFrame:
    n_bands = int(math.ceil(180 / band_degrees)) + 1
    rows = [(b, _lon_cells(b, radius_km, band_degrees)) for b in range(n_bands)]
    return spark.createDataFrame(rows, "band int, n_cells int")


def nearest_airport(
    df: DataFrame,
    airports: DataFrame,
    radius_km: float = 25.0,
    band_degrees: float = BAND_DEGREES,
    keys: tuple[str, ...] = ("icao24", "session_start"),
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Add ``airport_id`` and ``distance_km`` of the nearest airport within ``radius_km``.

    Exact search without comparing every pair: latitude is cut into bands
    wider than the radius and each band into longitude cells at least as wide
    as the largest longitude difference a match can have there (wider toward
    the poles, one cell near them, wrapping at 180 degrees). Each airport is
    copied to the 3 x 3 neighbouring (band, cell) slots, so a row only meets
    the airports that can be close. Ties go to the smaller id; rows with a
    NULL coordinate or no airport in range get NULLs.
    """
    spark = df.sparkSession
    bands = F.broadcast(_band_cells_table(spark, radius_km, band_degrees))

    def band_of(lat: str):
        return F.floor((F.col(lat) + F.lit(90.0)) / F.lit(band_degrees)).cast("int")

    def cell_of(lon: str, n):
        return F.pmod(F.floor((F.col(lon) + F.lit(180.0)) / (F.lit(360.0) / n)).cast("int"), n)

    placed = airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("id").alias("_aid"), F.col("latitude").alias("_alat"), F.col("longitude").alias("_alon")
    )
    copies = (
        placed.withColumn("band", F.explode(F.array(*[band_of("_alat") + d for d in (-1, 0, 1)])))
        .join(bands, "band")
        .withColumn("_c", cell_of("_alon", F.col("n_cells")))
        .withColumn("cell", F.explode(F.array(*[F.pmod(F.col("_c") + d, F.col("n_cells")) for d in (-1, 0, 1)])))
        .select("band", "cell", "_aid", "_alat", "_alon")
        .distinct()
    )
    copies = bounded_broadcast(copies, max_broadcast_rows)
    lat, lon = "latitude", "longitude"
    located = df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    probe = (
        located.select(*keys, lat, lon)
        .withColumn("band", band_of(lat))
        .join(bands, "band")
        .withColumn("cell", cell_of(lon, F.col("n_cells")))
    )
    hits = (
        probe.join(copies, ["band", "cell"])
        .withColumn("_d", haversine_km(lat, lon, "_alat", "_alon"))
        .where(F.col("_d") <= F.lit(radius_km))
        .groupBy(*keys)
        .agg(F.min(F.struct("_d", "_aid")).alias("_best"))
        .select(*keys, F.col("_best._aid").alias("airport_id"), F.col("_best._d").alias("distance_km"))
    )
    return df.join(hits, list(keys), "left")
