"""The network of observed flights: airport importance and candidate unlisted airfields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.operators.graph import connected_components, weighted_pagerank
from touchdown.plans import traffic


def airport_route_rank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of airports over the observed routes (weight: flights; self-loops count)."""
    routes = traffic.route_pairs(spark, tables_dir)
    ranks = weighted_pagerank(routes, "from_airport", "to_airport", "n_flights", damping=damping)
    return ranks.select(F.col("node").cast("int").alias("airport_id"), "rank")


def candidate_airfields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of touching grid cells where aircraft land without a listed airport.

    Cells touch when both cell indices differ by at most one; groups are the
    connected components of that relation, found by label propagation. Each
    group is named by its smallest cell and described by its landings.
    """
    landed = traffic._unmatched_landings(spark, tables_dir).select(
        "lat_cell", "lon_cell", "latitude", "longitude"
    ).cache()
    cells = landed.select("lat_cell", "lon_cell").distinct().withColumn("vid", F.struct("lat_cell", "lon_cell"))
    offsets = [(dl, do) for dl in (-1, 0, 1) for do in (-1, 0, 1) if (dl, do) != (0, 0)]
    near = cells.select(
        F.col("vid").alias("a"),
        F.explode(
            F.array(*[F.struct((F.col("lat_cell") + dl).alias("lat_cell"), (F.col("lon_cell") + do).alias("lon_cell")) for dl, do in offsets])
        ).alias("b"),
    )
    edges = near.join(cells.select(F.col("vid").alias("b")), "b").select("a", "b")
    comps = connected_components(cells.select("vid"), edges, vid="vid")
    keyed = landed.withColumn("vid", F.struct("lat_cell", "lon_cell")).join(comps, "vid")
    out = keyed.groupBy("component").agg(
        F.countDistinct("lat_cell", "lon_cell").alias("n_cells"),
        F.count(F.lit(1)).alias("n_landings"),
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"),
    )
    return out.select(
        F.col("component.lat_cell").alias("anchor_lat_cell"),
        F.col("component.lon_cell").alias("anchor_lon_cell"),
        "n_cells",
        "n_landings",
        "center_lat",
        "center_lon",
    )
