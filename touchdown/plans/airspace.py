"""Where aircraft were, and which of them came too close to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.operators.decode import decode_reports
from touchdown.operators.proximity import close_pairs, encounters
from touchdown.operators.sessions import with_event_time
from touchdown.operators.tracks import flight_minutes
from touchdown.plans import common
from touchdown.settings import SESSION_GAP_SECONDS

SEPARATION_KM = 9.26  # five nautical miles
SEPARATION_M = 304.8  # a thousand feet


def flight_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position of every flight at each full minute, also where coverage had gaps."""
    return flight_minutes(with_event_time(common.state_vectors(spark, tables_dir)))


def aircraft_encounters(msgs: DataFrame, distance_km: float = SEPARATION_KM, vertical_m: float = SEPARATION_M) -> DataFrame:
    """Encounters between airborne aircraft in full snapshots of a region's traffic.

    Snapshots of several regions with equal times are taken together. Those without a time can't be placed and are left out.
    """
    placed = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & F.col("baro_altitude").isNotNull()
    reports = decode_reports(common.subscribed_messages(msgs)).where(~F.col("on_ground") & placed & (F.col("snapshot_time") != 0))
    return encounters(close_pairs(reports, "snapshot_time", distance_km, vertical_m), "snapshot_time", SESSION_GAP_SECONDS)


def close_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft that came closer than five nautical miles and a thousand feet to each other in the air."""
    return aircraft_encounters(common.messages(spark, tables_dir, "region_snapshots"))
