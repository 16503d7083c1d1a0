"""Landings that plain detection misses: hidden behind a shared address, or never reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.functions.reports import normalized_callsign
from touchdown.operators.flights import find_flights
from touchdown.operators.lookup import lookup_airport, nearest_airport
from touchdown.operators.sessions import distinct_reports, summarise_sessions, with_event_time
from touchdown.plans import common

HOUR_US = 3_600_000_000


def shared_address_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings in sessions where several aircraft transmit one address, told apart by callsign.

    The reports of one address and callsign are sessions of their own, each within
    one session of the address. So only their landings have to meet the address's
    sessions. They meet by the hour, as an unset address may hardly ever fall silent.
    Copies of a report change neither sessions nor landings, so they are dropped last.
    """
    reports = with_event_time(common.state_vectors(spark, tables_dir))
    named = reports.withColumn("callsign", normalized_callsign("callsign"))
    ends = {"smallest": {"lowest": F.col("callsign")}, "largest": {"highest": F.col("callsign")}}
    shared = summarise_sessions(named, events=(), **ends).where("lowest <> highest")
    hours = F.sequence(*[F.floor(F.unix_micros(c) / HOUR_US) for c in ("session_start", "last_seen")])
    shared = shared.select(F.col("icao24").alias("_address"), "session_start", "last_seen", F.explode(hours).alias("_hour"))
    told = named.where("callsign IS NOT NULL").withColumn("_aircraft", F.concat_ws("\0", "icao24", "callsign"))
    columns = ["icao24", "callsign", "event_time", "msg_seq", "pos", "latitude", "longitude"]
    landings = summarise_sessions(told, columns, key="_aircraft").where("landing IS NOT NULL").select("landing.*")
    inside = (
        (F.col("icao24") == F.col("_address"))
        & (F.floor(F.unix_micros("event_time") / HOUR_US) == F.col("_hour"))
        & F.col("event_time").between(F.col("session_start"), F.col("last_seen"))
    )
    found = lookup_airport(distinct_reports(landings).join(shared, inside), common.airports(spark, tables_dir))
    return found.select("icao24", "callsign", "session_start", *columns[2:], "airport_id")


def landings_inferred(spark: SparkSession, tables_dir: str, max_altitude_m: float = 1000.0, radius_km: float = 25.0) -> DataFrame:
    """Flights last heard low, descending and near an airport, after which their aircraft fell silent."""
    flights = find_flights(with_event_time(common.state_vectors(spark, tables_dir)), last=["vertical_rate", "baro_altitude"])
    low = (F.col("last_report.vertical_rate") < 0) & (F.col("last_report.baro_altitude") <= max_altitude_m)
    ended = flights.where(low & F.col("silent_after")).withColumns({c: F.col(f"last_report.{c}") for c in ("latitude", "longitude")})
    columns = ["icao24", "msg_seq", "pos", "callsign", "last_airborne", "latitude", "longitude"]
    matched = nearest_airport(ended.select(*columns), common.airports(spark, tables_dir), radius_km, keys=("msg_seq", "pos"))
    return matched.where("airport_id IS NOT NULL").select(*columns, "airport_id", "distance_km")
