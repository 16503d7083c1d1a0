"""The landing job: from feed messages or the report archive to arrival rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.functions.geo import grid_cell
from touchdown.functions.reports import category_text, serial_set
from touchdown.operators.arrivals import arrival_id, project_enriched, to_arrival_rows
from touchdown.operators.flights import find_flights
from touchdown.operators.lookup import airport_cells, lookup_airport
from touchdown.operators.sessions import (
    archive_reports,
    detect_landings,
    distinct_reports,
    sessionized_archive,
    summarise_sessions,
    with_event_time,
)
from touchdown.plans import common
from touchdown.plans.common import ENRICHED_PAYLOAD


def landings_batch(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """The whole job in batch: feed messages to one arrival row per landing, with its airport.

    Consumed messages (subscribed topic, not expired) are decoded, sessions
    are built per aircraft on event time, the landing of each session is
    matched to its grid-cell airport and projected to an arrival row. Rows
    breaking the arrivals table's column limits are left out here (see
    ``touchdown.plans.jobs.run_landings_batch`` for the job that also
    quarantines them and appends to the table).
    """
    msgs = common.messages(spark, tables_dir)
    created = common.run_timestamp(spark, msgs, run_ts)
    landings = common.feed_landings(msgs)
    return common.valid_arrivals(common.arrival_rows(landings, common.airports(spark, tables_dir), created))


def landings_from_archive(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Backfill: an arrival row for every landing in the archive of decoded reports."""
    svs = common.state_vectors(spark, tables_dir)
    created = common.run_timestamp(spark, svs, run_ts)
    landings = common.archive_landings(svs)
    return common.valid_arrivals(common.arrival_rows(landings, common.airports(spark, tables_dir), created))


def event_time_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every distinct report: last contact in ms, else the ingest time."""
    return archive_reports(common.state_vectors(spark, tables_dir)).select("msg_seq", "pos", "icao24", "event_time")


def aircraft_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per aircraft session: start, end (last report + 180 s) and report count."""
    reports = with_event_time(common.state_vectors(spark, tables_dir))
    return summarise_sessions(reports, drop_copies=True, events=()).drop("last_seen")


DETECT_PAYLOAD = ["event_time", "msg_seq", "pos", "callsign", "latitude", "longitude", "last_contact"]


def landing_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing of each session, scanning reports in event-time order."""
    return common.archive_landings(common.state_vectors(spark, tables_dir), DETECT_PAYLOAD).select("icao24", "session_start", *DETECT_PAYLOAD)


def landing_detect_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing of each session, scanning reports in arrival order (msg_seq, pos)."""
    sessioned = sessionized_archive(common.state_vectors(spark, tables_dir))
    return detect_landings(sessioned, DETECT_PAYLOAD, order="arrival").select("icao24", "session_start", *DETECT_PAYLOAD)


def geo_cell_trunc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every airport's cell on the 0.1-degree lookup grid."""
    return common.airports(spark, tables_dir).select(
        "id", grid_cell("latitude").alias("lat_cell"), grid_cell("longitude").alias("lon_cell")
    )


def airport_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen (smallest-id) airport of each occupied cell and how many share the cell."""
    return airport_cells(common.airports(spark, tables_dir)).select("lat_cell", "lon_cell", "airport_id", "n_airports")


def airport_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing with the airport of its grid cell; landings without one are kept."""
    landings = common.archive_landings(common.state_vectors(spark, tables_dir))
    return lookup_airport(landings, common.airports(spark, tables_dir)).select(
        "icao24", "session_start", "latitude", "longitude", "airport_id"
    )


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    landings = common.archive_landings(common.state_vectors(spark, tables_dir), payload=ENRICHED_PAYLOAD)
    return project_enriched(lookup_airport(landings, common.airports(spark, tables_dir)))


def enriched_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twelve report fields of each landing plus its airport id."""
    return _enriched(spark, tables_dir).drop("event_time")


def arrival_row_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight inserted arrival columns of each landing, with the sink's defaults."""
    return to_arrival_rows(_enriched(spark, tables_dir)).drop("event_time")


def arrival_identity(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Each landing's stable 64-bit id and insert time."""
    svs = common.state_vectors(spark, tables_dir)
    created = common.run_timestamp(spark, svs, run_ts)
    landings = common.archive_landings(svs, payload=["event_time"])
    return landings.select("icao24", "event_time", arrival_id().alias("id"), created.alias("created_at"))


def arrival_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival rows that break a column limit of the arrivals table, with the first failing column."""
    svs = common.state_vectors(spark, tables_dir)
    landings = common.archive_landings(svs)
    checked = common.arrival_rows(landings, common.airports(spark, tables_dir), F.lit(None))
    return checked.where(F.col("reason").isNotNull()).select("icao24", "event_time", "reason")


def sensor_serial_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's receiving sensors as a set: distinct ids, ascending, NULL when none."""
    return distinct_reports(common.state_vectors(spark, tables_dir)).select(
        "msg_seq", "pos", serial_set("serials").alias("serial_set")
    )


def serials_to_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's sensor set rendered as the arrivals table's category text."""
    return distinct_reports(common.state_vectors(spark, tables_dir)).select(
        "msg_seq", "pos", category_text("serials").alias("category")
    )


def flights_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight in the archive with its origin and destination airport, also across gaps in coverage."""
    return flights_with_airports(common.state_vectors(spark, tables_dir), common.airports(spark, tables_dir))


def flights_with_airports(state_vecs: DataFrame, airports: DataFrame) -> DataFrame:
    """The flights of an archive, each with the airports in the cells of its first and last ground report."""
    flights = find_flights(with_event_time(state_vecs))
    for end, name in (("origin", "from_airport"), ("destination", "to_airport")):
        placed = flights.withColumns({c: F.col(f"{end}.{c}") for c in ("latitude", "longitude")})
        flights = lookup_airport(placed, airports).withColumnRenamed("airport_id", name).drop("latitude", "longitude", end)
    return flights.select(
        "icao24", "msg_seq", "pos", "first_airborne", "last_airborne", "callsign", "from_airport", "to_airport", "n_reports"
    )
