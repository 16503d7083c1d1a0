"""Analyses of the report archive: sessions, landings, traffic and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchdown.functions.geo import degree_floor, grid_cell, haversine_km
from touchdown.functions.reports import normalized_callsign
from touchdown.operators.approaches import ground_runs, with_landings
from touchdown.operators.lookup import airport_cells, bounded_broadcast, lookup_airport, nearest_airport
from touchdown.operators.sessions import (
    with_event_time,
    archive_reports,
    distinct_reports,
    sessionized_archive,
    summarise_sessions,
    with_previous,
)
from touchdown.operators.tracks import session_distances
from touchdown.plans import common
from touchdown.settings import SESSION_GAP_SECONDS

GAP_US = SESSION_GAP_SECONDS * 1_000_000
EMERGENCY_SQUAWKS = ["7500", "7600", "7700"]  # hijack, radio failure, general emergency


def _count_if(c):
    return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")


def _sessioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessionized_archive(common.state_vectors(spark, tables_dir))


def _landings_with_airport(spark: SparkSession, tables_dir: str, payload=("event_time", "latitude", "longitude")):
    landings = common.archive_landings(common.state_vectors(spark, tables_dir), list(payload))
    return lookup_airport(landings, common.airports(spark, tables_dir))


def arrivals_per_airport_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings and distinct aircraft per airport (-1 for none) and UTC day."""
    landed = _landings_with_airport(spark, tables_dir)
    return landed.groupBy(
        F.coalesce("airport_id", F.lit(-1)).alias("airport_id"), F.to_date("event_time").alias("day")
    ).agg(F.count(F.lit(1)).alias("n_landings"), F.countDistinct("icao24").alias("n_aircraft"))


def busiest_airports_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten airports with the most landings; ties go to the smaller id."""
    landed = _landings_with_airport(spark, tables_dir).where(F.col("airport_id").isNotNull())
    counts = landed.groupBy("airport_id").agg(F.count(F.lit(1)).alias("n_landings"))
    top = counts.orderBy(F.desc("n_landings"), F.asc("airport_id")).limit(10)
    names = common.airports(spark, tables_dir).select(F.col("id").alias("airport_id"), "airport", "iata")
    ranked = top.join(bounded_broadcast(names), "airport_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_landings"), F.asc("airport_id"))).cast("int")
    )
    return ranked.select("rank", "airport_id", "airport", "iata", "n_landings")


def _sessions(spark: SparkSession, tables_dir: str, payload=(), **kwargs) -> DataFrame:
    """One row per session of the archive, from one pass over the reports."""
    return summarise_sessions(with_event_time(common.state_vectors(spark, tables_dir)), payload, drop_copies=True, **kwargs)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: end, report counts on the ground and airborne, top altitude and whether it landed."""
    kinds = {"n_ground": F.col("on_ground"), "n_airborne": ~F.col("on_ground")}
    out = _sessions(spark, tables_dir, ["pos"], counts=kinds, largest={"max_baro_altitude": F.col("baro_altitude")})
    columns = ["icao24", "session_start", "session_end", "n_reports", *kinds, "max_baro_altitude"]
    return out.select(*columns, F.col("landing").isNotNull().alias("landed"))


def aircraft_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per aircraft: reports, sessions, landings, first and last time seen."""
    return _sessions(spark, tables_dir, ["pos"]).groupBy("icao24").agg(
        F.sum("n_reports").cast("bigint").alias("n_reports"),
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.col("landing").isNotNull()).alias("n_landings"),
        F.min("session_start").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def touch_and_go_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with two or more touchdowns (ground report right after an airborne one)."""
    sessioned = with_previous(_sessioned(spark, tables_dir), ["on_ground", "session_start"])
    prev = F.col("_prev")
    touch = (
        F.col("on_ground")
        & prev.isNotNull()
        & (prev["session_start"] == F.col("session_start"))
        & ~prev["on_ground"]
    )
    return (
        sessioned.where(touch)
        .groupBy("icao24", "session_start")
        .agg(
            F.count(F.lit(1)).alias("n_touchdowns"),
            F.min("event_time").alias("first_touchdown"),
            F.max("event_time").alias("last_touchdown"),
        )
        .where(F.col("n_touchdowns") >= 2)
    )


def _departures_with_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessions = _sessions(spark, tables_dir, ["event_time", "latitude", "longitude"], events=["departure"])
    departures = sessions.where(F.col("departure").isNotNull()).select("icao24", "session_start", "departure.*")
    return lookup_airport(departures, common.airports(spark, tables_dir))


def departures_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session, the first airborne report after the first ground one, with its grid-cell airport."""
    return _departures_with_airport(spark, tables_dir).select("icao24", "session_start", "event_time", "latitude", "longitude", "airport_id")


def route_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights between airport pairs: sessions that depart from one airport and land at another."""
    airports = common.airports(spark, tables_dir)
    sessions = _sessions(spark, tables_dir, ["event_time", "msg_seq", "pos", "latitude", "longitude"], events=["departure", "landing"])
    order = ["event_time", "msg_seq", "pos"]
    later = F.struct(*[f"landing.{c}" for c in order]) > F.struct(*[f"departure.{c}" for c in order])
    later = F.col("landing").isNotNull() & F.col("departure").isNotNull() & later
    both = sessions.where(later).select("icao24", "landing", "departure.latitude", "departure.longitude")
    left = lookup_airport(both, airports).select("icao24", "landing.latitude", "landing.longitude", F.col("airport_id").alias("from_airport"))
    flights = lookup_airport(left, airports).withColumnRenamed("airport_id", "to_airport").where("from_airport IS NOT NULL AND to_airport IS NOT NULL")
    return flights.groupBy("from_airport", "to_airport").agg(
        F.count(F.lit(1)).alias("n_flights"), F.countDistinct("icao24").alias("n_aircraft")
    )


def taxi_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing, how long the aircraft keeps reporting on the ground until it lifts off or falls silent."""
    runs = ground_runs(with_event_time(common.state_vectors(spark, tables_dir)))
    taxi = (F.col("last_t") - F.col("landing._t")) / F.lit(1_000_000.0)
    landed = F.timestamp_micros("landing._t").alias("landing_time")
    return runs.select("icao24", "session_start", landed, "n_ground_reports", taxi.alias("taxi_in_s"))


def flight_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle path length flown in each session over its positioned reports."""
    return session_distances(with_event_time(common.state_vectors(spark, tables_dir)))


def altitude_profile_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean barometric altitude of airborne reports by minute before touchdown (1 to 30)."""
    landed = with_landings(with_event_time(common.state_vectors(spark, tables_dir)))
    left = F.col("landing._t") - F.col("_t")
    approach = landed.where(~F.col("on_ground") & (left > 0) & (left <= 30 * 60 * 1_000_000))
    minute = F.ceil(left / F.lit(60_000_000.0)).cast("int")
    return approach.groupBy(minute.alias("minute_before")).agg(
        F.count(F.lit(1)).alias("n_reports"), F.avg("baro_altitude").alias("mean_baro_altitude")
    )


def nearest_airport_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing's nearest airport within 25 km (ties to the smaller id), with the distance."""
    landings = common.archive_landings(common.state_vectors(spark, tables_dir), ["latitude", "longitude"])
    matched = nearest_airport(landings, common.airports(spark, tables_dir), radius_km=25.0)
    return matched.select("icao24", "session_start", "airport_id", "distance_km")


def _unmatched_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = _landings_with_airport(spark, tables_dir)
    return landed.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("airport_id").isNull()
    ).select("icao24", "latitude", "longitude", grid_cell("latitude").alias("lat_cell"), grid_cell("longitude").alias("lon_cell"))


def landings_without_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells where aircraft land but no airport is listed."""
    return _unmatched_landings(spark, tables_dir).groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("n_landings"), F.countDistinct("icao24").alias("n_aircraft")
    )


def airport_cell_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells holding several airports, with all their ids and the one the lookup chooses."""
    cells = airport_cells(common.airports(spark, tables_dir)).where(F.col("n_airports") >= 2)
    return cells.select("lat_cell", "lon_cell", "n_airports", "airport_ids", F.col("airport_id").alias("chosen_id"))


REPORT_IDENTITY = [
    "icao24",
    "callsign",
    "origin_country",
    "last_position_update",
    "last_contact",
    "longitude",
    "latitude",
    "baro_altitude",
    "on_ground",
    "velocity",
    "heading",
    "vertical_rate",
    "serials",
    "geo_altitude",
    "squawk",
    "spi",
    "position_source",
]


def deduplicated_reports(state_vectors: DataFrame) -> DataFrame:
    """One row per distinct report content: the copy with the smallest (msg_seq, pos)."""
    first = state_vectors.groupBy(*REPORT_IDENTITY).agg(F.min(F.struct("msg_seq", "pos", "ingest_ts")).alias("_first"))
    return first.select(*REPORT_IDENTITY, "_first.msg_seq", "_first.pos", "_first.ingest_ts")


def report_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive collapsed to one row per distinct report (double loads and replays removed)."""
    return deduplicated_reports(common.state_vectors(spark, tables_dir))


def duplicate_report_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: rows, exact double-load copies and replayed reports."""
    svs = common.state_vectors(spark, tables_dir)
    day = F.to_date("ingest_ts").alias("ingest_date")
    rows = svs.groupBy(day).agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = distinct_reports(svs)
    kept = deduplicated_reports(svs).select("msg_seq", "pos")
    per_day = distinct.groupBy(day).agg(F.count(F.lit(1)).alias("_n_distinct"))
    replays = distinct.join(kept, ["msg_seq", "pos"], "left_anti").groupBy(day).agg(F.count(F.lit(1)).alias("n_replays"))
    return (
        rows.join(per_day, "ingest_date")
        .join(replays, "ingest_date", "left")
        .select(
            "ingest_date",
            "n_rows",
            (F.col("n_rows") - F.col("_n_distinct")).alias("n_exact_copies"),
            F.coalesce("n_replays", F.lit(0)).cast("bigint").alias("n_replays"),
        )
    )


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences over 180 s and at most an hour between successive reports of an aircraft."""
    reports = archive_reports(common.state_vectors(spark, tables_dir)).withColumn("_t", F.unix_micros("event_time"))
    paired = with_previous(reports, ["on_ground", "event_time"])
    gap = F.col("_t") - F.col("_prev._t")
    return paired.where((gap > F.lit(GAP_US)) & (gap <= F.lit(3600 * 1_000_000))).select(
        "icao24",
        F.col("_prev.event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        (gap / F.lit(1_000_000.0)).alias("gap_s"),
        (~F.col("_prev.on_ground") & ~F.col("on_ground")).alias("airborne_both"),
    )


def position_jump_outliers(spark: SparkSession, tables_dir: str, max_speed_mps: float = 600.0) -> DataFrame:
    """Successive positions of one address implying more than ``max_speed_mps`` (shared or spoofed addresses)."""
    reports = archive_reports(common.state_vectors(spark, tables_dir)).withColumn("_t", F.unix_micros("event_time"))
    positioned = reports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    paired = with_previous(positioned, ["latitude", "longitude", "event_time"])
    dt = (F.col("_t") - F.col("_prev._t")) / F.lit(1_000_000.0)
    dist_m = haversine_km(F.col("_prev.latitude"), F.col("_prev.longitude"), F.col("latitude"), F.col("longitude")) * 1000
    speed = dist_m / dt
    return (
        paired.where(F.col("_prev").isNotNull() & (dt > 0))
        .withColumn("speed_mps", speed)
        .where(F.col("speed_mps") > F.lit(max_speed_mps))
        .select("icao24", F.col("_prev.event_time").alias("prev_time"), "event_time", "speed_mps")
    )


def _session_callsigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    sessioned = _sessioned(spark, tables_dir)
    return (
        sessioned.select("icao24", "session_start", normalized_callsign("callsign").alias("cs"))
        .where(F.col("cs").isNotNull())
        .distinct()
    )


def callsign_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose aircraft reported two or more distinct (trimmed, upper-cased) callsigns."""
    per = _session_callsigns(spark, tables_dir).groupBy("icao24", "session_start").agg(
        F.count(F.lit(1)).alias("n_callsigns"), F.sort_array(F.collect_list("cs")).alias("callsigns")
    )
    return per.where(F.col("n_callsigns") >= 2)


def callsign_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty callsigns flown in the most sessions."""
    counts = _session_callsigns(spark, tables_dir).groupBy(F.col("cs").alias("callsign")).agg(
        F.count(F.lit(1)).alias("n_sessions")
    )
    top = counts.orderBy(F.desc("n_sessions"), F.asc("callsign")).limit(20)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n_sessions"), F.asc("callsign"))).cast("int").alias("rank"),
        "callsign",
        "n_sessions",
    )


def squawk_emergency_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with an emergency squawk, per code: first time seen and report count."""
    sessioned = _sessioned(spark, tables_dir)
    return (
        sessioned.where(F.col("squawk").isin(*EMERGENCY_SQUAWKS))
        .groupBy("icao24", "session_start", "squawk")
        .agg(F.min("event_time").alias("first_time"), F.count(F.lit(1)).alias("n_reports"))
    )


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_reports(common.state_vectors(spark, tables_dir))


def active_aircraft_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct aircraft and reports per UTC hour of event time."""
    return _reports(spark, tables_dir).groupBy(F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.countDistinct("icao24").alias("n_aircraft"), F.count(F.lit(1)).alias("n_reports")
    )


def active_aircraft_per_hour_approx(spark: SparkSession, tables_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct aircraft per hour from mergeable HyperLogLog sketches.

    A sketch of 2^16 registers has a relative standard error near 0.4%, and
    small sets are kept as exact coupon lists, so hours with few aircraft
    come out exact. Sketches merge map-side, so no hour's addresses are
    gathered in one place. Copies of a report don't change the count, so they
    stay in.
    """
    reports = with_event_time(common.state_vectors(spark, tables_dir))
    hours = reports.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"))
    return hours.agg(F.hll_sketch_estimate(F.hll_sketch_agg("icao24", lg_config_k)).alias("n_aircraft_approx"))


def traffic_density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and aircraft per one-degree square per UTC day."""
    positioned = _reports(spark, tables_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return positioned.groupBy(
        F.to_date("event_time").alias("day"), degree_floor("latitude").alias("lat_deg"), degree_floor("longitude").alias("lon_deg")
    ).agg(F.count(F.lit(1)).alias("n_reports"), F.countDistinct("icao24").alias("n_aircraft"))


def origin_country_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft and reports per country of registration and UTC day."""
    return _reports(spark, tables_dir).groupBy("origin_country", F.to_date("event_time").alias("day")).agg(
        F.countDistinct("icao24").alias("n_aircraft"), F.count(F.lit(1)).alias("n_reports")
    )


def position_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of reports by position source."""
    counts = _reports(spark, tables_dir).groupBy(F.to_date("event_time").alias("day"), "position_source").agg(
        F.count(F.lit(1)).alias("n_reports")
    )
    return counts.withColumn("share", F.col("n_reports") / F.sum("n_reports").over(Window.partitionBy("day")))


def velocity_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile ground speed per position source."""
    moving = _reports(spark, tables_dir).where(F.col("velocity").isNotNull())
    q = F.percentile_approx("velocity", [0.5, 0.9, 0.99], accuracy)
    return moving.groupBy("position_source").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "position_source", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitter_aircraft(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Addresses with at least ``share`` of all reports, such as shared or unset transponder codes.

    Counts are exact: a per-address count aggregates map-side, so even an
    address holding a large share of the archive is counted in parallel.
    """
    per = _reports(spark, tables_dir).groupBy("icao24").agg(F.count(F.lit(1)).alias("est_reports"))
    total = per.agg(F.sum("est_reports")).first()[0] or 0
    return per.where(F.col("est_reports") >= F.lit(share * total))


def departures_per_airport_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and distinct aircraft per airport (-1 for none) and UTC day: the mirror of arrivals."""
    return _departures_with_airport(spark, tables_dir).groupBy(
        F.coalesce("airport_id", F.lit(-1)).alias("airport_id"), F.to_date("event_time").alias("day")
    ).agg(F.count(F.lit(1)).alias("n_departures"), F.countDistinct("icao24").alias("n_aircraft"))
