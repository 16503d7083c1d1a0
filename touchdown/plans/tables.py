"""Maintenance of the arrivals table and the airport dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.operators.lookup import bounded_broadcast, lookup_airport
from touchdown.operators.sequence import dense_numbers
from touchdown.plans import common
from touchdown.schemas import FLIGHT_DATA_COLUMNS, INSERTED_COLUMNS
from touchdown.settings import AIRPORT_LIMITS, configure
from touchdown.sources import read_airports, table_path

# Columns that identify one arrival in the arrivals table; id and created_at are not part of it.
ARRIVAL_CONTENT = [c for c in FLIGHT_DATA_COLUMNS if c not in ("id", "created_at")]


def deduplicated_arrivals(flight_data: DataFrame) -> DataFrame:
    """One row per arrival: among rows equal in all columns but id and created_at, the smallest id."""
    first = flight_data.groupBy(*ARRIVAL_CONTENT).agg(F.min(F.struct("id", "created_at")).alias("_first"))
    return first.select("_first.id", *ARRIVAL_CONTENT, "_first.created_at").select(*FLIGHT_DATA_COLUMNS)


def flight_data_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrivals table without the copies that replays wrote."""
    return deduplicated_arrivals(common.flight_data(spark, tables_dir))


def new_arrivals(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate arrival rows whose (icao24, last_contact) matches no existing row (NULL matches NULL)."""
    seen = existing.select("icao24", "last_contact").distinct()
    cond = (candidates["icao24"].eqNullSafe(seen["icao24"])) & (candidates["last_contact"].eqNullSafe(seen["last_contact"]))
    return candidates.join(seen, cond, "left_anti")


def merged_arrivals(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """The arrivals table after an idempotent upsert of candidate arrival rows.

    Existing rows stay as they are; a candidate is added only when no
    existing row has its (icao24, last_contact). Added rows keep their stable
    id (a hash of icao24 and event time), which cannot collide with the small
    sequential ids of older rows in practice and is the same on every rerun,
    so running the merge again adds nothing.
    """
    added = new_arrivals(existing, candidates).select(*FLIGHT_DATA_COLUMNS)
    return existing.select(*FLIGHT_DATA_COLUMNS).unionByName(added)


def flight_data_merge(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Newly detected arrivals from the archive upserted into the arrivals table."""
    from touchdown.plans.landings import landings_from_archive

    candidates = landings_from_archive(spark, tables_dir, run_ts)
    return merged_arrivals(common.flight_data(spark, tables_dir), candidates)


def appended_arrivals(existing: DataFrame, candidates: DataFrame, created_at) -> DataFrame:
    """The arrivals table after a plain append of the eight inserted columns, with no check against existing rows.

    New rows get ids above the largest existing id, numbered without a
    global sort; nothing is compared with existing rows, so a second run
    appends the same arrivals again.
    """
    start = (existing.agg(F.max("id")).first()[0] or 0) + 1
    rows = candidates.select(*INSERTED_COLUMNS, F.xxhash64("icao24", "last_contact", "callsign").alias("_spread"))
    numbered = dense_numbers(rows, ["icao24", "last_contact"], "_spread", "id", start=start)
    added = numbered.withColumn("created_at", created_at.cast("timestamp")).select(*FLIGHT_DATA_COLUMNS)
    return existing.select(*FLIGHT_DATA_COLUMNS).unionByName(added)


def arrival_append_sink(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """The arrivals table after one plain append of the archive's landings."""
    from touchdown.plans.landings import landings_from_archive

    svs = common.state_vectors(spark, tables_dir)
    created = common.run_timestamp(spark, svs, run_ts)
    candidates = landings_from_archive(spark, tables_dir, run_ts)
    return appended_arrivals(common.flight_data(spark, tables_dir), candidates, created)


def airport_violation():
    """First airport column over its limit (or ``id`` when missing), NULL when the row fits."""
    out = F.when(F.col("id").isNull(), F.lit("id"))
    for name, limit in AIRPORT_LIMITS:
        out = out.when(F.length(F.col(name)) > limit, F.lit(name))
    return out


def checked_airports(airports: DataFrame) -> DataFrame:
    """Airports with ``reason``: the first column over its limit, NULL when the row fits."""
    return airports.withColumn("reason", airport_violation())


def airport_dimension_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport rows that fit the dimension's column limits, values unchanged."""
    return checked_airports(common.airports(spark, tables_dir)).where(F.col("reason").isNull()).drop("reason")


def landings_backfill_rows(spark: SparkSession, tables_dir: str, first_day=None, last_day=None, run_ts=None) -> DataFrame:
    """Archive arrivals whose landing falls in [first_day, last_day] (UTC), with ``event_date``.

    Sessions are always built from all reports, so a session that crosses
    midnight is judged whole; only the output is limited to the days asked.
    """
    from touchdown.plans.landings import landings_from_archive

    rows = landings_from_archive(spark, tables_dir, run_ts).withColumn("event_date", F.to_date("event_time"))
    return rows.where(within_days(first_day, last_day))


def within_days(first_day=None, last_day=None) -> Column:
    """Whether ``event_date`` lies in [first_day, last_day]; a missing end is open."""
    inside = F.lit(True)
    if first_day is not None:
        inside &= F.col("event_date") >= F.lit(as_date(first_day))
    if last_day is not None:
        inside &= F.col("event_date") <= F.lit(as_date(last_day))
    return inside


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def landings_backfill_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals of every day present in the archive, one partition value per UTC day of landing."""
    return landings_backfill_rows(spark, tables_dir)


def arrivals_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated arrivals rolled up by country, airport within country, and in total."""
    arrivals = deduplicated_arrivals(common.flight_data(spark, tables_dir))
    countries = common.airports(spark, tables_dir).select(F.col("id").alias("airport_id"), "country_code")
    located = arrivals.join(bounded_broadcast(countries), "airport_id", "left")
    rolled = located.rollup("country_code", "airport_id").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_arrivals"), F.countDistinct("icao24").alias("n_aircraft")
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "country_code", "airport_id", "n_arrivals", "n_aircraft")


def flight_data_airport_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historic arrivals per airport id (-1 and NULL included), with the airport's name."""
    arrivals = deduplicated_arrivals(common.flight_data(spark, tables_dir))
    stats = arrivals.groupBy("airport_id").agg(
        F.count(F.lit(1)).alias("n_arrivals"),
        F.countDistinct("icao24").alias("n_aircraft"),
        F.min("last_contact").alias("first_contact"),
        F.max("last_contact").alias("last_contact"),
    )
    names = common.airports(spark, tables_dir).select(F.col("id").alias("airport_id"), "airport")
    return stats.join(bounded_broadcast(names), "airport_id", "left").select(
        "airport_id", "airport", "n_arrivals", "n_aircraft", "first_contact", "last_contact"
    )


def rematched_arrivals(arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """Arrivals with ``airport_id`` looked up anew in ``airports``; all else, copies included, stays.

    The arrivals table holds 0 for an unknown coordinate, so such an arrival
    gets -1, even if an airport lies there.
    """
    found = lookup_airport(arrivals.drop("airport_id"), airports)
    known = (F.col("latitude") != 0) & (F.col("longitude") != 0)
    airport = F.coalesce(F.when(known, F.col("airport_id")), F.lit(-1)).cast("int")
    return found.withColumn("airport_id", airport).select(*FLIGHT_DATA_COLUMNS)


def arrivals_airport_rematch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrivals table after the airport list was replaced by its next version."""
    return rematched_arrivals(common.flight_data(spark, tables_dir), read_airports(spark, table_path(tables_dir, "airports_next")))


LANDING_COLUMNS = ["id", "icao24", "event_time", "callsign", "origin_country", "latitude", "longitude", "airport_id", "run_ts", "row_id"]


def reconciled_landings(runs: DataFrame) -> DataFrame:
    """The landings that hold after overlapping backfill runs, one row each.

    A landing is taken whole from the latest run that found it. It is
    withdrawn when a still later run covered its time. Runs are matched by day,
    so a landing meets only the few runs that covered its day.
    """
    rest = [c for c in LANDING_COLUMNS if c not in ("id", "run_ts", "row_id")]
    newest = runs.groupBy("id").agg(F.max(F.struct("run_ts", "row_id", *rest)).alias("l")).select("id", "l.*")
    spans = runs.select(F.col("run_ts").alias("later_run"), "covers_from", "covers_to").distinct()
    days = F.sequence(F.to_date("covers_from"), F.to_date("covers_to"), F.expr("INTERVAL 1 DAY"))
    spans = spans.where("covers_from < covers_to").withColumn("day", F.explode(days))
    covered = (
        (F.to_date("event_time") == F.col("day"))
        & (F.col("later_run") > F.col("run_ts"))
        & (F.col("event_time") >= F.col("covers_from"))
        & (F.col("event_time") < F.col("covers_to"))
    )
    return newest.join(bounded_broadcast(spans), covered, "left_anti").select(*LANDING_COLUMNS)


def landing_dedupe_across_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One list of landings from all backfill runs."""
    return reconciled_landings(configure(spark).read.parquet(table_path(tables_dir, "landing_runs")))


AIRPORT_VALUES = ["country_code", "region_name", "iata", "icao", "airport", "latitude", "longitude"]


def merged_airport_history(history: DataFrame, airports: DataFrame, valid_from: Column) -> DataFrame:
    """The history of airports after a new list, in force from ``valid_from``, has arrived.

    ``history`` has a row a version of an airport, with ``valid_from`` and
    ``valid_to``; NULL means open. A version that the new list changes or drops ends,
    and a changed or added airport begins a new one. Merging a list again
    changes nothing.
    """
    new = airports.select(F.col("id").alias("_id"), F.struct(*AIRPORT_VALUES).alias("_new"))
    is_open = history.where("valid_to IS NULL").withColumn("_old", F.struct(*AIRPORT_VALUES))
    both = is_open.join(new, F.col("id") == F.col("_id"), "full")
    same = F.col("_old").eqNullSafe(F.col("_new"))
    kept = both.where("id IS NOT NULL").withColumn("valid_to", F.when(~same, valid_from.cast("timestamp")))
    begun = both.where(F.col("_id").isNotNull() & ~same).select(
        F.col("_id").alias("id"), "_new.*", valid_from.cast("timestamp").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to")
    )
    return history.where("valid_to IS NOT NULL").union(kept.select(*history.columns)).union(begun.select(*history.columns))


def first_airport_history(airports: DataFrame) -> DataFrame:
    """The history that one airport list makes: one version each, open on both sides."""
    never = F.lit(None).cast("timestamp")
    return airports.select(F.col("id").cast("long").alias("id"), *AIRPORT_VALUES, never.alias("valid_from"), never.alias("valid_to"))


def airport_history_merge(spark: SparkSession, tables_dir: str, change_ts: str = "2026-03-03 00:00:00") -> DataFrame:
    """Every version of each airport with its period of validity, after the list was replaced."""
    new = read_airports(configure(spark), table_path(tables_dir, "airports_next"))
    return merged_airport_history(first_airport_history(common.airports(spark, tables_dir)), new, F.lit(change_ts))


def arrival_changes(state_vecs: DataFrame, airports: DataFrame, last_run: Column) -> DataFrame:
    """How the reports loaded since ``last_run`` change the arrivals, a row a changed arrival.

    A late report can join two sessions or become the landing itself, so earlier
    arrivals may be updated or withdrawn. Only aircraft with new reports can have
    changes, so only these are looked at.
    """
    last_run = last_run.cast("timestamp")
    touched = state_vecs.where(F.col("ingest_ts") >= last_run).select("icao24").distinct()
    reports = state_vecs.join(touched, "icao24", "left_semi")

    def arrivals(rows: DataFrame, name: str) -> DataFrame:
        found = common.valid_arrivals(common.arrival_rows(common.archive_landings(rows), airports, F.lit(None).cast("timestamp"))).drop("created_at")
        return found.select("icao24", "event_time", F.struct(*found.columns).alias(name))

    both = arrivals(reports.where(F.col("ingest_ts") < last_run), "old").join(arrivals(reports, "new"), ["icao24", "event_time"], "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("updated")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(change.alias("change"), F.coalesce("new", "old").alias("row")).select("change", "row.*")


def arrivals_incremental_update(spark: SparkSession, tables_dir: str, last_run: str = "2026-03-03 00:00:00") -> DataFrame:
    """Arrivals that the reports loaded since the last run add, correct or withdraw."""
    return arrival_changes(common.state_vectors(spark, tables_dir), common.airports(spark, tables_dir), F.lit(last_run))
