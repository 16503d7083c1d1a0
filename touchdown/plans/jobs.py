"""Runnable jobs: each reads its inputs, writes its outputs and quarantines what it rejects.

Input and output locations and the run time are parameters. Every job can
be rerun over the same input without adding or losing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.operators.decode import classify_messages
from touchdown.operators.sessions import find_landings, merge_stretches, session_stretches, with_event_time
from touchdown.operators.tracks import flight_minutes
from touchdown.plans import common, tables
from touchdown.plans.landings import flights_with_airports
from touchdown.schemas import ARRIVAL_COLUMNS, REPORT_COLUMNS
from touchdown.sinks import days
from touchdown.sinks import tables as sink
from touchdown.sources import filter_expired, filter_topic, read_airports, read_flight_data, read_messages, read_state_vectors
from touchdown.sources.tables import stream_messages

REJECT_KEY = ["msg_seq", "pos", "reason"]


def run_landings_batch(spark: SparkSession, messages_path: str, airports_path: str, flight_data_path: str,
                       quarantine_path: str, run_ts=None) -> int:
    """Feed messages to arrivals: rejects and over-limit rows quarantined, new arrivals appended once.

    Messages are decoded once; rejected messages and reports go to
    ``quarantine_path/reports``, arrival rows breaking a column limit to
    ``quarantine_path/arrivals``. Arrivals are appended to the table at
    ``flight_data_path`` keyed by their stable id, so a rerun adds nothing.
    Returns the number of rows appended.
    """
    msgs = read_messages(spark, messages_path)
    created = common.run_timestamp(spark, msgs, run_ts)
    elements = classify_messages(filter_expired(filter_topic(msgs))).persist()
    sink.write_quarantine(elements.where(F.col("reason").isNotNull()).select("msg_seq", "pos", "reason", "body"), f"{quarantine_path}/reports", REJECT_KEY)
    reports = with_event_time(elements.where(F.col("reason").isNull()).drop("reason", "body"))
    landings = find_landings(reports, common.ARRIVAL_PAYLOAD)
    checked = common.arrival_rows(landings, read_airports(spark, airports_path), created).persist()
    sink.write_quarantine(checked.where(F.col("reason").isNotNull()), f"{quarantine_path}/arrivals", ["id", "reason"])
    n = sink.append_new(checked.where(F.col("reason").isNull()).select(*ARRIVAL_COLUMNS), flight_data_path, ["id"])
    checked.unpersist()
    elements.unpersist()
    return n


def run_report_archive_ingest(spark: SparkSession, messages_path: str, archive_dir: str, quarantine_path: str) -> None:
    """Decode the feed into the report archive, kept by day; rejects kept aside.

    All that the archive holds of a message is replaced, also when a corrected
    message now has fewer reports or reports of another day. Read the archive
    with :func:`touchdown.sinks.days.read_days`.
    """
    ingest_messages(read_messages(spark, messages_path), archive_dir, quarantine_path)


def stream_report_archive_ingest(spark: SparkSession, messages_dir: str, archive_dir: str, quarantine_path: str, checkpoint: str,
                                 max_files_per_trigger: int = 8, available_now: bool = True, processing_time: str = "1 minute"):
    """The archive ingest as a stream: each micro-batch replaces what the archive holds of its messages.

    So a micro-batch that runs again after a restart changes nothing.
    """
    source = stream_messages(spark, messages_dir, max_files_per_trigger)
    writer = source.writeStream.foreachBatch(lambda batch, _: ingest_messages(batch, archive_dir, quarantine_path))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_messages(msgs: DataFrame, archive_dir: str, quarantine_path: str) -> None:
    """Put the reports of some messages into the archive, in place of what it holds of these messages."""
    elements = classify_messages(common.subscribed_messages(msgs)).persist()
    sink.write_quarantine(elements.where(F.col("reason").isNotNull()).select("msg_seq", "pos", "reason", "body"), quarantine_path, REJECT_KEY)
    accepted = with_event_time(elements.where(F.col("reason").isNull()))
    rows = accepted.select("msg_seq", "pos", "snapshot_time", "ingest_ts", *REPORT_COLUMNS, F.to_date("event_time").alias("event_date"))
    days.replace_batches(rows, msgs.select("msg_seq"), archive_dir)
    elements.unpersist()


def run_flight_data_dedupe(spark: SparkSession, flight_data_path: str, table_dir: str) -> str:
    """Write the deduplicated arrivals table as a new version and switch to it atomically."""
    return sink.write_version(tables.deduplicated_arrivals(read_flight_data(spark, flight_data_path)), table_dir)


def run_flight_data_merge(spark: SparkSession, state_vectors_path: str, airports_path: str, flight_data_path: str,
                          table_dir: str, run_ts=None) -> str:
    """Upsert the archive's arrivals into the arrivals table; the merged table becomes the new version.

    The first merge starts from the table at ``flight_data_path``, later ones
    from the current version.
    """
    svs = read_state_vectors(spark, state_vectors_path)
    created = common.run_timestamp(spark, svs, run_ts)
    landings = common.archive_landings(svs)
    candidates = common.valid_arrivals(common.arrival_rows(landings, read_airports(spark, airports_path), created))
    current = sink.read_current(spark, table_dir)
    existing = read_flight_data(spark, flight_data_path) if current is None else current
    return sink.write_version(tables.merged_arrivals(existing, candidates), table_dir)


def run_arrivals_rematch(spark: SparkSession, flight_data_path: str, airports_path: str, table_dir: str) -> str:
    """Match all arrivals to a new airport list; the result becomes the arrivals table's new version."""
    current = sink.read_current(spark, table_dir)
    arrivals = read_flight_data(spark, flight_data_path) if current is None else current
    return sink.write_version(tables.rematched_arrivals(arrivals, read_airports(spark, airports_path)), table_dir)


def run_landing_reconciliation(spark: SparkSession, landing_runs_path: str, table_dir: str) -> str:
    """Write the landings that hold after all backfill runs as a new version of their table."""
    return sink.write_version(tables.reconciled_landings(spark.read.parquet(landing_runs_path)), table_dir)


def run_airport_dimension_load(spark: SparkSession, airports_path: str, dimension_path: str, quarantine_path: str) -> None:
    """Load airports within the column limits; rows over a limit are quarantined with the column name."""
    checked = tables.checked_airports(read_airports(spark, airports_path)).persist()
    sink.write_quarantine(checked.where(F.col("reason").isNotNull()), quarantine_path, checked.columns)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(dimension_path)
    checked.unpersist()


def run_flights_build(spark: SparkSession, state_vectors_path: str, airports_path: str, table_dir: str) -> str:
    """Build the flight table from the archive; it becomes the table's new version."""
    return sink.write_version(flights_with_airports(read_state_vectors(spark, state_vectors_path), read_airports(spark, airports_path)), table_dir)


def run_flight_tracks(spark: SparkSession, state_vectors_path: str, table_dir: str) -> str:
    """Write the position of every flight at each full minute; it becomes the table's new version."""
    return sink.write_version(flight_minutes(with_event_time(read_state_vectors(spark, state_vectors_path))), table_dir)


def run_airport_history_merge(spark: SparkSession, airports_path: str, history_dir: str, valid_from: str) -> str:
    """Add a new airport list to the history table; the first list is valid from the beginning."""
    airports, history = read_airports(spark, airports_path), sink.read_current(spark, history_dir)
    merged = tables.first_airport_history(airports) if history is None else tables.merged_airport_history(history, airports, F.lit(valid_from))
    return sink.write_version(merged, history_dir)


def run_arrivals_update(spark: SparkSession, state_vectors_path: str, airports_path: str, table_dir: str, last_run: str, run_ts: str) -> str:
    """Apply what the reports loaded since ``last_run`` change to the arrivals table, all at once.

    A rerun finds the same changes and writes the same rows.
    """
    svs, airports = read_state_vectors(spark, state_vectors_path), read_airports(spark, airports_path)
    changes = tables.arrival_changes(svs, airports, F.lit(last_run)).persist()
    current = sink.read_current(spark, table_dir)
    fresh = changes.where("change <> 'withdrawn'").withColumn("created_at", F.lit(run_ts).cast("timestamp")).select(*ARRIVAL_COLUMNS)
    rows = fresh if current is None else current.join(changes, ["icao24", "event_time"], "left_anti").select(*ARRIVAL_COLUMNS).union(fresh)
    version = sink.write_version(rows, table_dir)
    changes.unpersist()
    return version


def run_landings_backfill(spark: SparkSession, state_vectors: DataFrame, airports_path: str, output_dir: str, stretches_dir: str,
                          first_day=None, last_day=None, run_ts=None, quarantine_path: str | None = None) -> None:
    """Backfill arrivals for [first_day, last_day], replacing those days at once.

    Only reports of these days are read. What they come to, a few rows for each
    aircraft and hour, is kept by day at ``stretches_dir`` and merged with that of
    the other days, so sessions across midnight come out whole, however long. A day
    whose landings hang on a new first report of the day before changes when it is
    run itself. A day without landings any more ends up empty. Arrivals that break a
    column limit are left out, and kept at ``quarantine_path`` if it is given.
    """
    span = [None if d is None else tables.as_date(d) for d in (first_day, last_day)]
    reports = with_event_time(state_vectors).withColumn("event_date", F.to_date("event_time")).where(tables.within_days(*span))
    created = common.run_timestamp(spark, reports, run_ts)
    stretches = session_stretches(reports, common.ARRIVAL_PAYLOAD, drop_copies=True)
    days.replace_days(stretches.withColumn("event_date", F.to_date(F.timestamp_micros("_start"))), stretches_dir, "_start", *span)
    kept = days.read_days(spark, stretches_dir)
    if kept is None:
        return
    landings = merge_stretches(kept.drop("event_date")).where("landing IS NOT NULL").select("icao24", "session_start", "landing.*")
    landings = landings.withColumn("event_date", F.to_date("event_time")).where(tables.within_days(*span)).drop("event_date")
    rows = common.arrival_rows(landings, read_airports(spark, airports_path), created)
    checked = rows.withColumn("event_date", F.to_date("event_time")).persist()
    if quarantine_path:
        sink.write_quarantine(checked.where(F.col("reason").isNotNull()), quarantine_path, ["id", "reason"])
    days.replace_days(common.valid_arrivals(checked), output_dir, "id", *span)
    checked.unpersist()
