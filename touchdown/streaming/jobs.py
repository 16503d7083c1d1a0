"""Streaming jobs over a folder of feed-message files or archive-report files.

Each job takes its input folder and a work folder (checkpoints and outputs
live under it) and runs its queries with the given trigger; with
``available_now=True`` it processes everything present and returns, which is
how backfills and tests drive it. Rerunning a job on the same work folder
resumes from its checkpoints, so a stop and restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.operators.arrivals import check_arrivals, to_arrival_rows, with_identity
from touchdown.operators.lookup import lookup_listed_airport
from touchdown.operators.sessions import with_event_time
from touchdown.schemas import ARRIVAL_COLUMNS, MESSAGES
from touchdown.settings import FUTURE_TOLERANCE_SECONDS, SESSION_GAP_SECONDS, WATERMARK_DELAY_SECONDS, with_retries
from touchdown.sinks.tables import drop_version, read_current, write_version
from touchdown.sources.tables import clock_ticks, stream_messages, stream_state_vectors
from touchdown.streaming import annotate
from touchdown.streaming.sessions import closed_sessions
from touchdown.streaming.storage import exists, few_state_parts, write_batch_once


STAMPED_FILES = 32  # files of stamped rows that the second stage takes at a time

# No kept report is dated later than its message's time plus the tolerance, so after this long every session has ended.
CLOSING_SECONDS = FUTURE_TOLERANCE_SECONDS + SESSION_GAP_SECONDS + WATERMARK_DELAY_SECONDS


def _run(writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stamp_feed(spark: SparkSession, messages_dir: str, work_dir: str, max_files_per_trigger: int = 2,
               available_now: bool = True, processing_time: str | None = None, wall_clock: bool = False):
    """Run the first stage over feed messages: stamped reports, heartbeats, quarantines, clock log.

    With ``wall_clock`` a live run also gets ticks of the clock, so that time goes
    on while the feed is silent.
    """
    source = stream_messages(spark, messages_dir, max_files_per_trigger)
    if wall_clock and not available_now:
        source = source.unionByName(clock_ticks(spark), allowMissingColumns=True)
    writer = source.writeStream.foreachBatch(lambda df, i: annotate.stamp_feed_batch(df, i, work_dir, wall_clock))
    return _run(writer, f"{work_dir}/checkpoints/stamp", available_now, processing_time)


def stamp_archive(spark: SparkSession, reports_dir: str, work_dir: str, max_files_per_trigger: int = 2,
                  available_now: bool = True, processing_time: str | None = None, copies_within: str = "1 hour"):
    """Run the first stage over archive report files.

    Rows equal in (msg_seq, pos) are copies of one load and count once, also when
    they come in different triggers: their keys are remembered until the load
    time (``ingest_ts``) has moved on by ``copies_within``. Rows that are older by
    then are copies too, as load times rise with the feed.
    """
    source = stream_state_vectors(spark, reports_dir, max_files_per_trigger)
    # Whole rows are dealt out anew to find the copies, so columns that aren't stamped go first.
    source = source.select(*[c for c in annotate.STAMPED_COLUMNS if c in source.columns])
    source = source.withWatermark("ingest_ts", copies_within).dropDuplicatesWithinWatermark(["msg_seq", "pos"])
    writer = source.writeStream.foreachBatch(lambda df, i: annotate.stamp_archive_batch(df, i, work_dir))
    return _run(writer, f"{work_dir}/checkpoints/stamp", available_now, processing_time)


def stamped_stream(spark: SparkSession, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stamped rows of the first stage, read as a stream.

    By default each trigger takes every stamped file present. Queries whose
    watermark follows ``batch_clock`` may take fewer, as it never runs ahead of a
    row's stamped watermark.
    """
    reader = spark.readStream.schema(annotate.stamped_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{work_dir}/stamped")


def _arrival_sink(work_dir: str, airports_path: str, created_at, deliver=None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sessions = batch.select(
            "icao24",
            F.timestamp_micros("start_us").alias("session_start"),
            F.timestamp_micros(F.col("last_us") + F.lit(annotate.GAP_US)).alias("session_end"),
            "n_reports",
            "landed",
            F.timestamp_micros("l_t_us").alias("event_time"),
            F.col("l_msg_seq").alias("msg_seq"),
            F.col("l_pos").alias("pos"),
            *[F.col(f"l_{c}").alias(c) for c in ("callsign", "origin_country", "latitude", "longitude", "last_contact")],
        ).persist()
        write_batch_once(sessions.select("icao24", "session_start", "session_end", "n_reports"), f"{work_dir}/sessions", batch_id)
        # The airport list is read again for every micro-batch, so a new list is taken up without a restart.
        landings = lookup_listed_airport(sessions.where("landed"), spark.read.parquet(airports_path), "session_end")
        rows = check_arrivals(to_arrival_rows(with_identity(landings, created_at)).select(*ARRIVAL_COLUMNS)).persist()
        valid = rows.where(F.col("reason").isNull()).drop("reason")
        write_batch_once(rows.where(F.col("reason").isNotNull()), f"{work_dir}/arrival_rejects", batch_id)
        if deliver is not None and not valid.isEmpty():
            deliver(valid)
        with_retries(lambda: write_batch_once(valid, f"{work_dir}/arrivals", batch_id))
        rows.unpersist()
        sessions.unpersist()

    return sink


def landing_sessions(spark: SparkSession, work_dir: str, airports_path: str, created_at,
                     max_files_per_trigger: int | None = STAMPED_FILES, available_now: bool = True,
                     processing_time: str | None = "2 seconds", deliver=None):
    """Run the second stage: sessions closed by the clock, their landings, arrival rows.

    A live run writes arrivals every two seconds if there are any. ``deliver``, when given,
    gets each batch of new arrival rows first, for example to write them to a
    database with :func:`touchdown.sinks.jdbc.upsert_rows`; it must bear being
    called twice with the same rows after a failure.
    """
    sessions = closed_sessions(stamped_stream(spark, work_dir, max_files_per_trigger))
    writer = sessions.writeStream.outputMode("append").foreachBatch(_arrival_sink(work_dir, airports_path, created_at, deliver))
    with few_state_parts(spark):
        query = _run(writer, f"{work_dir}/checkpoints/sessions", available_now, processing_time)
    return query


def run_landing_stream(spark: SparkSession, messages_dir: str, airports_path: str, work_dir: str, created_at,
                       max_files_per_trigger: int = 2, wall_clock: bool = False, stamped_files: int = STAMPED_FILES) -> None:
    """The whole streaming job to the end of the available input: feed files to arrival rows.

    With ``wall_clock`` time goes on after the last message until no session is open.
    """
    stamp_feed(spark, messages_dir, work_dir, max_files_per_trigger, wall_clock=wall_clock)
    annotate.run_clock_on(spark, work_dir, CLOSING_SECONDS if wall_clock else 0)
    landing_sessions(spark, work_dir, airports_path, created_at, stamped_files)


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Rows written by per-batch outputs; an absent folder reads as no rows of ``schema``."""
    if not exists(spark, folder):
        if schema is None:
            raise FileNotFoundError(folder)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).drop("batch_id")


def arrivals(spark: SparkSession, work_dir: str) -> DataFrame:
    schema = (
        "id bigint, icao24 string, event_time timestamp, callsign string, category string, origin_country string, "
        "latitude double, longitude double, last_contact double, airport_id int, created_at timestamp"
    )
    return read_batches(spark, f"{work_dir}/arrivals", schema).select(*ARRIVAL_COLUMNS)


def sessions(spark: SparkSession, work_dir: str) -> DataFrame:
    schema = "icao24 string, session_start timestamp, session_end timestamp, n_reports bigint"
    return read_batches(spark, f"{work_dir}/sessions", schema)


def reports_per_minute(spark: SparkSession, work_dir: str, out_dir: str, available_now: bool = True,
                       processing_time: str | None = None):
    """Live report counts per minute of event time and topic, each window appended once when it closes."""
    rows = stamped_stream(spark, work_dir).withWatermark("event_time", "60 seconds")
    window = F.window("event_time", "1 minute")
    kept = rows.where(F.col("heartbeat") | F.col("watermark").isNull() | (window.end > F.col("watermark")))
    counts = kept.groupBy(window.alias("window"), "routing_key").agg(F.count(F.lit(1)).alias("n_reports"))
    out = counts.select(F.col("window.start").alias("window_start"), "routing_key", "n_reports")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _run(writer, f"{work_dir}/checkpoints/per-minute", available_now, processing_time)


def aircraft_presence(spark: SparkSession, work_dir: str, out_dir: str, available_now: bool = True,
                      processing_time: str | None = None):
    """Live distinct aircraft and reports per five-minute window of event time."""
    rows = stamped_stream(spark, work_dir).withWatermark("event_time", "60 seconds")
    window = F.window("event_time", "5 minutes")
    kept = rows.where(~F.col("heartbeat") & (F.col("watermark").isNull() | (window.end > F.col("watermark"))))
    per_aircraft = kept.groupBy(window.alias("window"), "icao24").agg(F.count(F.lit(1)).alias("n"))
    per_window = per_aircraft.groupBy(F.window(F.window_time("window"), "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_aircraft"), F.sum("n").alias("n_reports")
    )
    out = per_window.select(F.col("w.start").alias("window_start"), "n_aircraft", "n_reports")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _run(writer, f"{work_dir}/checkpoints/presence", available_now, processing_time)


def feed_lag(spark: SparkSession, messages_dir: str, work_dir: str, out_dir: str, ttl_seconds: int = 3600,
             max_files_per_trigger: int = 2, available_now: bool = True, processing_time: str | None = None):
    """Delivery delay per topic in ten-minute windows of consumption time, over all messages."""
    msgs = stream_messages(spark, messages_dir, max_files_per_trigger).withWatermark("ingest_ts", "0 seconds")
    wait = F.when(
        F.col("published_at").isNotNull(), (F.unix_micros("ingest_ts") - F.unix_micros("published_at")) / F.lit(1e6)
    )
    agg = msgs.groupBy(F.window("ingest_ts", "10 minutes").alias("window"), "routing_key").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.max(wait).alias("max_wait_s"),
        F.avg(wait).alias("mean_wait_s"),
        F.sum(F.when(wait > ttl_seconds, 1).otherwise(0)).cast("bigint").alias("n_expired"),
    )
    out = agg.select(F.col("window.start").alias("window_start"), "routing_key", "n_messages", "max_wait_s", "mean_wait_s", "n_expired")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _run(writer, f"{work_dir}/checkpoints/feed-lag", available_now, processing_time)


def copy_messages(spark: SparkSession, messages_dir: str, work_dir: str, out_dir: str, max_files_per_trigger: int = 2,
                  available_now: bool = True, processing_time: str | None = None):
    """Feed messages read as a stream with their fixed schema and appended, exactly once, to ``out_dir``."""
    msgs = stream_messages(spark, messages_dir, max_files_per_trigger).select(*[f.name for f in MESSAGES.fields])
    writer = msgs.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    return _run(writer, f"{work_dir}/checkpoints/messages", available_now, processing_time)


STATE_FIELDS = ["callsign", "latitude", "longitude", "baro_altitude", "on_ground", "velocity", "heading"]


def latest_reports(reports: DataFrame) -> DataFrame:
    """The latest report of every aircraft; ties go to the larger (msg_seq, pos)."""
    order = F.struct("event_time", "msg_seq", "pos", *STATE_FIELDS)
    best = reports.groupBy("icao24").agg(F.max(order).alias("s"))
    return best.select("icao24", "s.event_time", *[f"s.{c}" for c in STATE_FIELDS], "s.msg_seq", "s.pos")


def latest_state(spark: SparkSession, reports_dir: str, table_dir: str, checkpoint: str, max_files_per_trigger: int = 2,
                 available_now: bool = True, processing_time: str | None = None):
    """Keep a table with the most recent report of every aircraft, one row each.

    Each micro-batch merges its aircraft into the table, which becomes its next
    version. Merging a batch again changes nothing, so a restart is safe. Of the
    versions this run wrote, the last two stay: readers may still be on the
    one before the current. Read the table with :func:`current_state`.
    """
    written: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = latest_reports(with_event_time(batch))
        current = read_current(batch.sparkSession, table_dir)
        written.append(write_version(new if current is None else latest_reports(current.unionByName(new)), table_dir))
        if len(written) > 2:
            drop_version(batch.sparkSession, table_dir, written.pop(0))

    writer = stream_state_vectors(spark, reports_dir, max_files_per_trigger).writeStream.foreachBatch(merge)
    return _run(writer, checkpoint, available_now, processing_time)


def current_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-state table as the last complete micro-batch left it."""
    return read_current(spark, table_dir)
