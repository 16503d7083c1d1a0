"""First stage of the streaming jobs: stamp every report with its message's watermark.

Spark moves a streaming watermark once per micro-batch, but the job's rules
are stated per message: the watermark before message m trails the latest
feed clock of all earlier messages (snapshot times and report event times)
by 60 s. This stage runs in ``foreachBatch``: it carries the latest clock of
earlier micro-batches in a one-row-per-batch log, takes a prefix maximum
over the messages of the batch in arrival order, and writes each kept
report with ``watermark`` (before its message), ``run_clock`` (latest clock up
to and including its message), ``batch_clock`` (latest clock of earlier
micro-batches) and ``late``. Each micro-batch also yields one heartbeat row
(``heartbeat`` true, ``icao24`` NULL), so idle feeds still move the clock. Rows of one
aircraft share a file, so a reader may take a batch's files one by one.
Rejected and future-dated reports go to quarantine tables; ``rejected_messages`` keeps
the body of every message with rejects once, under its ``msg_seq``.

With ``wall_clock`` the clock is not the feed's own but the time at which
messages are consumed: a message's clock is the latest ``ingest_ts`` so far, its own
included. Snapshot and event times don't move it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.operators.decode import MALFORMED, decoded_report, snapshot_elements
from touchdown.operators.sequence import prefix_max
from touchdown.operators.sessions import with_event_time
from touchdown.schemas import REPORT_COLUMNS
from touchdown.settings import FUTURE_TOLERANCE_SECONDS, SESSION_GAP_SECONDS, WATERMARK_DELAY_SECONDS
from touchdown.sources.feed import alive, subscribed
from touchdown.streaming.storage import exists, write_batch_once

STAMPED_COLUMNS = [
    "msg_seq",
    "pos",
    "routing_key",
    "icao24",
    "event_time",
    "ingest_ts",
    "on_ground",
    "callsign",
    "origin_country",
    "latitude",
    "longitude",
    "last_contact",
    "baro_altitude",
    "velocity",
    "heading",
    "watermark",
    "run_clock",
    "batch_clock",
    "heartbeat",
    "late",
]

DELAY_US = WATERMARK_DELAY_SECONDS * 1_000_000
GAP_US = SESSION_GAP_SECONDS * 1_000_000


def _carried_clock(spark, clock_dir: str, batch_id: int):
    """Latest clock (µs) of all earlier micro-batches, or None.

    Every entry of the log includes the ones before it, so the last is enough.
    """
    if exists(spark, f"{clock_dir}/batch_id={batch_id - 1}/_SUCCESS"):
        return spark.read.schema("clock_us bigint").parquet(f"{clock_dir}/batch_id={batch_id - 1}").first()[0]
    if not exists(spark, clock_dir):
        return None
    log = spark.read.parquet(clock_dir)
    return log.where(F.col("batch_id") < batch_id).agg(F.max("clock_us")).first()[0]


def _future(reports: DataFrame) -> DataFrame:
    limit = F.col("ingest_ts") + F.make_dt_interval(secs=F.lit(FUTURE_TOLERANCE_SECONDS))
    return reports.withColumn("future", F.col("event_time") > limit)


def stamp(reports: DataFrame, clocks: DataFrame, carried, wall_clock: bool = False) -> DataFrame:
    """Attach per-message watermark, running clock and the session lateness flag to report rows.

    ``clocks`` has one row per message (msg_seq, clock_us). ``carried`` is the
    latest clock of earlier batches (µs) or None. The feed's clock counts from
    the next message on, the wall clock from its own.
    """
    scanned = prefix_max(clocks, "msg_seq", "clock_us", "_prev")
    carry = F.lit(carried).cast("bigint")
    before = F.greatest(F.col("_prev"), carry)
    marks = scanned.select(
        "msg_seq",
        F.timestamp_micros((F.greatest(before, "clock_us") if wall_clock else before) - F.lit(DELAY_US)).alias("watermark"),
        F.timestamp_micros(F.greatest(before, F.col("clock_us"))).alias("run_clock"),
        F.timestamp_micros(carry).alias("batch_clock"),
    )
    out = reports.join(marks, "msg_seq", "left")
    late = F.unix_micros("event_time") + F.lit(GAP_US) <= F.unix_micros("watermark")
    return out.withColumn("late", F.coalesce(late, F.lit(False)) & ~F.col("heartbeat"))


def _one_heartbeat(stamped: DataFrame) -> DataFrame:
    """The stamped reports and one heartbeat, which moves the clock as far as all heartbeats would."""
    latest = [F.max(c).alias(c) for c in STAMPED_COLUMNS if c != "heartbeat"]
    beat = stamped.where("heartbeat").groupBy("heartbeat").agg(*latest)
    return stamped.where("NOT heartbeat").unionByName(beat)


def write_tick(spark, out_dir: str, batch_id: int, clock_us: int) -> None:
    """Write a heartbeat that moves the clock although no message came.

    Readers take files in the order they were written, so they have seen every
    earlier row by then.
    """
    at = F.timestamp_micros(F.lit(clock_us))
    known = {"heartbeat": F.lit(True), "late": F.lit(False)} | dict.fromkeys(["event_time", "ingest_ts", "run_clock", "batch_clock"], at)
    kinds = {f.name: f.dataType for f in stamped_schema()}
    row = spark.range(1).select(*[known.get(c, F.lit(None).cast(kinds[c])).alias(c) for c in STAMPED_COLUMNS])
    write_batch_once(row, f"{out_dir}/stamped", batch_id)


def run_clock_on(spark, out_dir: str, seconds: int = 0) -> None:
    """At the end of the input, let readers see the latest clock, or one some seconds later."""
    if exists(spark, f"{out_dir}/clock"):
        n, latest = spark.read.parquet(f"{out_dir}/clock").agg(F.max("batch_id"), F.max("clock_us")).first()
        if latest is not None:
            write_tick(spark, out_dir, -1 - n, latest + seconds * 1_000_000)


def _elements(batch: DataFrame) -> DataFrame:
    """Every element of every message from one parse, spread over all cores: decoded, or with its reject reason.

    A file is often a single row group, which one task reads whole. ``consumed`` tells
    messages that the job subscribes to and that have not expired.
    """
    messages = batch.repartition(2 * batch.sparkSession.sparkContext.defaultParallelism)
    wanted = [c for c in STAMPED_COLUMNS if c in REPORT_COLUMNS]
    consumed = F.coalesce(subscribed() & alive(), F.lit(False))
    elements = snapshot_elements(messages.withColumn("consumed", consumed))
    return elements.withColumn("report", F.when(F.col("reason").isNull(), decoded_report(wanted))).select(
        "msg_seq", "pos", "routing_key", "ingest_ts", "consumed", "snapshot_time", "reason", *[f"report.{c}" for c in wanted]
    )


def _rejected_messages(batch: DataFrame, rejects: DataFrame) -> DataFrame:
    """The body of each message with something rejected, once: a full snapshot can hold many bad reports."""
    known = rejects.select(F.col("msg_seq").alias("_seq")).distinct()
    return batch.join(F.broadcast(known), F.col("msg_seq").eqNullSafe(F.col("_seq")), "left_semi").select("msg_seq", "body")


def stamp_feed_batch(batch: DataFrame, batch_id: int, out_dir: str, wall_clock: bool = False) -> None:
    """Process one micro-batch of feed messages (use with ``foreachBatch``).

    Rows without a ``msg_seq`` are ticks of the wall clock. They count only when
    no message came with them: then the feed is silent, and not behind.
    """
    spark = batch.sparkSession
    if wall_clock:
        tick = batch.where("msg_seq IS NULL").agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
        batch = batch.where("msg_seq IS NOT NULL")
        if tick is not None and batch.isEmpty():
            clock = max(tick, _carried_clock(spark, f"{out_dir}/clock", batch_id) or tick)
            write_tick(spark, out_dir, batch_id, clock)
            write_batch_once(spark.createDataFrame([(clock,)], "clock_us bigint"), f"{out_dir}/clock", batch_id)
            return
    elements = _elements(batch).persist()
    rejects = elements.where("reason IS NOT NULL").select("msg_seq", "pos", "reason")
    write_batch_once(rejects, f"{out_dir}/rejects", batch_id)
    write_batch_once(_rejected_messages(batch, rejects), f"{out_dir}/rejected_messages", batch_id)
    consumed = elements.where("consumed")
    reports = _future(with_event_time(consumed.where("pos IS NOT NULL AND reason IS NULL")))
    write_batch_once(
        reports.where("future").select("msg_seq", "pos", "icao24", "event_time", "ingest_ts"), f"{out_dir}/future", batch_id
    )
    kept = reports.where(~F.col("future")).withColumn("heartbeat", F.lit(False))
    first = F.coalesce("pos", F.lit(0)) == 0  # one row of each message
    beats = consumed.where(first & ~F.col("reason").eqNullSafe(MALFORMED)).select(
        "msg_seq",
        F.lit(-1).alias("pos"),
        F.lit(None).cast("string").alias("routing_key"),
        F.lit(None).cast("string").alias("icao24"),
        F.timestamp_seconds("snapshot_time").alias("event_time"),
        "ingest_ts",
        F.lit(False).alias("on_ground"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("callsign", "string"), ("origin_country", "string"), ("latitude", "double"), ("longitude", "double"),
            ("last_contact", "double"), ("baro_altitude", "double"), ("velocity", "double"), ("heading", "double")]],
        F.lit(True).alias("heartbeat"),
    )
    rows = kept.select(*beats.columns).unionByName(beats)
    moved_by = (elements, "ingest_ts") if wall_clock else (rows, "event_time")
    clocks = moved_by[0].groupBy("msg_seq").agg(F.max(F.unix_micros(moved_by[1])).alias("clock_us")).persist()
    clock_dir = f"{out_dir}/clock"
    carried = _carried_clock(spark, clock_dir, batch_id)
    stamped = stamp(rows, clocks, carried, wall_clock).select(*STAMPED_COLUMNS).persist()
    write_batch_once(_one_heartbeat(stamped).repartition("icao24"), f"{out_dir}/stamped", batch_id)
    write_batch_once(stamped.where("late").drop("heartbeat"), f"{out_dir}/late", batch_id)
    latest = clocks.agg(F.max("clock_us")).first()[0]
    latest = max(x for x in (latest, carried) if x is not None) if (latest is not None or carried is not None) else None
    write_batch_once(spark.createDataFrame([(latest,)], "clock_us bigint"), clock_dir, batch_id)
    for frame in (stamped, clocks, elements):
        frame.unpersist()


def stamp_archive_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Process one micro-batch of archive reports (use with ``foreachBatch``).

    Copies of one report must be gone already; reports dated
    more than 60 s past their load are left out; the watermark before
    archive batch m trails the latest event time of earlier batches by 60 s.
    """
    spark = batch.sparkSession
    reports = _future(with_event_time(batch)).persist()
    write_batch_once(
        reports.where("future").select("msg_seq", "pos", "icao24", "event_time", "ingest_ts"), f"{out_dir}/future", batch_id
    )
    kept = reports.where(~F.col("future")).withColumn("heartbeat", F.lit(False)).withColumn(
        "routing_key", F.lit(None).cast("string")
    )
    clocks = kept.groupBy("msg_seq").agg(F.max(F.unix_micros("event_time")).alias("clock_us")).persist()
    clock_dir = f"{out_dir}/clock"
    carried = _carried_clock(spark, clock_dir, batch_id)
    latest = clocks.agg(F.max("clock_us")).first()[0]
    stamped = stamp(kept, clocks, carried).select(*STAMPED_COLUMNS).repartition("icao24")
    # A trigger without reports only lets old keys go. Known to be empty, its rows cost no job.
    write_batch_once(stamped.limit(0) if latest is None else stamped, f"{out_dir}/stamped", batch_id)
    latest = max(x for x in (latest, carried) if x is not None) if (latest is not None or carried is not None) else None
    write_batch_once(spark.createDataFrame([(latest,)], "clock_us bigint"), clock_dir, batch_id)
    clocks.unpersist()
    reports.unpersist()


def stamped_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("msg_seq", T.LongType()),
            T.StructField("pos", T.IntegerType()),
            T.StructField("routing_key", T.StringType()),
            T.StructField("icao24", T.StringType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("ingest_ts", T.TimestampType()),
            T.StructField("on_ground", T.BooleanType()),
            T.StructField("callsign", T.StringType()),
            T.StructField("origin_country", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("last_contact", T.DoubleType()),
            T.StructField("baro_altitude", T.DoubleType()),
            T.StructField("velocity", T.DoubleType()),
            T.StructField("heading", T.DoubleType()),
            T.StructField("watermark", T.TimestampType()),
            T.StructField("run_clock", T.TimestampType()),
            T.StructField("batch_clock", T.TimestampType()),
            T.StructField("heartbeat", T.BooleanType()),
            T.StructField("late", T.BooleanType()),
            T.StructField("batch_id", T.IntegerType()),
        ]
    )


def final_watermark(spark, out_dir: str):
    """The watermark after the last stamped message: latest clock minus the delay (a timestamp)."""
    latest = spark.read.parquet(f"{out_dir}/clock").agg(F.max("clock_us")).first()[0]
    return None if latest is None else latest - DELAY_US
