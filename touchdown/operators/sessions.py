"""Event time, aircraft sessions and landing detection.

Sessions are gap-based: a report more than ``gap`` after the previous report
of the same aircraft (in event-time order) opens a new session; reports
exactly ``gap`` apart share one.

The sessionizer is written so that no aircraft has to fit in one task: an
unset transponder address can carry a large share of all reports. Reports
are first split by (aircraft, time bucket) and ordered inside each bucket;
a small per-bucket summary then carries the previous bucket's last time and
last session start across bucket edges. The result is exact for any bucket
size; the bucket only decides how the work is spread.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchdown.functions.reports import event_time
from touchdown.settings import SESSION_GAP_SECONDS, SESSION_SLICE_SECONDS, estimated_bytes

ARRIVAL_ORDER = ("msg_seq", "pos")

BUSY_SLICE_ROWS = 2_000_000  # reports of one key in an hour above which its slices are cut shorter
BUSY_SPLIT = 6  # into so many parts
MOST_BUSY_KEYS = 1000  # keys with shorter slices, at most; the others' slices only take longer
COUNTED_BYTES = 64 << 30  # input below this size isn't counted: no hour of one key can be busy enough to matter


def distinct_reports(state_vectors: DataFrame) -> DataFrame:
    """One row per stored report: rows equal in (msg_seq, pos) are copies of one load."""
    return state_vectors.dropDuplicates(["msg_seq", "pos"])


def with_event_time(reports: DataFrame, fallback: str = "ingest_ts") -> DataFrame:
    """Add ``event_time``: last contact in whole milliseconds, else the fallback column."""
    return reports.withColumn("event_time", event_time("last_contact", fallback))


def time_slice(
    reports: DataFrame,
    key: str,
    bucket_seconds: int | None = None,
    busy: int = BUSY_SLICE_ROWS,
    counted_bytes: int = COUNTED_BYTES,
) -> Column:
    """The time slice that a row with ``_t`` (µs) falls in, with slices as long as the key's load allows.

    Slices last an hour, but a sixth of that for keys with more than ``busy``
    reports a slice, such as an unset address that many aircraft transmit. Keys
    are counted only where the input is large enough to have such slices; they
    are few, as each holds that many rows. Results don't depend on the slices.
    """
    if bucket_seconds is not None:
        return F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000))
    width = F.lit(SESSION_SLICE_SECONDS * 1_000_000)
    if estimated_bytes(reports) > counted_bytes:
        hour = F.floor(F.col("_t") / width)
        slices = reports.where(F.col(key).isNotNull()).groupBy(key, hour.alias("_hour")).count()
        heavy = [r[0] for r in slices.where(F.col("count") > busy).select(key).distinct().limit(MOST_BUSY_KEYS).collect()]
        if heavy:
            width = F.when(F.col(key).isin(heavy), width / BUSY_SPLIT).otherwise(width)
    return F.floor(F.col("_t") / width)


def assign_sessions(
    reports: DataFrame,
    key: str = "icao24",
    time_col: str = "event_time",
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int | None = None,
    tiebreak: Sequence[str] = ARRIVAL_ORDER,
    flag: str | None = "on_ground",
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``session_start`` (first event time of the report's session) and ``_t`` (event time in µs).

    With ``drop_copies`` rows equal in the tiebreak columns (msg_seq, pos) are
    copies of one report and only one is kept. Copies share key and event
    time, so they sit next to each other in the ordered pass and are dropped
    there, without a shuffle of their own.

    Reports of one key are ordered by (time, *tiebreak). The plan has one
    ordered pass per (key, bucket), one aggregation to a per-bucket summary,
    a window over the summary per key (its size is the number of buckets a key
    spans, not its number of reports) and one join back on (key, bucket).

    When ``flag`` names a boolean column (on the ground), the same pass also
    adds ``_prior_true`` and ``_prior_false``: the latest event time (µs) of an
    earlier report of the key with the flag true or false. A report follows a
    ground (airborne) report of its own session exactly when that value is at
    or after the session start.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    t = F.unix_micros(F.col(time_col))
    df = reports.withColumn("_t", t)
    df = df.withColumn("_b", time_slice(df, key, bucket_seconds))
    inside = Window.partitionBy(key, "_b").orderBy("_t", *tiebreak)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    if drop_copies:
        same = F.lit(True)
        for c in tiebreak:
            same = same & (F.lag(c).over(inside) == F.col(c))
        df = df.withColumn("_copy", F.coalesce(same, F.lit(False))).where(~F.col("_copy")).drop("_copy")
    df = df.withColumn("_prev", F.lag("_t").over(inside))
    aggs = [F.min("_t").alias("_bmin"), F.max("_t").alias("_bmax"), F.max("_lstart").alias("_blocal")]
    if flag is not None:
        yes, no = F.when(F.col(flag), F.col("_t")), F.when(~F.col(flag), F.col("_t"))
        df = df.withColumn("_ltrue", F.max(yes).over(before)).withColumn("_lfalse", F.max(no).over(before))
        aggs += [F.max(yes).alias("_btrue"), F.max(no).alias("_bfalse")]
    df = df.withColumn("_lstart", F.when(F.col("_t") - F.col("_prev") > gap, F.col("_t")))
    df = df.withColumn("_run", F.max("_lstart").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    buckets = df.groupBy(key, "_b").agg(*aggs)
    across = Window.partitionBy(key).orderBy("_b")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        buckets.withColumn("_pmax", F.lag("_bmax").over(across))
        .withColumn("_first", F.col("_pmax").isNull() | (F.col("_bmin") - F.col("_pmax") > gap))
        .withColumn("_blast", F.coalesce(F.col("_blocal"), F.when(F.col("_first"), F.col("_bmin"))))
        .withColumn("_carry", F.max("_blast").over(earlier))
    )
    keep = [key, "_b", "_bmin", "_first", "_carry"]
    if flag is not None:
        buckets = buckets.withColumn("_ctrue", F.max("_btrue").over(earlier)).withColumn(
            "_cfalse", F.max("_bfalse").over(earlier)
        )
        keep += ["_ctrue", "_cfalse"]
    buckets = buckets.select(*keep)
    start_us = F.coalesce(F.col("_run"), F.when(F.col("_first"), F.col("_bmin")), F.col("_carry"))
    out = df.join(buckets, [key, "_b"]).withColumn("session_start", F.timestamp_micros(start_us))
    drop = ["_b", "_prev", "_lstart", "_run", "_bmin", "_first", "_carry"]
    if flag is not None:
        out = out.withColumn("_prior_true", F.greatest("_ltrue", "_ctrue")).withColumn(
            "_prior_false", F.greatest("_lfalse", "_cfalse")
        )
        drop += ["_ltrue", "_lfalse", "_ctrue", "_cfalse"]
    return out.drop(*drop)


def summarise_sessions(
    reports: DataFrame,
    payload: Sequence[str] = (),
    key: str = "icao24",
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int | None = None,
    drop_copies: bool = False,
    events: Sequence[str] = ("landing",),
    counts: Mapping[str, Column] | None = None,
    largest: Mapping[str, Column] | None = None,
    smallest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per session, from a single pass over the reports.

    Every (key, time slice) is ordered once and reduced to a row for each
    stretch of reports without a gap. Only these rows, few even for an address
    that never falls silent, are then merged across slices. Returns the key,
    ``session_start``, ``last_seen``, ``session_end`` (that plus the gap),
    ``n_reports`` and for each of ``events`` the ``payload`` of a report, or
    NULL: ``landing`` is the first ground report after an airborne one,
    ``departure`` the first airborne report after one on the ground. ``counts``
    adds the number of reports that meet each condition, ``largest`` and
    ``smallest`` such a value of each expression. Reports without key or event time belong to no session.
    """
    stretches = session_stretches(reports, payload, key, gap_seconds, bucket_seconds, drop_copies, events, counts, largest, smallest)
    return merge_stretches(stretches, key, gap_seconds, events, list(counts or ()), list(largest or ()), list(smallest or ()))


def with_stretches(
    reports: DataFrame,
    key: str = "icao24",
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int | None = None,
    drop_copies: bool = False,
) -> tuple[DataFrame, WindowSpec]:
    """Add each report's time slice ``_b`` and ``_start``, the first time of its stretch without a gap in that slice.

    Also returns the window that orders a slice.
    """
    gap = gap_seconds * 1_000_000
    df = reports.withColumn("_t", F.unix_micros("event_time")).where(F.col(key).isNotNull() & F.col("_t").isNotNull())
    df = df.withColumn("_b", time_slice(df, key, bucket_seconds))
    inside = Window.partitionBy(key, "_b").orderBy("_t", *ARRIVAL_ORDER)
    if drop_copies:
        same = (F.lag("msg_seq").over(inside) == F.col("msg_seq")) & (F.lag("pos").over(inside) == F.col("pos"))
        df = df.withColumn("_copy", F.coalesce(same, F.lit(False))).where(~F.col("_copy"))
    opens = F.when(F.coalesce(F.col("_t") - F.lag("_t").over(inside) > gap, F.lit(True)), F.col("_t"))
    df = df.withColumn("_opens", opens).withColumn("_start", F.max("_opens").over(inside))
    return df, inside


def session_stretches(
    reports: DataFrame,
    payload: Sequence[str] = (),
    key: str = "icao24",
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int | None = None,
    drop_copies: bool = False,
    events: Sequence[str] = ("landing",),
    counts: Mapping[str, Column] | None = None,
    largest: Mapping[str, Column] | None = None,
    smallest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The first half of :func:`summarise_sessions`: a row for each stretch of reports without a gap in one time slice.

    Slices never cross a day (UTC), so the stretches of a day depend on that
    day's reports only. They can be kept and merged with those of other days later.
    """
    df, inside = with_stretches(reports, key, gap_seconds, bucket_seconds, drop_copies)
    report = F.struct("_t", *ARRIVAL_ORDER, F.struct(*payload).alias("report") if payload else F.lit(None).alias("report"))
    aggs = [F.max("_t").alias("_last"), F.count(F.lit(1)).alias("n_reports")]
    for total, columns in ((F.count_if, counts), (F.max, largest), (F.min, smallest)):
        aggs += [total(c).alias(name) for name, c in (columns or {}).items()]
    for event in events:
        is_it = F.col("on_ground") if event == "landing" else ~F.col("on_ground")
        before = F.when(~is_it, F.col("_t"))
        df = df.withColumn(f"_before_{event}", F.max(before).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
        aggs += [
            F.max(before).isNotNull().alias(f"_opens_{event}"),
            F.min(F.when(is_it, report)).alias(f"_first_{event}"),
            F.min(F.when(is_it & (F.col(f"_before_{event}") >= F.col("_start")), report)).alias(f"_{event}"),
        ]
    return df.groupBy(key, "_b", "_start").agg(*aggs)


def continued_stretches(
    stretches: DataFrame,
    key: str = "icao24",
    gap_seconds: int = SESSION_GAP_SECONDS,
    events: Sequence[str] = ("landing",),
) -> DataFrame:
    """Add ``_session``, the start of the session that a stretch belongs to, and set its events by what came before it."""
    across = Window.partitionBy(key).orderBy("_start")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    silence = F.col("_start") - F.lag("_last").over(across)
    opens = F.when(F.coalesce(silence > gap_seconds * 1_000_000, F.lit(True)), F.col("_start"))
    merged = stretches.withColumn("_opens", opens).withColumn("_session", F.max("_opens").over(across))
    for event in events:
        opened = F.max(F.when(F.col(f"_opens_{event}"), F.col("_start"))).over(earlier)
        merged = merged.withColumn(f"_opened_{event}", opened)
        chosen = F.when(F.col(f"_opened_{event}") >= F.col("_session"), F.col(f"_first_{event}")).otherwise(F.col(f"_{event}"))
        merged = merged.withColumn(f"_{event}", chosen)
    return merged


def merge_stretches(
    stretches: DataFrame,
    key: str = "icao24",
    gap_seconds: int = SESSION_GAP_SECONDS,
    events: Sequence[str] = ("landing",),
    counts: Sequence[str] = (),
    largest: Sequence[str] = (),
    smallest: Sequence[str] = (),
) -> DataFrame:
    """The second half of :func:`summarise_sessions`: sessions from the stretches of all slices."""
    merged = continued_stretches(stretches, key, gap_seconds, events)
    found = [F.min(f"_{event}").alias(f"_{event}") for event in events]
    totals = [F.sum(c).alias(c) for c in ("n_reports", *counts)] + [F.max(c).alias(c) for c in largest] + [F.min(c).alias(c) for c in smallest]
    sessions = merged.groupBy(key, "_session").agg(F.max("_last").alias("_last"), *totals, *found)
    return sessions.select(
        key,
        F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros("_last").alias("last_seen"),
        F.timestamp_micros(F.col("_last") + gap_seconds * 1_000_000).alias("session_end"),
        "n_reports",
        *counts,
        *largest,
        *smallest,
        *[F.col(f"_{event}.report").alias(event) for event in events],
    )


def find_landings(reports: DataFrame, payload: Sequence[str], key: str = "icao24", **kwargs) -> DataFrame:
    """The landing of each session that has one, as :func:`detect_landings` gives it, in one pass over the reports."""
    wanted = [c for c in payload if c not in (key, "session_start")]
    found = summarise_sessions(reports, wanted, key=key, **kwargs).where(F.col("landing").isNotNull())
    return found.select(key, "session_start", "landing.*")


def session_table(sessioned: DataFrame, key: str = "icao24", gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: key, session_start, session_end (last event time + gap), n_reports."""
    return sessioned.groupBy(key, "session_start").agg(
        F.timestamp_micros(F.max("_t") + F.lit(gap_seconds * 1_000_000)).alias("session_end"),
        F.count(F.lit(1)).alias("n_reports"),
    )


def order_struct(order: str = "event_time") -> list[str]:
    """Columns that order a session's reports: event time then arrival, or arrival only."""
    if order == "event_time":
        return ["_t", "msg_seq", "pos"]
    if order == "arrival":
        return ["msg_seq", "pos"]
    raise ValueError(f"unknown order {order!r}; use 'event_time' or 'arrival'")


def first_after(
    sessioned: DataFrame,
    first_flag: Column,
    then_flag: Column,
    payload: Sequence[str],
    key: str = "icao24",
    order: str = "event_time",
    prior: str | None = None,
) -> DataFrame:
    """Per session, the first report matching ``then_flag`` after the first matching ``first_flag``.

    In event-time order with ``prior`` (a ``_prior_*`` column of
    :func:`assign_sessions`) this is a single aggregation: a report qualifies
    when an earlier report of its session matched ``first_flag``. Otherwise
    the first ``first_flag`` report of each session is found by one
    aggregation and joined back. Both use map-side partial aggregation (a
    minimum over an ordering struct), so a long session is never buffered in
    one place. Returns key, session_start and the payload columns of the
    chosen report.
    """
    ordcols = order_struct(order)
    ordering = F.struct(*[F.col(c) for c in ordcols])
    wanted = [c for c in payload if c not in (key, "session_start")]
    extra = [c for c in wanted if c not in ordcols]
    if order == "event_time" and prior is not None and prior in sessioned.columns:
        start_us = F.unix_micros("session_start")
        chosen = (
            sessioned.where(then_flag & (F.col(prior) >= start_us))
            .groupBy(key, "session_start")
            .agg(F.min(F.struct(ordering.alias("_ord"), *extra, *ordcols)).alias("_hit"))
        )
    else:
        first = sessioned.where(first_flag).groupBy(key, "session_start").agg(F.min(ordering).alias("_first"))
        chosen = (
            sessioned.where(then_flag)
            .select(key, "session_start", ordering.alias("_ord"), *extra, *ordcols)
            .join(first, [key, "session_start"])
            .where(F.col("_ord") > F.col("_first"))
            .groupBy(key, "session_start")
            .agg(F.min(F.struct("_ord", *extra, *ordcols)).alias("_hit"))
        )
    return chosen.select(key, "session_start", *[F.col(f"_hit.{c}").alias(c) for c in wanted])


def detect_landings(
    sessioned: DataFrame,
    payload: Sequence[str],
    key: str = "icao24",
    order: str = "event_time",
) -> DataFrame:
    """The landing of each session: the first ground report after the first airborne one.

    At most one per session; sessions without an airborne report, or without
    a ground report after it, give none. Altitude and speed play no part.
    ``order="arrival"`` scans each session by (msg_seq, pos) instead of event time.
    """
    ground = F.col("on_ground")
    return first_after(sessioned, ~ground, ground, payload, key=key, order=order, prior="_prior_false")


def detect_departures(
    sessioned: DataFrame,
    payload: Sequence[str],
    key: str = "icao24",
    order: str = "event_time",
) -> DataFrame:
    """The departure of each session: the first airborne report after the first ground one."""
    ground = F.col("on_ground")
    return first_after(sessioned, ground, ~ground, payload, key=key, order=order, prior="_prior_true")


def archive_reports(state_vectors: DataFrame) -> DataFrame:
    """Distinct archive reports with their event time."""
    return with_event_time(distinct_reports(state_vectors))


def sessionized_archive(state_vectors: DataFrame, **kwargs) -> DataFrame:
    """Distinct archive reports with event time and session (copies dropped inside the ordered pass)."""
    return assign_sessions(with_event_time(state_vectors), drop_copies=True, **kwargs)


def with_previous(
    rows: DataFrame,
    columns: Sequence[str],
    key: str = "icao24",
    bucket_seconds: int | None = None,
    tiebreak: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Add ``_prev``: a struct of ``_t`` and ``columns`` from the previous row of the same key.

    Rows are ordered by (``_t``, *tiebreak). As in :func:`assign_sessions`,
    the ordered pass runs per (key, time bucket) and the last row of the
    previous bucket is carried in from a per-bucket summary, so no key has to
    fit in one task. ``_prev`` is NULL for a key's first row.
    """
    fields = ["_t", *[c for c in tiebreak], *[c for c in columns if c not in ("_t", *tiebreak)]]
    df = rows.withColumn("_b", time_slice(rows, key, bucket_seconds))
    inside = Window.partitionBy(key, "_b").orderBy("_t", *tiebreak)
    row = F.struct(*[F.col(c) for c in fields])
    df = df.withColumn("_local", F.lag(row).over(inside))
    last = df.groupBy(key, "_b").agg(F.max(row).alias("_last"))
    across = Window.partitionBy(key).orderBy("_b")
    last = last.withColumn("_carry", F.lag("_last").over(across)).select(key, "_b", "_carry")
    return (
        df.join(last, [key, "_b"])
        .withColumn("_prev", F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_b", "_local", "_carry")
    )
