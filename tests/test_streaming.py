"""Streaming jobs driven by small feeds written by the tests (made-up reports)."""

import glob
import tempfile
import time

from pyspark.sql import functions as F

from tests.helpers import T0, body, messages_df, report
from touchdown.streaming import annotate, jobs, sessions
from touchdown.streaming.storage import exists


def _write_file(spark, folder, messages, first_seq):
    """Write (body, consume time) messages as one new feed file."""
    frames = [messages_df(spark, [b], start_seq=first_seq + i, at=t) for i, (b, t) in enumerate(messages)]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)
    return first_seq + len(messages)


def _snap(states, t):
    return body(states, time=t), t


def _a(icao, t, ground):
    return report(icao24=icao, last_contact=T0 + t, last_position_update=T0 + t, on_ground=ground)


def _run(spark, batches, steps):
    root = tempfile.mkdtemp(prefix="touchdown-stream-")
    feed, work = f"{root}/feed", f"{root}/work"
    airports = f"{root}/airports"
    from touchdown import schemas

    spark.createDataFrame([(1, None, None, None, None, "A", 52.36, 13.50)], schemas.AIRPORTS).write.parquet(airports)
    results = []
    seq = 1
    for step in range(steps):
        seq = _write_file(spark, feed, batches[step], seq)
        jobs.run_landing_stream(spark, feed, airports, work, F.lit("2026-01-01 00:00:00"))
        results.append(sorted((r.icao24, r.event_time) for r in jobs.arrivals(spark, work).collect()))
    return results, work


def test_idle_sessions_close_from_heartbeats_across_restarts(spark):
    batches = [
        [_snap([_a("aaaaaa", 0, False), _a("aaaaaa", 60, True)], T0 + 60)],
        [_snap([], T0 + 299)],
        [_snap([], T0 + 300)],
    ]
    results, _ = _run(spark, batches, 3)
    assert results[0] == [] and results[1] == []
    assert len(results[2]) == 1 and results[2][0][0] == "aaaaaa"


def test_late_reports_are_dropped_and_never_reopen_sessions(spark):
    batches = [
        [_snap([_a("mmmmmm", 850, True), _a("mmmmmm", 1000, True)], T0 + 1000)],
        [_snap([_a("zzzzzz", 700, False), _a("zzzzzz", 760, True), _a("yyyyyy", 761, False), _a("yyyyyy", 770, True),
                _a("mmmmmm", 700, False)], T0 + 1000)],
        [_snap([], T0 + 5000)],
    ]
    results, work = _run(spark, batches, 3)
    assert [r[0] for r in results[2]] == ["yyyyyy"]
    late = spark.read.parquet(f"{work}/late")
    assert late.count() == 3


def test_messages_of_a_single_file_are_decoded_by_all_cores(spark):
    batch = messages_df(spark, [body([report()]) for _ in range(100)]).coalesce(1)
    counts = annotate._elements(batch).groupBy(F.spark_partition_id()).count().collect()
    assert len(counts) >= spark.sparkContext.defaultParallelism
    assert sum(r["count"] for r in counts) == 100


def test_a_message_with_many_rejected_reports_is_kept_once(spark):
    bad = [report(on_ground="no") for _ in range(3)]
    batch = messages_df(spark, [body([report(), *bad]), "{", body([report()])])
    work = tempfile.mkdtemp(prefix="touchdown-stream-")
    annotate.stamp_feed_batch(batch, 0, work)
    rejects = spark.read.parquet(f"{work}/rejects").select("msg_seq", "pos", "reason").collect()
    assert sorted((r.pos, r.reason) for r in rejects if r.pos is not None) == [(p, "bad_boolean") for p in (1, 2, 3)]
    assert [r.reason for r in rejects if r.pos is None] == ["malformed_message"]
    kept = spark.read.parquet(f"{work}/rejected_messages").select("msg_seq", "body").collect()
    seqs = {r.msg_seq for r in rejects}
    assert sorted(map(tuple, kept)) == sorted(map(tuple, batch.select("msg_seq", "body").where(F.col("msg_seq").isin(seqs)).collect()))
    assert len(kept) == 2


def test_aircraft_that_share_a_state_group_keep_their_own_sessions(spark, monkeypatch):
    monkeypatch.setattr(sessions, "AIRCRAFT_GROUPS", 1)
    batches = [
        [_snap([_a("aaaaaa", 0, False), _a("bbbbbb", 0, True), _a("cccccc", 100, False)], T0 + 100)],
        [_snap([_a("aaaaaa", 120, True), _a("bbbbbb", 120, True), _a("cccccc", 270, True)], T0 + 270)],
        [_snap([], T0 + 360)],
        [_snap([], T0 + 510)],
    ]
    results, work = _run(spark, batches, 4)
    assert [[r[0] for r in found] for found in results] == [[], [], ["aaaaaa"], ["aaaaaa", "cccccc"]]
    closed = jobs.sessions(spark, work).select("icao24", "n_reports").collect()
    assert sorted(map(tuple, closed)) == [("aaaaaa", 2), ("bbbbbb", 2), ("cccccc", 2)]


def test_state_has_no_more_parts_than_the_cores_can_use(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    most = 2 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", str(most + 20))
    try:
        _, work = _run(spark, [[_snap([_a("aaaaaa", 0, False)], T0)]], 1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 20)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert 0 < len(glob.glob(f"{work}/checkpoints/sessions/state/0/[0-9]*")) <= most


def test_sessions_close_by_wall_clock_while_the_feed_is_silent(spark):
    from touchdown import schemas

    root = tempfile.mkdtemp(prefix="touchdown-stream-")
    spark.createDataFrame([(1, None, None, None, None, "A", 52.36, 13.50)], schemas.AIRPORTS).write.parquet(f"{root}/airports")
    now = int(time.time())
    states = [report(icao24="aaaaaa", last_contact=now - 260, on_ground=False), report(icao24="aaaaaa", last_contact=now - 200, on_ground=True)]
    _write_file(spark, f"{root}/feed", [(body(states, time=now - 200), now - 200)], 1)  # the session ends 240 s after its last report
    live = {"available_now": False, "processing_time": "1 second"}
    queries = [
        jobs.stamp_feed(spark, f"{root}/feed", f"{root}/work", wall_clock=True, **live),
    ]
    try:
        while not exists(spark, f"{root}/work/stamped"):
            time.sleep(1)
        queries.append(jobs.landing_sessions(spark, f"{root}/work", f"{root}/airports", F.lit("2026-01-01 00:00:00"), **live))
        found = []
        while not found and time.time() < now + 240 and all(q.isActive for q in queries):
            time.sleep(3)
            found = jobs.arrivals(spark, f"{root}/work").collect() if exists(spark, f"{root}/work/arrivals") else []
        assert [(r.icao24, r.airport_id) for r in found] == [("aaaaaa", 1)]
        assert time.time() >= now + 40
    finally:
        for query in queries:
            query.stop()
