import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import T0, archive_df, body, messages_df, report
from touchdown.operators.sessions import with_event_time
from touchdown.plans import common, jobs, tables
from touchdown.schemas import STATE_VECTORS
from touchdown.sinks import days as days_table
from touchdown.sinks.days import read_days
from touchdown.sinks.tables import read_current, write_version
from touchdown.sources import read_state_vectors
from touchdown.streaming import annotate
from touchdown.streaming import jobs as streams


def _scratch():
    return tempfile.mkdtemp(prefix="touchdown-test-")


def _backfill(spark, tables_dir, out, **days):
    """Backfill from a folder of tables; returns the arrivals table."""
    reports = read_state_vectors(spark, f"{tables_dir}/state_vectors.parquet")
    jobs.run_landings_backfill(spark, reports, f"{tables_dir}/airports.parquet", f"{out}/arrivals", f"{out}/stretches", **days)
    return read_days(spark, f"{out}/arrivals")


def test_landings_batch_job_rerun_adds_nothing(spark, sf001):
    out = _scratch()
    args = (f"{sf001}/messages.parquet", f"{sf001}/airports.parquet", f"{out}/flight_data", f"{out}/quarantine")
    first = jobs.run_landings_batch(spark, *args, run_ts="2026-03-05 00:00:00")
    rejected = spark.read.parquet(f"{out}/quarantine/reports").count()
    again = jobs.run_landings_batch(spark, *args, run_ts="2026-03-05 00:00:00")
    table = spark.read.parquet(f"{out}/flight_data")
    assert first == table.count() and again == 0
    assert table.select("id").distinct().count() == first
    quarantine = spark.read.parquet(f"{out}/quarantine/reports")
    assert quarantine.count() == rejected > 0
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_archive_ingest_rerun_replaces_rows(spark, sf001):
    out = _scratch()
    args = (f"{sf001}/messages.parquet", f"{out}/archive", f"{out}/rejects")
    jobs.run_report_archive_ingest(spark, *args)
    n = read_days(spark, f"{out}/archive").count()
    jobs.run_report_archive_ingest(spark, *args)
    archive = read_days(spark, f"{out}/archive")
    assert archive.count() == n
    assert archive.select("msg_seq", "pos").distinct().count() == n
    assert "event_date" in archive.columns


def test_dedupe_switches_versions_atomically(spark, sf001):
    out = _scratch()
    jobs.run_flight_data_dedupe(spark, f"{sf001}/flight_data.parquet", f"{out}/fd")
    first = read_current(spark, f"{out}/fd").count()
    jobs.run_flight_data_dedupe(spark, f"{sf001}/flight_data.parquet", f"{out}/fd")
    assert read_current(spark, f"{out}/fd").count() == first


def test_backfill_overwrites_only_the_days_run(spark, sf001):
    out = _scratch()
    full = _backfill(spark, sf001, out, run_ts="2026-03-05 00:00:00")
    at_once = common.valid_arrivals(common.arrival_rows(common.archive_landings(common.state_vectors(spark, sf001)), common.airports(spark, sf001), F.lit("2026-03-05")))
    rows = full.select("icao24", "event_time", "airport_id").collect()
    assert sorted(rows) == sorted(at_once.select("icao24", "event_time", "airport_id").collect())
    days = sorted({r.event_date for r in full.select("event_date").collect()})
    again = _backfill(spark, sf001, out, first_day=days[0], last_day=days[0], run_ts="2026-03-05 00:00:00")
    assert sorted(again.select("icao24", "event_time", "airport_id").collect()) == sorted(rows)


def test_a_redone_day_needs_no_reports_of_others(spark):
    """Made-up reports: an address that never falls silent over midnight and lands after it."""
    out = _scratch()
    midnight = -(-T0 // 86_400) * 86_400 - T0
    reports = [("aaaaaa", t, t > midnight + 600) for t in range(midnight - 900, midnight + 1200, 60)]
    for name, kept in (("all", reports), ("second", [r for r in reports if r[1] >= midnight])):
        archive_df(spark, kept).write.parquet(f"{out}/{name}/state_vectors.parquet")
        one_airport(spark).write.parquet(f"{out}/{name}/airports.parquet")
    first = _backfill(spark, f"{out}/all", out).select("icao24", "event_time").collect()
    day = first[0].event_time.date()
    again = _backfill(spark, f"{out}/second", out, first_day=day, last_day=day).select("icao24", "event_time").collect()
    assert len(first) == 1 and again == first
    assert days_table.read_days(spark, f"{out}/stretches").agg(F.sum("n_reports")).first()[0] == len(reports)


def test_airport_dimension_quarantines_over_limit_rows(spark, data_root):
    out = _scratch()
    src = f"{data_root}/odd/airports.parquet"
    jobs.run_airport_dimension_load(spark, src, f"{out}/dim", f"{out}/bad")
    dim = spark.read.parquet(f"{out}/dim")
    bad = spark.read.parquet(f"{out}/bad")
    assert dim.count() + bad.count() == spark.read.parquet(src).count()
    assert dim.where(F.length("iata") > 3).count() == 0


def test_arrival_ids_are_stable_and_distinct(spark, sf01):
    from touchdown.plans import landings

    first = landings.landings_from_archive(spark, sf01, run_ts="2026-03-05 00:00:00")
    second = landings.landings_from_archive(spark, sf01, run_ts="2026-03-05 00:00:00")
    assert first.select("id").distinct().count() == first.count()
    assert first.select("id", "icao24", "event_time").exceptAll(second.select("id", "icao24", "event_time")).count() == 0


def test_corrected_message_leaves_no_old_reports_in_the_archive(spark):
    """Made-up messages: the second delivery has one report less, and the other is of the next day."""
    out = _scratch()
    other = body([report(icao="dddddd")])
    before = messages_df(spark, [body([report(icao="aaaaaa"), report(icao="bbbbbb")]), other])
    after = messages_df(spark, [body([report(icao="aaaaaa", t=T0 + 86_400)])])
    for name, messages in (("before", before), ("after", after)):
        messages.write.parquet(f"{out}/{name}")
        jobs.run_report_archive_ingest(spark, f"{out}/{name}", f"{out}/archive", f"{out}/rejects")
    archive = read_days(spark, f"{out}/archive")
    assert sorted((r.msg_seq, r.icao24, r.last_contact) for r in archive.collect()) == [(1, "aaaaaa", T0 + 86_400.0), (2, "dddddd", T0 + 59.0)]


def test_backfill_empties_a_day_without_landings(spark):
    """Made-up reports: an aircraft lands on two days, and the first landing turns out to be none."""
    out = _scratch()
    day = 86_400
    landing = [("aaaaaa", 0, False), ("aaaaaa", 60, True)]
    later = [("aaaaaa", day, False), ("aaaaaa", day + 60, True)]
    for name, reports in (("before", landing + later), ("after", landing[:1] + later)):
        archive_df(spark, reports).write.parquet(f"{out}/{name}/state_vectors.parquet")
        one_airport(spark).write.parquet(f"{out}/{name}/airports.parquet")
    days = sorted(r.event_date for r in _backfill(spark, f"{out}/before", out).collect())
    assert len(days) == 2
    assert _backfill(spark, f"{out}/after", out, first_day=days[1], last_day=days[1]).count() == 2
    assert [r.event_date for r in _backfill(spark, f"{out}/after", out, first_day=days[0], last_day=days[0]).collect()] == days[1:]


def one_airport(spark):
    """One made-up airport where the made-up aircraft land."""
    from touchdown import schemas

    return spark.createDataFrame([(1, None, None, None, None, "A", 52.36, 13.50)], schemas.AIRPORTS)


def test_second_merge_keeps_the_arrivals_of_the_first(spark, sf001):
    """Made-up reports: each run finds another landing."""
    out = _scratch()
    one_airport(spark).write.parquet(f"{out}/airports")
    n = spark.read.parquet(f"{sf001}/flight_data.parquet").count()
    for k, icao in enumerate(("aaaaaa", "bbbbbb"), start=1):
        archive_df(spark, [(icao, 0, False), (icao, 60, True)]).write.parquet(f"{out}/archive-{k}")
        jobs.run_flight_data_merge(spark, f"{out}/archive-{k}", f"{out}/airports", f"{sf001}/flight_data.parquet", f"{out}/fd")
        assert read_current(spark, f"{out}/fd").count() == n + k


def test_incomplete_version_is_never_current(spark):
    out = _scratch()
    write_version(spark.range(3), f"{out}/t")
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/t/v-00000002-unfinished")
    assert read_current(spark, f"{out}/t").count() == 3
    write_version(spark.range(4), f"{out}/t")
    assert read_current(spark, f"{out}/t").count() == 4


def test_archive_ingest_streams_and_survives_a_stopped_write(spark, sf001):
    out = _scratch()
    spark.read.parquet(f"{sf001}/messages.parquet").repartitionByRange(3, "msg_seq").write.parquet(f"{out}/feed")
    jobs.stream_report_archive_ingest(spark, f"{out}/feed", f"{out}/streamed", f"{out}/rejects", f"{out}/checkpoint", max_files_per_trigger=1)
    jobs.run_report_archive_ingest(spark, f"{out}/feed", f"{out}/batch", f"{out}/rejects")
    streamed, batch = read_days(spark, f"{out}/streamed"), read_days(spark, f"{out}/batch")
    assert streamed.count() == batch.count() > 0 and streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    # A write that stopped before its list was complete: its rows and its list are there, but don't count.
    batch.limit(1).write.partitionBy("event_date").parquet(f"{out}/batch/data/written=unfinished")
    unmarked = spark.createDataFrame([], "event_date date, written string, first_key long, last_key long").write
    unmarked.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/batch/days/v-00000009-unfinished")
    assert read_days(spark, f"{out}/batch").count() == streamed.count()


def test_current_state_has_one_row_an_aircraft_whatever_the_triggers(spark, sf001):
    out = _scratch()
    archive = read_state_vectors(spark, f"{sf001}/state_vectors.parquet")
    archive.repartitionByRange(4, "msg_seq").write.parquet(f"{out}/feed")
    streams.latest_state(spark, f"{out}/feed", f"{out}/state", f"{out}/checkpoint", max_files_per_trigger=1)
    expected = streams.latest_reports(with_event_time(archive))
    state = streams.current_state(spark, f"{out}/state")
    assert state.count() == archive.select("icao24").distinct().count()
    assert state.exceptAll(expected).count() == 0
    assert len([name for name in os.listdir(f"{out}/state") if name.startswith("v-")]) == 2


def test_a_batch_that_comes_in_two_files_counts_once(spark):
    """Made-up reports: the same load arrives in two triggers."""
    out = _scratch()
    load = archive_df(spark, [("aaaaaa", 0, False), ("aaaaaa", 30, False), ("bbbbbb", 40, False)])
    later = archive_df(spark, [("cccccc", 3000, False)]).withColumn("msg_seq", F.lit(99).cast("long"))
    for rows in (load, load, later):
        rows.coalesce(1).write.mode("append").parquet(f"{out}/feed")
    streams.stamp_archive(spark, f"{out}/feed", f"{out}/work", max_files_per_trigger=1)
    streams.aircraft_presence(spark, f"{out}/work", f"{out}/presence")
    assert [(r.n_aircraft, r.n_reports) for r in spark.read.parquet(f"{out}/presence").collect()] == [(2, 3)]


def test_a_trigger_without_reports_looks_for_copies_once(spark, monkeypatch):
    out, reads, stamp = _scratch(), {}, annotate.stamp_archive_batch

    def counted(batch, i, to):
        reads[i] = seen = spark.sparkContext.accumulator(0)

        def part(rows):
            seen.add(1)
            yield from rows

        stamp(batch.mapInArrow(part, batch.schema), i, to)

    archive_df(spark, [("aaaaaa", 0, False), ("bbbbbb", 30, False)]).write.parquet(f"{out}/feed")
    monkeypatch.setattr(annotate, "stamp_archive_batch", counted)
    streams.stamp_archive(spark, f"{out}/feed", f"{out}/work", max_files_per_trigger=100)
    assert len(reads) == 2 and reads[1].value <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    stamped, clocks = spark.read.parquet(f"{out}/work/stamped"), spark.read.parquet(f"{out}/work/clock")
    assert stamped.count() == 2 and [c for c in stamped.columns if c != "batch_id"] == annotate.STAMPED_COLUMNS
    assert [r.clock_us for r in clocks.collect()] == [(T0 + 30) * 1_000_000] * 2, "the clock stays where it was"


def test_columns_that_are_not_stamped_go_before_copies_are_looked_for(spark, monkeypatch):
    out, taken = _scratch(), []
    archive_df(spark, [("aaaaaa", 0, False)]).write.parquet(f"{out}/feed")
    monkeypatch.setattr(annotate, "stamp_archive_batch", lambda batch, i, to: taken.append((batch.columns, batch.count())))
    streams.stamp_archive(spark, f"{out}/feed", f"{out}/work")
    assert taken[0][1] == 1 and set(taken[0][0]) == set(annotate.STAMPED_COLUMNS) & set(STATE_VECTORS.names)


def test_changes_turn_the_old_arrivals_into_the_new(spark, data_root):
    tables_dir, last_run = f"{data_root}/sf0.01", "2026-03-03 00:00:00"
    svs, airports = common.state_vectors(spark, tables_dir), common.airports(spark, tables_dir)

    def arrivals(reports):
        rows = common.valid_arrivals(common.arrival_rows(common.archive_landings(reports), airports, F.lit("2026-03-05").cast("timestamp")))
        return {(r.icao24, r.event_time): tuple(r)[:-1] for r in rows.collect()}

    # Made-up reports of an aircraft whose first ground report is loaded after the run.
    late = archive_df(spark, [("aaaaaa", 0, False), ("aaaaaa", 60, True), ("aaaaaa", 30, True)])
    loaded = F.when(F.col("last_contact") == T0 + 30, F.lit("2026-03-03 01:00:00")).otherwise(F.lit("2026-03-02 01:00:00"))
    svs = svs.unionByName(late.withColumns({"ingest_ts": loaded.cast("timestamp"), "msg_seq": F.col("msg_seq") + 10**9}).select(*svs.columns))
    table, new = arrivals(svs.where(F.col("ingest_ts") < last_run)), arrivals(svs)
    kinds = set()
    for r in tables.arrival_changes(svs, airports, F.lit(last_run)).collect():
        key, kinds = (r.icao24, r.event_time), kinds | {r.change}
        assert (key in table) == (r.change != "added")
        table.pop(key, None)
        if r.change != "withdrawn":
            table[key] = tuple(r)[1:]
    assert table == new and {"added", "withdrawn"} <= kinds
    assert tables.arrival_changes(svs, airports, F.lit("2027-01-01")).count() == 0


def test_merging_an_airport_list_again_changes_nothing(spark, sf001):
    out = _scratch()
    for name, since in (("airports", None), ("airports_next", "2026-03-03"), ("airports_next", "2026-03-04")):
        jobs.run_airport_history_merge(spark, f"{sf001}/{name}.parquet", f"{out}/history", since)
    history = read_current(spark, f"{out}/history")
    expected = tables.airport_history_merge(spark, sf001)
    assert history.count() == expected.count() and history.exceptAll(expected).count() == 0
