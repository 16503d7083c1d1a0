import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import T0, archive_df
from touchdown.operators.sessions import assign_sessions, detect_landings, find_landings, session_table, with_event_time

CASES = [
    ("plain", [("A", 0), ("A", 60), ("G", 120), ("G", 180)], [120], [120]),
    ("never lands", [("A", 0), ("A", 60)], [], []),
    ("parked", [("G", 0), ("G", 60)], [], []),
    ("take-off", [("G", 0), ("A", 60)], [], []),
    ("take-off then landing", [("G", 0), ("A", 60), ("G", 120)], [120], [120]),
    ("touch-and-go", [("A", 0), ("G", 60), ("A", 120), ("G", 180)], [60], [60]),
    ("exactly the gap", [("A", 0), ("G", 180)], [180], [180]),
    ("over the gap", [("A", 0), ("G", 181)], [], []),
    ("over by under 1 ms", [("A", 0), ("G", 180.0009)], [180.0009], [180.0009]),
    ("two sessions", [("A", 0), ("G", 60), ("A", 600), ("G", 660)], [60, 660], [60, 660]),
    ("airborne report delayed", [("G", 60), ("A", 0)], [60], []),
    ("ground report delayed", [("A", 60), ("G", 0)], [], [0]),
    ("same timestamp", [("A", 0), ("G", 0)], [0], [0]),
    ("duplicates", [("A", 0), ("A", 0), ("G", 60), ("G", 60)], [60], [60]),
    ("bridging report", [("A", 0), ("G", 300), ("A", 150)], [300], [300]),
]


def _landing_seconds(spark, reports, order, bucket_seconds=3600):
    df = with_event_time(archive_df(spark, [("abc123", t, kind == "G") for kind, t in reports]))
    sessioned = assign_sessions(df, bucket_seconds=bucket_seconds)
    landed = detect_landings(sessioned, ["event_time"], order=order)
    got = landed.select((F.unix_micros("event_time") - F.lit(T0 * 1_000_000)).alias("us")).collect()
    return sorted(r.us / 1e6 for r in got)


def _ms(seconds):
    return sorted(int(x * 1000) / 1000 for x in seconds)


@pytest.mark.parametrize("name,reports,by_time,by_arrival", CASES, ids=[c[0] for c in CASES])
def test_landing_cases(spark, name, reports, by_time, by_arrival):
    assert _landing_seconds(spark, reports, "event_time") == _ms(by_time)
    assert _landing_seconds(spark, reports, "arrival") == _ms(by_arrival)


def _brute_sessions(points, gap=180):
    out = []
    for key in sorted({k for k, _ in points}):
        ts = sorted(t for k, t in points if k == key)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((key, start, prev + gap, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((key, start, prev + gap, n))
    return sorted(out)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "000000"]), st.integers(0, 4000)), min_size=1, max_size=40),
       st.sampled_from([60, 250, 3600]))
def test_sessions_match_brute_force_for_any_bucket(spark, points, bucket):
    df = with_event_time(archive_df(spark, [(k, t, False) for k, t in points]))
    got = session_table(assign_sessions(df, bucket_seconds=bucket)).select(
        "icao24",
        (F.unix_seconds("session_start") - F.lit(T0)).alias("s"),
        (F.unix_seconds("session_end") - F.lit(T0)).alias("e"),
        "n_reports",
    ).collect()
    assert sorted((r.icao24, r.s, r.e, r.n_reports) for r in got) == _brute_sessions(points)


def test_at_most_one_landing_per_session_and_on_ground(spark, sf01):
    from touchdown.plans import common
    from touchdown.operators.sessions import sessionized_archive

    sessioned = sessionized_archive(common.state_vectors(spark, sf01))
    landed = detect_landings(sessioned, ["event_time", "on_ground"])
    assert landed.groupBy("icao24", "session_start").count().where("count > 1").count() == 0
    assert landed.where(~F.col("on_ground")).count() == 0


@pytest.mark.parametrize("bucket", [60, 250, 3600])
def test_one_pass_finds_the_same_landings(spark, bucket):
    rows = [(f"key{k}", t, kind == "G") for k, (_, reports, _, _) in enumerate(CASES) for kind, t in reports]
    found = find_landings(with_event_time(archive_df(spark, rows)), ["event_time"], bucket_seconds=bucket).collect()
    for k, (name, _, by_time, _) in enumerate(CASES):
        got = [(r.event_time.timestamp() - T0) for r in found if r.icao24 == f"key{k}"]
        assert sorted(got) == pytest.approx(_ms(by_time), abs=1e-5), name
