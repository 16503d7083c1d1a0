"""Flight tracks and close encounters, on made-up traffic."""

import math
import random

from tests.helpers import T0, archive_df, body, messages_df, report
from touchdown.operators.proximity import close_pairs, encounters
from touchdown.operators.sessions import with_event_time
from touchdown.operators.tracks import flight_minutes, session_distances
from touchdown.plans.airspace import aircraft_encounters
from touchdown.plans.jobs import run_flight_tracks
from touchdown.sinks.tables import read_current
from touchdown.sources import read_state_vectors

MINUTE = 60 - T0 % 60  # seconds from T0 to the next full minute


def _track(spark, reports):
    rows = flight_minutes(with_event_time(archive_df(spark, reports))).orderBy("msg_seq", "minute").collect()
    return [(r.msg_seq, round(r.latitude, 9), round(r.longitude, 9), r.baro_altitude, r.gap_s) for r in rows]


def test_tracks_do_not_depend_on_the_slices(spark, sf001):
    reports = with_event_time(read_state_vectors(spark, f"{sf001}/state_vectors.parquet"))
    whole = flight_minutes(reports, bucket_seconds=10**9)
    assert whole.count() > 0
    for seconds in (45, 1000):
        cut = flight_minutes(reports, bucket_seconds=seconds)
        assert cut.exceptAll(whole).count() == 0 and whole.exceptAll(cut).count() == 0


def test_distances_do_not_depend_on_the_slices(spark, sf001):
    reports = with_event_time(read_state_vectors(spark, f"{sf001}/state_vectors.parquet"))
    whole, cut = ({(r.icao24, r.session_start, r.n_positions): r.distance_km for r in session_distances(reports, s).collect()} for s in (10**9, 45))
    assert whole.keys() == cut.keys() and max(whole.values()) > 0
    assert all(abs(whole[k] - cut[k]) < 1e-6 for k in whole)


def test_positions_between_fixes(spark):
    """A fix on the minute counts as it is; another minute lies evenly between its neighbours, over the date line too."""
    reports = [
        ("aaaaaa", MINUTE, False, 10.0, 180.0),
        ("aaaaaa", MINUTE + 30, False, 95.0, 0.0),  # no such latitude
        ("aaaaaa", MINUTE + 120, False, 12.0, -178.0),
        ("aaaaaa", MINUTE + 120, False, 50.0, 50.0),  # a second fix at this time
        ("aaaaaa", MINUTE + 130, False, 12.0, -178.0),
    ]
    assert _track(spark, reports) == [(1, 10.0, -180.0, 1000.0, 0.0), (1, 11.0, -179.0, 1000.0, 120.0), (1, 12.0, -178.0, 1000.0, 0.0)]


def test_flights_without_a_full_minute_have_no_track(spark):
    assert _track(spark, [("aaaaaa", MINUTE + 1, False), ("aaaaaa", MINUTE + 59, False), ("aaaaaa", MINUTE + 70, True)]) == []


def test_opposite_longitudes_go_east(spark):
    reports = [("aaaaaa", MINUTE - 30, False, 0.0, 90.0), ("aaaaaa", MINUTE + 30, False, 0.0, -90.0)]
    assert [r[2] for r in _track(spark, reports)] == [-180.0]


def test_tracks_are_written_as_a_table(spark, sf001, tmp_path):
    source = f"{sf001}/state_vectors.parquet"
    for _ in range(2):
        run_flight_tracks(spark, source, str(tmp_path / "tracks"))
    written = read_current(spark, str(tmp_path / "tracks"))
    assert written.count() == flight_minutes(with_event_time(read_state_vectors(spark, source))).count() > 0


def _km(a, b):
    p, q = math.radians(a[2]), math.radians(b[2])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def test_close_pairs_equal_a_comparison_of_all_pairs(spark):
    """Traffic crowded at the poles, the date line, the equator and a box corner, with rows repeated."""
    rng = random.Random(5)
    centres = [(90.0, 0.0), (-89.95, 120.0), (10.0, 180.0), (0.0, 0.0), (52.25, 13.5), (80.0, -180.0)]
    rows = []
    for i in range(600):
        lat, lon = rng.choice(centres)
        wide = rng.uniform(-180, 180) if abs(lat) > 89 else rng.uniform(-0.3, 0.3)
        lat, lon = lat + rng.uniform(-0.2, 0.2), (lon + wide + 180) % 360 - 180
        rows.append((rng.randrange(2), f"a{rng.randrange(300):03d}", min(90.0, max(-90.0, lat)), lon, rng.uniform(-100, 3000)))
    rows += rows[:50]
    expected = {}
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1] and abs(a[4] - b[4]) < 304.8 and _km(a, b) < 9.26:
                key = (a[1], b[1], a[0])
                expected[key] = min(expected.get(key, math.inf), _km(a, b))
    reports = spark.createDataFrame(rows, "at long, icao24 string, latitude double, longitude double, baro_altitude double")
    found = {(r.icao24_a, r.icao24_b, r["at"]): r.distance_km for r in close_pairs(reports, "at", 9.26, 304.8).collect()}
    assert found.keys() == expected.keys() and len(found) > 500
    assert all(abs(found[k] - expected[k]) < 1e-6 for k in found)


def test_encounter_ends_after_a_longer_gap(spark):
    pairs = spark.createDataFrame([("a", "b", t, km) for t, km in ((100, 5.0), (280, 3.0), (461, 4.0))], "icao24_a string, icao24_b string, at long, distance_km double")
    found = encounters(pairs, "at", 180).orderBy("first_time").collect()
    assert [tuple(r)[2:] for r in found] == [(100, 280, 2, 3.0), (461, 461, 1, 4.0)]


def test_encounters_come_from_kept_messages_of_all_regions(spark):
    """Two regions report one aircraft each at the same time; aircraft on the ground and snapshots without a time don't count."""
    near = {"ground": False, "baro_altitude": 3000.0}
    one, other, parked = report("aaaaaa", **near), report("bbbbbb", lat=52.40, **near), report("cccccc", ground=True, baro_altitude=3000.0)
    bodies = [body([one, parked]), body([other]), body([other]), body([one, other], time=0)]
    found = aircraft_encounters(messages_df(spark, bodies)).collect()
    assert [(r.icao24_a, r.icao24_b, r.first_time, r.n_snapshots) for r in found] == [("aaaaaa", "bbbbbb", T0 + 60, 1)]
    assert aircraft_encounters(messages_df(spark, bodies, topic="other")).count() == 0
