from tests.helpers import archive_df
from touchdown.operators.flights import find_flights
from touchdown.operators.sessions import with_event_time
from touchdown.sources import read_state_vectors


def test_flights_do_not_depend_on_the_bucket(spark, sf001):
    reports = with_event_time(read_state_vectors(spark, f"{sf001}/state_vectors.parquet"))
    whole = find_flights(reports, bucket_seconds=10**9)
    for seconds in (60, 1000):
        cut = find_flights(reports, bucket_seconds=seconds)
        assert cut.exceptAll(whole).count() == 0 and whole.exceptAll(cut).count() == 0


def test_flight_ends_at_a_long_silence_only(spark):
    """Made-up reports: 3,600 s of silence belong to a flight, a second more ends it."""
    reports = [("aaaaaa", 0, True, 10.0, 20.0), ("aaaaaa", 3600, False), ("aaaaaa", 7200, False), ("aaaaaa", 10801, False), ("aaaaaa", 10900, True, 30.0, 40.0)]
    rows = find_flights(with_event_time(archive_df(spark, reports))).orderBy("first_airborne").collect()
    assert [r.n_reports for r in rows] == [2, 1]
    assert [r.origin and tuple(r.origin) for r in rows] == [(10.0, 20.0), None]
    assert [r.destination and tuple(r.destination) for r in rows] == [None, (30.0, 40.0)]
