from tests.helpers import archive_df
from touchdown.operators.approaches import ground_runs, with_landings
from touchdown.operators.sessions import with_event_time
from touchdown.sources import read_state_vectors


def test_landings_do_not_depend_on_the_slices(spark, sf001):
    reports = with_event_time(read_state_vectors(spark, f"{sf001}/state_vectors.parquet"))
    for find in (lambda s: with_landings(reports, s).drop("_b"), lambda s: ground_runs(reports, s)):
        whole = find(10**9)
        assert whole.count() > 0
        for seconds in (50, 1000):
            cut = find(seconds)
            assert cut.exceptAll(whole).count() == 0 and whole.exceptAll(cut).count() == 0


def test_ground_run_ends_at_the_next_take_off(spark):
    """Made-up reports: on the ground at 100 to 250 s, up again at 300 s and down at 400 s; then a session that never lands."""
    times = [(0, False), (100, True), (250, True), (300, False), (400, True), (900, False), (950, False)]
    for seconds in (None, 60):
        runs = ground_runs(with_event_time(archive_df(spark, [("aaaaaa", t, ground) for t, ground in times])), seconds).collect()
        assert [(r.n_ground_reports, (r.last_t - r.landing._t) // 1_000_000) for r in runs] == [(2, 150)]


def test_nothing_to_land(spark):
    nothing = with_event_time(archive_df(spark, [("aaaaaa", 0, True)])).where("false")
    assert with_landings(nothing).count() == 0 and ground_runs(nothing).count() == 0
