import math

from pyspark.sql import functions as F

from touchdown import schemas
from touchdown.functions.geo import grid_cell
from touchdown.operators.lookup import lookup_airport, nearest_airport

AIRPORTS = [(1, 52.36, 13.50), (2, 52.31, 13.59), (3, -33.94, 151.17), (4, 0.05, -0.05), (5, None, 8.5)]


def _airports(spark, rows=AIRPORTS):
    return spark.createDataFrame([(i, None, None, None, None, f"A{i}", lat, lon) for i, lat, lon in rows], schemas.AIRPORTS)


def test_grid_cell_truncates_toward_zero_after_rounding(spark):
    df = spark.createDataFrame([(52.36,), (-33.99,), (52.29999999999999,), (-0.05,), (0.05,), (None,)], "x double")
    got = [r.c for r in df.select(grid_cell("x").alias("c")).collect()]
    assert got == [523, -339, 523, 0, 0, None]


def test_same_cell_lookup_cases(spark):
    landings = spark.createDataFrame(
        [(1, 52.31, 13.59), (2, 52.30, 13.50), (3, 52.40, 13.50), (4, -33.90, 151.10), (5, -0.05, 0.05), (6, None, None), (7, None, 8.5)],
        "k int, latitude double, longitude double",
    )
    got = {r.k: r.airport_id for r in lookup_airport(landings, _airports(spark)).collect()}
    assert got == {1: 1, 2: 1, 3: None, 4: 3, 5: 4, 6: None, 7: None}


def test_lookup_plan_broadcasts_the_airport_cells(spark):
    landings = spark.createDataFrame([(1, 52.31, 13.59)], "k int, latitude double, longitude double")
    plan = lookup_airport(landings, _airports(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def test_nearest_airport_matches_brute_force_including_poles_and_dateline(spark):
    airports = [(10, 52.36, 13.50), (11, 52.50, 13.40), (12, 0.0, 179.95), (13, 0.0, -179.99), (14, 89.99, 10.0),
                (15, 89.98, -170.0), (16, -45.0, 100.0), (17, -45.1, 100.1), (18, None, 1.0)]
    points = [(1, 52.40, 13.45), (2, 0.0, -179.95), (3, 89.995, 100.0), (4, -45.05, 100.05), (5, 10.0, 10.0), (6, None, 1.0),
              (7, 52.36, 13.50)]
    landings = spark.createDataFrame(points, "k int, latitude double, longitude double")
    got = {r.k: (r.airport_id, r.distance_km) for r in nearest_airport(landings, _airports(spark, airports), keys=("k",)).collect()}
    for k, lat, lon in points:
        best = None
        if lat is not None:
            for aid, alat, alon in airports:
                if alat is None:
                    continue
                d = _hav(lat, lon, alat, alon)
                if d <= 25 and (best is None or (d, aid) < best):
                    best = (d, aid)
        want = (best[1], best[0]) if best else (None, None)
        assert got[k][0] == want[0], (k, got[k], want)
        if want[1] is not None:
            assert abs(got[k][1] - want[1]) < 1e-9
