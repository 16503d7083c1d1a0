"""Builders for small inputs made up inside the tests."""

from __future__ import annotations

import datetime as dt
import json

T0 = 1700000000


def report(icao="a1b2c3", t=T0 + 59, ground=True, lat=52.3667, lon=13.5033, **over):
    """A 17-slot report array in the feed's wire order (made-up values)."""
    slots = ["a1b2c3", "TST100  ", "Freedonia", t - 1, t, lon, lat, None, ground, 5.1, 90.0, None, [3, 1, 3], None, "0421", False, 0]
    slots[0] = icao
    names = {"icao24": 0, "callsign": 1, "origin_country": 2, "last_position_update": 3, "last_contact": 4, "longitude": 5,
             "latitude": 6, "baro_altitude": 7, "on_ground": 8, "velocity": 9, "heading": 10, "vertical_rate": 11,
             "serials": 12, "geo_altitude": 13, "squawk": 14, "spi": 15, "position_source": 16}
    for k, v in over.items():
        slots[names[k]] = v
    return slots


def body(states, time=T0 + 60):
    return json.dumps({"time": time, "states": states})


def message_rows(bodies, start_seq=1, topic="state-vectors.eu", at=T0 + 60):
    rows = []
    for i, b in enumerate(bodies):
        ts = dt.datetime.fromtimestamp(at + i, dt.timezone.utc).replace(tzinfo=None)
        rows.append((start_seq + i, topic, ts, ts, b))
    return rows


def messages_df(spark, bodies, **kw):
    from touchdown import schemas

    return spark.createDataFrame(message_rows(bodies, **kw), schemas.MESSAGES)


def archive_df(spark, reports):
    """Archive rows from (icao24, seconds after T0, on_ground[, lat, lon]) tuples, one batch per report in order."""
    from touchdown import schemas

    rows = []
    for i, r in enumerate(reports):
        icao, secs, ground = r[0], r[1], r[2]
        lat = r[3] if len(r) > 3 else 52.36
        lon = r[4] if len(r) > 4 else 13.50
        ingest = dt.datetime.fromtimestamp(T0 + 10_000 + i, dt.timezone.utc).replace(tzinfo=None)
        rows.append((icao, "CS1", "Freedonia", None, float(T0 + secs), lon, lat, None if ground else 1000.0, bool(ground),
                     10.0, 90.0, 0.0, [1], None, "1000", False, "ADS_B", i + 1, 0, ingest))
    return spark.createDataFrame(rows, schemas.STATE_VECTORS)
