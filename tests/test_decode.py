import json
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, body, messages_df, report
from touchdown.operators.decode import decode_reports, parse_envelope, reject_rows, snapshot_elements
from touchdown.operators.sessions import with_event_time
from touchdown.streaming import annotate


def _decode(spark, bodies):
    return decode_reports(messages_df(spark, bodies)).orderBy("msg_seq", "pos").collect()


def test_plain_report_keeps_text_and_normalises_sets(spark):
    (row,) = _decode(spark, [body([report()])])
    assert row.callsign == "TST100  "
    assert row.serials == [1, 3]
    assert row.squawk == "0421"
    assert row.position_source == "ADS_B"
    assert row.on_ground is True and row.spi is False
    assert row.longitude == 13.5033 and row.latitude == 52.3667


def test_envelope_keys_ignore_case_and_order(spark):
    v = report()
    bodies = [
        json.dumps({"TIME": T0, "States": [v]}),
        json.dumps({"states": [v], "time": T0}),
        json.dumps({"time": T0, "meta": {"a": 1}, "states": [v]}),
        json.dumps({"time": "x", "states": [v]}),
        json.dumps({"states": [v]}),
        json.dumps({"time": T0, "states": [v + [99]]}),
    ]
    rows = _decode(spark, bodies)
    assert len(rows) == 6
    assert [r.snapshot_time for r in rows] == [T0, T0, T0, 0, 0, T0]


def test_empty_and_null_states_give_no_rows_and_no_rejects(spark):
    bodies = [json.dumps({"time": T0, "states": None}), json.dumps({"time": T0, "states": []}), json.dumps({"time": T0})]
    msgs = messages_df(spark, bodies)
    assert decode_reports(msgs).count() == 0
    assert reject_rows(msgs).count() == 0
    env = parse_envelope(msgs).orderBy("msg_seq").collect()
    assert [e.malformed for e in env] == [False, False, False]
    assert [e.n_states for e in env] == [0, 0, 0]


def test_slot_guards(spark):
    rows = _decode(spark, [body([report(serials=[]), report(serials=None), report(serials=7), report(squawk=421)])])
    assert [r.serials for r in rows] == [None, None, None, [1, 3]]
    assert rows[3].squawk is None


def test_position_source_codes(spark):
    codes = [None, 1, 2, 3, 4, 6, 5, -1]
    rows = _decode(spark, [body([report(position_source=c) for c in codes])])
    assert [r.position_source for r in rows] == ["ADS_B", "ASTERIX", "MLAT", "FLARM", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_reject_reasons_in_order(spark):
    good = report()
    bodies = [
        "[1]",
        '{"time": 1, "states": [["cut"',
        body([good[:12]]),
        body([report(icao24=None)]),
        body([report(icao24="null")]),
        body([report(latitude="52.3")]),
        body([report(on_ground=None)]),
        body([report(on_ground=1)]),
        body([good, report(latitude="x")]),
        json.dumps({"time": 1, "states": 5}),
    ]
    msgs = messages_df(spark, bodies)
    got = {(r.msg_seq, r.pos): r.reason for r in reject_rows(msgs).collect()}
    assert got == {
        (1, None): "malformed_message",
        (2, None): "malformed_message",
        (3, 0): "short_vector",
        (4, 0): "null_icao24",
        (5, 0): "null_icao24",
        (6, 0): "bad_number",
        (7, 0): "bad_boolean",
        (8, 0): "bad_boolean",
        (9, 1): "bad_number",
        (10, None): "malformed_message",
    }
    decoded = decode_reports(msgs).select("msg_seq", "pos").collect()
    assert [(r.msg_seq, r.pos) for r in decoded] == [(9, 0)]


def test_numeric_icao24_uses_its_text(spark):
    (row,) = _decode(spark, [body([report(icao24=123456)])])
    assert row.icao24 == "123456"


def test_event_time_truncates_to_milliseconds_and_falls_back(spark):
    rows = with_event_time(decode_reports(messages_df(spark, [body([report(last_contact=1700000000.9999), report(last_contact=None)])])))
    got = rows.orderBy("pos").select(F.unix_micros("event_time").alias("t"), F.unix_micros("ingest_ts").alias("i")).collect()
    assert got[0].t == 1700000000999000
    assert got[1].t == got[1].i


def test_reference_single_report_case(spark):
    # The key of this made-up report is 8 characters and not hex: decoding must not check its format.
    slots = ["ab12cd"] + [None] * 7 + [False] + [None] * 6 + [False, None]
    rows = _decode(spark, [json.dumps({"time": 0, "states": [slots]})])
    assert len(rows) == 1 and rows[0].icao24 == "ab12cd" and rows[0].snapshot_time == 0


@pytest.mark.parametrize(
    ("body", "malformed", "time"),
    [
        ('{"time": 5, "states": []}', False, 5),
        ('{"time": 5} and more', True, None),
        ('{"time": 5}, {"time": 6}', True, None),
        ("{'time': 5}", True, None),
        ('{"time": NaN}', True, None),
        ('{"time": 5, "more": {"a": 1, "a": 2}}', False, 5),
        ('{"time": 5.0}', False, 0),
        ("[]", True, None),
        ("null", True, None),
        ("", True, None),
        (None, True, None),
    ],
)
def test_only_valid_json_objects_are_snapshots(spark, body, malformed, time):
    row = parse_envelope(spark.createDataFrame([(body,)], "body string")).first()
    assert (row.malformed, row.snapshot_time) == (malformed, time)


def test_each_array_of_a_message_is_taken_out_once(spark):
    elements = snapshot_elements(messages_df(spark, [body([report()])]))
    plan = elements._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrayType(VariantType") == 2  # the states, and the slots of each


def test_code_that_reads_the_fields_is_short_enough_to_be_compiled(spark, capsys):
    usual = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        annotate._elements(messages_df(spark, [body([report()])])).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", usual)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM interprets longer methods


def test_numbers_of_any_notation_are_read_exactly(spark):
    values = ["0.1", "5", "5.0", "-72.3794", "1e22", "1e999", "1234567890.123456789012345678901", "12345678901234567890123", "null"]
    bodies = [body([report(velocity="V")]).replace('"V"', v) for v in values]  # made-up speeds
    rows = annotate._elements(messages_df(spark, bodies)).select("msg_seq", "reason", "velocity").collect()
    assert sorted((r.msg_seq, r.reason, r.velocity) for r in rows) == [
        (i, None, None if v == "null" else float(v)) for i, v in enumerate(values, 1)
    ]
