"""Physical-plan properties of the batch landing job."""

from pyspark.sql import functions as F

from tests.helpers import T0
from touchdown import schemas
from touchdown.plans import landings, recovered


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_landings_stay_in_the_jvm_and_broadcast_airports(spark, sf001):
    plan = _plan(landings.landings_from_archive(spark, sf001, run_ts="2026-03-05 00:00:00"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_archive_scan_reads_only_needed_columns(spark, sf001):
    df = landings.landing_detect(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "serials" not in text and "geo_altitude" not in text and "squawk" not in text


def _archive(spark, folder, reports):
    """Tables with (icao24, callsign, seconds after T0, on_ground) reports, each stored twice, and one airport."""
    rows = spark.createDataFrame([(*r, i) for i, r in enumerate(reports)], "icao24 string, callsign string, secs int, on_ground boolean, msg_seq long")
    known = {"last_contact": F.col("secs") + F.lit(float(T0)), "ingest_ts": F.timestamp_seconds(F.lit(T0 + 90_000)), "pos": F.lit(0),
             "latitude": F.lit(52.36), "longitude": F.lit(13.5)}
    rows = rows.withColumns(known)
    columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.STATE_VECTORS.fields]
    rows.unionByName(rows).select(*columns).write.parquet(f"{folder}/state_vectors.parquet")
    spark.createDataFrame([(7, None, None, None, None, "A7", 52.36, 13.5)], schemas.AIRPORTS).write.parquet(f"{folder}/airports.parquet")
    return str(folder)


def test_landings_behind_a_shared_address(spark, tmp_path):
    reports = [
        ("ffffff", "AAA1", 2700, False), ("ffffff", "BBB2", 2760, False), ("ffffff", " aaa1 ", 2820, True), ("ffffff", "BBB2", 2930, True),
        ("ffffff", "AAA1", 3100, True),  # silent for too long to belong to the flight before
        ("eeeeee", "XXX1", 0, False), ("eeeeee", "XXX1", 100, True), ("eeeeee", None, 250, True), ("eeeeee", "YYY2", 400, False),
        ("dddddd", "ONE1", 0, False), ("dddddd", "ONE1", 60, True), ("dddddd", "  ", 90, True),  # one aircraft only
        ("cccccc", "UUU1", 0, False), ("cccccc", "UUU1", 60, True), ("cccccc", "VVV2", 900, True),  # one after the other
    ]
    found = recovered.shared_address_landings(spark, _archive(spark, tmp_path, reports))
    got = [(r.icao24, r.callsign, r.session_start.timestamp() - T0, r.event_time.timestamp() - T0, r.airport_id) for r in found.collect()]
    assert sorted(got) == [("eeeeee", "XXX1", 0, 100, 7), ("ffffff", "AAA1", 2700, 2820, 7), ("ffffff", "BBB2", 2700, 2930, 7)]


def test_shared_addresses_join_landings_not_reports(spark, tmp_path):
    plan = _plan(recovered.shared_address_landings(spark, _archive(spark, tmp_path, [("ffffff", "AAA1", 0, False)])))
    assert plan.count("hashpartitioning(msg_seq") == 1, "copies are looked for once, among the landings"
    assert plan.count("FileScan parquet") == 3, "reports are read for the sessions and for the landings, airports once"
