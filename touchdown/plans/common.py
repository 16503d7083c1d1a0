"""Shared building blocks of the jobs: loading tables and the landing chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.operators.arrivals import check_arrivals, to_arrival_rows, with_identity
from touchdown.operators.decode import decode_reports
from touchdown.operators.lookup import lookup_airport
from touchdown.operators.sessions import detect_landings, find_landings, sessionized_archive, with_event_time
from touchdown.settings import configure, session_conf
from touchdown.sources import (
    filter_expired,
    filter_topic,
    read_airports,
    read_flight_data,
    read_messages,
    read_state_vectors,
    table_path,
)
from touchdown.sources.tables import spread

# Landing report columns the arrival rows need.
ARRIVAL_PAYLOAD = ["event_time", "msg_seq", "pos", "callsign", "origin_country", "latitude", "longitude", "last_contact"]

# Landing report columns of the enriched landing.
ENRICHED_PAYLOAD = [
    "event_time",
    "msg_seq",
    "pos",
    "callsign",
    "origin_country",
    "last_position_update",
    "last_contact",
    "longitude",
    "latitude",
    "baro_altitude",
    "on_ground",
    "velocity",
    "heading",
    "vertical_rate",
]


def messages(spark: SparkSession, tables_dir: str, table: str = "messages") -> DataFrame:
    return spread(read_messages(configure(spark), table_path(tables_dir, table)))


def state_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_state_vectors(configure(spark), table_path(tables_dir, "state_vectors"))


def airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_airports(configure(spark), table_path(tables_dir, "airports"))


def flight_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_flight_data(configure(spark), table_path(tables_dir, "flight_data"))


def subscribed_messages(msgs: DataFrame) -> DataFrame:
    """Messages the job consumes: subscribed topic, not expired."""
    return filter_expired(filter_topic(msgs))


def feed_reports(msgs: DataFrame) -> DataFrame:
    """Accepted reports of the consumed messages, with event time (falling back to ingest time)."""
    return with_event_time(decode_reports(subscribed_messages(msgs)))


def run_timestamp(spark: SparkSession, source: DataFrame, run_ts=None) -> Column:
    """Insert time of a run as a literal.

    An explicit ``run_ts`` wins, then the ``touchdown.run_ts`` setting; by
    default it is the latest ingest time of the input, so a rerun over the
    same input writes identical rows.
    """
    value = run_ts if run_ts is not None else session_conf(spark, "touchdown.run_ts")
    if value is None:
        value = source.agg(F.max("ingest_ts")).first()[0] or dt.datetime(1970, 1, 1)
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    return F.lit(value).cast("timestamp")


def landings_of(sessioned: DataFrame, payload=ARRIVAL_PAYLOAD, order: str = "event_time") -> DataFrame:
    return detect_landings(sessioned, payload=payload, order=order)


def archive_landings(state_vecs: DataFrame, payload=ARRIVAL_PAYLOAD, order: str = "event_time") -> DataFrame:
    """Landings found in the archive: one row per session that lands."""
    if order == "event_time":
        return find_landings(with_event_time(state_vecs), payload, drop_copies=True)
    return landings_of(sessionized_archive(state_vecs), payload, order)


def feed_landings(msgs: DataFrame, payload=ARRIVAL_PAYLOAD) -> DataFrame:
    """Landings found in the consumed feed messages."""
    return find_landings(feed_reports(msgs), payload)


def arrival_rows(landings: DataFrame, airport_list: DataFrame, created_at: Column) -> DataFrame:
    """Arrival rows of landings with airport, identity and the constraint check in ``reason``."""
    looked_up = lookup_airport(landings, airport_list)
    rows = to_arrival_rows(with_identity(looked_up, created_at))
    ordered = rows.select(
        "id",
        "icao24",
        "event_time",
        "callsign",
        "category",
        "origin_country",
        "latitude",
        "longitude",
        "last_contact",
        "airport_id",
        "created_at",
    )
    return check_arrivals(ordered)


def valid_arrivals(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).drop("reason")
