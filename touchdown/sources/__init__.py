"""Readers for the feed, the report archive, the airports and the arrivals table."""

from touchdown.sources.tables import (
    read_airports,
    read_flight_data,
    read_messages,
    read_state_vectors,
    stream_messages,
    stream_state_vectors,
    table_path,
)

__all__ = [
    "read_airports",
    "read_flight_data",
    "read_messages",
    "read_state_vectors",
    "stream_messages",
    "stream_state_vectors",
    "table_path",
]
