"""Column expressions used by the operators; all of them are built-in Spark functions."""

from touchdown.functions.geo import degree_floor, grid_cell, haversine_km
from touchdown.functions.reports import (
    category_text,
    event_time,
    normalized_callsign,
    position_source_label,
    serial_set,
)

__all__ = [
    "degree_floor",
    "grid_cell",
    "haversine_km",
    "category_text",
    "event_time",
    "normalized_callsign",
    "position_source_label",
    "serial_set",
]
