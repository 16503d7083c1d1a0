"""touchdown: aircraft arrivals from position reports, on Spark.

The library turns a feed of aircraft position snapshots into a table of
arrivals: it decodes and validates the JSON snapshots, groups each aircraft's
reports into event-time sessions, finds the change from airborne to on the
ground, matches each landing to an airport on a 0.1-degree grid and writes the
result. The same DataFrame operators serve batch backfills and Structured
Streaming jobs.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
