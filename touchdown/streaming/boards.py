"""Live boards built from the streaming job's outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrivals_board(arrivals: DataFrame, final_watermark_us: int | None) -> DataFrame:
    """Landings and distinct aircraft per airport and UTC hour, for hours the stream has closed.

    An hour is closed once the stream's watermark has reached its end; the
    board shows only closed hours, so its rows never change afterwards.
    """
    hour = F.date_trunc("hour", "event_time")
    closed = F.unix_micros(hour) + F.lit(3600 * 1_000_000) <= F.lit(final_watermark_us)
    rows = arrivals.where(closed) if final_watermark_us is not None else arrivals.limit(0)
    return rows.groupBy("airport_id", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_arrivals"), F.countDistinct("icao24").alias("n_aircraft")
    )
