"""Column expressions over report fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchdown.settings import POSITION_SOURCES, UNKNOWN_POSITION_SOURCE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(last_contact: Column | str = "last_contact", fallback: Column | str = "ingest_ts") -> Column:
    """Event time of a report: last contact in whole milliseconds, else the fallback time.

    Seconds are multiplied by 1000 and truncated toward zero, so
    1700000000.9999 gives 1700000000.999. Future dates are kept as they are.
    """
    millis = (_col(last_contact) * F.lit(1000)).cast("bigint")
    return F.coalesce(F.timestamp_millis(millis), _col(fallback))


def serial_set(serials: Column | str = "serials") -> Column:
    """Receiving sensors as a set: distinct non-null ids ascending; NULL when none remain."""
    s = F.sort_array(F.array_distinct(F.filter(_col(serials), lambda x: x.isNotNull())))
    return F.when(F.size(s) > 0, s)


def position_source_label(code: Column | str) -> Column:
    """Label of a numeric position source; NULL counts as 0, unknown codes give UNKNOWN."""
    c = F.coalesce(_col(code).cast("bigint"), F.lit(0))
    labels = F.array(*[F.lit(v) for v in POSITION_SOURCES])
    inside = (c >= 0) & (c < len(POSITION_SOURCES))
    return F.when(inside, F.get(labels, c.cast("int"))).otherwise(F.lit(UNKNOWN_POSITION_SOURCE))


def category_text(serials: Column | str = "serials") -> Column:
    """The sensor set rendered as the arrivals table stores it, e.g. ``[1002, 1301]``."""
    s = serial_set(serials)
    return F.when(s.isNotNull(), F.concat(F.lit("["), F.array_join(s.cast("array<string>"), ", "), F.lit("]")))


def normalized_callsign(callsign: Column | str = "callsign") -> Column:
    """Callsign trimmed of spaces at both ends and upper-cased; NULL when nothing is left."""
    c = F.upper(F.btrim(_col(callsign), F.lit(" ")))
    return F.when(F.length(c) > 0, c)
