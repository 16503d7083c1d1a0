"""From landings to arrival rows: projections, identity and column checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.functions.reports import category_text
from touchdown.settings import ARRIVAL_LIMITS

ENRICHED_FIELDS = [
    "icao24",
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


def project_enriched(landings: DataFrame, keep_serials: bool = False) -> DataFrame:
    """The first twelve report fields of each landing plus its airport id."""
    extra = ["serials"] if keep_serials else []
    passthrough = [c for c in ("id", "event_time", "created_at") if c in landings.columns]
    return landings.select(*passthrough, *ENRICHED_FIELDS, *extra, F.col("airport_id").cast("int"))


def arrival_id(icao24: Column | str = "icao24", time: Column | str = "event_time") -> Column:
    """Stable 64-bit id of an arrival, a function of (icao24, event time) only."""
    return F.xxhash64(F.col(icao24) if isinstance(icao24, str) else icao24, F.col(time) if isinstance(time, str) else time)


def with_identity(landings: DataFrame, created_at: Column) -> DataFrame:
    """Add ``id`` (stable hash of icao24 and event time) and ``created_at``."""
    return landings.withColumn("id", arrival_id()).withColumn("created_at", created_at.cast("timestamp"))


def to_arrival_rows(enriched: DataFrame) -> DataFrame:
    """The eight inserted arrival columns with the sink's defaults for missing values.

    NULL coordinates become 0 and a missing airport -1; the lookup has already
    used the original coordinates. ``category`` comes from the sensor list when
    the landing carries one, and is NULL otherwise.
    """
    category = category_text("serials") if "serials" in enriched.columns else F.lit(None).cast("string")
    passthrough = [c for c in ("id", "event_time", "created_at") if c in enriched.columns]
    return enriched.select(
        *passthrough,
        "icao24",
        "callsign",
        category.alias("category"),
        "origin_country",
        F.coalesce("latitude", F.lit(0.0)).alias("latitude"),
        F.coalesce("longitude", F.lit(0.0)).alias("longitude"),
        "last_contact",
        F.coalesce(F.col("airport_id").cast("int"), F.lit(-1)).alias("airport_id"),
    )


def violation(limits=ARRIVAL_LIMITS) -> Column:
    """First column limit a row breaks, or NULL; lengths count characters, trailing spaces included."""
    out = None
    for name, limit in limits:
        bad = F.length(F.col(name)) > limit
        if name == "icao24":
            bad = F.col(name).isNull() | bad
        out = F.when(bad, F.lit(name)) if out is None else out.when(bad, F.lit(name))
    return out


def check_arrivals(rows: DataFrame) -> DataFrame:
    """Add ``reason``: the first violated column limit of the arrivals table, or NULL."""
    return rows.withColumn("reason", violation())
