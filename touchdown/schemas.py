"""Fixed schemas of the feed, the report archive, the airports and the arrivals.

Nothing is inferred: every reader applies one of these.
"""

from pyspark.sql import types as T

MESSAGES = T.StructType(
    [
        T.StructField("msg_seq", T.LongType(), False),
        T.StructField("routing_key", T.StringType(), False),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("ingest_ts", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

# The 17 report fields in wire order.
REPORT_FIELDS = T.StructType(
    [
        T.StructField("icao24", T.StringType(), False),
        T.StructField("callsign", T.StringType(), True),
        T.StructField("origin_country", T.StringType(), True),
        T.StructField("last_position_update", T.DoubleType(), True),
        T.StructField("last_contact", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("baro_altitude", T.DoubleType(), True),
        T.StructField("on_ground", T.BooleanType(), False),
        T.StructField("velocity", T.DoubleType(), True),
        T.StructField("heading", T.DoubleType(), True),
        T.StructField("vertical_rate", T.DoubleType(), True),
        T.StructField("serials", T.ArrayType(T.IntegerType()), True),
        T.StructField("geo_altitude", T.DoubleType(), True),
        T.StructField("squawk", T.StringType(), True),
        T.StructField("spi", T.BooleanType(), False),
        T.StructField("position_source", T.StringType(), False),
    ]
)

REPORT_COLUMNS = [f.name for f in REPORT_FIELDS.fields]

STATE_VECTORS = T.StructType(
    REPORT_FIELDS.fields
    + [
        T.StructField("msg_seq", T.LongType(), False),
        T.StructField("pos", T.IntegerType(), False),
        T.StructField("ingest_ts", T.TimestampType(), False),
    ]
)

AIRPORTS = T.StructType(
    [
        T.StructField("id", T.IntegerType(), False),
        T.StructField("country_code", T.StringType(), True),
        T.StructField("region_name", T.StringType(), True),
        T.StructField("iata", T.StringType(), True),
        T.StructField("icao", T.StringType(), True),
        T.StructField("airport", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)

FLIGHT_DATA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("icao24", T.StringType(), False),
        T.StructField("callsign", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("origin_country", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("last_contact", T.DoubleType(), True),
        T.StructField("airport_id", T.IntegerType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

FLIGHT_DATA_COLUMNS = [f.name for f in FLIGHT_DATA.fields]

# The eight columns the sink inserts; id and created_at come from the table.
INSERTED_COLUMNS = [
    "icao24",
    "callsign",
    "category",
    "origin_country",
    "latitude",
    "longitude",
    "last_contact",
    "airport_id",
]

# Arrival rows as the batch and streaming jobs return them.
ARRIVAL_COLUMNS = [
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
]
