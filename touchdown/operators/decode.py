"""Decoding feed messages into typed reports, with a reason for everything rejected.

A message body is a JSON snapshot ``{"time": epoch_s, "states": [[17 slots], ...]}``
whose reports are positional arrays of mixed types. Each body is parsed once
into a map of variants, so key case can be ignored and the last occurrence of
a key wins; every slot's JSON type is then checked before it is read, so a
numeric string never passes for a number and a bad report is quarantined
without failing its message or the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.functions.reports import position_source_label
from touchdown.schemas import REPORT_COLUMNS, REPORT_FIELDS

N_SLOTS = 17

# Slot positions by meaning.
TEXT_SLOTS = {"callsign": 1, "origin_country": 2, "squawk": 14}
DOUBLE_SLOTS = {
    "last_position_update": 3,
    "last_contact": 4,
    "longitude": 5,
    "latitude": 6,
    "baro_altitude": 7,
    "velocity": 9,
    "heading": 10,
    "vertical_rate": 11,
    "geo_altitude": 13,
}
BOOLEAN_SLOTS = {"on_ground": 8, "spi": 15}
SERIALS_SLOT = 12
SOURCE_SLOT = 16

# Reasons, in the order they are tested.
MALFORMED = "malformed_message"
SHORT = "short_vector"
NULL_KEY = "null_icao24"
BAD_NUMBER = "bad_number"
BAD_BOOLEAN = "bad_boolean"


INTEGERS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]  # 5.0 is a DECIMAL
NUMBERS = [*INTEGERS, "DECIMAL", "DOUBLE", "FLOAT"]


def json_type(v: Column) -> Column:
    """JSON type name of a variant value, without the digits of a DECIMAL (BIGINT, DECIMAL, DOUBLE, STRING, BOOLEAN, VOID, ARRAY..., OBJECT...)."""
    return F.substring_index(F.schema_of_variant(v), "(", 1)


def is_number(v: Column) -> Column:
    return json_type(v).isin(NUMBERS)


def is_integer(v: Column) -> Column:
    return json_type(v).isin(INTEGERS)


def is_json_null(v: Column) -> Column:
    """True for a JSON null value; a missing value (SQL NULL) is not a JSON null."""
    return F.coalesce(json_type(v) == "VOID", F.lit(False))


def as_array(v: Column) -> Column:
    """The values of an array, or NULL for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def _last_key(mp: Column, name: str) -> Column:
    """Value of the last key equal to ``name`` ignoring case, or NULL."""
    hits = F.filter(F.map_entries(mp), lambda e: F.lower(e["key"]) == F.lit(name))
    return F.try_element_at(hits, F.lit(-1))["value"]


# Text that is no JSON by the standard is refused; repeated keys are allowed, and the last one counts.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_envelope(messages: DataFrame, body: str = "body") -> DataFrame:
    """Add the snapshot envelope: ``malformed``, ``snapshot_time``, ``states`` and ``n_states``.

    A body is malformed when it is not valid JSON, its root is not an object,
    or ``states`` is present and neither null nor an array. Otherwise
    ``snapshot_time`` is ``time`` when it is a JSON integer, else 0, and
    ``states`` is the array of reports (NULL when missing or null).
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Inside brackets, text after the object makes a second element or an error; alone it would be ignored.
    listed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), "array<map<string,variant>>", _STRICT)
    parsed = messages.withColumn("_list", listed)
    parsed = parsed.withColumn("_env", F.when(F.size("_list") == 1, F.get("_list", F.lit(0)))).drop("_list")
    env = F.col("_env")
    parsed = parsed.withColumn("_time", _last_key(env, "time")).withColumn("_states", _last_key(env, "states"))
    time_v, states_v, states = F.col("_time"), F.col("_states"), F.col("states")
    # The array is taken out once; the JSON type, which costs a look at every value, is asked only of what is none.
    bad_states = states.isNull() & states_v.isNotNull() & ~is_json_null(states_v)
    snapshot_time = F.coalesce(F.when(is_integer(time_v), F.try_variant_get(time_v, "$", "bigint")), F.lit(0))
    return (
        parsed.withColumn("states", as_array(states_v))
        .withColumn("malformed", env.isNull() | F.coalesce(bad_states, F.lit(False)))
        .withColumn("snapshot_time", F.when(~F.col("malformed"), snapshot_time))
        .withColumn("n_states", F.when(~F.col("malformed"), F.coalesce(F.size("states"), F.lit(0))).cast("int"))
        .drop("_env", "_time", "_states")
    )


def flatten_snapshots(envelopes: DataFrame) -> DataFrame:
    """One row per element of ``states`` with its zero-based ``pos``; malformed messages give none."""
    keep = [c for c in envelopes.columns if c not in ("states", "malformed", "n_states")]
    # A filter on pos, unlike one on malformed, can't be moved to where it would parse the body again.
    elements = envelopes.select(*keep, F.posexplode_outer("states").alias("pos", "element"))
    return elements.where(F.col("pos").isNotNull()).withColumn("pos", F.col("pos").cast("int"))


def _slot(slots: Column, i: int) -> Column:
    return F.get(slots, F.lit(i))


def with_slots(elements: DataFrame) -> DataFrame:
    """Add ``slots`` (the element as an array, NULL otherwise) and ``n_slots``."""
    return elements.withColumn("slots", as_array(F.col("element"))).withColumn("n_slots", F.size("slots").cast("int")).withColumn(
        "n_slots", F.when(F.col("slots").isNotNull(), F.col("n_slots"))
    )


def reject_reason(slots: Column | None = None) -> Column:
    """First failing rule for a report, or NULL when it decodes."""
    slots = F.col("slots") if slots is None else slots
    short = slots.isNull() | (F.size(slots) < N_SLOTS)
    s0 = _slot(slots, 0)
    null_key = s0.isNull() | is_json_null(s0) | (
        (json_type(s0) == "STRING") & (F.try_variant_get(s0, "$", "string") == F.lit("null"))
    )
    bad_number = F.lit(False)
    for i in DOUBLE_SLOTS.values():
        bad_number = bad_number | ~F.coalesce(json_type(_slot(slots, i)).isin([*NUMBERS, "VOID"]), F.lit(False))
    bad_boolean = F.lit(False)
    for i in BOOLEAN_SLOTS.values():
        bad_boolean = bad_boolean | ~F.coalesce(json_type(_slot(slots, i)) == "BOOLEAN", F.lit(False))
    return (
        F.when(short, F.lit(SHORT))
        .when(null_key, F.lit(NULL_KEY))
        .when(bad_number, F.lit(BAD_NUMBER))
        .when(bad_boolean, F.lit(BAD_BOOLEAN))
    )


def _text(v: Column) -> Column:
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _double(v: Column) -> Column:
    """A JSON number as a double.

    Read as text and then cast, it takes far less time than Spark's cast of a variant. What
    has no such text, as a number too large for a double, is still cast that way.
    """
    return F.coalesce(F.try_variant_get(v, "$", "string").try_cast("double"), F.try_variant_get(v, "$", "double"))


def _serials(v: Column) -> Column:
    ints = F.transform(as_array(v), lambda x: F.when(is_number(x), F.try_variant_get(x, "$", "int")))
    s = F.sort_array(F.array_distinct(F.filter(ints, lambda x: x.isNotNull())))
    return F.when(F.size(s) > 0, s)


def raw_position_code(slots: Column | None = None) -> Column:
    """Slot 16 when it is a JSON integer, else NULL."""
    slots = F.col("slots") if slots is None else slots
    v = _slot(slots, SOURCE_SLOT)
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def decoded_fields(slots: Column | None = None) -> list[Column]:
    """The 17 typed report columns read from a validated slot array."""
    slots = F.col("slots") if slots is None else slots
    s0 = _slot(slots, 0)
    out = [F.try_variant_get(s0, "$", "string").alias("icao24")]
    out.append(_text(_slot(slots, TEXT_SLOTS["callsign"])).alias("callsign"))
    out.append(_text(_slot(slots, TEXT_SLOTS["origin_country"])).alias("origin_country"))
    for name in ("last_position_update", "last_contact", "longitude", "latitude", "baro_altitude"):
        out.append(_double(_slot(slots, DOUBLE_SLOTS[name])).alias(name))
    out.append(F.try_variant_get(_slot(slots, BOOLEAN_SLOTS["on_ground"]), "$", "boolean").alias("on_ground"))
    for name in ("velocity", "heading", "vertical_rate"):
        out.append(_double(_slot(slots, DOUBLE_SLOTS[name])).alias(name))
    out.append(_serials(_slot(slots, SERIALS_SLOT)).alias("serials"))
    out.append(_double(_slot(slots, DOUBLE_SLOTS["geo_altitude"])).alias("geo_altitude"))
    out.append(_text(_slot(slots, TEXT_SLOTS["squawk"])).alias("squawk"))
    out.append(F.try_variant_get(_slot(slots, BOOLEAN_SLOTS["spi"]), "$", "boolean").alias("spi"))
    out.append(position_source_label(raw_position_code(slots)).alias("position_source"))
    return out


def _field_names() -> list[str]:
    return list(REPORT_COLUMNS)


def decoded_report(names: list[str]) -> Column:
    """The named report columns of a validated slot array, as one struct.

    Read one by one, they make generated code too long for the JVM to compile, which
    then interprets it. A function over a list of one is left out of that code.
    """

    def read(slots: Column) -> Column:
        return F.struct(*[c.alias(n) for n, c in zip(_field_names(), decoded_fields(slots), strict=True) if n in names])

    return F.get(F.transform(F.array("slots"), read), F.lit(0))


def snapshot_elements(messages: DataFrame) -> DataFrame:
    """One row for each element of each message's ``states``, and one with a NULL ``pos`` for a message without any.

    Adds to the message columns ``malformed``, ``snapshot_time``, ``pos``, ``slots`` and ``reason``: why
    the message or the element is rejected, or NULL. Each body is parsed once.
    """
    env = parse_envelope(messages)
    kept = [c for c in env.columns if c not in ("states", "n_states")]
    elements = with_slots(env.select(*kept, F.posexplode_outer("states").alias("pos", "element")))
    reason = F.when(F.col("malformed"), F.lit(MALFORMED)).when(F.col("pos").isNotNull(), reject_reason())
    return elements.withColumn("pos", F.col("pos").cast("int")).withColumn("reason", reason)


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every element of every message, decoded or with its reject reason, from one parse.

    One row per malformed message (``pos`` NULL, reason ``malformed_message``)
    and one row per element of ``states`` otherwise. Accepted elements carry
    the 17 typed report columns and a NULL ``reason``; rejected ones carry the
    raw ``body`` so they can be quarantined with their input.
    """
    meta = [c for c in messages.columns if c != "body"]
    fields = [F.when(F.col("reason").isNull(), c).alias(n) for c, n in zip(decoded_fields(), _field_names())]
    body = F.when(F.col("reason").isNotNull(), F.col("body")).alias("body")
    elements = snapshot_elements(messages).where("pos IS NOT NULL OR reason IS NOT NULL")
    return elements.select(*meta, "pos", "snapshot_time", "reason", body, *fields)


def decode_reports(messages: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Typed reports of all decodable elements; rejected elements and messages give no row.

    Columns: the message columns except the body, pos, snapshot_time, the 17
    report fields and any ``extra`` columns computed from ``slots``.
    """
    env = parse_envelope(messages)
    meta = [c for c in messages.columns if c != "body"]
    elements = with_slots(flatten_snapshots(env.drop("body")))
    names = _field_names()
    return elements.where(reject_reason(F.col("slots")).isNull()).select(
        *meta,
        "pos",
        "snapshot_time",
        *[c.alias(n) for c, n in zip(decoded_fields(F.col("slots")), names)],
        *(extra or []),
    )


def element_counts(envelopes: DataFrame) -> DataFrame:
    """Add ``n_accepted`` and ``n_rejected``: report counts per message, without exploding it."""

    def reason_of(e: Column) -> Column:
        return reject_reason(as_array(e))

    states = F.coalesce(F.col("states"), F.array().cast("array<variant>"))
    ok = F.size(F.filter(states, lambda e: reason_of(e).isNull()))
    return envelopes.withColumn("n_accepted", F.when(~F.col("malformed"), ok).otherwise(0)).withColumn(
        "n_rejected", F.when(~F.col("malformed"), F.col("n_states") - F.col("n_accepted")).otherwise(0)
    )


def reject_rows(messages: DataFrame) -> DataFrame:
    """Rejected messages and reports: msg_seq, pos, reason and the raw message body."""
    return snapshot_elements(messages).where(F.col("reason").isNotNull()).select("msg_seq", "pos", "reason", "body")
