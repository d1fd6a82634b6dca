"""Decode landed envelopes and topic records into typed readings or errors.

Each payload is parsed once by ``from_json`` against a declared schema.  The
checks run in a fixed order and the first failure names the error:

``bad_utf8``  payload bytes are not UTF-8 (landing events only)
``bad_json``  empty, not JSON, or not a JSON object
``bad_id``    sensor id missing, null or not a JSON integer
``bad_value`` value missing, null, or not a finite JSON number
``bad_time``  time missing or not a full ISO 8601 date-time
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import json_fields as J
from ..functions.times import parse_event_time
from .routing import route_of

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
END = "_end_of_payload"

READING_COLUMNS = ["sensor_id", "sensor_name", "sensor_value", "sensor_timestamp"]


def utf8_text(payload: Column) -> Column:
    """Payload bytes as text, or null when they are not valid UTF-8."""
    return F.when(F.is_valid_utf8(payload), payload.cast("string"))


def with_object(df: DataFrame, text: Column, schema: T.StructType | T.MapType) -> DataFrame:
    """``df`` and a column ``_e`` with ``text`` parsed as exactly one JSON object, for ``_object`` to read.

    The parser by itself stops after the first object.  So the text is read as
    the first entry of a list whose last entry holds a hash of the text: only a
    single object gives a list of two that ends with this hash.  Text and hash
    are columns of their own, as Spark interprets whatever stands inside a call
    of the parser and compiles the rest.
    """
    if isinstance(schema, T.StructType):
        schema = T.StructType([*[f for f in schema.fields if f.name != schemas.CORRUPT], T.StructField(END, T.LongType())])
    kept = df.columns
    df = df.select(*kept, text.alias("_text")).select(*kept, "_text", F.xxhash64("_text").alias("_hash"))
    listed = F.from_json(F.concat(F.lit("["), "_text", F.lit(f',{{"{END}":'), F.col("_hash").cast("string"), F.lit("}]")), T.ArrayType(schema), JSON_OPTIONS)
    return df.select(*kept, F.struct(listed.alias("list"), F.col("_hash").alias("hash")).alias("_e"))


def _object(parsed: str) -> Column:
    entries = F.col(f"{parsed}.list")
    alone = (F.size(entries) == 2) & (F.get(entries, F.lit(1))[END] == F.col(f"{parsed}.hash"))
    return F.when(alone, F.get(entries, F.lit(0)))


def _error(utf8_ok: Column | None, json_ok: Column, sensor_id: Column, value: Column,
           ts: Column) -> Column:
    if utf8_ok is not None:
        first = F.when(~utf8_ok, F.lit("bad_utf8")).when(~json_ok, F.lit("bad_json"))
    else:
        first = F.when(~json_ok, F.lit("bad_json"))
    return (first.when(sensor_id.isNull(), F.lit("bad_id"))
            .when(value.isNull(), F.lit("bad_value"))
            .when(ts.isNull(), F.lit("bad_time")))


def _fence(df: DataFrame, passthrough: list[str]) -> DataFrame:
    """End a decode in a one-row generator.

    Catalyst pushes a filter such as ``error IS NULL`` down through plain
    projections by inlining their expressions, which would repeat the JSON
    parse inside the predicate.  A filter on generated columns stays above
    the generator, so each payload is parsed once; filters on the
    pass-through columns (seq, arrival time) still reach the scan.
    """
    computed = [c for c in df.columns if c not in passthrough]
    return df.select(*passthrough, F.inline(F.array(F.struct(*computed))))


def _typed_reading(df: DataFrame, id_v: str, value_v: str, name: str, time_text: str,
                   keep: list[str]) -> DataFrame:
    """Turn chosen raw fields into typed reading columns, one step per projection.

    Each intermediate value is its own column, so no JSON path is evaluated
    more than once per row.
    """
    df = df.select(*keep, F.schema_of_variant(id_v).alias("_id_kind"), id_v,
                   F.schema_of_variant(value_v).alias("_v_kind"), value_v, name, time_text)
    numeric = F.col("_v_kind").isin("BIGINT", "DOUBLE", "FLOAT") | F.col("_v_kind").startswith("DECIMAL")
    df = df.select(*keep,
                   F.when(F.col("_id_kind") == "BIGINT", F.variant_get(id_v, "$", "bigint")).alias("sensor_id"),
                   F.when(numeric, F.try_variant_get(value_v, "$", "double")).alias("_value"),
                   F.col(name).alias("sensor_name"),
                   parse_event_time(F.col(time_text)).alias("sensor_timestamp"))
    value = F.col("_value")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return df.select(*keep, "sensor_id", "sensor_name",
                     F.when(finite, value).alias("sensor_value"), "sensor_timestamp")


def decode_envelopes(landing: DataFrame, with_extras: bool = False) -> DataFrame:
    """Every landing event with its reading fields, route and error.

    Reading fields come from the nested ``sensor`` object when present and
    not null there, else from the flat top-level fields (``sensor_id``,
    ``name``, ``value``, ``timestamp``).  Columns: seq, received_at,
    sensor_id, sensor_name, sensor_value, sensor_timestamp, message, unit,
    route, error (null for a usable reading), and ``extras`` when asked.
    """
    df = landing.select("seq", "received_at", F.is_valid_utf8("payload").alias("_utf8"), utf8_text(F.col("payload")).alias("_payload"))
    if with_extras:
        df = df.withColumn("_map", F.from_json("_payload", "map<string,string>"))
    df = with_object(df, F.col("_payload"), schemas.ENVELOPE).withColumn("_p", _object("_e"))
    json_ok = F.col("_p").isNotNull()
    keep = ["seq", "received_at", "_utf8", "_json_ok", "message", "unit"] + (["_map"] if with_extras else [])
    # Nested fields first, then the flat fallbacks.
    df = df.select("seq", "received_at", "_utf8", json_ok.alias("_json_ok"),
                   F.col("_p.message").alias("message"), F.col("_p.unit").alias("unit"),
                   *(["_map"] if with_extras else []),
                   J.field("_p.sensor", "$.sensor_id").alias("_n_id"),
                   J.field("_p.sensor", "$.sensor_value").alias("_n_value"),
                   F.try_variant_get("_p.sensor", "$.sensor_name", "string").alias("_n_name"),
                   F.try_variant_get("_p.sensor", "$.sensor_timestamp", "string").alias("_n_time"),
                   F.col("_p.sensor_id").alias("_f_id"), F.col("_p.value").alias("_f_value"),
                   F.col("_p.name").alias("_f_name"), F.col("_p.timestamp").alias("_f_time"))
    df = df.select(*keep,
                   J.prefer(F.col("_n_id"), F.col("_f_id")).alias("_id_v"),
                   J.prefer(F.col("_n_value"), F.col("_f_value")).alias("_value_v"),
                   F.coalesce("_n_name", "_f_name").alias("_name"),
                   F.coalesce("_n_time", "_f_time").alias("_time"))
    df = _typed_reading(df, "_id_v", "_value_v", "_name", "_time", keep)
    usable = F.col("_json_ok")
    error = _error(F.col("_utf8"), usable, F.col("sensor_id"), F.col("sensor_value"),
                   F.col("sensor_timestamp"))
    df = df.select(*keep, *READING_COLUMNS, error.alias("error"))
    out = df.select(
        "seq", "received_at",
        *[F.when(usable, F.col(c)).alias(c) for c in [*READING_COLUMNS, "message", "unit"]],
        F.when(F.col("error").isNull(), route_of(F.col("sensor_id"))).alias("route"),
        "error", *(["_map"] if with_extras else []))
    return _fence(out, ["seq", "received_at"])


def decode_fields(landing: DataFrame, kind: T.MapType) -> DataFrame:
    """``(seq, fields)`` for every payload that is one JSON object: all its top-level fields as a map of variants."""
    parsed = with_object(landing.select("seq", "payload"), utf8_text(F.col("payload")), kind)
    last = F.get(F.col("_e.list"), F.lit(1))
    end = F.try_variant_get(F.try_element_at(last, F.lit(END)), "$", "bigint")
    alone = (F.size("_e.list") == 2) & (end == F.col("_e.hash"))
    return _fence(parsed.select("seq", F.when(alone, F.get(F.col("_e.list"), F.lit(0))).alias("fields")), ["seq"]).where("fields is not null")


def canonical_readings(landing: DataFrame) -> DataFrame:
    """One flat reading per usable landing event; unusable events drop out."""
    return (decode_envelopes(landing).where(F.col("error").isNull())
            .select("seq", "received_at", *READING_COLUMNS, "message", "unit", "route"))


def audit_rows(landing: DataFrame) -> DataFrame:
    """Every landing event with its usable id, its route and its first error."""
    return decode_envelopes(landing).select("seq", "received_at", "sensor_id", "route", "error")


def surviving_fields(landing: DataFrame, removed: list[str]) -> DataFrame:
    """The top-level envelope fields normalisation keeps, as a text map per reading.

    A string field keeps its text; any other field its compact JSON.  The
    reading fields themselves (``sensor_id``, ``message``) are not repeated.
    """
    dropped = F.array(*[F.lit(k) for k in [*removed, "sensor_id", "message"]])
    return (decode_envelopes(landing, with_extras=True).where(F.col("error").isNull())
            .select("seq", F.map_filter(F.coalesce(F.col("_map"), F.create_map().cast("map<string,string>")),
                                        lambda k, v: ~F.array_contains(dropped, k)).alias("extras")))


def decode_topic_records(records: DataFrame) -> DataFrame:
    """Each topic record with its decoded reading, or all nulls and an error."""
    base = ["topic", "partition", "offset", "timestamp", "key"]
    df = records.select("topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"), "value")
    df = with_object(df, utf8_text(F.col("value")), schemas.TOPIC_VALUE).withColumn("_p", _object("_e"))
    json_ok = F.col("_p").isNotNull()
    keep = [*base, "_json_ok", "message"]
    df = df.select(*base, json_ok.alias("_json_ok"), F.col("_p.message").alias("message"),
                   F.col("_p.sensor_id").alias("_id_v"), F.col("_p.sensor_value").alias("_value_v"),
                   F.col("_p.sensor_name").alias("_name"), F.col("_p.sensor_timestamp").alias("_time"))
    df = _typed_reading(df, "_id_v", "_value_v", "_name", "_time", keep)
    df = df.select(*keep, *READING_COLUMNS,
                   _error(None, F.col("_json_ok"), F.col("sensor_id"), F.col("sensor_value"),
                          F.col("sensor_timestamp")).alias("error"))
    ok = F.col("error").isNull()
    out = df.select(*base, *[F.when(ok, F.col(c)).alias(c) for c in [*READING_COLUMNS, "message"]],
                    "error")
    return _fence(out, base)


def usable_topic_records(records: DataFrame) -> DataFrame:
    """Decoded topic records without error."""
    return decode_topic_records(records).where(F.col("error").isNull()).drop("error")
