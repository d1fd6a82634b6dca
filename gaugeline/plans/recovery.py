"""Reprocess rejected live events under looser rules, and send those that can be saved where they belong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import json_fields as J
from ..functions.floats import finite
from ..functions.ids import raw_doc_id
from ..functions.times import parse_event_time
from ..operators import decode
from ..operators.documents import latest_per_key
from ..operators.routing import route_of
from ..settings import STORE_ROUTE, TOPIC_ROUTE
from ..sinks.store import DocumentStore
from .common import append_new, materialize, start, tables
from .router import publish_once, store_changed

RECOVERABLE = ["bad_id", "bad_value", "bad_time"]
JSON_INTEGER = r"^-?(0|[1-9]\d*)\z"
JSON_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def recovered_readings(landing: DataFrame) -> DataFrame:
    """Rejected events with the reading that looser rules find in them, if any.

    An id or value may also be a JSON string that holds exactly a JSON integer
    or number, and an event without a usable time takes the envelope's own.
    """
    rejected = decode.decode_envelopes(landing).where(F.col("error").isin(*RECOVERABLE)).select("seq", "error")
    events = landing.join(rejected, "seq", "left_semi")
    found = decode.decode_fields(events, T.MapType(T.StringType(), T.VariantType())).join(rejected, "seq")

    def flat(name: str) -> Column:
        return F.try_element_at("fields", F.lit(name))

    sensor = flat("sensor")
    raw = found.select("seq", "error", J.prefer(J.field(sensor, "$.sensor_id"), flat("sensor_id")).alias("id_v"),
                       J.prefer(J.field(sensor, "$.sensor_value"), flat("value")).alias("value_v"),
                       F.coalesce(F.try_variant_get(sensor, "$.sensor_name", "string"), _text(flat("name"))).alias("sensor_name"),
                       F.coalesce(F.try_variant_get(sensor, "$.sensor_timestamp", "string"), _text(flat("timestamp"))).alias("time"),
                       _text(flat("@timestamp")).alias("envelope_time"), _text(flat("message")).alias("message"))
    raw = raw.withColumns({"id_kind": F.schema_of_variant("id_v"), "value_kind": F.schema_of_variant("value_v"),
                           "id_text": _text(F.col("id_v")), "value_text": _text(F.col("value_v"))})
    number = F.col("value_kind").isin("BIGINT", "DOUBLE", "FLOAT") | F.col("value_kind").startswith("DECIMAL")
    value = (F.when(number, F.try_variant_get("value_v", "$", "double"))
             .when((F.col("value_kind") == "STRING") & F.col("value_text").rlike(JSON_NUMBER), F.col("value_text").try_cast("double")))
    read = raw.select("seq", "error", "sensor_name", "message", value.alias("sensor_value"),
                      F.when((F.col("id_kind") == "BIGINT") | ((F.col("id_kind") == "STRING") & F.col("id_text").rlike(JSON_INTEGER)),
                             F.col("id_text").try_cast("bigint")).alias("sensor_id"),
                      F.coalesce(parse_event_time(F.col("time")), parse_event_time(F.col("envelope_time"))).alias("sensor_timestamp"))
    usable = F.coalesce(F.col("sensor_id").isNotNull() & finite(F.col("sensor_value")) & F.col("sensor_timestamp").isNotNull(), F.lit(False))
    read = read.withColumn("recovered", usable)
    columns = ["sensor_id", "sensor_name", "sensor_value", "sensor_timestamp"]
    return read.select("seq", "error", "recovered", *[F.when(F.col("recovered"), F.col(c)).alias(c) for c in columns],
                       F.when(F.col("recovered"), route_of(F.col("sensor_id"))).alias("route"), "message")


def recover_rejected_events_job(spark: SparkSession, base: str, topic_location: str | None = None, store_root: str | None = None,
                                quarantine_path: str | None = None, transport: str = "parquet") -> DataFrame:
    """Publish, store or quarantine every event that was rejected for its id, value or time.

    The caller may name the three outputs; a second run on them adds nothing.
    """
    run = start(spark, "recovery")
    (landing,) = tables(spark, base, "landing_event")
    events = materialize(recovered_readings(landing), f"{run}/events")
    readings = events.where("recovered").withColumn("source", F.lit("live"))
    publish_once(readings.where(F.col("route") == TOPIC_ROUTE), topic_location or f"{run}/topic", transport)
    named = (readings.where(F.col("route") == STORE_ROUTE).withColumn("key", raw_doc_id(F.col("sensor_name"), F.col("sensor_timestamp")))
             .where("key is not null"))
    store_changed(latest_per_key(named, ["key"], ["seq"]), DocumentStore(spark, store_root or f"{run}/store"), f"{run}/changed")
    append_new(events.where(~F.col("recovered")).select("seq", "error"), quarantine_path or f"{run}/quarantine", ["seq"])
    return events.drop("message")
