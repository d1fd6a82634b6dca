"""The router: readings of every input, normalised alike and sent where their sensor belongs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.floats import to_float32
from ..functions.ids import raw_doc_id
from ..functions.times import parse_event_time
from ..operators import decode
from ..operators.documents import latest_per_key
from ..operators.joins import join_sensor_measurements
from ..operators.routing import default_routes, route_readings
from ..settings import STORE_ROUTE, TOPIC_NAME, TOPIC_ROUTE
from ..sinks.store import DocumentStore
from ..sinks.topic import as_record_rows, publish, topic_records
from .common import append_new, materialize, start, tables

EVENT_COLUMNS = ["source", "seq", "sensor_id", "sensor_name", "sensor_value", "sensor_timestamp", "message", "error"]
INPUTS = ["live", "table"]  # the place in this list is the topic partition of an input


def events_of_both_inputs(landing: DataFrame, sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Every landed event and every registered measurement in one shape, with its error if it is no reading."""
    live = decode.decode_envelopes(landing).withColumn("source", F.lit("live"))
    joined = join_sensor_measurements(sensors, measurements)
    table = joined.select(F.lit("table").alias("source"), "seq", "sensor_id", "sensor_name", F.col("value").alias("sensor_value"),
                          parse_event_time(F.col("timestamp")).alias("sensor_timestamp"), F.lit(None).cast("string").alias("message"))
    table = table.withColumn("error", F.when(F.col("sensor_timestamp").isNull(), F.lit("bad_time")))
    return live.select(*EVENT_COLUMNS).unionByName(table)


def publish_once(readings: DataFrame, location: str, transport: str) -> None:
    """Publish readings of both inputs to the sensors topic, keyed by message.

    In the Parquet transport each input has a partition of its own with its
    seq as offset, and readings that are there already are not published
    again.  Kafka gets them at least once.
    """
    for partition, source in enumerate(INPUTS):
        records = topic_records(readings.where(F.col("source") == source), key="message", topic=TOPIC_NAME)
        if transport == "kafka":
            publish(records, location, transport)
        else:
            rows = as_record_rows(records).withColumn("partition", F.lit(partition))
            append_new(rows, location, ["topic", "partition", "offset"])


def store_changed(readings: DataFrame, store: DocumentStore, folder: str) -> None:
    """Upsert the readings' documents that the store lacks or holds otherwise."""
    docs = readings.select(F.col("key").alias("doc_id"), F.col("sensor_id").cast("string").alias("sensor_id"), "sensor_name",
                           to_float32(F.col("sensor_value")).alias("sensor_value"), "sensor_timestamp", "seq")
    held = store.current().select(*docs.columns).withColumn("_held", F.lit(True))
    same = [docs[c].eqNullSafe(held[c]) for c in docs.columns if c != "doc_id"]
    condition = docs["doc_id"] == held["doc_id"]
    for equal in same:
        condition &= equal
    changed = materialize(docs.join(held, condition, "left_anti"), folder)
    if not changed.isEmpty():
        store.write_batch(changed, None, "raw")


def route_both_inputs_job(spark: SparkSession, base: str, topic_location: str | None = None, store_root: str | None = None,
                          audit_path: str | None = None, transport: str = "parquet") -> DataFrame:
    """Normalise live and table readings together and send each to the topic or the store by its sensor.

    Both inputs are decoded and routed once, and the routed rows feed the topic,
    the store and the audit table.  The caller may name these three; a second
    run on them publishes, stores and audits nothing twice.  Returns a row per
    record published and per document stored.  Readings without a name are
    not stored, and of those that share a document id the greatest
    (source, seq) is.
    """
    run = start(spark, "router")
    landing, sensors, measurements = tables(spark, base, "landing_event", "sensor", "measurement")
    usable = F.col("error").isNull()
    routes = {name: usable & rule for name, rule in default_routes().items()}
    routed = materialize(route_readings(events_of_both_inputs(landing, sensors, measurements), routes), f"{run}/routed")

    append_new(routed.select("source", "seq", "sensor_id", "route", "error"), audit_path or f"{run}/audit", ["source", "seq"], ["source"])
    published = routed.where(F.col("route") == TOPIC_ROUTE)
    publish_once(published, topic_location or f"{run}/topic", transport)
    named = (routed.where(F.col("route") == STORE_ROUTE).withColumn("key", raw_doc_id(F.col("sensor_name"), F.col("sensor_timestamp")))
             .where(F.col("key").isNotNull()))
    stored = materialize(latest_per_key(named, ["key"], ["source", "seq"]), f"{run}/stored")
    store_changed(stored, DocumentStore(spark, store_root or f"{run}/store"), f"{run}/changed")

    columns = ["source", "seq", "key", "sensor_id", "sensor_name", "sensor_value", "sensor_timestamp"]
    return (published.withColumn("key", F.col("message")).select(F.lit("topic").alias("destination"), *columns)
            .unionByName(stored.select(F.lit("store").alias("destination"), *columns)))
