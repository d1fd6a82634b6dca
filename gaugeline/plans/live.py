"""Jobs of the live path: landed envelopes to readings, audit, topic and rollups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..operators import decode, documents
from ..operators.registry import new_registrations
from ..operators.rollup import ROLLUP_COLUMNS, window_rollup
from ..operators.routing import topic_routed
from ..session import path_exists
from ..settings import BACKFILL_PROCESSING_TIME, REMOVED_FIELDS, ROLLUP_WIDTH, TOPIC_NAME
from ..sinks.audit import write_audit
from ..sinks.store import DocumentStore
from ..sinks.topic import publish, topic_records
from ..sources.tables import read_table, table_path
from .common import materialize, start, tables

CANONICAL_COLUMNS = ["seq", "received_at", "sensor_id", "sensor_name", "sensor_value",
                     "sensor_timestamp", "message", "unit", "route"]
RELAY_COLUMNS = ["seq", "key", "sensor_id", "sensor_name", "sensor_value", "sensor_timestamp",
                 "message", "unit"]


def canonical_readings(spark: SparkSession, base: str) -> DataFrame:
    """Landed envelopes of either shape as flat readings with parsed time and route."""
    (landing,) = tables(spark, base, "landing_event")
    return decode.canonical_readings(landing)


def decoded_events(spark: SparkSession, base: str, run: str) -> DataFrame:
    """Decode the landing table once and keep the result for the job's outputs."""
    (landing,) = tables(spark, base, "landing_event")
    return materialize(decode.decode_envelopes(landing), f"{run}/decoded")


def audit_events(spark: SparkSession, base: str) -> DataFrame:
    """Every landed event with its route and the reason it was rejected; written to the audit table."""
    run = start(spark, "audit")
    (landing,) = tables(spark, base, "landing_event")
    write_audit(decode.audit_rows(landing), f"{run}/audit")
    return spark.read.parquet(f"{run}/audit").select("seq", "received_at", "sensor_id", "route", "error")


def audit_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Audit rows per UTC day of arrival and error kind, with the sensors involved."""
    (landing,) = tables(spark, base, "landing_event")
    audit = decode.audit_rows(landing)
    return (audit.groupBy(utc_date(F.col("received_at")).alias("day"), "error")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("sensor_id").alias("sensors")))


def surviving_fields(spark: SparkSession, base: str) -> DataFrame:
    """Envelope fields that normalisation keeps, as a text map per reading."""
    (landing,) = tables(spark, base, "landing_event")
    return decode.surviving_fields(landing, REMOVED_FIELDS)


def conform_documents(spark: SparkSession, base: str) -> DataFrame:
    """Canonical readings cast to the store's field types, with a float-overflow flag."""
    return documents.conform(canonical_readings(spark, base))


def late_readings(spark: SparkSession, base: str, batch_seconds: int = 20) -> DataFrame:
    """Readings that arrived more than one micro-batch after their event time."""
    r = canonical_readings(spark, base)
    lateness = F.floor((F.unix_micros("received_at") - F.unix_micros("sensor_timestamp")) / 1000)
    return (r.select("seq", "sensor_id", "sensor_timestamp", "received_at",
                     lateness.cast("long").alias("lateness_ms"))
            .where(F.col("lateness_ms") > batch_seconds * 1000))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Payloads delivered two or more times, compared by content.

    Payloads are grouped by their SHA-256 digest, a 64-bit hash and their
    length, so only these small keys are shuffled and every group, even one
    holding a third of all events (such as empty payloads), is combined
    map-side.  Two different payloads would have to collide in both hashes
    and the length to be grouped together.
    """
    (landing,) = tables(spark, base, "landing_event")
    keys = [F.sha2("payload", 256).alias("_sha"), F.xxhash64("payload").alias("_h"),
            F.length("payload").cast("long").alias("payload_bytes")]
    return (landing.groupBy(*keys)
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("first_seq", "last_seq", "copies", "payload_bytes"))


def relay_to_topic_job(spark: SparkSession, base: str, transport: str = "parquet",
                       location: str | None = None) -> DataFrame:
    """Publish topic-routed readings to the sensors topic keyed by message; audit every event."""
    run = start(spark, "relay")
    decoded = decoded_events(spark, base, run)
    write_audit(decoded.select("seq", "received_at", "sensor_id", "route", "error"), f"{run}/audit")
    relay = (topic_routed(decoded.where(F.col("error").isNull()))
             .select(*[c for c in RELAY_COLUMNS if c != "key"]).withColumn("key", F.col("message")))
    publish(topic_records(relay, key="message", topic=TOPIC_NAME),
            location or f"{run}/topic", transport)
    return relay.select(*RELAY_COLUMNS)


def live_rollups(decoded: DataFrame, now: datetime | None = BACKFILL_PROCESSING_TIME,
                 width: str = ROLLUP_WIDTH, keep_seq: bool = False) -> DataFrame:
    """Per-sensor window means of the topic-routed usable readings."""
    readings = topic_routed(decoded.where(F.col("error").isNull()))
    return window_rollup(readings, order="seq", width=width, now=now, keep_seq=keep_seq)


def rollup_documents(rollups: DataFrame) -> DataFrame:
    """Rollups with an id, in the store's field types; one per id, greatest seq."""
    docs = (rollups.where(F.col("doc_id").isNotNull())
            .select("doc_id", F.col("sensor_id").cast("string").alias("sensor_id"), "sensor_name",
                    F.col("sensor_value").cast("float").alias("sensor_value"),
                    "sensor_timestamp", "sensor_processing_timestamp", "seq"))
    return documents.latest_per_key(docs, ["doc_id"], ["seq"])


def live_rollup_job(spark: SparkSession, base: str, now: datetime | None = BACKFILL_PROCESSING_TIME,
                    batch_id: int = 0, store_root: str | None = None) -> DataFrame:
    """Landed envelopes to per-sensor 20-second mean documents, upserted into the store.

    Unusable events go to the audit table.  ``store_root`` names a lasting
    store; a rerun with the same batch id leaves it unchanged.
    """
    run = start(spark, "live-rollup")
    decoded = decoded_events(spark, base, run)
    write_audit(decoded.where(F.col("error").isNotNull())
                .select("seq", "received_at", "sensor_id", "route", "error"), f"{run}/audit")
    rollups = materialize(live_rollups(decoded, now=now, keep_seq=True), f"{run}/rollups")
    DocumentStore(spark, store_root or f"{run}/store").write_batch(rollup_documents(rollups), batch_id, "rollup")
    return rollups.select(*ROLLUP_COLUMNS)


def upsert_rollups(spark: SparkSession, base: str,
                   now: datetime | None = BACKFILL_PROCESSING_TIME) -> DataFrame:
    """Merge live rollup documents into the existing store as its next batch."""
    run = start(spark, "upsert-rollups")
    decoded = decoded_events(spark, base, run)
    rollups = materialize(live_rollups(decoded, now=now, keep_seq=True), f"{run}/rollups")
    store = DocumentStore(spark, f"{run}/store", history=table_path(base, "store_doc"))
    store.write_batch(rollup_documents(rollups), store.next_batch_id(), "rollup")
    return store.current()


def register_sensors_job(spark: SparkSession, base: str, additions_path: str | None = None) -> DataFrame:
    """Insert sensors seen in landed readings into the registry when absent.

    ``additions_path`` names a lasting folder of added sensors; a rerun adds nothing to it.
    """
    run = start(spark, "register")
    sensors, landing = tables(spark, base, "sensor", "landing_event")
    additions = additions_path or f"{run}/registry_additions"
    registry = sensors
    if path_exists(spark, additions):
        registry = registry.unionByName(spark.read.schema(sensors.schema).parquet(additions))
    new_registrations(registry, decode.canonical_readings(landing)).write.mode("append").parquet(additions)
    return sensors.unionByName(spark.read.schema(sensors.schema).parquet(additions))


def sensor_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Registered sensors whose live readings report another name than the registered one."""
    registry, landing = tables(spark, base, "sensor", "landing_event")
    reported = (decode.canonical_readings(landing).where(F.col("sensor_name").isNotNull())
                .groupBy("sensor_id", "sensor_name")
                .agg(F.count(F.lit(1)).alias("readings"), F.min("seq").alias("first_seq")))
    reg = registry.select(F.col("id").alias("sensor_id"), F.col("name").alias("registered_name"))
    return (reported.join(reg, "sensor_id")
            .where(F.col("sensor_name") != F.col("registered_name"))
            .select("sensor_id", "registered_name", F.col("sensor_name").alias("reported_name"),
                    "readings", "first_seq"))


def route_volume_daily(spark: SparkSession, base: str) -> DataFrame:
    """Landed events per UTC day of arrival and outcome, for watching the router's split.

    One row per day and outcome: a route ('topic', 'store'), 'unrouted' for a
    usable reading of another id, or the error kind.  events counts the rows,
    sensors the distinct usable ids among them.
    """
    (landing,) = tables(spark, base, "landing_event")
    audit = decode.audit_rows(landing)
    outcome = F.coalesce(F.col("error"), F.col("route"), F.lit("unrouted"))
    return (audit.groupBy(utc_date(F.col("received_at")).alias("day"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("sensor_id").alias("sensors")))
