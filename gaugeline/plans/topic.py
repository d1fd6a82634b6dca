"""Jobs of the topic consumer: decode records, means per arrival batch or event-time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import interval_start
from ..operators import decode
from ..operators.rollup import batch_mean, processing_time, window_rollup
from ..settings import ROLLUP_WIDTH, ROLLUP_WIDTH_SECONDS
from ..sinks.store import DocumentStore
from ..sources.topic import read_topic
from ..sources.tables import table_path
from .common import materialize, start
from ..session import use_utc

def topic_order():
    """Order of records in the topic: append time, then partition, then offset."""
    return F.struct("timestamp", "partition", "offset")


def topic(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, table_path(base, "sensor_topic"), transport="parquet")


def read_topic_records(spark: SparkSession, base: str) -> DataFrame:
    """Every topic record from the earliest offset, decoded into a reading or an error."""
    return decode.decode_topic_records(topic(spark, base))


def global_topic_mean(spark: SparkSession, base: str) -> DataFrame:
    """All usable records reduced to one mean record, carrying the last record's name and time."""
    usable = decode.usable_topic_records(topic(spark, base))
    out = batch_mean(usable, keys=(), order=topic_order())
    return out.select("sample_count", "sensor_value", F.col("_last_id").alias("sensor_id"),
                      "sensor_name", "sensor_timestamp", "doc_id")


def legacy_microbatch_rollup(spark: SparkSession, base: str,
                             seconds: int = ROLLUP_WIDTH_SECONDS) -> DataFrame:
    """The legacy consumer: one unkeyed record per arrival batch, a lone value halved."""
    usable = decode.usable_topic_records(topic(spark, base))
    batched = usable.withColumn("batch_start", interval_start(F.col("timestamp"), seconds))
    out = batch_mean(batched, keys=["batch_start"], order=topic_order(), halve_singletons=True)
    return out.select("batch_start", "sample_count", "sensor_value",
                      F.col("_last_id").alias("sensor_id"), "sensor_name", "sensor_timestamp", "doc_id")


def arrival_batch_rollups(usable: DataFrame, seconds: int = ROLLUP_WIDTH_SECONDS,
                          now=None) -> DataFrame:
    """One mean document per arrival batch (interval of append time) and sensor."""
    batched = usable.withColumn("batch_start", interval_start(F.col("timestamp"), seconds))
    out = batch_mean(batched, keys=["batch_start", "sensor_id"], order=topic_order())
    return out.select("batch_start", "sensor_id", "sample_count", "sensor_value", "sensor_name",
                      "sensor_timestamp", "doc_id",
                      processing_time(now).alias("sensor_processing_timestamp"))


def topic_rollup_job(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Each 20-second arrival batch reduced to one mean document per sensor, upserted into the store.

    Where batches share a document id, the latest batch wins.  ``store_root``
    names a lasting store; a rerun after a stop leaves it as one run does.
    """
    run = start(spark, "topic-rollup")
    usable = decode.usable_topic_records(topic(spark, base))
    rollups = materialize(arrival_batch_rollups(usable), f"{run}/rollups")
    docs = rollups.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("sensor_id").cast("string").alias("sensor_id"), "sensor_name",
        F.col("sensor_value").cast("float").alias("sensor_value"), "sensor_timestamp",
        "sensor_processing_timestamp", F.unix_micros("batch_start").alias("seq"))
    DocumentStore(spark, store_root or f"{run}/store").write_batch(docs, 0, "rollup")
    return rollups


def topic_event_time_rollups(usable: DataFrame, width: str = ROLLUP_WIDTH) -> DataFrame:
    """Per-sensor means over event-time windows, last record by topic order."""
    out = window_rollup(usable, order=topic_order(), width=width)
    return out.drop("sensor_processing_timestamp")


def topic_event_time_rollup(spark: SparkSession, base: str) -> DataFrame:
    """The consumer's per-sensor 20-second means recomputed on event time, upserted into the store."""
    run = start(spark, "topic-event-time")
    usable = decode.usable_topic_records(topic(spark, base))
    rollups = materialize(topic_event_time_rollups(usable), f"{run}/rollups")
    docs = rollups.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("sensor_id").cast("string").alias("sensor_id"), "sensor_name",
        F.col("sensor_value").cast("float").alias("sensor_value"), "sensor_timestamp",
        F.lit(None).cast("timestamp").alias("sensor_processing_timestamp"),
        F.lit(None).cast("long").alias("seq"))
    DocumentStore(spark, f"{run}/store").write_batch(docs, 0, "rollup")
    return rollups


def topic_partition_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: records, offsets, usable records and how far append time trails event time.

    lag_p50_ms and lag_max_ms measure append time minus event time of the
    usable records in whole milliseconds; the median comes from a mergeable
    quantile sketch, so a hot partition is summarised map-side.
    """
    records = decode.decode_topic_records(topic(spark, base))
    lag = F.when(F.col("error").isNull(),
                 F.floor((F.unix_micros("timestamp") - F.unix_micros("sensor_timestamp")) / 1000))
    return (records.withColumn("_lag", lag).groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"),
                 F.count("_lag").alias("usable"),
                 F.percentile_approx("_lag", 0.5, 10_000).cast("long").alias("lag_p50_ms"),
                 F.max("_lag").cast("long").alias("lag_max_ms")))
