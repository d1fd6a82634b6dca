"""Streams of the topic consumer: event-time windows and processing-time batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import decode
from ..operators.documents import latest_per_key
from ..operators.rollup import batch_mean, processing_time, window_rollup
from ..settings import FILES_PER_BATCH, ROLLUP_WIDTH, STREAM_WATERMARK
from ..sinks.store import DocumentStore
from ..sources.topic import read_topic
from .common import each_batch, run, write_batch_partition

def topic_order():
    """Order of records in the topic: append time, then partition, then offset."""
    return F.struct("timestamp", "partition", "offset")


def _store_docs(df: DataFrame) -> DataFrame:
    """Documents of emitted means.  The id holds the time, so of those that share one the greatest sensor id wins."""
    docs = df.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("sensor_id").cast("string").alias("sensor_id"), "sensor_name",
        F.col("sensor_value").cast("float").alias("sensor_value"), "sensor_timestamp",
        "sensor_processing_timestamp", F.col("sensor_id").alias("seq"))
    return latest_per_key(docs, ["doc_id"], ["seq"])


def topic_event_time_stream(spark: SparkSession, topic_dir: str, windows_path: str, store_root: str,
                            checkpoint: str, watermark: str = STREAM_WATERMARK,
                            width: str = ROLLUP_WIDTH, files_per_batch: int = FILES_PER_BATCH,
                            transport: str = "parquet", trigger: dict | None = None) -> StreamingQuery:
    """Per-sensor event-time window means of the topic, appending closed windows to the store.

    ``topic_dir`` is a folder for the Parquet transport or a broker list for Kafka.
    """
    records = read_topic(spark, topic_dir, transport=transport, streaming=True, files_per_batch=files_per_batch)
    usable = decode.usable_topic_records(records).withWatermark("sensor_timestamp", watermark)
    rollups = window_rollup(usable, order=topic_order(), width=width, now=None)
    store = DocumentStore(spark, store_root)

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch_partition(df, windows_path, batch_id)
        store.write_batch(_store_docs(df), None, "rollup", replay_key=f"{checkpoint}#{batch_id}")

    return run(rollups.writeStream.outputMode("append").foreachBatch(each_batch(write)), checkpoint, trigger)


def topic_microbatch_stream(spark: SparkSession, topic_dir: str, batches_path: str, store_root: str,
                            checkpoint: str, trigger: dict | None = None,
                            files_per_batch: int = FILES_PER_BATCH, now: datetime | None = None,
                            transport: str = "parquet") -> StreamingQuery:
    """One mean document per sensor for whatever arrived in each processing-time trigger.

    No state crosses micro-batches, as in the legacy consumer; the mean
    is keyed by sensor and the last record is the greatest topic order.
    """
    records = read_topic(spark, topic_dir, transport=transport, streaming=True, files_per_batch=files_per_batch)
    usable = decode.usable_topic_records(records)
    store = DocumentStore(spark, store_root)

    def write(df: DataFrame, batch_id: int) -> None:
        means = batch_mean(df, ["sensor_id"], order=topic_order()).select(
            "sensor_id", "sample_count", "sensor_value", "sensor_name", "sensor_timestamp", "doc_id",
            processing_time(now).alias("sensor_processing_timestamp"))
        write_batch_partition(means, batches_path, batch_id)
        store.write_batch(_store_docs(means), None, "rollup", replay_key=f"{checkpoint}#{batch_id}")

    return run(usable.writeStream.foreachBatch(each_batch(write)), checkpoint, trigger)
