"""Publishing readings to the sensors topic as JSON records.

With ``transport="kafka"`` records go through Spark's Kafka sink (at least
once).  With ``transport="parquet"`` they are appended in Kafka's record
shape to a folder that ``sources.topic.read_topic`` reads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import iso_millis

VALUE_FIELDS = ["sensor_id", "sensor_name", "sensor_value", "sensor_timestamp", "message", "unit"]


def topic_records(readings: DataFrame, key: str | Column = "message", topic: str = "sensors") -> DataFrame:
    """Readings as ``(topic, key, value)`` records: the key bytes and a JSON value."""
    key_col = F.col(key) if isinstance(key, str) else key
    value = F.to_json(F.struct(*[
        iso_millis(F.col(c)).alias(c) if c == "sensor_timestamp" else F.col(c)
        for c in VALUE_FIELDS if c in readings.columns]))
    return readings.select(F.lit(topic).alias("topic"),
                           key_col.cast("string").cast("binary").alias("key"),
                           F.encode(value, "UTF-8").alias("value"),
                           *[c for c in ("seq",) if c in readings.columns])


def as_record_rows(records: DataFrame, partitions: int = 1, offset: str = "seq") -> DataFrame:
    """Records in Kafka's row shape for the Parquet transport.

    A keyed record goes to the partition of its key's hash, as the broker's
    keyed partitioner does; ``offset`` names an increasing arrival column that
    stands in for the offset, and the append time is the write time.
    """
    partition = F.when(F.col("key").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int")
    return records.select("topic", partition.alias("partition"), F.col(offset).cast("long").alias("offset"),
                          F.current_timestamp().alias("timestamp"), "key", "value")


def publish(records: DataFrame, location: str, transport: str = "parquet", partitions: int = 1) -> None:
    """Write topic records; ``location`` is a bootstrap server list or a folder."""
    if transport == "kafka":
        (records.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", location).save())
    else:
        as_record_rows(records, partitions).write.mode("append").parquet(location)
