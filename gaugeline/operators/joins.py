"""Joins of readings to the sensor registry.

The registry grows with the data, so no side is forced to broadcast:
adaptive execution turns a join into a broadcast join at run time when the
registry side is measured small, and splits skewed partitions of hot
sensors otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import parse_event_time


def join_sensor_measurements(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Inner one-to-many join; the measurement id becomes ``seq``."""
    s = sensors.select(F.col("id").alias("_sid"), F.col("name").alias("sensor_name"))
    return (measurements.join(s, measurements["sensor_id"] == s["_sid"], "inner")
            .select(F.col("id").alias("seq"), "sensor_id", "sensor_name", "value", "timestamp"))


def parsed_measurements(joined: DataFrame) -> DataFrame:
    """Joined measurements with a parsable time, as ``sensor_timestamp``."""
    return (joined.withColumn("sensor_timestamp", parse_event_time(F.col("timestamp")))
            .where(F.col("sensor_timestamp").isNotNull()))


def enrich_with_names(samples: DataFrame, sensors: DataFrame, key: str = "device_id") -> DataFrame:
    """Attach ``sensor_name``; samples of unknown devices keep a null name."""
    s = sensors.select(F.col("id").alias("_sid"), F.col("name").alias("sensor_name"))
    return samples.join(s, samples[key] == s["_sid"], "left").drop("_sid")


def split_references(measurements: DataFrame, sensors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Measurements whose sensor is registered, and the orphans."""
    ids = sensors.select(F.col("id").alias("sensor_id"))
    return (measurements.join(ids, "sensor_id", "left_semi"),
            measurements.join(ids, "sensor_id", "left_anti"))
