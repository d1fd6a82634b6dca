"""Insert-if-absent registration of sensors seen in readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_names(readings: DataFrame) -> DataFrame:
    """Per sensor id, the name of its earliest reading (by seq) with a non-null name.

    Aggregated per id before any join, so a hot sensor collapses map-side.
    """
    first = F.min(F.when(F.col("sensor_name").isNotNull(),
                         F.struct(F.col("seq"), F.col("sensor_name"))))
    return (readings.groupBy("sensor_id").agg(first.alias("_f"))
            .select(F.col("sensor_id").alias("id"), F.col("_f.sensor_name").alias("name")))


def new_registrations(registry: DataFrame, readings: DataFrame) -> DataFrame:
    """Rows to add: sensors of ``readings`` that ``registry`` lacks, with their first name."""
    return first_names(readings).join(registry.select("id"), "id", "left_anti")
