"""Jobs over readings of both paths brought into one time-series schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import parse_event_time, utc_date, utc_hour
from ..operators import decode
from ..operators.sequence import with_previous
from ..operators.joins import join_sensor_measurements, parsed_measurements
from .common import materialize, start, tables

UNIFIED_COLUMNS = ["source", "seq", "sensor_id", "sensor_name", "sensor_value", "sensor_timestamp"]


def unify(landing: DataFrame, sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Live canonical readings and registered measurements with parsable times; duplicates kept."""
    live = decode.canonical_readings(landing).select(
        F.lit("live").alias("source"), "seq", "sensor_id", "sensor_name", "sensor_value",
        "sensor_timestamp")
    table = parsed_measurements(join_sensor_measurements(sensors, measurements)).select(
        F.lit("table").alias("source"), "seq", "sensor_id", "sensor_name",
        F.col("value").alias("sensor_value"), "sensor_timestamp")
    return live.unionByName(table)


def unified(spark: SparkSession, base: str) -> DataFrame:
    landing, sensors, measurements = tables(spark, base, "landing_event", "sensor", "measurement")
    return unify(landing, sensors, measurements)


def unified_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings of the live feed and the relational table in one schema."""
    return unified(spark, base).select(*UNIFIED_COLUMNS)


def daily_sensor_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean of every sensor's readings per UTC day across both sources.

    The last reading is the greatest (source, seq), 'table' after 'live'.
    """
    r = unified(spark, base)
    return (r.groupBy("sensor_id", utc_date(F.col("sensor_timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("sample_count"), F.avg("sensor_value").alias("sensor_value"),
                 F.max_by(F.struct("sensor_name", "sensor_timestamp"), F.struct("source", "seq")).alias("_l"))
            .select("sensor_id", "day", "sample_count", "sensor_value",
                    F.col("_l.sensor_name").alias("last_name"),
                    F.col("_l.sensor_timestamp").alias("last_timestamp")))


def approx_value_quantiles(spark: SparkSession, base: str, accuracy: int = 1_000) -> DataFrame:
    """Median and 95th percentile per sensor and UTC day from a mergeable quantile sketch.

    The rank error is at most 1/``accuracy`` of the group size; each value
    returned is one of the group's readings.
    """
    r = unified(spark, base)
    q = F.percentile_approx("sensor_value", [0.5, 0.95], accuracy)
    return (r.groupBy("sensor_id", utc_date(F.col("sensor_timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("sample_count"), q.alias("_q"))
            .select("sensor_id", "day", "sample_count", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


def approx_active_sensors_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Readings and distinct reporting sensors per UTC hour.

    Distinct sensors are counted over (hour, sensor) pairs that collapse
    map-side before the shuffle, which is exact, within any error bound,
    and costs one row per sensor and hour.
    """
    r = unified(spark, base).select(utc_hour(F.col("sensor_timestamp")).alias("hour"), "sensor_id")
    pairs = r.groupBy("hour", "sensor_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("hour").agg(F.sum("_n").alias("readings"),
                                     F.count(F.lit(1)).alias("active_sensors"))


def approx_heavy_sensors(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Sensors that produce at least ``share`` of all readings: the hot keys.

    Counts per sensor are combined map-side and written once; the total is
    a scalar subquery over that small table, so the readings are decoded once.
    """
    run = start(spark, "heavy-sensors")
    r = unified(spark, base).select("sensor_id")
    counts = materialize(r.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings")), f"{run}/counts")
    total = counts.select(F.sum("readings")).scalar()
    return counts.where(F.col("readings") >= F.lit(share) * total)


def sensor_last_seen(spark: SparkSession, base: str) -> DataFrame:
    """First and last reading time, count and registration of every sensor that sent readings."""
    landing, sensors, measurements = tables(spark, base, "landing_event", "sensor", "measurement")
    live = decode.canonical_readings(landing).select("sensor_id", "sensor_timestamp")
    table = (measurements.select("sensor_id", parse_event_time(F.col("timestamp")).alias("sensor_timestamp"))
             .where(F.col("sensor_timestamp").isNotNull()))
    seen = (live.unionByName(table).groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("sensor_timestamp").alias("first_seen"),
                 F.max("sensor_timestamp").alias("last_seen")))
    reg = sensors.select(F.col("id").alias("sensor_id"), F.lit(True).alias("_reg"))
    return (seen.join(reg, "sensor_id", "left")
            .select("sensor_id", "readings", "first_seen", "last_seen",
                    F.coalesce(F.col("_reg"), F.lit(False)).alias("registered")))


def silent_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Registered sensors with no usable reading on either path."""
    landing, sensors, measurements = tables(spark, base, "landing_event", "sensor", "measurement")
    live = decode.canonical_readings(landing).select(F.col("sensor_id").alias("id"))
    table = (measurements.where(parse_event_time(F.col("timestamp")).isNotNull())
             .select(F.col("sensor_id").alias("id")))
    heard = live.unionByName(table).distinct()
    return sensors.join(heard, "id", "left_anti").select("id", "name")


def sensor_silences(spark: SparkSession, base: str, threshold_seconds: int = 600,
                    span_seconds: int = 3_600) -> DataFrame:
    """Stretches longer than ``threshold_seconds`` between consecutive readings of a sensor.

    Over unified readings of both paths, ordered by event time.  One row per
    silence: the reading before it (silent_from), the reading that ends it
    (silent_until) and the gap in whole seconds.  The predecessor of each
    reading is found per sensor and hour, so a hot sensor is split
    across tasks.
    """
    r = unified(spark, base).select("sensor_id", "sensor_timestamp",
                                    F.unix_micros("sensor_timestamp").alias("_t"))
    span = span_seconds * 1_000_000
    prev = with_previous(r, "sensor_id", "_t", ["sensor_timestamp", "_t"], span)
    gap = (F.col("_t") - F.col("_prev._t")) / 1_000_000
    return (prev.where(F.col("_prev").isNotNull() & (gap > threshold_seconds))
            .select("sensor_id", F.col("_prev.sensor_timestamp").alias("silent_from"),
                    F.col("sensor_timestamp").alias("silent_until"),
                    F.floor(gap).cast("long").alias("gap_seconds")))
