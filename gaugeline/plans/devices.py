"""Jobs of the device change subscription: enrich, format and detect changes of samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import LOCAL_MICROS, local_micros, utc_date
from ..operators import decode
from ..operators.changes import flag_changes, keep_changes
from ..operators.joins import enrich_with_names
from ..operators.sequence import with_latest, with_previous
from ..settings import TIME_SPAN_MICROS
from .common import materialize, start, tables

CHANGE_MESSAGE = "value change"
DAY_MICROS = 86_400_000_000


def enrich_samples(spark: SparkSession, base: str) -> DataFrame:
    """Every device sample with its registered sensor name; unknown devices keep null."""
    samples, sensors = tables(spark, base, "device_sample", "sensor")
    return enrich_with_names(samples, sensors).select("seq", "device_id", "sensor_name", "value",
                                                      "source_timestamp")


def format_sample_times(spark: SparkSession, base: str, zone: str = "Europe/Rome") -> DataFrame:
    """Device source times as local wall-clock text with microseconds and no offset."""
    (samples,) = tables(spark, base, "device_sample")
    return samples.select("seq", local_micros(F.col("source_timestamp"), zone).alias("local_time"))


def change_events(samples: DataFrame, sensors: DataFrame) -> DataFrame:
    """Value changes as flat change events with sensor metadata and UTC micro-second text."""
    changes = keep_changes(samples)
    return enrich_with_names(changes, sensors).select(
        "seq", F.col("device_id").alias("sensor_id"), "sensor_name",
        F.col("value").alias("sensor_value"),
        F.date_format("source_timestamp", LOCAL_MICROS).alias("sensor_timestamp"),
        F.lit(CHANGE_MESSAGE).alias("message"))


def envelopes(events: DataFrame) -> DataFrame:
    """Change events wrapped as JSON envelopes, the four sensor fields nested under ``sensor``."""
    body = F.to_json(F.struct(
        "message",
        F.struct("sensor_id", "sensor_name", "sensor_value", "sensor_timestamp").alias("sensor")))
    return events.select("seq", body.alias("value"))


def device_change_relay_job(spark: SparkSession, base: str, landing: str | None = None) -> DataFrame:
    """Device samples to change envelopes: keep changes, add metadata, format time, wrap.

    Envelopes are written as JSON lines to ``landing`` (default: the run
    folder), where the landing reader picks them up.
    """
    run = start(spark, "device-relay")
    samples, sensors = tables(spark, base, "device_sample", "sensor")
    events = change_events(samples, sensors)
    staged = f"{run}/changes"
    events.write.parquet(staged)
    written = spark.read.schema(events.schema).parquet(staged)
    envelopes(written).select("value").write.mode("append").text(landing or f"{run}/envelopes")
    return written


def daily_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Value changes and samples per device and UTC day of the source time."""
    (samples,) = tables(spark, base, "device_sample")
    flagged = flag_changes(samples)
    return (flagged.groupBy("device_id", utc_date(F.col("source_timestamp")).alias("day"))
            .agg(F.count_if("changed").alias("changes"), F.count(F.lit(1)).alias("samples"))
            .where(F.col("changes") > 0))


def time_weighted_device_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean value of each device and UTC day, weighted by how long each value held.

    A value holds from its source time to the device's next sample and counts
    in every day it spans; time under a null or non-finite value is not
    measured.  Of samples with the same source time the last to arrive counts.
    """
    (samples,) = tables(spark, base, "device_sample")
    steps = (samples.where(F.col("source_timestamp").isNotNull())
             .groupBy("device_id", F.unix_micros("source_timestamp").alias("until"))
             .agg(F.max_by("value", "seq").alias("value")))
    held = (with_previous(steps, "device_id", "until", ["until", "value"], TIME_SPAN_MICROS)
            .select("device_id", "until", F.col("_prev.until").alias("since"), F.col("_prev.value").alias("value"))
            .where(F.abs("value") < float("inf")))
    first_day = F.col("since") - F.pmod("since", F.lit(DAY_MICROS))
    days = held.withColumn("day", F.explode(F.sequence(first_day, F.col("until") - 1, F.lit(DAY_MICROS))))
    micros = F.least("until", F.col("day") + DAY_MICROS) - F.greatest("since", "day")
    return (days.withColumn("micros", micros)
            .groupBy("device_id", utc_date(F.timestamp_micros("day")).alias("day"))
            .agg((F.sum("micros") / 1_000_000).alias("measured_seconds"),
                 (F.sum(F.col("value") * F.col("micros")) / F.sum("micros")).alias("mean_value")))


def live_readings_vs_device(spark: SparkSession, base: str) -> DataFrame:
    """Every live reading beside the device value in force at its time, to check what the relay forwarded.

    Source times are compared in milliseconds, as readings carry them.  The
    sample columns are null for a reading before the device's first sample.
    """
    run = start(spark, "readings-vs-device")
    landing, samples = tables(spark, base, "landing_event", "device_sample")
    readings = materialize(decode.canonical_readings(landing)
                           .select("seq", "sensor_id", "sensor_timestamp", "sensor_value"), f"{run}/readings")
    history = samples.where(F.col("source_timestamp").isNotNull()).select(
        F.col("device_id").alias("sensor_id"), F.unix_millis("source_timestamp").alias("_millis"),
        F.struct("source_timestamp", "seq", "value").alias("entry"))
    found = with_latest(readings.withColumn("_millis", F.unix_millis("sensor_timestamp")), history,
                        "sensor_id", "_millis", TIME_SPAN_MICROS // 1000)
    return found.select("seq", "sensor_id", "sensor_timestamp", "sensor_value", F.col("_latest.seq").alias("sample_seq"),
                        F.col("_latest.source_timestamp").alias("sample_timestamp"), F.col("_latest.value").alias("device_value"))
