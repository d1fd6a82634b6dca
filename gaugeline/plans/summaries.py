"""Mergeable summaries per sensor and 20 seconds, and the hourly and daily figures built from them.

A summary holds a count, a sum, the extremes and a KLL quantile sketch.  All of
these merge, so figures of longer periods come from stored summaries and equal
those from the readings themselves (quantiles within the sketch's rank error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import interval_start, utc_date, utc_hour
from ..operators import decode
from ..operators.documents import latest_per_key
from ..operators.routing import topic_routed
from ..session import path_exists
from ..settings import ROLLUP_WIDTH_SECONDS
from .common import start, tables

KEY = ["sensor_id", "window_start"]
SUMMARY = "sensor_id long, window_start timestamp, n long, total double, least double, greatest double, sketch binary"
SKETCH_SIZE = 800  # a rank error of about 0.5 % of the readings
QUANTILES = {"p50": 0.5, "p95": 0.95}


def merged(summaries: DataFrame, *keys) -> DataFrame:
    """One summary per key from any number of them."""
    return summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("least").alias("least"),
                                        F.max("greatest").alias("greatest"), F.kll_merge_agg_double("sketch").alias("sketch"))


class WindowSummaries:
    """The current summary of every sensor and window, under ``path``, partitioned by UTC day and batch.

    A batch writes the windows it touches anew, merged with what earlier
    batches stored of them.  The last batch of a window counts, and a replayed
    batch writes the same again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Merge readings (sensor_id, sensor_value, sensor_timestamp) into the stored summaries."""
        value = F.col("sensor_value")
        fresh = readings.groupBy("sensor_id", interval_start(F.col("sensor_timestamp"), ROLLUP_WIDTH_SECONDS).alias("window_start")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"), F.min(value).alias("least"), F.max(value).alias("greatest"),
            F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))
        fresh.persist()
        try:
            days = [r[0] for r in fresh.select(utc_date(F.col("window_start"))).distinct().collect()]
            stored = self.current(days, before=batch_id).join(fresh.select(*KEY), KEY, "left_semi")
            (merged(fresh.unionByName(stored), *KEY)
             .withColumns({"day": utc_date(F.col("window_start")), "batch_id": F.lit(int(batch_id)).cast("long")})
             .hint("rebalance", "day").write.mode("append").partitionBy("day", "batch_id").parquet(self.path))
        finally:
            fresh.unpersist()

    def current(self, days: list | None = None, before: int | None = None) -> DataFrame:
        """Stored summaries, one per sensor and window; ``days`` limits the partitions read."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], SUMMARY)
        rows = self.spark.read.schema(f"{SUMMARY}, day date, batch_id long").parquet(self.path)
        if days is not None:
            rows = rows.where(F.col("day").isin(days))
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        return latest_per_key(rows, ["day", *KEY], ["batch_id"]).drop("day", "batch_id")

    def figures(self) -> DataFrame:
        """Count, mean, extremes and quantiles per sensor and UTC hour and day, from stored summaries alone."""
        hours = merged(self.current(), "sensor_id", utc_hour(F.col("window_start")).alias("period_start"))
        days = merged(hours, "sensor_id", interval_start(F.col("period_start"), 86_400).alias("period_start"))
        both = hours.withColumn("grain", F.lit("hour")).unionByName(days.withColumn("grain", F.lit("day")))
        return both.select("sensor_id", "grain", "period_start", F.col("n").alias("sample_count"), (F.col("total") / F.col("n")).alias("mean_value"),
                           F.col("least").alias("min_value"), F.col("greatest").alias("max_value"),
                           *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def merged_rollups_job(spark: SparkSession, base: str, path: str | None = None, batch_id: int = 0) -> DataFrame:
    """Summarise topic-routed live readings, and report them per hour and day.

    ``path`` names lasting summaries; later readings are merged into them under
    a greater ``batch_id``.
    """
    run = start(spark, "summaries")
    (landing,) = tables(spark, base, "landing_event")
    summaries = WindowSummaries(spark, path or f"{run}/summaries")
    summaries.add(topic_routed(decode.canonical_readings(landing)), batch_id)
    return summaries.figures()
