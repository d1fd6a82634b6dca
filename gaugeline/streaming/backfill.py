"""Live rollups that continue a batch backfill as a stream.

The backfill and each micro-batch append their usable readings to a
readings table partitioned by day (a replayed batch appends copies, which
reads drop).  A micro-batch then recomputes only the
windows its readings touch, over all readings of those windows so far, and
writes them as a new batch of a window table keyed by (sensor_id,
window_start).  A window that straddles the switch from batch to stream
therefore holds all its readings, and the document of a window whose last
reading changed replaces the stale one instead of staying beside it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import utc_date
from ..operators import decode
from ..operators.documents import latest_per_key
from ..operators.rollup import window_rollup
from ..operators.routing import topic_routed
from ..session import path_exists
from ..settings import BACKFILL_PROCESSING_TIME, FILES_PER_BATCH, ROLLUP_WIDTH
from .common import drop_replays, each_batch, run, source, write_batch_partition

READING = "seq long, sensor_id long, sensor_name string, sensor_value double, sensor_timestamp timestamp"


class WindowRollupTable:
    """Window rollups keyed by (sensor_id, window_start); the latest batch wins."""

    def __init__(self, spark: SparkSession, root: str, width: str = ROLLUP_WIDTH,
                 now: datetime | None = BACKFILL_PROCESSING_TIME):
        self.spark = spark
        self.readings_path = f"{root}/readings"
        self.windows_path = f"{root}/windows"
        self.width = width
        self.now = now

    def _append_readings(self, readings: DataFrame, batch_id: int) -> None:
        (readings.select("seq", "sensor_id", "sensor_name", "sensor_value", "sensor_timestamp")
         .withColumn("day", utc_date(F.col("sensor_timestamp")))
         .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .hint("rebalance", "day")
         .write.mode("append").partitionBy("day", "batch_id").parquet(self.readings_path))

    def _all_readings(self) -> DataFrame:
        readings = self.spark.read.schema(f"{READING}, day date, batch_id long").parquet(self.readings_path)
        return drop_replays(readings, ["day", "seq"])  # with the day, a filter on it reaches the scan

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Add readings as batch ``batch_id`` and recompute the windows they touch."""
        self._append_readings(readings, batch_id)
        mine = self._all_readings().where(F.col("batch_id") == batch_id)
        touched = (mine.select("sensor_id", F.window("sensor_timestamp", self.width).alias("_w"), "day")
                   .distinct())
        days = [r["day"] for r in touched.select("day").distinct().collect()]
        history = self._all_readings().where(F.col("day").isin(days))
        affected = (history.withColumn("_w", F.window("sensor_timestamp", self.width))
                    .join(touched.drop("day"), ["sensor_id", "_w"], "left_semi").drop("_w"))
        rolled = window_rollup(affected, order="seq", width=self.width, now=self.now, keep_seq=True)
        write_batch_partition(rolled, self.windows_path, batch_id)

    def current(self) -> DataFrame:
        if not path_exists(self.spark, self.windows_path):
            return self.spark.createDataFrame([], "sensor_id long")
        windows = drop_replays(self.spark.read.parquet(self.windows_path), ["sensor_id", "window_start"])
        return latest_per_key(windows, ["sensor_id", "window_start"], ["batch_id"]).drop("batch_id", "seq")


def backfill(spark: SparkSession, landing: DataFrame, table: WindowRollupTable, batch_id: int = 0) -> None:
    """Roll up a batch of landed events into the window table."""
    table.apply(topic_routed(decode.canonical_readings(landing)), batch_id)


def continue_as_stream(spark: SparkSession, landing_dir: str, table: WindowRollupTable, checkpoint: str,
                       first_batch_id: int = 1, files_per_batch: int = FILES_PER_BATCH,
                       trigger: dict | None = None) -> StreamingQuery:
    """Roll up further landed events as a stream, each micro-batch after the backfill."""
    events = source(spark, landing_dir, "landing_event", files_per_batch)
    readings = topic_routed(decode.canonical_readings(events))

    def step(df: DataFrame, epoch: int) -> None:
        table.apply(df, first_batch_id + epoch)

    return run(readings.writeStream.foreachBatch(each_batch(step)), checkpoint, trigger)
