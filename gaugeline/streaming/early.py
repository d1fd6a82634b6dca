"""Measurements that may arrive before their sensor is registered.

One stream reads landed events, which register sensors, and measurements, which
wait for theirs.  What a micro-batch leaves undecided is a table of its own
that the next one starts from, so nothing is kept in memory, a hot sensor is
spread like any other data, and a replayed batch decides as it did before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import parse_event_time
from ..operators import decode
from ..session import path_exists
from ..settings import FILES_PER_BATCH, SENSOR_WAIT
from .common import drop_replays, each_batch, run, source, write_batch_partition

MEASURED = "id long, sensor_id long, value double, sensor_timestamp timestamp"
REGISTERED = "sensor_id long, registered_at timestamp"


class EarlyMeasurements:
    """The tables of one such stream under ``root``, each partitioned by micro-batch."""

    def __init__(self, spark: SparkSession, root: str, wait: str = SENSOR_WAIT):
        self.spark = spark
        self.root = root
        self.deadline = F.col("sensor_timestamp") + F.expr(f"interval {wait}")

    def _table(self, name: str, schema: str, key: str) -> DataFrame:
        path = f"{self.root}/{name}"
        schema = f"{schema}, batch_id long"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return drop_replays(self.spark.read.schema(schema).parquet(path), [key])

    def measurements(self) -> DataFrame:
        """Accepted measurements."""
        return self._table("measurements", MEASURED, "id").drop("batch_id")

    def quarantine(self) -> DataFrame:
        """Rejected measurements with their reason, 'bad_time' or 'orphan'."""
        return self._table("quarantine", f"{MEASURED}, reason string", "id").drop("batch_id")

    def waiting(self, batch_id: int) -> DataFrame:
        """Measurements that were still waiting after a batch."""
        return self._table("waiting", MEASURED, "id").where(F.col("batch_id") == batch_id).drop("batch_id")

    def decide(self, measured: DataFrame, registered: DataFrame, batch_id: int, ends: bool = False) -> None:
        """Register sensors, then accept, reject or keep waiting the new measurements and those of the last batch.

        A wait is over once a reading arrived after its end, for arrival times
        only rise, or when the input ``ends``.
        """
        seen = self._table("registered", REGISTERED, "sensor_id").where(F.col("batch_id") < batch_id)
        known = seen.where("sensor_id is not null").groupBy("sensor_id").agg(F.min("registered_at").alias("registered_at"))
        first = registered.groupBy("sensor_id").agg(F.min("registered_at").alias("first_at"))
        fresh = (first.join(known, "sensor_id", "left").where(F.col("registered_at").isNull() | (F.col("first_at") < F.col("registered_at")))
                 .select("sensor_id", F.col("first_at").alias("registered_at")))
        # the row without a sensor holds the latest arrival so far
        latest = (seen.where((F.col("batch_id") == batch_id - 1) & F.col("sensor_id").isNull()).select("registered_at")
                  .unionByName(registered.select("registered_at")).agg(F.max("registered_at").alias("registered_at")))
        write_batch_partition(fresh.unionByName(latest.withColumn("sensor_id", F.lit(None).cast("long"))), f"{self.root}/registered", batch_id)
        now = self._table("registered", REGISTERED, "sensor_id").where(F.col("batch_id") <= batch_id)
        clock = now.where((F.col("batch_id") == batch_id) & F.col("sensor_id").isNull()).first()["registered_at"]
        registry = now.where("sensor_id is not null").groupBy("sensor_id").agg(F.min("registered_at").alias("registered_at"))
        over = F.lit(True) if ends else F.coalesce(self.deadline < F.lit(clock).cast("timestamp"), F.lit(False))
        outcome = (F.when(F.col("sensor_timestamp").isNull(), F.lit("bad_time"))
                   .when(F.col("registered_at") <= self.deadline, F.lit("accepted"))
                   .when(over, F.lit("orphan")).otherwise(F.lit("waiting")))
        decided = (measured.unionByName(self.waiting(batch_id - 1)).join(registry, "sensor_id", "left")
                   .withColumn("reason", outcome).select("id", "sensor_id", "value", "sensor_timestamp", "reason"))
        decided.persist()
        try:
            write_batch_partition(decided.where("reason = 'accepted'").drop("reason"), f"{self.root}/measurements", batch_id)
            write_batch_partition(decided.where("reason in ('bad_time', 'orphan')"), f"{self.root}/quarantine", batch_id)
            write_batch_partition(decided.where("reason = 'waiting'").drop("reason"), f"{self.root}/waiting", batch_id)
        finally:
            decided.unpersist()

    def end(self) -> None:
        """End every wait: call this once the input has ended for good and the stream has stopped."""
        last = self._table("registered", REGISTERED, "sensor_id").agg(F.max("batch_id")).first()[0]
        if last is not None:
            self.decide(self.spark.createDataFrame([], MEASURED), self.spark.createDataFrame([], REGISTERED), last + 1, ends=True)


def early_measurements_stream(spark: SparkSession, landing_dir: str, measurements_dir: str, root: str, checkpoint: str,
                              wait: str = SENSOR_WAIT, files_per_batch: int = FILES_PER_BATCH,
                              trigger: dict | None = None) -> StreamingQuery:
    """Load measurements whose sensor may be registered only later, by its first landed reading.

    A measurement is accepted if its sensor is registered by ``wait`` after
    the measurement's own time, and else is an orphan.
    """
    tables = EarlyMeasurements(spark, root, wait)
    landing = decode.canonical_readings(source(spark, landing_dir, "landing_event", files_per_batch))
    registrations = landing.select("sensor_id", F.col("received_at").alias("registered_at"))
    measured = source(spark, measurements_dir, "measurement", files_per_batch).select(
        "id", "sensor_id", "value", parse_event_time(F.col("timestamp")).alias("sensor_timestamp"))
    both = measured.unionByName(registrations, allowMissingColumns=True)

    def step(df: DataFrame, epoch: int) -> None:
        tables.decide(df.where("id is not null").drop("registered_at"), df.where("id is null").select("sensor_id", "registered_at"), epoch)

    return run(both.writeStream.foreachBatch(each_batch(step)), checkpoint, trigger)
