"""Polls that notice edited and late rows, by comparing digests of id ranges.

A poll above a high-water mark misses rows that were edited since, or committed
late under a smaller id.  So every poll keeps, for each range of ids, the number
of rows and a sum over their hashes.  The next one reads only ranges whose
digest has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import list_names
from ..settings import DIGEST_RANGE_IDS
from ..sinks.store import DocumentStore
from .table import ingest

DIGEST = "id_range long, row_count long, hash_sum long, hash_mix long"
CHANGE_COLUMNS = ["doc_id", "change", "sensor_id", "sensor_name", "sensor_value", "sensor_timestamp", "seq"]


def id_range(width: int):
    return F.floor(F.col("id") / width)


def range_digests(measurements: DataFrame, width: int = DIGEST_RANGE_IDS) -> DataFrame:
    """Row count and two sums over row hashes for every range of ``width`` ids."""
    h = F.xxhash64("id", "sensor_id", "value", "timestamp")
    return measurements.groupBy(id_range(width).alias("id_range")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))).alias("hash_sum"), F.bit_xor(h).alias("hash_mix"))


def changed_ranges(before: DataFrame, now: DataFrame) -> DataFrame:
    """Ranges that are new or whose digest differs."""
    return now.join(before, now.columns, "left_anti").select("id_range")


class DigestLog:
    """The digests of every poll under ``path``, one folder each; the last complete one counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def polls(self) -> list[int]:
        done = [n for n in list_names(self.spark, self.path) if "_SUCCESS" in list_names(self.spark, f"{self.path}/{n}")]
        return sorted(int(n.removeprefix("poll-")) for n in done)

    def latest(self) -> DataFrame:
        polls = self.polls()
        return self.spark.read.schema(DIGEST).parquet(f"{self.path}/poll-{polls[-1]}") if polls else self.spark.createDataFrame([], DIGEST)


def poll_changed_ranges(sensors: DataFrame, measurements: DataFrame, store: DocumentStore, log: DigestLog, run: str) -> DataFrame:
    """Write the documents of new and edited measurements to the store, and return them.

    ``change`` is 'new' if the store lacked the document, else 'changed'.  A
    measurement whose document belongs to one with a greater id changes
    nothing.  Edits may concern the value; a measurement whose time or sensor
    changes gets a document under its new id and leaves the old one.  The new
    digests are kept once the documents are written, so a poll that stops half
    way is repeated, and a poll of an unchanged source writes nothing.
    """
    spark = measurements.sparkSession
    now_path = f"{run}/digests"
    range_digests(measurements).write.parquet(now_path)
    now = spark.read.schema(DIGEST).parquet(now_path)
    ranges = changed_ranges(log.latest(), now)
    bounds = ranges.agg(F.min("id_range").alias("lo"), F.max("id_range").alias("hi")).first()
    lo, hi = (0, -1) if bounds["lo"] is None else (bounds["lo"], bounds["hi"])
    rows = (measurements.where((F.col("id") >= lo * DIGEST_RANGE_IDS) & (F.col("id") < (hi + 1) * DIGEST_RANGE_IDS))
            .withColumn("id_range", id_range(DIGEST_RANGE_IDS)).join(ranges, "id_range", "left_semi").drop("id_range"))
    held = store.current().select("doc_id", F.col("seq").alias("_seq"), F.col("sensor_value").alias("_value"), F.lit(True).alias("_held"))
    differs = (F.col("seq") > F.col("_seq")) | ((F.col("seq") == F.col("_seq")) & ~F.col("sensor_value").eqNullSafe(F.col("_value")))
    changed = (ingest(sensors, rows).join(held, "doc_id", "left").where(F.col("_held").isNull() | differs)
               .withColumn("change", F.when(F.col("_held").isNull(), "new").otherwise("changed")).select(*CHANGE_COLUMNS))
    changed.write.parquet(f"{run}/changed")
    changed = spark.read.schema(changed.schema).parquet(f"{run}/changed")
    if not changed.isEmpty():
        store.write_batch(changed.drop("change"), None, "raw")
    now.write.parquet(f"{log.path}/poll-{max(log.polls(), default=-1) + 1}")
    return changed
