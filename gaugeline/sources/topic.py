"""The sensors topic as a source.

With ``transport="kafka"`` the topic is read through Spark's Kafka source;
with ``transport="parquet"`` a folder of Parquet files in Kafka's record shape
stands in for it (topic, partition, offset, timestamp, key, value), which is
how the topic is archived and how it is tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..settings import FILES_PER_BATCH


def read_topic(spark: SparkSession, location: str, topic: str = "sensors",
               transport: str = "parquet", streaming: bool = False,
               starting_offsets: str = "earliest", files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read topic records from the earliest (or latest) available offset."""
    if transport == "kafka":
        reader = spark.readStream if streaming else spark.read
        df = (reader.format("kafka").option("kafka.bootstrap.servers", location)
              .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
        return df.select("topic", "partition", "offset", "timestamp", "key", "value")
    if streaming:
        return (spark.readStream.schema(schemas.TOPIC_RECORD)
                .option("maxFilesPerTrigger", files_per_batch).parquet(location))
    return spark.read.schema(schemas.TOPIC_RECORD).parquet(location)
