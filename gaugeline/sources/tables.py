"""Read the telemetry tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..settings import FILES_PER_BATCH


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream, oldest file first."""
    return (spark.readStream.schema(schemas.TABLES[name])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
