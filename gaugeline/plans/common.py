"""Shared steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import path_exists, run_dir, use_utc
from ..sources.tables import read_table


def start(spark: SparkSession, job: str) -> str:
    """Prepare the session for a job and return its run folder."""
    use_utc(spark)
    return run_dir(spark, job)


def tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, base, n) for n in names]


def append_new(df: DataFrame, path: str, keys: list[str], partitions: list[str] | None = None) -> None:
    """Append the rows whose keys the folder does not hold yet, so that a rerun adds nothing.

    Only the key columns of the earlier rows are read.
    """
    if path_exists(df.sparkSession, path):
        df = df.join(df.sparkSession.read.schema(df.schema).parquet(path).select(*keys), keys, "left_anti").select(*df.columns)
    df.write.mode("append").partitionBy(*partitions or []).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, cutting its lineage.

    Used where one expensive result (such as the JSON decode) feeds several
    outputs, so the work is done once and a lost executor does not redo it.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
