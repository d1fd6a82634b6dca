"""Relational source: the registry joined to its measurements, read over JDBC.

The statement joins ``sensor`` to ``measurement`` and binds one sensor id;
the database applies the id filter, and Spark reads the result in parallel
ranges of measurement id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

JOIN_STATEMENT = (
    "SELECT s.id AS sensor_id, s.name AS name, m.id AS seq, m.value AS value, "
    'm."timestamp" AS "timestamp" '
    "FROM sensor s JOIN measurement m ON s.id = m.sensor_id WHERE s.id = {sensor_id}"
)


def id_bounds(spark: SparkSession, url: str, properties: dict | None = None) -> tuple[int, int]:
    """Smallest and greatest measurement id, read as one row from the database."""
    row = spark.read.jdbc(url, "(SELECT MIN(id) AS lo, MAX(id) AS hi FROM measurement) b",
                          properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def jdbc_scan(spark: SparkSession, url: str, sensor_id: int, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Rows of the join statement for ``sensor_id``, read in ``partitions`` id ranges."""
    if not isinstance(sensor_id, int):
        raise TypeError("sensor_id must be an integer")
    lo, hi = id_bounds(spark, url, properties)
    query = f"({JOIN_STATEMENT.format(sensor_id=sensor_id)}) q"
    return spark.read.jdbc(url, query, column="seq", lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, partitions), properties=properties or {})
