"""Documents of the keyed store: building, resolving, narrowing, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.floats import float32_overflow, to_float32
from ..functions.ids import raw_doc_id, rollup_doc_id
from ..functions.times import iso_millis

RAW_COLUMNS = ["doc_id", "sensor_id", "sensor_name", "sensor_value", "sensor_timestamp", "seq"]


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the row with the greatest ``order`` per key.

    ``row_number() = 1`` lets Spark insert a partial top-1 per key before the
    shuffle (WindowGroupLimit), so repeated writes are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() if isinstance(c, str) else c for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def resolve_current(writes: DataFrame, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """The current document of every id: greatest batch_id, then greatest seq.

    Rows equal in doc_id, batch_id and seq are copies of one write, so any of
    them may win.  ``partition_cols`` are store partition columns that are a
    function of the id (the id embeds its time, hence its date); keying the
    window by them too lets filters on them reach the scan.
    """
    return latest_per_key(writes, [*partition_cols, "doc_id"], ["batch_id", "seq"])


def raw_documents(joined: DataFrame) -> DataFrame:
    """Candidate raw documents from joined measurements; one per row.

    ``joined`` has sensor_id, sensor_name, value, sensor_timestamp and seq.
    """
    return joined.select(
        raw_doc_id(F.col("sensor_name"), F.col("sensor_timestamp")).alias("doc_id"),
        F.col("sensor_id").cast("string").alias("sensor_id"),
        "sensor_name",
        to_float32(F.col("value")).alias("sensor_value"),
        "sensor_timestamp",
        "seq",
    )


def collapse_shared_ids(docs: DataFrame) -> DataFrame:
    """Candidates that share a doc_id collapse to the one with the greatest seq."""
    return latest_per_key(docs, ["doc_id"], ["seq"])


def renamed(current: DataFrame, sensors: DataFrame) -> DataFrame:
    """Where each current document stands once it carries its sensor's registered name.

    A document ``moved`` if its sensor is registered under another name; ids
    hold the name, so it gets a new one, and ``previous_doc_id`` keeps the old.
    Several documents may then claim one id.  ``stays`` marks the one of the
    greatest (batch_id, seq, previous_doc_id), which keeps it.
    """
    names = sensors.select(F.col("id").cast("string").alias("_sid"), F.col("name").alias("_name"))
    known = current.join(names, current["sensor_id"] == names["_sid"], "left").drop("_sid")
    new_id = F.when(F.col("writer") == "raw", raw_doc_id(F.col("_name"), F.col("sensor_timestamp"))).otherwise(
        rollup_doc_id(F.col("_name"), F.col("sensor_timestamp")))
    moves = new_id.isNotNull() & ~F.col("_name").eqNullSafe(F.col("sensor_name"))
    placed = known.withColumn("moved", moves).withColumns({
        "previous_doc_id": F.col("doc_id"), "doc_id": F.when(F.col("moved"), new_id).otherwise(F.col("doc_id")),
        "sensor_name": F.when(F.col("moved"), F.col("_name")).otherwise(F.col("sensor_name"))}).drop("_name")
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("batch_id"), F.desc("seq"), F.desc("previous_doc_id")))
    return placed.withColumn("stays", rank == 1)


def conform(readings: DataFrame) -> DataFrame:
    """Cast canonical readings to the store's field types and flag float overflow."""
    return readings.select(
        "seq",
        F.col("sensor_id").cast("string").alias("sensor_id"),
        "sensor_name",
        to_float32(F.col("sensor_value")).alias("sensor_value"),
        float32_overflow(F.col("sensor_value")).alias("value_overflow"),
        "sensor_timestamp",
    )


def encode_documents(docs: DataFrame) -> DataFrame:
    """Each document as ``(doc_id, JSON body)`` for loading into an external index.

    Non-finite values become JSON null; times are UTC text with milliseconds.
    """
    value = F.col("sensor_value")
    finite_value = F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf")).cast("float")), value)
    body = F.to_json(F.struct(
        "doc_id", "sensor_id", "sensor_name",
        finite_value.alias("sensor_value"),
        iso_millis(F.col("sensor_timestamp")).alias("sensor_timestamp"),
        iso_millis(F.col("sensor_processing_timestamp")).alias("sensor_processing_timestamp"),
        "writer", "batch_id", "seq",
    ), {"ignoreNullFields": "false"})
    return docs.select("doc_id", body.alias("body"))
