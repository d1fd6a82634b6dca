"""Learn from the feed which fields envelopes carry, and keep new ones as typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import decode
from ..settings import REMOVED_FIELDS
from .common import materialize, start, tables

KNOWN = {*REMOVED_FIELDS, "sensor_id", "message", "unit"}
KINDS = ["ARRAY", "BOOLEAN", "DOUBLE", "OBJECT", "STRING"]
FIELDS = T.MapType(T.StringType(), T.VariantType())


def field_values(landing: DataFrame) -> DataFrame:
    """``(in_sensor, field, kind)`` for every field of every payload that is one JSON object; each payload is parsed once."""
    sensor = F.try_element_at("fields", F.lit("sensor"))
    inner = F.when(F.schema_of_variant(sensor).startswith("OBJECT"), F.variant_get(sensor, "$", "map<string,variant>"))
    objects = F.array(F.struct(F.lit(False).alias("in_sensor"), F.col("fields").alias("fields")),
                      F.struct(F.lit(True).alias("in_sensor"), inner.alias("fields")))
    return (decode.decode_fields(landing, FIELDS).select(F.inline(objects))
            .select("in_sensor", F.explode("fields").alias("field", "value"))
            .select("in_sensor", "field", F.schema_of_variant("value").alias("kind")))


def learned_fields(landing: DataFrame) -> DataFrame:
    """One row per field: ``in_sensor, field, type, conflict, filled, nulls``.

    A field whose values are of several kinds is in conflict and becomes a
    STRING.  Numbers are BIGINT if all are written as 64-bit integers.  Kinds are
    aggregated as numbers, since Spark sorts all its input to aggregate texts.
    """
    kind = F.col("kind")
    null = F.coalesce(kind == "VOID", F.lit(True))
    number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    basic = F.when(number, "DOUBLE").when(kind.startswith("ARRAY"), "ARRAY").when(kind.startswith("OBJECT"), "OBJECT").otherwise(kind)
    kinds = F.array(*map(F.lit, KINDS))
    found = field_values(landing).select("in_sensor", "field", null.alias("null"), F.when(~null, F.array_position(kinds, basic)).alias("basic"),
                                         (kind == "BIGINT").alias("whole"))
    grouped = found.groupBy("in_sensor", "field").agg(
        F.count_if(~F.col("null")).alias("filled"), F.count_if("null").alias("nulls"), F.min("basic").alias("low"), F.max("basic").alias("high"),
        F.min(F.when(~F.col("null"), F.col("whole"))).alias("whole"))
    conflict = F.coalesce(F.col("low") != F.col("high"), F.lit(False))
    learned = F.when(conflict, "STRING").when(F.col("whole"), "BIGINT").otherwise(F.get(kinds, F.col("low") - 1))
    return grouped.select("in_sensor", "field", learned.alias("type"), conflict.alias("conflict"), "filled", "nulls")


def typed_readings(landing: DataFrame, fields: DataFrame) -> DataFrame:
    """Canonical readings with a column ``field_<name>`` for each top-level field that normalisation neither knows nor removes.

    Arrays, objects and fields in conflict are kept as JSON text.  Feeds carry
    few field names; more than 1,000 new ones raise an error, since they cannot
    be columns.
    """
    new = fields.where(~F.col("in_sensor") & ~F.col("field").isin(*KNOWN)).select("field", "type").orderBy("field").limit(1001).collect()
    if len(new) > 1000:
        raise ValueError("more than 1,000 unknown field names: the feed uses data as names")
    texts = decode.decode_envelopes(landing, with_extras=True).where("error is null")
    columns = [F.try_element_at("_map", F.lit(r.field)) for r in new]
    types = {"BIGINT": "bigint", "DOUBLE": "double", "BOOLEAN": "boolean"}
    return texts.select("seq", "received_at", *decode.READING_COLUMNS, "message", "unit", "route",
                        *[c.try_cast(types.get(r.type, "string")).alias(f"field_{r.field}") for c, r in zip(columns, new, strict=True)])


def envelope_schema_job(spark: SparkSession, base: str, table_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Report every field of the feed with its type, and write the readings with new fields as typed columns.

    Fields with conflicting types are also written to a report of their own.
    """
    run = start(spark, "envelope-schema")
    (landing,) = tables(spark, base, "landing_event")
    fields = materialize(learned_fields(landing), f"{run}/fields")
    typed_readings(landing, fields).write.parquet(table_path or f"{run}/readings")
    fields.where("conflict").coalesce(1).write.json(report_path or f"{run}/conflicts")
    return fields
