"""Readings far outside what their sensor showed in the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.floats import finite
from ..functions.times import utc_date
from .common import materialize, start
from .unified import unified

OUTLIER_COLUMNS = ["source", "seq", "sensor_id", "sensor_timestamp", "sensor_value", "q1", "q3"]


def baseline_quartiles(readings: DataFrame, days: int, least: int) -> DataFrame:
    """``(sensor_id, day, q1, q3)``: exact quartiles of the ``days`` days before each day on which a sensor has readings.

    ``readings`` has the columns sensor_id, day and value.  Days with fewer
    than ``least`` earlier readings are left out.  The quartiles are found in
    two steps: counts per whole number tell between which whole numbers each
    lies, and only values from there are put in order.  So few values are
    copied to the days that they count for, and no task orders all values of
    a busy sensor.
    """
    spans = readings.withColumn("span", F.floor("value"))
    following = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days)))
    counts = (spans.groupBy("sensor_id", "day", "span").agg(F.count("*").alias("n"))
              .select("sensor_id", following.alias("day"), "span", "n")
              .groupBy("sensor_id", "day", "span").agg(F.sum("n").alias("n"))
              .join(readings.select("sensor_id", "day").distinct(), ["sensor_id", "day"], "left_semi"))
    every = Window.partitionBy("sensor_id", "day")
    earlier = every.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    quarter = F.explode(F.array(F.lit(1), F.lit(3))).alias("quarter")
    position = F.expr("(quarter * total + 3) div 4")
    places = (counts.withColumns({"total": F.sum("n").over(every), "before": F.coalesce(F.sum("n").over(earlier), F.lit(0))})
              .where(F.col("total") >= least).select("*", quarter).withColumn("place", position - F.col("before"))
              .where("place between 1 and n").select("sensor_id", F.col("day").alias("judged"), "span", "quarter", "place"))
    preceding = F.explode(F.sequence(F.date_sub("judged", days), F.date_sub("judged", 1)))
    candidates = (spans.join(places.withColumn("day", preceding), ["sensor_id", "day", "span"])
                  .groupBy("sensor_id", "judged", "quarter", "place", "value").agg(F.count("*").alias("n")))
    up_to = Window.partitionBy("sensor_id", "judged", "quarter").orderBy("value")
    found = candidates.withColumn("reached", F.sum("n").over(up_to)).where("reached >= place")
    return (found.groupBy("sensor_id", F.col("judged").alias("day"))
            .agg(F.min(F.when(F.col("quarter") == 1, F.col("value"))).alias("q1"),
                 F.min(F.when(F.col("quarter") == 3, F.col("value"))).alias("q3")))


def unusual_readings(spark: SparkSession, base: str, days: int = 7, least: int = 20, reach: float = 1.5) -> DataFrame:
    """Readings of both paths that lie far outside their sensor's week before, to catch faulty devices.

    A reading is unusual if it lies more than ``reach`` times the distance
    between the quartiles beyond either of them.  The quartiles are those of
    the sensor's readings on the ``days`` UTC days before the reading's own;
    with fewer than ``least`` of them it is not judged.  Values that are not
    finite are ignored.
    """
    run = start(spark, "unusual")
    readings = materialize(unified(spark, base).where(finite(F.col("sensor_value")))
                           .select("source", "seq", "sensor_id", "sensor_timestamp", "sensor_value",
                                   utc_date(F.col("sensor_timestamp")).alias("day")), f"{run}/readings")
    quartiles = baseline_quartiles(readings.select("sensor_id", "day", F.col("sensor_value").alias("value")), days, least)
    spread = F.lit(reach) * (F.col("q3") - F.col("q1"))
    return (readings.join(quartiles, ["sensor_id", "day"])
            .where((F.col("sensor_value") < F.col("q1") - spread) | (F.col("sensor_value") > F.col("q3") + spread))
            .select(*OUTLIER_COLUMNS))
