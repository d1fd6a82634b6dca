"""Routing of readings to the topic and the store by sensor id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import STORE_ROUTE, TOPIC_ROUTE


def route_of(sensor_id: Column) -> Column:
    """'topic' for ids with id mod 3 = 0, 'store' for 1, null (audit only) otherwise."""
    r = F.pmod(sensor_id, F.lit(3))
    return F.when(r == 0, F.lit(TOPIC_ROUTE)).when(r == 1, F.lit(STORE_ROUTE))


def topic_routed(readings: DataFrame, event_time: str | None = None) -> DataFrame:
    """Readings routed to the topic.

    With ``event_time`` set on a watermarked stream, the predicate also
    mentions the event-time column.  Catalyst pushes predicates that do not
    below the watermark, which would then track only topic readings instead
    of every reading the stream has seen.
    """
    on_topic = F.pmod(F.col("sensor_id"), F.lit(3)) == 0
    if event_time is not None:
        on_topic = F.when(F.col(event_time).isNotNull(), on_topic).otherwise(F.lit(False))
    return readings.where(on_topic)


def store_routed(readings: DataFrame, id_col: str = "sensor_id") -> DataFrame:
    return readings.where(F.pmod(F.col(id_col), F.lit(3)) == 1)


def filter_sensors(readings: DataFrame, sensor_ids, id_col: str = "sensor_id") -> DataFrame:
    """Readings of the given sensor ids; the predicate reaches the scan when ``id_col`` is a column."""
    return readings.where(F.col(id_col).isin(list(sensor_ids)))


def route_readings(readings: DataFrame, routes: dict[str, Column]) -> DataFrame:
    """One row per reading and matching route; routes may overlap.

    ``routes`` maps a route name to its condition.  A reading that matches
    no route keeps one row with a null ``route`` (it goes to the audit table
    only).
    """
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in routes.items()]))
    return readings.withColumn("route", F.explode_outer(names))


def default_routes() -> dict[str, Column]:
    """The standing rule: id mod 3 = 0 to the topic, 1 to the store."""
    r = F.pmod(F.col("sensor_id"), F.lit(3))
    return {TOPIC_ROUTE: r == 0, STORE_ROUTE: r == 1}
