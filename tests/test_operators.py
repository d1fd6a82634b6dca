from pyspark.sql import functions as F

from gaugeline.operators.registry import new_registrations
from gaugeline.operators.routing import default_routes, filter_sensors, route_readings
from gaugeline.operators.joins import split_references


def test_routing_of_ids(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "sensor_id long")
    got = sorted(((r["sensor_id"], r["route"]) for r in route_readings(df, default_routes()).collect()),
                 key=repr)
    assert got == sorted([(0, "topic"), (1, "store"), (2, None), (None, None)], key=repr)


def test_overlapping_routes(spark):
    df = spark.createDataFrame([(3,), (4,)], "sensor_id long")
    routes = {"topic": F.col("sensor_id") % 3 == 0, "all": F.lit(True)}
    got = sorted((r["sensor_id"], r["route"]) for r in route_readings(df, routes).collect())
    assert got == [(3, "all"), (3, "topic"), (4, "all")]


def test_filter_sensors(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "sensor_id long")
    assert sorted(r[0] for r in filter_sensors(df, [1, 3]).collect()) == [1, 3]


def test_registry_keeps_existing_names(spark):
    registry = spark.createDataFrame([(1, "Sensor1")], "id long, name string")
    readings = spark.createDataFrame([(1, 1, "Other"), (2, 2, "Sensor2"), (3, 2, None)],
                                     "seq long, sensor_id long, sensor_name string")
    assert sorted(tuple(r) for r in new_registrations(registry, readings).collect()) == [(2, "Sensor2")]


def test_orphans_split(spark):
    sensors = spark.createDataFrame([(1, "a")], "id long, name string")
    m = spark.createDataFrame([(10, 1), (11, 9)], "id long, sensor_id long")
    ok, orphans = split_references(m, sensors)
    assert [r["id"] for r in ok.collect()] == [10] and [r["id"] for r in orphans.collect()] == [11]
    assert ok.count() + orphans.count() == m.count()


def test_time_forms_with_source_zone(spark):
    from datetime import datetime

    from gaugeline.functions.times import parse_event_time

    df = spark.createDataFrame([("2020-05-20T12:00:05",), ("2020-05-20T12:00:05+02:00",),
                                ("2020-05-20T10:00:05.000Z",), ("2020-10-25T02:30:00",),
                                ("10:00:05",), ("junk",)], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"), "Europe/Rome")).collect()]
    assert got[:3] == [datetime(2020, 5, 20, 10, 0, 5)] * 3
    assert got[3] == datetime(2020, 10, 25, 0, 30)
    assert got[4:] == [None, None]
    utc = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    assert utc[0] == datetime(2020, 5, 20, 12, 0, 5) and utc[1] == datetime(2020, 5, 20, 10, 0, 5)


def test_raw_id_and_narrowing(spark):
    from gaugeline.functions.ids import raw_doc_id
    from gaugeline.functions.times import parse_event_time
    from gaugeline.operators.documents import conform

    df = spark.createDataFrame([(1, "Sensor1", 0.1, "2020-05-20T10:00:05.123999", 7)],
                               "sensor_id long, sensor_name string, sensor_value double, t string, seq long")
    df = df.withColumn("sensor_timestamp", parse_event_time(F.col("t")))
    assert df.select(raw_doc_id(F.col("sensor_name"), F.col("sensor_timestamp"))).first()[0] == \
        "Sensor1_2020-05-20T10:00:05.123Z"
    c = conform(df).first()
    assert c["sensor_id"] == "1" and not c["value_overflow"]
    assert conform(df).select(F.col("sensor_value").cast("double")).first()[0] == 0.10000000149011612


def test_jdbc_statement_binds_one_integer_id(spark):
    import pytest

    from gaugeline.sources.jdbc import JOIN_STATEMENT, jdbc_scan

    sql = JOIN_STATEMENT.format(sensor_id=1)
    assert "JOIN measurement m ON s.id = m.sensor_id WHERE s.id = 1" in sql
    with pytest.raises(TypeError):
        jdbc_scan(spark, "jdbc:unused", "1 OR 1=1")
