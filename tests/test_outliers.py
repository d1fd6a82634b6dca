"""Unusual readings against a plain look at every reading's week before."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gaugeline.functions.floats import finite
from gaugeline.plans.outliers import baseline_quartiles, unusual_readings
from gaugeline.plans.unified import unified_readings


def _quartiles(by_day, day):
    values = sorted(v for i in range(1, 8) for v in by_day.get(day - timedelta(days=i), []))
    n = len(values)
    return (values[(n + 3) // 4 - 1], values[(3 * n + 3) // 4 - 1]) if n >= 20 else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_unusual_readings_equal_a_plain_search(spark, request, folder):
    base = request.getfixturevalue(folder)
    by_sensor = defaultdict(lambda: defaultdict(list))
    readings = (unified_readings(spark, base).where(finite(F.col("sensor_value")))
                .withColumn("day", F.to_date("sensor_timestamp")).select("source", "seq", "sensor_id", "sensor_value", "day").collect())
    for r in readings:
        by_sensor[r.sensor_id][r.day].append(r.sensor_value)
    expected, known = [], {}
    for r in readings:
        key = r.sensor_id, r.day
        if key not in known:
            known[key] = _quartiles(by_sensor[r.sensor_id], r.day)
        if known[key]:
            q1, q3 = known[key]
            if r.sensor_value < q1 - 1.5 * (q3 - q1) or r.sensor_value > q3 + 1.5 * (q3 - q1):
                expected.append((r.source, r.seq, r.sensor_value, q1, q3))
    found = [(r.source, r.seq, r.sensor_value, r.q1, r.q3) for r in unusual_readings(spark, base).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_quartiles_count_repeated_and_negative_values(spark):
    rows = [(1, "2026-03-01", v) for v in [-1.5, -1.5, -1.2, 0.0, 1e300]] + [(1, "2026-03-02", 5.0), (1, "2026-03-09", 5.0), (2, "2026-03-02", 1.0)]
    df = spark.createDataFrame(rows, "sensor_id long, day string, value double").withColumn("day", F.to_date("day"))
    found = {(r.sensor_id, str(r.day)): (r.q1, r.q3) for r in baseline_quartiles(df, 7, 1).collect()}
    assert found == {(1, "2026-03-02"): (-1.5, 0.0), (1, "2026-03-09"): (5.0, 5.0)}
