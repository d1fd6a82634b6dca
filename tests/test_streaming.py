import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from gaugeline.session import run_dir
from gaugeline.streaming.devices import change_detection_stream

LANDING = "seq long, received_at timestamp, file_name string, payload binary"


def _envelope(value, clock):
    # Made-up envelope of sensor 0 for the test.
    return json.dumps({"message": "value change", "sensor": {
        "sensor_id": 0, "sensor_name": "Sensor0", "sensor_value": value,
        "sensor_timestamp": f"2020-05-20T{clock}"}}).encode()


def test_change_state_crosses_batches(spark):
    run = run_dir(spark, "test-changes")
    t = datetime(2020, 5, 20, 10, tzinfo=timezone.utc)
    schema = "device_id long, value double, source_timestamp timestamp, seq long"
    for batch in ([(1, 5.0, t, 1), (1, 5.0, t, 2), (1, 7.0, t, 3)], [(1, 7.0, t, 4), (1, 5.0, t, 5)]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{run}/in")
        change_detection_stream(spark, f"{run}/in", f"{run}/out", f"{run}/ck", files_per_batch=1)
    kept = sorted((r["seq"], r["value"]) for r in spark.read.parquet(f"{run}/out").collect())
    assert kept == [(1, 5.0), (3, 7.0), (5, 5.0)]


def test_change_state_tells_null_from_nan_and_ignores_old_samples(spark):
    run = run_dir(spark, "test-odd-changes")
    t, far = datetime(2020, 5, 20, 10, tzinfo=timezone.utc), datetime(2300, 1, 1, tzinfo=timezone.utc)
    schema = "device_id long, value double, source_timestamp timestamp, seq long"
    nan = float("nan")
    first = [(1, 5.0, t, 1), (1, None, None, 2), (1, nan, t, 4), (1, nan, t, 4), (2, None, t, 3), (None, 1.0, far, 5)]
    then = [(1, 9.0, t, 3), (1, nan, t, 6), (1, None, t, 7), (2, None, t, 8), (2, nan, None, 9), (None, 1.0, t, 10), (None, 0.0, t, 11)]
    last = [(1, None, t, 12), (2, nan, t, 13), (2, 5.0, t, 14), (None, -0.0, t, 15)]
    for batch in (first, then, last):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{run}/in")
        change_detection_stream(spark, f"{run}/in", f"{run}/out", f"{run}/ck", files_per_batch=1)
    found = spark.read.parquet(f"{run}/out")
    assert found.columns == ["seq", "device_id", "value", "source_timestamp"]
    rows = found.selectExpr("seq", "device_id", "string(value)", "string(source_timestamp)").collect()
    ten = "2020-05-20 10:00:00"
    assert sorted(tuple(r) for r in rows) == [
        (1, 1, "5.0", ten), (2, 1, None, None), (3, 2, None, ten), (4, 1, "NaN", ten), (5, None, "1.0", "2300-01-01 00:00:00"),
        (7, 1, None, ten), (9, 2, "NaN", None), (11, None, "0.0", ten), (14, 2, "5.0", ten)]
