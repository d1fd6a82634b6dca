"""Payloads and times at the edge of the decoding rules, made up for the test."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gaugeline.functions.times import iso_millis, parse_event_time
from gaugeline.operators.decode import decode_envelopes

GOOD = json.dumps({"message": "m", "sensor": {"sensor_id": 3, "sensor_name": "s", "sensor_value": 1.5, "sensor_timestamp": "2026-03-01T00:00:00"}})
CASES = [
    (GOOD, None),
    (f"  {GOOD}\n", None),
    (f'{GOOD},"x":{{"y":1}}', "bad_json"),
    (f"{GOOD},{GOOD}", "bad_json"),
    (f"{GOOD}],[{GOOD}", "bad_json"),
    (f"{GOOD} trailing", "bad_json"),
    (f"[{GOOD}]", "bad_json"),
    ("null", "bad_json"),
    ("7", "bad_json"),
    ("", "bad_json"),
    (" ", "bad_json"),
    ("{}", "bad_id"),
    (GOOD.replace("00:00:00", "00:00:00\\n"), "bad_time"),
    (GOOD.replace('"m"', '["a", {"b": 1}]'), None),
]


def test_only_one_json_object_makes_a_reading(spark):
    rows = [(i, datetime(2026, 3, 1, tzinfo=timezone.utc), "f", text.encode()) for i, (text, _) in enumerate(CASES)]
    found = decode_envelopes(spark.createDataFrame(rows, "seq long, received_at timestamp, file_name string, payload binary"))
    assert {r.seq: r.error for r in found.collect()} == {i: error for i, (_, error) in enumerate(CASES)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_document_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2026-03-08T02:30:15.007Z", "1969-12-31T23:59:59.999Z", "2026-11-01T05:30:00.120+00:00"]
        df = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_millis(parse_event_time(F.col("t"))).alias("o"))
        assert [r.o for r in df.collect()] == [t.replace("+00:00", "Z") for t in texts]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
