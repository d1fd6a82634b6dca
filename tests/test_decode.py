from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gaugeline.operators import decode
from gaugeline.sources.landing import read_landed_files
from gaugeline.sources.tables import read_table

from .brute import decode_payload, route


def _spark_rows(spark, landing):
    rows = decode.decode_envelopes(landing).collect()
    return {r["seq"]: r for r in rows}


def _check(spark, landing):
    got = _spark_rows(spark, landing)
    expected = {r["seq"]: decode_payload(bytes(r["payload"])) for r in landing.select("seq", "payload").collect()}
    assert set(got) == set(expected)
    mismatches = []
    for seq, exp in expected.items():
        g = got[seq]
        err, sid, name, value, ts, message, unit = exp
        ts_got = g["sensor_timestamp"].replace(tzinfo=timezone.utc) if g["sensor_timestamp"] else None
        ok = (g["error"] == err and (err is not None or (
            g["sensor_id"] == sid and g["sensor_name"] == name and g["sensor_value"] == value
            and ts_got == ts and g["message"] == message and g["unit"] == unit
            and g["route"] == route(sid))))
        if err in ("bad_value", "bad_time"):
            ok = ok and g["sensor_id"] == sid
        if not ok:
            mismatches.append((seq, exp, g))
    assert not mismatches, mismatches[:5]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_matches_row_by_row_reference(spark, which, request):
    base = request.getfixturevalue(which)
    _check(spark, read_table(spark, base, "landing_event"))


def test_decode_edge_payloads(spark):
    # Made-up payloads for the test, covering each error kind and both shapes.
    payloads = [
        b'{"sensor": {"sensor_id": 3, "sensor_name": "a", "sensor_value": 1.5, "sensor_timestamp": "2020-05-20T12:00:05+02:00"}, "message": "m"}',
        b'{"sensor_id": 4, "name": "b", "value": 2, "timestamp": "2020-05-20T10:00:05.123999"}',
        b'{"sensor": {"sensor_id": "3", "sensor_name": "a", "sensor_value": 1.5, "sensor_timestamp": "2020-05-20T10:00:05"}}',
        b'{"sensor": {"sensor_id": 3, "sensor_value": "1.5", "sensor_timestamp": "2020-05-20T10:00:05"}}',
        b'{"sensor": {"sensor_id": 3, "sensor_value": NaN, "sensor_timestamp": "2020-05-20T10:00:05"}}',
        b'{"sensor": {"sensor_id": 3, "sensor_value": 1e400, "sensor_timestamp": "2020-05-20T10:00:05"}}',
        b'{"sensor": {"sensor_id": 3, "sensor_value": 1, "sensor_timestamp": "10:00:05"}}',
        b'{"sensor": {"sensor_id": 3, "sensor_value": 1, "sensor_timestamp": "2026-13-45T99:99:99"}}',
        b'{"sensor": {"sensor_id": 3.0, "sensor_value": 1, "sensor_timestamp": "2020-05-20T10:00:05Z"}}',
        b'{"sensor": {"sensor_id": true, "sensor_value": 1, "sensor_timestamp": "2020-05-20T10:00:05Z"}}',
        b'{"value": 1, "sensor": {"sensor_id": 5, "sensor_value": 2, "sensor_timestamp": "2020-05-20T10:00:05Z"}}',
        b'{"value": 1, "sensor_id": 5, "timestamp": "2020-05-20T10:00:05Z", "sensor": {"sensor_value": null}}',
        b'{bad', b'', b'\xff\xfe', b'[1, 2]', b'42', b'null',
        b'{"message": "value change", "@version": ',
    ]
    landing = spark.createDataFrame(
        [(i, None, "f", p) for i, p in enumerate(payloads)],
        "seq long, received_at timestamp, file_name string, payload binary")
    _check(spark, landing)
    got = {r["seq"]: r for r in decode.decode_envelopes(landing).collect()}
    assert got[0]["sensor_timestamp"].isoformat().startswith("2020-05-20T10:00:05")
    assert got[10]["sensor_value"] == 2.0
    assert [got[i]["error"] for i in (2, 3, 4, 5, 6, 7, 8, 9)] == [
        "bad_id", "bad_value", "bad_value", "bad_value", "bad_time", "bad_time", "bad_id", "bad_id"]
    assert [got[i]["error"] for i in (12, 13, 14, 15, 16, 17, 18)] == [
        "bad_json", "bad_json", "bad_utf8", "bad_json", "bad_json", "bad_json", "bad_json"]


def test_decode_parses_each_payload_once(spark, sf001):
    landing = read_table(spark, sf001, "landing_event")
    plan = decode.canonical_readings(landing)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_surviving_fields_match_reference(spark, which, request):
    from gaugeline.settings import REMOVED_FIELDS

    from .brute import extras

    landing = read_table(spark, request.getfixturevalue(which), "landing_event")
    got = {r["seq"]: r["extras"] for r in decode.surviving_fields(landing, REMOVED_FIELDS).collect()}
    expected = {}
    for r in landing.select("seq", "payload").collect():
        e = extras(bytes(r["payload"]))
        if e is not None:
            expected[r["seq"]] = e
    assert got == expected


def test_a_payload_must_be_one_json_object(spark):
    good = '{"sensor_id": 1, "name": "n", "value": 2.0, "timestamp": "2026-03-02T00:00:00.000000", "message": "m"}'
    made = [good, good + " junk", good + good, good.replace('"', "'"), "[1]", "5", "null", ""]  # made up for the test
    rows = [(i, datetime(2026, 3, 2), p.encode()) for i, p in enumerate(made)]
    landing = spark.createDataFrame(rows, "seq long, received_at timestamp, payload binary")
    errors = [r["error"] for r in decode.decode_envelopes(landing).orderBy("seq").collect()]
    assert errors == [None] + ["bad_json"] * 7


def test_payload_text_is_checked_outside_the_parser_call(spark):
    """Spark interprets what stands inside the call, which is much slower than compiled code."""
    landing = spark.createDataFrame([(1, datetime(2026, 3, 2), b"{}")], "seq long, received_at timestamp, payload binary")
    records = spark.createDataFrame([], "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    for decoded in (decode.decode_envelopes(landing), decode.decode_topic_records(records)):
        plan = decoded._jdf.queryExecution().optimizedPlan().toString()
        parsing = [line for line in plan.split("\n") if "from_json" in line]
        assert parsing and not any("xxhash64" in line.split("from_json", 1)[1] or "isValid" in line.split("from_json", 1)[1] for line in parsing)


def test_landed_files_keep_their_bytes_and_can_stream(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.jsonl").write_bytes(b'{"sensor_id": 1}\n\xff\xfe{bad\n')  # made up for the test
    errors = {r["error"] for r in decode.decode_envelopes(read_landed_files(spark, str(tmp_path / "in"))).collect()}
    assert errors == {"bad_value", "bad_utf8"}
    lines = read_landed_files(spark, str(tmp_path / "in"), streaming=True)
    query = (decode.decode_envelopes(lines).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "c"))
             .trigger(availableNow=True).start(str(tmp_path / "out")))
    query.awaitTermination(120)
    assert {r["error"] for r in spark.read.parquet(str(tmp_path / "out")).collect()} == errors
