from datetime import timezone

import pytest

from gaugeline.plans import live, topic
from gaugeline.sources.tables import read_table

from .brute import bucket, decode_payload, decode_topic_value, iso_ms, mean_rows


def _utc(ts):
    return ts.replace(tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def topic_rows(spark, sf001):
    rows = []
    for r in read_table(spark, sf001, "sensor_topic").collect():
        err, sid, name, value, ts = decode_topic_value(bytes(r["value"]))
        if err is None:
            rows.append({"sid": sid, "name": name, "value": value, "ts": ts,
                         "order": (r["timestamp"], r["partition"], r["offset"]), "append": _utc(r["timestamp"])})
    return rows


def _doc(name, ts):
    return None if name is None else name + iso_ms(ts)


def test_live_rollup_job(spark, sf001):
    rows = []
    for r in read_table(spark, sf001, "landing_event").collect():
        err, sid, name, value, ts, _, _ = decode_payload(bytes(r["payload"]))
        if err is None and sid % 3 == 0:
            rows.append({"sid": sid, "name": name, "value": value, "ts": ts, "seq": r["seq"]})
    expected = mean_rows(rows, lambda r: (r["sid"], bucket(r["ts"])), lambda r: r["seq"])
    got = {(r["sensor_id"], int(_utc(r["window_start"]).timestamp())): r
           for r in live.live_rollup_job(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, (n, mean, last) in expected.items():
        g = got[k]
        assert g["sample_count"] == n and g["sensor_value"] == pytest.approx(mean, rel=1e-12)
        assert g["sensor_name"] == last["name"] and _utc(g["sensor_timestamp"]) == last["ts"]
        assert g["doc_id"] == _doc(last["name"], last["ts"])
        assert (_utc(g["window_end"]) - _utc(g["window_start"])).total_seconds() == 20


def test_topic_event_time_rollup(spark, sf001, topic_rows):
    expected = mean_rows(topic_rows, lambda r: (r["sid"], bucket(r["ts"])), lambda r: r["order"])
    got = {(r["sensor_id"], int(_utc(r["window_start"]).timestamp())): r
           for r in topic.topic_event_time_rollup(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, (n, mean, last) in expected.items():
        assert got[k]["sample_count"] == n and got[k]["sensor_value"] == pytest.approx(mean, rel=1e-12)
        assert got[k]["doc_id"] == _doc(last["name"], last["ts"])


def test_topic_rollup_job_and_legacy(spark, sf001, topic_rows):
    keyed = mean_rows(topic_rows, lambda r: (bucket(r["append"]), r["sid"]), lambda r: r["order"])
    got = {(int(_utc(r["batch_start"]).timestamp()), r["sensor_id"]): r
           for r in topic.topic_rollup_job(spark, sf001).collect()}
    assert set(got) == set(keyed)
    for k, (n, mean, last) in keyed.items():
        assert got[k]["sample_count"] == n and got[k]["sensor_value"] == pytest.approx(mean, rel=1e-12)
        assert got[k]["doc_id"] == _doc(last["name"], last["ts"])
    unkeyed = mean_rows(topic_rows, lambda r: bucket(r["append"]), lambda r: r["order"])
    legacy = {int(_utc(r["batch_start"]).timestamp()): r
              for r in topic.legacy_microbatch_rollup(spark, sf001).collect()}
    assert set(legacy) == set(unkeyed)
    for k, (n, mean, last) in unkeyed.items():
        want = mean / 2 if n == 1 else mean
        assert legacy[k]["sensor_value"] == pytest.approx(want, rel=1e-12)
        assert legacy[k]["sensor_id"] == last["sid"]


def test_global_topic_mean(spark, sf001, topic_rows):
    (n, mean, last), = mean_rows(topic_rows, lambda r: 0, lambda r: r["order"]).values()
    g = topic.global_topic_mean(spark, sf001).collect()
    assert len(g) == 1
    assert g[0]["sample_count"] == n and g[0]["sensor_value"] == pytest.approx(mean, rel=1e-12)
    assert g[0]["sensor_id"] == last["sid"] and g[0]["doc_id"] == _doc(last["name"], last["ts"])
