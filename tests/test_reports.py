import json
from datetime import timezone

import numpy as np
import pytest

from gaugeline.plans import live, unified
from gaugeline.sources.tables import read_table

from .brute import decode_payload, parse_time


def _utc(ts):
    return None if ts is None else ts.replace(tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def canonical(spark, odd):
    out = []
    for r in read_table(spark, odd, "landing_event").collect():
        err, sid, name, value, ts, message, unit = decode_payload(bytes(r["payload"]))
        if err is None:
            out.append({"seq": r["seq"], "received_at": _utc(r["received_at"]), "sid": sid, "name": name,
                        "value": value, "ts": ts})
    return out


@pytest.fixture(scope="module")
def registry(spark, odd):
    return {r["id"]: r["name"] for r in read_table(spark, odd, "sensor").collect()}


@pytest.fixture(scope="module")
def parsed_measurements(spark, odd):
    return [(r["id"], r["sensor_id"], parse_time(r["timestamp"]))
            for r in read_table(spark, odd, "measurement").collect()]


def test_register_sensors(spark, odd, canonical, registry):
    expected = dict(registry)
    for r in sorted(canonical, key=lambda r: r["seq"]):
        if r["sid"] not in registry:
            if r["sid"] not in expected or (expected[r["sid"]] is None and r["name"] is not None):
                expected[r["sid"]] = r["name"]
    got = {r["id"]: r["name"] for r in live.register_sensors_job(spark, odd).collect()}
    assert got == expected


def test_name_conflicts(spark, odd, canonical, registry):
    expected = {}
    for r in canonical:
        if r["name"] is not None and r["sid"] in registry and r["name"] != registry[r["sid"]]:
            n, first = expected.get((r["sid"], r["name"]), (0, r["seq"]))
            expected[(r["sid"], r["name"])] = (n + 1, min(first, r["seq"]))
    got = {(r["sensor_id"], r["reported_name"]): (r["readings"], r["first_seq"])
           for r in live.sensor_name_conflicts(spark, odd).collect()}
    assert got == expected


def test_silent_and_last_seen(spark, odd, canonical, registry, parsed_measurements):
    seen = {}
    for sid, ts in [(r["sid"], r["ts"]) for r in canonical] + [(s, t) for _, s, t in parsed_measurements if t]:
        n, lo, hi = seen.get(sid, (0, ts, ts))
        seen[sid] = (n + 1, min(lo, ts), max(hi, ts))
    got = {r["sensor_id"]: (r["readings"], _utc(r["first_seen"]), _utc(r["last_seen"]), r["registered"])
           for r in unified.sensor_last_seen(spark, odd).collect()}
    assert got == {s: (*v, s in registry) for s, v in seen.items()}
    silent = {r["id"] for r in unified.silent_sensors(spark, odd).collect()}
    assert silent == set(registry) - set(seen)


def test_late_readings(spark, odd, canonical):
    expected = {}
    for r in canonical:
        delta = r["received_at"] - r["ts"]
        micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
        lateness = micros // 1000
        if lateness > 20_000:
            expected[r["seq"]] = lateness
    got = {r["seq"]: r["lateness_ms"] for r in live.late_readings(spark, odd).collect()}
    assert got == expected


def test_conform_documents(spark, odd, canonical):
    got = {r["seq"]: r for r in live.conform_documents(spark, odd).collect()}
    assert set(got) == {r["seq"] for r in canonical}
    with np.errstate(over="ignore"):
        for r in canonical:
            f = np.float32(r["value"])
            g = got[r["seq"]]
            assert g["sensor_id"] == str(r["sid"])
            assert (np.isinf(f) and np.isinf(g["sensor_value"])) or np.float32(g["sensor_value"]) == f
            assert g["value_overflow"] == bool(np.isinf(f))
