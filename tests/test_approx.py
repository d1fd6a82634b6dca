import collections
import math

import pytest

from gaugeline.plans import unified


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return [(r["sensor_id"], r["sensor_timestamp"], r["sensor_value"])
            for r in unified.unified_readings(spark, sf001).collect()]


def test_quantiles_within_rank_bound(spark, sf001, readings):
    groups = collections.defaultdict(list)
    for sid, ts, v in readings:
        groups[(sid, ts.date())].append(v)
    got = {(r["sensor_id"], r["day"]): r for r in unified.approx_value_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r["sample_count"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert v in values[lo - 1:hi], (key, q, v)


def test_active_sensors_hourly(spark, sf001, readings):
    per_hour = collections.defaultdict(set)
    counts = collections.Counter()
    for sid, ts, _ in readings:
        hour = ts.replace(minute=0, second=0, microsecond=0)
        per_hour[hour].add(sid)
        counts[hour] += 1
    got = {r["hour"]: (r["readings"], r["active_sensors"])
           for r in unified.approx_active_sensors_hourly(spark, sf001).collect()}
    assert got == {h: (counts[h], len(s)) for h, s in per_hour.items()}


def test_heavy_sensors(spark, sf001, readings):
    counts = collections.Counter(sid for sid, _, _ in readings)
    n = len(readings)
    got = {r["sensor_id"]: r["readings"] for r in unified.approx_heavy_sensors(spark, sf001).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.009 * n and abs(c - counts[s]) <= 0.001 * n for s, c in got.items())


@pytest.mark.parametrize("span", [86_400, 60])
def test_sensor_silences(spark, sf001, readings, span):
    by_sensor = collections.defaultdict(list)
    for sid, ts, _ in readings:
        by_sensor[sid].append(ts)
    expected = []
    for sid, times in by_sensor.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            gap = (b - a).total_seconds()
            if gap > 600:
                expected.append((sid, a, b, math.floor(gap)))
    got = [(r["sensor_id"], r["silent_from"], r["silent_until"], r["gap_seconds"])
           for r in unified.sensor_silences(spark, sf001, span_seconds=span).collect()]
    assert sorted(got) == sorted(expected)
