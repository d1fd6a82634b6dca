from bisect import bisect_right
from collections import defaultdict

import pytest

from gaugeline.plans import devices, live
from gaugeline.session import run_dir
from gaugeline.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_readings_meet_the_device_value_in_force(spark, which, request):
    base = request.getfixturevalue(which)
    history = defaultdict(list)
    for s in read_table(spark, base, "device_sample").where("source_timestamp is not null").collect():
        history[s.device_id].append((s.source_timestamp, s.seq, s.value))
    for samples in history.values():
        samples.sort(key=lambda s: s[:2])
    expected = []
    for r in live.canonical_readings(spark, base).collect():
        samples = history[r.sensor_id]
        n = bisect_right(samples, r.sensor_timestamp, key=lambda s: s[0].replace(microsecond=s[0].microsecond // 1000 * 1000))
        at, seq, value = samples[n - 1] if n else (None, None, None)
        expected.append((r.seq, r.sensor_id, r.sensor_timestamp, r.sensor_value, seq, at, value))
    found = [tuple(r) for r in devices.live_readings_vs_device(spark, base).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))
    assert any(e[4] is not None for e in expected)


def test_registering_again_adds_nothing(spark, sf001):
    additions = f"{run_dir(spark, 'test')}/additions"
    first = live.register_sensors_job(spark, sf001, additions).count()
    added = spark.read.parquet(additions).count()
    assert added > 0
    assert live.register_sensors_job(spark, sf001, additions).count() == first
    assert spark.read.parquet(additions).count() == added
