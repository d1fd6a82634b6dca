import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from gaugeline.operators import decode
from gaugeline.operators.routing import topic_routed
from gaugeline.plans.common import tables
from gaugeline.plans.summaries import WindowSummaries, merged_rollups_job
from gaugeline.session import run_dir


def check(figures, readings):
    groups = defaultdict(list)
    for r in readings:
        t = r.sensor_timestamp
        hour = t.replace(minute=0, second=0, microsecond=0)
        groups[r.sensor_id, "hour", hour].append(r.sensor_value)
        groups[r.sensor_id, "day", hour.replace(hour=0)].append(r.sensor_value)
    found = {(r.sensor_id, r.grain, r.period_start): r for r in figures.collect()}
    assert found.keys() == groups.keys() and groups
    for key, values in groups.items():
        r, n = found[key], len(values)
        values.sort()
        assert (r.sample_count, r.min_value, r.max_value) == (n, values[0], values[-1])
        assert math.isclose(r.mean_value, math.fsum(values) / n, rel_tol=1e-9)
        for q, estimate in ((0.5, r.p50), (0.95, r.p95)):
            low, high = (min(max(x, 1), n) for x in (math.floor((q - 0.02) * n), math.ceil((q + 0.02) * n)))
            assert values[low - 1] <= estimate <= values[high - 1] and estimate in values


def test_figures_from_summaries_equal_those_from_readings(spark, sf001):
    (landing,) = tables(spark, sf001, "landing_event")
    check(merged_rollups_job(spark, sf001), topic_routed(decode.canonical_readings(landing)).collect())


def test_later_readings_merge_into_stored_windows_and_replays_change_nothing(spark):
    t = datetime(2026, 3, 5, 23, 59, 30, tzinfo=timezone.utc)
    rows = [(s, float(i * 7 % 101), t + timedelta(seconds=i % 90)) for i in range(6000) for s in (0, 3)]
    df = spark.createDataFrame(rows, "sensor_id long, sensor_value double, sensor_timestamp timestamp")
    summaries = WindowSummaries(spark, run_dir(spark, "test-summaries"))
    for batch in (0, 1, 1, 2, 0):
        summaries.add(df.where(f"sensor_value % 3 = {batch}"), batch)
    assert summaries.current().count() == 2 * 5
    check(summaries.figures(), df.collect())
