"""Silence alerts of a sample stream against a plain look at all samples."""

import random
from datetime import datetime, timedelta, timezone

from gaugeline.session import run_dir
from gaugeline.streaming.silences import DeviceSilences, silence_alert_stream

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
TEN = timedelta(minutes=10)


def brute(samples):
    clock, found = max(t for _, t in samples), set()
    for device in {d for d, _ in samples}:
        times = sorted({t for d, t in samples if d == device})
        found |= {(device, a, b) for a, b in zip(times, times[1:], strict=False) if b - a >= TEN}
        if clock - times[-1] >= TEN:
            found.add((device, times[-1], None))
    return found


def test_silences_do_not_depend_on_the_order_of_arrival(spark):
    """Made-up samples of six devices; many arrive late, and each file is a micro-batch of a restarted stream."""
    rng = random.Random(5)
    samples = [(rng.randrange(6), START + timedelta(seconds=rng.choice([60, 300, 600]) * rng.randrange(1, 60))) for _ in range(150)]
    samples += [(7, START), (7, START + TEN), (8, START)]
    samples.sort(key=lambda s: s[1] + timedelta(minutes=rng.choice([0, 0, 0, 60, 300])))
    root = run_dir(spark, "test-silences")
    seen, alerted = [], set()
    for i in range(0, len(samples), 31):
        part = samples[i:i + 31]
        rows = [(d, 1.0, t, i) for d, t in part] + [(1, 1.0, None, i)]
        spark.createDataFrame(rows, "device_id long, value double, source_timestamp timestamp, seq long").coalesce(1).write.mode("append").parquet(f"{root}/in")
        silence_alert_stream(spark, f"{root}/in", f"{root}/out", f"{root}/ck")
        seen += part
        tables = DeviceSilences(spark, f"{root}/out")
        found = [(r.device_id, r.silent_since.astimezone(timezone.utc), r.heard_again and r.heard_again.astimezone(timezone.utc))
                 for r in tables.silences().collect()]
        assert len(found) == len(set(found)) and set(found) == brute(seen)
        alerted |= {(d, a) for d, a, b in found if b is None}
    alerts = [(r.device_id, r.silent_since.astimezone(timezone.utc)) for r in tables.alerts().collect()]
    assert sorted(alerts) == sorted(alerted)  # each silence is reported once, while it lasts
