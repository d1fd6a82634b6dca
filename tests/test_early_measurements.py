from datetime import datetime, timedelta, timezone

from gaugeline.session import run_dir
from gaugeline.streaming.early import MEASURED, REGISTERED, EarlyMeasurements

DAY = datetime(2026, 3, 5, tzinfo=timezone.utc)


def hours(n):
    return DAY + timedelta(hours=n)


def test_a_measurement_waits_its_time_and_is_decided_once(spark):
    tables = EarlyMeasurements(spark, run_dir(spark, "test-early"))
    batches = [
        ([(1, 5, 1.0, hours(0)), (2, 6, 1.0, hours(0)), (3, 7, 1.0, None)], [(9, hours(1))]),
        ([(4, 9, 1.0, hours(2))], [(5, hours(24))]),                    # the last moment for measurement 1
        ([(5, 6, 1.0, hours(20))], [(6, hours(25)), (9, hours(26))]),   # an hour late for measurement 2, in time for 5
        ([(6, 8, 1.0, hours(30))], []),
    ]
    states = []
    for epoch, (measured, registered) in enumerate(batches):
        for _ in range(2):  # every batch is replayed, as after a restart
            tables.decide(spark.createDataFrame(measured, MEASURED), spark.createDataFrame(registered, REGISTERED), epoch)
        states.append((sorted(r.id for r in tables.measurements().collect()),
                       sorted((r.id, r.reason) for r in tables.quarantine().collect()), sorted(r.id for r in tables.waiting(epoch).collect())))
    assert states == [([], [(3, "bad_time")], [1, 2]), ([1, 4], [(3, "bad_time")], [2]),
                      ([1, 4, 5], [(2, "orphan"), (3, "bad_time")], []), ([1, 4, 5], [(2, "orphan"), (3, "bad_time")], [6])]
    tables.end()
    tables.end()
    assert sorted((r.id, r.reason) for r in tables.quarantine().collect()) == [(2, "orphan"), (3, "bad_time"), (6, "orphan")]
