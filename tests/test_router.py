from pyspark.sql import functions as F

from gaugeline.plans.router import route_both_inputs_job
from gaugeline.plans.unified import unified_readings
from gaugeline.session import run_dir
from gaugeline.sinks.store import DocumentStore


def test_each_reading_goes_where_its_sensor_belongs_and_a_rerun_adds_nothing(spark, odd):
    root = run_dir(spark, "test-router")
    places = dict(topic_location=f"{root}/topic", store_root=f"{root}/store", audit_path=f"{root}/audit")
    sent = route_both_inputs_job(spark, odd, **places).collect()

    readings = unified_readings(spark, odd).collect()
    topic = sorted((r.source, r.seq) for r in readings if r.sensor_id % 3 == 0)
    best = {}
    for r in readings:
        if r.sensor_id % 3 == 1 and r.sensor_name is not None:
            t = r.sensor_timestamp
            key = f"{r.sensor_name}_{t:%Y-%m-%dT%H:%M:%S}.{t.microsecond // 1000:03d}Z"
            best[key] = max(best.get(key, ("", 0)), (r.source, r.seq))
    assert topic and best
    assert sorted((r.source, r.seq) for r in sent if r.destination == "topic") == topic
    assert {r.key: (r.source, r.seq) for r in sent if r.destination == "store"} == best

    def state():
        store = DocumentStore(spark, f"{root}/store")
        return (sorted(store.current().collect()), len(store._log_entries("done")),
                spark.read.parquet(f"{root}/topic").count(), spark.read.parquet(f"{root}/audit").count())

    before = state()
    assert before[2] == len(topic) and len(before[0]) == len(best)
    assert sorted(route_both_inputs_job(spark, odd, **places).collect(), key=str) == sorted(sent, key=str)
    assert state() == before


def test_topic_records_of_both_inputs_keep_their_keys(spark, sf001):
    root = run_dir(spark, "test-router")
    sent = route_both_inputs_job(spark, sf001, topic_location=f"{root}/topic").where("destination = 'topic'")
    records = spark.read.parquet(f"{root}/topic").select("offset", "partition", F.col("key").cast("string").alias("key"))
    expected = sent.select("seq", F.when(F.col("source") == "live", 0).otherwise(1).alias("partition"), "key")
    assert records.exceptAll(expected).isEmpty() and expected.exceptAll(records).isEmpty()
