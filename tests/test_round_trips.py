from pyspark.sql import functions as F

from gaugeline.operators import decode
from gaugeline.plans import devices, live
from gaugeline.session import run_dir
from gaugeline.sources.landing import read_landed_files
from gaugeline.sources.topic import read_topic


def test_device_envelopes_decode_back(spark, sf001):
    landing = run_dir(spark, "test-envelopes")
    events = devices.device_change_relay_job(spark, sf001, landing=landing)
    landed = read_landed_files(spark, landing)
    readings = decode.canonical_readings(landed).select("sensor_id", "sensor_name", "sensor_value",
                                                        "sensor_timestamp")
    expected = (events.where(F.col("sensor_value").isNotNull() & F.col("sensor_timestamp").isNotNull())
                .select("sensor_id", "sensor_name", "sensor_value",
                        F.date_trunc("millisecond", F.to_timestamp(F.concat("sensor_timestamp", F.lit("Z"))))
                        .alias("sensor_timestamp")))
    assert readings.exceptAll(expected).count() == 0 and expected.exceptAll(readings).count() == 0
    errors = {r["error"] for r in decode.audit_rows(landed).collect()}
    assert errors <= {None, "bad_value", "bad_time"}


def test_topic_records_decode_back(spark, sf001):
    topic = run_dir(spark, "test-topic")
    relay = live.relay_to_topic_job(spark, sf001, location=topic)
    records = read_topic(spark, topic)
    decoded = decode.decode_topic_records(records)
    assert decoded.where(F.col("error").isNotNull()).count() == 0
    back = decoded.select(F.col("offset").alias("seq"), "key", "sensor_id", "sensor_name", "sensor_value",
                          "sensor_timestamp", "message")
    want = relay.select("seq", "key", "sensor_id", "sensor_name", "sensor_value", "sensor_timestamp", "message")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
