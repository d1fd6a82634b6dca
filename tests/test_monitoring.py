import collections

import duckdb
from pyspark.sql import functions as F

from gaugeline.plans import live, topic
from gaugeline.sources.tables import read_table

from .brute import decode_payload, route


def test_route_volume_matches_reference(spark, sf001):
    got = {(r["day"], r["outcome"]): (r["events"], r["sensors"])
           for r in live.route_volume_daily(spark, sf001).collect()}
    events = collections.Counter()
    sensors = collections.defaultdict(set)
    for r in read_table(spark, sf001, "landing_event").select("received_at", "payload").collect():
        err, sid = decode_payload(bytes(r["payload"]))[:2]
        key = (r["received_at"].date(), err or route(sid) or "unrouted")
        events[key] += 1
        if sid is not None:
            sensors[key].add(sid)
    assert got == {k: (n, len(sensors[k])) for k, n in events.items()}


def test_topic_partition_lag_counts(spark, sf001):
    got = topic.topic_partition_lag(spark, sf001)
    base = sf001
    expected = duckdb.sql(f"""SELECT partition, count(*), min("offset"), max("offset")
                              FROM '{base}/sensor_topic.parquet' GROUP BY 1""").fetchall()
    assert sorted((r["partition"], r["records"], r["first_offset"], r["last_offset"])
                  for r in got.collect()) == sorted(expected)
    usable = topic.read_topic_records(spark, sf001).where(F.col("error").isNull()).count()
    assert got.agg(F.sum("usable")).first()[0] == usable
