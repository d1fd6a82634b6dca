import json
import math
import re

from gaugeline.plans.recovery import recover_rejected_events_job
from gaugeline.session import run_dir
from gaugeline.sinks.store import DocumentStore
from gaugeline.sources.tables import read_table

from .brute import decode_payload, finite_number, is_int, parse_time, route


def loosely(payload):
    """(id, name, value, time, route) of a rejected payload under the looser rules, or Nones."""
    obj = json.loads(payload.decode())
    nested = obj.get("sensor") if isinstance(obj.get("sensor"), dict) else {}

    def pick(inner, outer):
        return nested[inner] if nested.get(inner) is not None else obj.get(outer)

    sid, value = pick("sensor_id", "sensor_id"), pick("sensor_value", "value")
    if isinstance(sid, str) and re.fullmatch(r"-?(0|[1-9]\d*)", sid):
        sid = int(sid)
    if isinstance(value, str) and re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value):
        value = float(value)
    time = parse_time(pick("sensor_timestamp", "timestamp")) or parse_time(obj.get("@timestamp"))
    value = finite_number(value)
    if not is_int(sid) or value is None or math.isnan(value) or time is None:
        return (None,) * 5
    return sid, pick("sensor_name", "name"), value, time.replace(tzinfo=None), route(sid)


def test_rejected_events_are_recovered_once(spark, odd, sf001):
    for base in (odd, sf001):
        rejected = {}
        for r in read_table(spark, base, "landing_event").collect():
            error = decode_payload(bytes(r.payload))[0]
            if error in ("bad_id", "bad_value", "bad_time"):
                fields = loosely(bytes(r.payload))
                rejected[r.seq] = (error, fields[0] is not None, *fields)
        root = run_dir(spark, "test-recovery")
        places = dict(topic_location=f"{root}/topic", store_root=f"{root}/store", quarantine_path=f"{root}/quarantine")
        found = {r.seq: tuple(r)[1:] for r in recover_rejected_events_job(spark, base, **places).collect()}
        assert found == rejected and {f[1] for f in found.values()} == {True, False}

        def state():
            return (sorted(DocumentStore(spark, f"{root}/store").current().collect()),
                    [spark.read.parquet(f"{root}/{t}").count() for t in ("topic", "quarantine")])

        before = state()
        assert before[1] == [sum(f[-1] == "topic" for f in found.values()), sum(not f[1] for f in found.values())]
        recover_rejected_events_job(spark, base, **places)
        assert state() == before
