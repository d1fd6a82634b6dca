import json
from collections import defaultdict
from datetime import datetime, timezone

from gaugeline.plans.envelope_schema import envelope_schema_job, learned_fields, typed_readings
from gaugeline.session import run_dir
from gaugeline.sources.tables import read_table

KINDS = {str: "STRING", bool: "BOOLEAN", list: "ARRAY", dict: "OBJECT", int: "number", float: "number"}


def brute(payloads):
    """Types, conflicts and counts of all fields, from Python's own parser."""
    seen = defaultdict(list)
    for p in payloads:
        try:
            obj = json.loads(bytes(p).decode())
        except ValueError:
            continue
        if isinstance(obj, dict):
            for inside, fields in ((False, obj), (True, obj.get("sensor"))):
                for k, v in fields.items() if isinstance(fields, dict) else ():
                    seen[inside, k].append(v)
    out = {}
    for key, values in seen.items():
        filled = [v for v in values if v is not None]
        kinds = {KINDS[type(v)] for v in filled}
        kind = "STRING" if len(kinds) > 1 else next(iter(kinds), None)
        if kind == "number":
            kind = "BIGINT" if all(isinstance(v, int) and -2**63 <= v < 2**63 for v in filled) else "DOUBLE"
        out[key] = (kind, len(kinds) > 1, len(filled), len(values) - len(filled))
    return out


def as_dict(fields):
    return {(r.in_sensor, r.field): (r.type, r.conflict, r.filled, r.nulls) for r in fields.collect()}


def test_fields_of_the_feed(spark, sf001, odd):
    for base in (sf001, odd):
        expected = brute(r.payload for r in read_table(spark, base, "landing_event").collect())
        assert expected and as_dict(envelope_schema_job(spark, base)) == expected


def test_new_fields_become_typed_columns(spark):
    """Made-up envelopes with fields that no reading has."""
    sensor = {"sensor_id": 3, "sensor_name": "s", "sensor_value": 1.5, "sensor_timestamp": "2026-03-01T00:00:00"}
    extra = [{"battery": 90, "site": "a", "mixed": 1, "gap": None, "big": 2**70}, {"battery": 91, "site": "b", "mixed": "x", "ok": True, "big": 1},
             {"battery": None, "list": [1, {"a": 2}], "level2": 0.5, "host": "gone"}, {"level2": 1}]
    payloads = [json.dumps({"message": "m", "sensor": sensor, **e}).encode() for e in extra] + [b"{bad", b"\xff", b"", b"[1]", b'{"a":1},{"a":2}']
    rows = [(i, datetime(2026, 3, 1, tzinfo=timezone.utc), "f", p) for i, p in enumerate(payloads)]
    landing = spark.createDataFrame(rows, "seq long, received_at timestamp, file_name string, payload binary")
    fields = learned_fields(landing)
    assert as_dict(fields) == brute(payloads)
    readings = typed_readings(landing, fields)
    types = {k: v for k, v in readings.dtypes if k.startswith("field_")}
    assert types == {"field_battery": "bigint", "field_big": "double", "field_gap": "string", "field_level2": "double", "field_list": "string",
                     "field_mixed": "string", "field_ok": "boolean", "field_site": "string"}
    assert [(r.field_battery, r.field_mixed, r.field_ok) for r in readings.orderBy("seq").collect()] == [(90, "1", None), (91, "x", True), (None, None, None), (None, None, None)]
    readings.write.parquet(run_dir(spark, "test-typed"))


def test_each_payload_is_parsed_once_and_no_field_is_sorted(spark, odd):
    learned = learned_fields(read_table(spark, odd, "landing_event"))
    query = learned._jdf.queryExecution()
    assert query.optimizedPlan().toString().count("from_json") == 1
    assert "SortAggregate" not in query.executedPlan().toString()
