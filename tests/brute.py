"""Row-at-a-time reference implementations used only to check the Spark jobs."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def parse_time(text):
    """ISO 8601 text to an aware UTC datetime truncated to milliseconds, else None."""
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = m.group(7)
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        ts = datetime(y, mo, d, h, mi, s, micros, tzinfo=timezone.utc)
    except ValueError:
        return None
    zone = m.group(8)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        ts -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return ts.replace(microsecond=ts.microsecond // 1000 * 1000)


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def finite_number(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    f = float(v)
    return f if math.isfinite(f) else None


def decode_payload(payload: bytes):
    """(error, sensor_id, name, value, ts, message, unit) for one landed payload."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_utf8",) + (None,) * 6
    try:
        obj = json.loads(text)
    except ValueError:
        return ("bad_json",) + (None,) * 6
    if not isinstance(obj, dict):
        return ("bad_json",) + (None,) * 6
    nested = obj.get("sensor") if isinstance(obj.get("sensor"), dict) else {}

    def pick(nk, fk):
        v = nested.get(nk)
        return v if v is not None else obj.get(fk)

    sid, name, value, ts_text = (pick("sensor_id", "sensor_id"), pick("sensor_name", "name"),
                                 pick("sensor_value", "value"), pick("sensor_timestamp", "timestamp"))
    message, unit = obj.get("message"), obj.get("unit")
    if not is_int(sid):
        return ("bad_id", None, None, None, None, message, unit)
    v = finite_number(value)
    if v is None:
        return ("bad_value", sid, None, None, None, message, unit)
    ts = parse_time(ts_text)
    if ts is None:
        return ("bad_time", sid, None, None, None, message, unit)
    return (None, sid, name, v, ts, message, unit)


def route(sid):
    if sid is None:
        return None
    return {0: "topic", 1: "store"}.get(sid % 3)


def changes(samples):
    """Kept seqs of (seq, device, value) samples by the change rule."""
    last = {}
    kept = []
    for seq, dev, value in sorted(samples):
        if dev not in last or last[dev] != value:
            kept.append(seq)
        last[dev] = value
    return kept


REMOVED = {"name", "timestamp", "value", "id", "logger_name", "level", "host", "stack_info", "type",
           "sensor", "path", "tags", "sensor_id", "message"}


def extras(payload: bytes):
    """Top-level fields normalisation keeps, as text; None for an unusable payload."""
    if decode_payload(payload)[0] is not None:
        return None
    obj = json.loads(payload.decode("utf-8"))
    out = {}
    for k, v in obj.items():
        if k in REMOVED:
            continue
        if v is None or isinstance(v, str):
            out[k] = v
        else:
            out[k] = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return out


def decode_topic_value(raw: bytes):
    """(error, sensor_id, name, value, ts) for one topic record value."""
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return ("bad_json", None, None, None, None)
    if not isinstance(obj, dict):
        return ("bad_json", None, None, None, None)
    sid = obj.get("sensor_id")
    if not is_int(sid):
        return ("bad_id", None, None, None, None)
    v = finite_number(obj.get("sensor_value"))
    if v is None:
        return ("bad_value", None, None, None, None)
    ts = parse_time(obj.get("sensor_timestamp"))
    if ts is None:
        return ("bad_time", None, None, None, None)
    return (None, sid, obj.get("sensor_name"), v, ts)


def iso_ms(ts):
    return ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"


def bucket(ts, seconds=20):
    epoch = int(ts.timestamp())
    return epoch - epoch % seconds


def mean_rows(rows, key, order):
    """Group rows of dicts by key(row): count, mean, last row by order(row)."""
    groups = {}
    for r in rows:
        groups.setdefault(key(r), []).append(r)
    out = {}
    for k, rs in groups.items():
        last = max(rs, key=order)
        out[k] = (len(rs), sum(r["value"] for r in rs) / len(rs), last)
    return out
