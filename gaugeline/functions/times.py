"""Event-time parsing and formatting as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full ISO 8601 date and time, optional fraction, optional Z or +hh:mm offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

LOCAL_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_event_time(text: Column, source_zone: str = "UTC") -> Column:
    """Parse ISO 8601 text to an instant truncated to milliseconds, else null.

    Text without an offset is wall clock in ``source_zone`` (UTC unless the
    producer writes local time); text with Z or an offset is read as such.
    The regular expression rejects clock times without a date and other
    partial forms that a lenient cast would accept; ``try_cast`` then
    rejects impossible dates.  In a repeated daylight-saving hour the
    earlier instant is taken.
    """
    has_offset = (F.substring(text, -1, 1) == "Z") | F.substring(text, -6, 1).isin("+", "-")
    if source_zone == "UTC":
        with_zone = F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z")))
        instant = with_zone.try_cast("timestamp")
    else:
        local = F.to_utc_timestamp(text.try_cast("timestamp_ntz").cast("timestamp"), source_zone)
        instant = F.when(has_offset, text.try_cast("timestamp")).otherwise(local)
    parsed = F.when(text.rlike(ISO_DATETIME), instant)
    return F.date_trunc("millisecond", parsed)


def iso_millis(ts: Column) -> Column:
    """UTC text with milliseconds and a Z suffix, as stored in document ids, whatever the session zone."""
    millis = F.pmod(F.unix_millis(ts), F.lit(86_400_000))

    def digits(unit: int, base: int, width: int) -> Column:
        return F.lpad(F.pmod(F.floor(millis / unit), F.lit(base)).cast("string"), width, "0")

    return F.concat(utc_date(ts).cast("string"), F.lit("T"), digits(3_600_000, 24, 2), F.lit(":"), digits(60_000, 60, 2), F.lit(":"),
                    digits(1_000, 60, 2), F.lit("."), digits(1, 1_000, 3), F.lit("Z"))


def local_micros(ts: Column, zone: str) -> Column:
    """Wall-clock text in ``zone`` with six fraction digits and no offset."""
    return F.date_format(F.from_utc_timestamp(ts, zone), LOCAL_MICROS)


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def interval_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))
