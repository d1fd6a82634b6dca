"""Document ids.

A raw reading is stored under name + ``_`` + time, a rollup under name + time
with no separator; the time is UTC text with milliseconds.  ``concat`` keeps
a null name or time null, so such readings get no id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .times import iso_millis


def raw_doc_id(name: Column, ts: Column) -> Column:
    return F.concat(name, F.lit("_"), iso_millis(ts))


def rollup_doc_id(name: Column, ts: Column) -> Column:
    return F.concat(name, iso_millis(ts))
