"""Change detection: keep a sample when its value differs from the previous one.

Per device in seq order, the first sample and every sample whose value
differs from its predecessor's are changes; two nulls are equal and a null
differs from a number.  The predecessor comes from ``with_previous``, which
never puts a whole device in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import CHANGE_SEQ_SPAN
from .sequence import with_previous


def flag_changes(samples: DataFrame, key: str = "device_id", order: str = "seq",
                 value: str = "value", span: int = CHANGE_SEQ_SPAN) -> DataFrame:
    """``samples`` with a boolean ``changed`` column."""
    flagged = with_previous(samples, key, order, [value], span)
    changed = F.col("_prev").isNull() | ~F.col(value).eqNullSafe(F.col(f"_prev.{value}"))
    return flagged.withColumn("changed", changed).drop("_prev")


def keep_changes(samples: DataFrame, key: str = "device_id", order: str = "seq",
                 value: str = "value", span: int = CHANGE_SEQ_SPAN) -> DataFrame:
    """Only the samples that are changes."""
    return flag_changes(samples, key, order, value, span).where("changed").drop("changed")
