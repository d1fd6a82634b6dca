"""Narrowing readings to the store's 32-bit float."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def to_float32(value: Column) -> Column:
    """Round to the nearest 32-bit float; finite values beyond its range become infinite."""
    return value.cast("float")


def float32_overflow(value: Column) -> Column:
    """True when a finite double has no finite 32-bit float."""
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(INF))
    return finite & (F.abs(value.cast("float")) == F.lit(INF).cast("float"))


def finite(value: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(INF))
