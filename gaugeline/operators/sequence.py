"""The previous row of every row within its key, without one task per key.

Ordering a key's rows in one window puts a hot key (a third of all rows)
in a single task.  Instead the order column is cut into spans: each (key,
span) is ordered on its own, and the first row of a span takes the last
row of the key's nearest earlier span from a small per-span summary, which
holds one row per key and span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: str, fields: list[str], span: int,
                  span_of: Column | None = None) -> DataFrame:
    """Add ``_prev``: a struct of ``fields`` of the row before, by ``order``, within ``key``.

    ``span_of`` cuts the order into spans (default ``floor(order / span)``);
    ``_prev`` is null for a key's first row.
    """
    span_col = span_of if span_of is not None else F.floor(F.col(order) / F.lit(span))
    row = F.struct(*[F.col(f) for f in fields])
    df = df.withColumn("_span", span_col)
    last = (df.groupBy(key, "_span").agg(F.max_by(row, F.col(order)).alias("_last"))
            .select(key, "_span", F.lag("_last").over(Window.partitionBy(key).orderBy("_span")).alias("_before")))
    in_span = Window.partitionBy(key, "_span").orderBy(order)
    return (df.join(last, [key, "_span"], "left")
            .withColumn("_prev", F.coalesce(F.lag(row).over(in_span), F.col("_before")))
            .drop("_span", "_before"))


def with_latest(df: DataFrame, history: DataFrame, key: str, order: str, span: int) -> DataFrame:
    """Add ``_latest`` to every row of ``df``: the row of ``history`` in force at its ``order``, or null.

    ``history`` has the columns ``key``, ``order`` and ``entry``, a struct.  In
    force is the greatest entry of the key whose order is at or before the
    row's; entries must not decrease while their order grows.
    """
    columns = [c for c in df.columns if c not in (key, order)]
    entry = history.schema["entry"].dataType
    both = (df.select(key, order, F.struct(*columns).alias("_row"), F.lit(None).cast(entry).alias("entry"))
            .unionByName(history.select(key, order, "entry"), allowMissingColumns=True)
            .withColumn("_span", F.floor(F.col(order) / F.lit(span))))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    last = (both.groupBy(key, "_span").agg(F.max("entry").alias("_last"))
            .select(key, "_span", F.last("_last", ignorenulls=True).over(earlier).alias("_before")))
    # entries come before the rows of the same order, the greatest of them last
    so_far = (Window.partitionBy(key, "_span").orderBy(order, F.col("entry").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.join(last, [key, "_span"])
            .withColumn("_latest", F.coalesce(F.last("entry", ignorenulls=True).over(so_far), F.col("_before")))
            .where(F.col("_row").isNotNull()).select(key, order, "_row.*", "_latest"))
