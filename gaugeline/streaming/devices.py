"""Change detection on the device sample stream with per-device state.

State per device is the last seq and value seen.  A micro-batch's samples
of one device arrive unordered and possibly in several chunks, so they are
gathered and sorted first; samples at or below the stored seq are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..settings import FILES_PER_BATCH
from .common import run, source

# Ship this module's state function by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT = "seq long, device_id long, value double, micros long, missing boolean"
STATE = "last_seq long, last_value double, last_is_null boolean"
# Stands for a missing source time, as pandas would turn a column of integers and nulls into floats.
NO_TIME = -2**63


def _changes(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The samples of one device that are changes.

    Most devices have few samples in a micro-batch, so what counts is the cost
    of a call: numpy compares short columns many times faster than pandas.
    """
    chunks = list(chunks)
    pdf = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
    seq = pdf["seq"].to_numpy()
    order = np.argsort(seq, kind="stable")
    known = state.exists
    if known:
        last_seq, last_value, last_is_null = state.get
        order = order[seq[order] > last_seq]
    if not order.size:
        return
    value, missing = pdf["value"].to_numpy()[order], pdf["missing"].to_numpy()[order]
    prev, prev_missing = np.roll(value, 1), np.roll(missing, 1)
    if known:
        prev[0], prev_missing[0] = np.nan if last_value is None else last_value, last_is_null
    same = (missing == prev_missing) & ((value == prev) | (np.isnan(value) & np.isnan(prev)))
    same[0] &= known
    state.update((int(seq[order[-1]]), None if np.isnan(value[-1]) else float(value[-1]), bool(missing[-1])))
    if not same.all():
        yield pdf.take(order[~same])


def change_detection_stream(spark: SparkSession, samples_dir: str, changes_path: str, checkpoint: str,
                            files_per_batch: int = FILES_PER_BATCH, trigger: dict | None = None) -> StreamingQuery:
    """Append every value change of every device to ``changes_path``.

    Null and NaN are different values.  pandas reads both alike, so a flag tells them apart.
    Source times pass through pandas as microseconds, which need no time zone conversion for every device.
    """
    samples = source(spark, samples_dir, "device_sample", files_per_batch).select(
        "seq", "device_id", "value", F.coalesce(F.unix_micros("source_timestamp"), F.lit(NO_TIME)).alias("micros"),
        F.col("value").isNull().alias("missing"))
    changes = samples.groupBy("device_id").applyInPandasWithState(
        _changes, outputStructType=OUTPUT, stateStructType=STATE, outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout)
    changes = changes.select(
        "seq", "device_id", F.when(~F.col("missing"), F.coalesce("value", F.lit(float("nan")))).alias("value"),
        F.when(F.col("micros") != NO_TIME, F.timestamp_micros("micros")).alias("source_timestamp"))
    return run(changes.writeStream.format("parquet").option("path", changes_path).outputMode("append"), checkpoint, trigger)
