"""Alerts for devices that fall silent, raised while their samples stream in.

The state of a device is its stretches of activity: samples less than the
threshold apart share one.  A sample that arrives late joins stretches or
starts one in between, so the silences around it change as if it had come in
time, however late it is.  Only changes leave the state.

Silence itself brings no sample, so the devices last heard within the
threshold wait in a small table.  Each micro-batch moves the clock, which is
the greatest sample time of all devices, and raises an alert for those whose
time is up.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import path_exists
from ..settings import FILES_PER_BATCH, SILENCE_MICROS
from .common import each_batch, run, source, write_batch_partition

# Ship this module's state function by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SILENCES = "device_id long, since long, heard long, gone boolean"
WAITING = "device_id long, since long"
CHANGES = "device_id long, since long, heard long, kind string"


def merged_stretches(starts: np.ndarray, ends: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Join stretches that are less than ``threshold`` apart."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = starts[1:] - ends[:-1] >= threshold
    return starts[np.r_[True, apart]], ends[np.r_[apart, True]]


def _condensed(threshold: int):
    """Leave the first and last sample of a device in each stretch of the clock; those between change no silence."""
    def condense(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            slot = (pdf["at"] // threshold).rename("slot")
            yield pdf.groupby(["device_id", slot])["at"].agg(["min", "max"]).reset_index()[["device_id", "min", "max"]]
    return condense


def _changes(threshold: int):
    def change(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(chunks), ignore_index=True)
        old = [np.array(x, np.int64) for x in state.get] if state.exists else [np.zeros(0, np.int64)] * 2
        starts, ends = merged_stretches(np.r_[old[0], pdf["min"].to_numpy()], np.r_[old[1], pdf["max"].to_numpy()], threshold)
        state.update((starts.tolist(), ends.tolist()))
        before, after = (dict(zip(e[:-1].tolist(), s[1:].tolist(), strict=True)) for s, e in (old, (starts, ends)))
        out = [(since, heard, "heard") for since, heard in after.items() if before.get(since) != heard]
        out += [(since, None, "gone") for since in before if since not in after]
        if not len(old[1]) or old[1][-1] != ends[-1]:
            out.append((int(ends[-1]), None, "last"))
            if len(old[1]) and int(old[1][-1]) not in after:
                out.append((int(old[1][-1]), None, "not last"))
        if out:
            since, heard, kind = zip(*out, strict=True)
            yield pd.DataFrame({"device_id": key[0], "since": since, "heard": pd.array(heard, "Int64"), "kind": kind})
    return change


class DeviceSilences:
    """The tables of one such stream under ``root``, each partitioned by micro-batch."""

    def __init__(self, spark: SparkSession, root: str, threshold: int = SILENCE_MICROS):
        self.spark = spark
        self.root = root
        self.threshold = threshold

    def _table(self, name: str, schema: str) -> DataFrame:
        path, schema = f"{self.root}/{name}", f"{schema}, batch_id long"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def silences(self) -> DataFrame:
        """``(device_id, silent_since, heard_again)``: all silences known by now; a device still silent has no ``heard_again``."""
        last = self._table("silences", SILENCES).groupBy("device_id", "since").agg(F.max_by(F.struct("heard", "gone"), "batch_id").alias("s"))
        return last.where("not s.gone").select("device_id", F.timestamp_micros("since").alias("silent_since"),
                                               F.timestamp_micros("s.heard").alias("heard_again"))

    def alerts(self) -> DataFrame:
        """``(device_id, silent_since, batch_id)``: the alerts in the order in which they were raised, each once."""
        return (self._table("silences", SILENCES).where("heard is null and not gone").distinct()
                .select("device_id", F.timestamp_micros("since").alias("silent_since"), "batch_id"))

    def follow(self, changes: DataFrame, batch_id: int) -> None:
        """Store the changes of a micro-batch, and raise alerts for devices whose time is up."""
        earlier = self._table("waiting", WAITING).where(F.col("batch_id") == batch_id - 1).drop("batch_id").distinct()
        last = changes.where("kind = 'last'").select("device_id", "since")
        # the row without a device holds the clock
        clock = (earlier.where("device_id is null").select("since").unionByName(last.select("since"))).agg(F.max("since")).first()[0]
        open_now = earlier.where("device_id is not null").join(last, "device_id", "left_anti").unionByName(last)
        due = F.lit(clock).cast("long") - F.col("since") >= self.threshold
        raised = open_now.where(due).select("device_id", "since", F.lit(None).cast("long").alias("heard"), F.lit(False).alias("gone"))
        # a device that waited had no alert, so there is none to take back
        heard_in_time = changes.where("kind = 'not last'").join(earlier, ["device_id", "since"], "left_anti")
        gone = changes.where("kind = 'gone'").unionByName(heard_in_time)
        settled = changes.where("kind = 'heard'").unionByName(gone).select("device_id", "since", "heard", (F.col("kind") != "heard").alias("gone"))
        write_batch_partition(raised.unionByName(settled), f"{self.root}/silences", batch_id)
        now = self.spark.createDataFrame([(None, clock)], WAITING)
        write_batch_partition(open_now.where(~due).unionByName(now), f"{self.root}/waiting", batch_id)


def silence_alert_stream(spark: SparkSession, samples_dir: str, root: str, checkpoint: str, threshold: int = SILENCE_MICROS,
                         files_per_batch: int = FILES_PER_BATCH, trigger: dict | None = None) -> StreamingQuery:
    """Raise one alert for each device that sends nothing for ``threshold`` microseconds, and note when it is heard again.

    Every sample with a ``source_timestamp`` counts, whatever its value.  The
    silences, read with :class:`DeviceSilences`, depend neither on the order
    in which samples arrive nor on repeated ones.
    """
    tables = DeviceSilences(spark, root, threshold)
    samples = (source(spark, samples_dir, "device_sample", files_per_batch).where("source_timestamp is not null and device_id is not null")
               .select("device_id", F.unix_micros("source_timestamp").alias("at")))
    changes = (samples.mapInPandas(_condensed(threshold), "device_id long, min long, max long").groupBy("device_id")
               .applyInPandasWithState(_changes(threshold), outputStructType=CHANGES, stateStructType="starts array<long>, ends array<long>",
                                       outputMode="update", timeoutConf=GroupStateTimeout.NoTimeout))
    return run(changes.writeStream.outputMode("update").foreachBatch(each_batch(tables.follow)), checkpoint, trigger)
