"""A keyed document store on Parquet that is safe to replay into.

Every write is a row, and files are only ever added.  Each write gets a
folder of its own, ``batches/write=<id>/event_date=D``, and is logged when it
is complete; readers open only logged writes, so a stopped one is never seen.
They resolve each doc_id to its row with the greatest batch_id, then the
greatest seq, where copies are interchangeable, so a replayed batch changes
nothing.  Batch ids are reserved in the log before writing, and any number of
jobs and streams may write to one store.

A row with ``deleted`` set removes its document: it hides all earlier writes of
the id until a later one.  A write may hold documents and such markers
together, and readers see all of them at once.

A document id embeds its time, so all writes of one id fall on one UTC day:
the window that resolves ids is keyed by ``event_date`` too, and a filter on
the day reaches the scan as a partition filter.

``history`` names earlier writes kept elsewhere in the same row shape (for
instance an export of the store); they take part in resolution unchanged.
Compaction writes the current documents of all live files to a new
generation, partitioned by day, and records it in a manifest; the files it
covered stop being read, and writes that end meanwhile stay live.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import utc_date
from ..session import list_names, path_exists, write_small_file
from ..operators.documents import resolve_current
from ..schemas import DOCUMENT, DOCUMENT_COLUMNS, SUMMARY

STORED_COLUMNS = [*DOCUMENT_COLUMNS, "summary", "deleted", "event_date"]
GENERATION = T.StructType([*DOCUMENT.fields, T.StructField("summary", SUMMARY), T.StructField("deleted", T.BooleanType()),
                           T.StructField("event_date", T.DateType())])
MANIFEST = "generation string, covered array<string>, created timestamp"


class DocumentStore:
    def __init__(self, spark: SparkSession, root: str, history: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = history

    # -- layout -------------------------------------------------------------
    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    @property
    def batch_log_path(self) -> str:
        return f"{self.root}/_batches"

    def _log(self, kind: str, writer: str, batch_id: int, write_id: str, key: str = "") -> None:
        """Add a log entry.  Its file name says everything, so a listing reads the whole log."""
        write_small_file(self.spark, self.batch_log_path, f"{kind}__{writer}__{int(batch_id)}__{write_id}__{key}", "")

    def _log_entries(self, kind: str | None = None) -> list[tuple[str, int, str, str]]:
        """(writer, batch_id, write id, key) of the entries of one kind, or of all."""
        found = [n.split("__") for n in list_names(self.spark, self.batch_log_path) if n.count("__") == 4]
        return [(w, int(b), i, k) for f, w, b, i, k in found if kind in (None, f)]

    def _exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def _manifest(self):
        if not self._exists(self.manifest_path):
            return None
        return (self.spark.read.schema(MANIFEST).json(self.manifest_path)
                .orderBy(F.col("created").desc()).first())

    # -- writing ------------------------------------------------------------
    def write_batch(self, docs: DataFrame, batch_id: int | None, writer: str,
                    processing_ts=None, replay_key: str | None = None, batch_of: str | None = None) -> int:
        """Append one batch of documents and return its batch id.

        Without a ``batch_id`` the next free one is reserved.  A stream names
        its checkpoint and epoch in ``replay_key``; a replayed epoch then keeps
        its first id.  Documents without an id are not stored.  ``docs`` may
        have a column ``deleted`` that marks documents to remove, a column
        ``writer`` of its own, and a column ``summary`` for documents that
        stand for several others.  ``batch_of`` names a column with the batch of
        each document, for a write of several batches up to ``batch_id``.
        """
        key = hashlib.sha256(replay_key.encode()).hexdigest()[:32] if replay_key else ""
        if batch_id is None:
            earlier = [b for _, b, _, k in self._log_entries("begun") if key and k == key]
            batch_id = min(earlier) if earlier else self.next_batch_id()
        write_id = uuid.uuid4().hex
        self._log("begun", writer, batch_id, write_id, key)
        rows = docs
        if "sensor_processing_timestamp" not in rows.columns:
            rows = rows.withColumn("sensor_processing_timestamp",
                                   processing_ts if processing_ts is not None
                                   else F.lit(None).cast("timestamp"))
        own = {"writer": F.lit(writer), "deleted": F.lit(False), "summary": F.lit(None).cast(SUMMARY)}
        (rows.where(F.col("doc_id").isNotNull())
         .withColumns({c: v for c, v in own.items() if c not in rows.columns})
         .withColumn("batch_id", F.col(batch_of) if batch_of else F.lit(int(batch_id)).cast("long"))
         .withColumn("event_date", utc_date(F.col("sensor_timestamp")))
         .select(*[f.name for f in GENERATION.fields])
         .hint("rebalance", "event_date")
         .write.partitionBy("event_date").parquet(f"{self.batches_path}/write={write_id}"))
        self._log("done", writer, batch_id, write_id, key)
        return int(batch_id)

    # -- reading ------------------------------------------------------------
    def _live_writes(self, covered: list[str]) -> list[str]:
        """Ids of the complete writes that no compaction has folded in."""
        return sorted({i for _, _, i, _ in self._log_entries("done")} - set(covered))

    def _read_writes(self, write_ids: list[str]) -> DataFrame | None:
        if not write_ids:
            return None
        paths = [f"{self.batches_path}/write={i}" for i in write_ids]
        return (self.spark.read.schema(GENERATION).option("basePath", self.batches_path).parquet(*paths)
                .select(*STORED_COLUMNS))

    def _read_history(self) -> DataFrame:
        return (self.spark.read.schema(DOCUMENT).parquet(self.history)
                .withColumns({"summary": F.lit(None).cast(SUMMARY), "deleted": F.lit(False),
                              "event_date": utc_date(F.col("sensor_timestamp"))}))

    def writes(self, days: tuple[datetime, datetime] | None = None) -> DataFrame:
        """All live write rows, with their ``event_date``.

        ``days`` limits the rows to UTC days from the first instant's day to
        the second's, inclusive: a partition filter on partitioned files and
        a pushed-down time filter on the flat history.
        """
        def on_days(df: DataFrame, partitioned: bool) -> DataFrame:
            if days is None:
                return df
            lo, hi = (utc_date(F.lit(d).cast("timestamp")) for d in days)
            if partitioned:
                return df.where((F.col("event_date") >= lo) & (F.col("event_date") <= hi))
            start = F.to_utc_timestamp(lo.cast("timestamp"), "UTC")
            end = F.to_utc_timestamp(F.date_add(hi, 1).cast("timestamp"), "UTC")
            return df.where((F.col("sensor_timestamp") >= start) & (F.col("sensor_timestamp") < end))

        manifest = self._manifest()
        parts = []
        if manifest is not None:
            parts.append(on_days(self.spark.read.schema(GENERATION).parquet(manifest["generation"]), True))
        elif self.history is not None:
            parts.append(on_days(self._read_history(), False))
        batches = self._read_writes(self._live_writes(list(manifest["covered"]) if manifest is not None else []))
        if batches is not None:
            parts.append(on_days(batches, True))
        if not parts:
            return self.spark.createDataFrame([], GENERATION)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current(self, with_date: bool = False, with_summary: bool = False) -> DataFrame:
        """The last write of every document id that is not deleted."""
        unwanted = [c for c, wanted in (("event_date", with_date), ("summary", with_summary)) if not wanted]
        return self._standing(self.writes()).drop(*unwanted)

    @staticmethod
    def _standing(writes: DataFrame) -> DataFrame:
        return resolve_current(writes, partition_cols=("event_date",)).where(~F.col("deleted")).drop("deleted")

    def scan(self, sensor_ids: list[str], start: datetime, end: datetime) -> DataFrame:
        """Current documents of ``sensor_ids`` with ``start <= sensor_timestamp < end``.

        The day filter is applied before resolution, where it prunes date
        partitions; it is exact because all writes of an id share its day.
        """
        lo = F.lit(start).cast("timestamp")
        hi = F.lit(end).cast("timestamp")
        cur = self._standing(self.writes(days=(start, end)))
        return (cur.where(F.col("sensor_id").isin(list(sensor_ids))
                          & (F.col("sensor_timestamp") >= lo) & (F.col("sensor_timestamp") < hi))
                .drop("event_date", "summary"))

    def max_batch_id(self) -> int:
        """Greatest batch id reserved so far, -1 for an empty store.

        Read from the log; the history's greatest id is scanned once, from its
        batch_id column alone, and then logged.
        """
        log = self._log_entries()
        if self.history is not None and not any(w == "history" for w, *_ in log):
            row = self.spark.read.schema(DOCUMENT).parquet(self.history).agg(F.max("batch_id").alias("m")).first()
            top = -1 if row["m"] is None else int(row["m"])
            self._log("begun", "history", top, uuid.uuid4().hex)
            log.append(("history", top, "", ""))
        return max((batch for _, batch, _, _ in log), default=-1)

    def next_batch_id(self) -> int:
        return self.max_batch_id() + 1

    # -- compaction ---------------------------------------------------------
    def compact(self) -> str:
        """Rewrite the live files as one row per doc_id, partitioned by day.

        The log is read first, and exactly the writes complete by then are
        folded in, so one that ends while compaction runs stays live.  Deletion
        markers go, unless a write is still open that they may have to hide.
        """
        log = self._log_entries("begun")
        manifest = self._manifest()
        covered = list(manifest["covered"]) if manifest is not None else []
        fresh = self._live_writes(covered)
        covered += fresh
        base = None
        if manifest is not None:
            base = self.spark.read.schema(GENERATION).parquet(manifest["generation"])
        elif self.history is not None:
            base = self._read_history()
        live = self._read_writes(fresh)
        parts = [p for p in (base, live) if p is not None]
        if not parts:
            return ""
        writes = parts[0]
        for p in parts[1:]:
            writes = writes.unionByName(p)
        generation = f"{self.root}/generations/g-{uuid.uuid4().hex[:12]}"
        open_writes = {i for w, _, i, _ in log if w != "history"} - set(covered)
        last = resolve_current(writes, partition_cols=("event_date",))
        ((last if open_writes else last.where(~F.col("deleted")))
         .select(*STORED_COLUMNS)
         .hint("rebalance", "event_date")
         .write.partitionBy("event_date").parquet(generation))
        entry = self.spark.createDataFrame(
            [(generation, covered, datetime.now())], MANIFEST)
        entry.coalesce(1).write.mode("append").json(self.manifest_path)
        return generation
