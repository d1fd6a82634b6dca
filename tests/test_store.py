from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gaugeline.operators.documents import resolve_current
from gaugeline.plans.live import live_rollup_job
from gaugeline.plans.topic import topic_rollup_job
from gaugeline.session import run_dir
from gaugeline.sinks.store import DocumentStore
from gaugeline.sources.tables import read_table, table_path

DOC = ("doc_id string, sensor_id string, sensor_name string, sensor_value float, "
       "sensor_timestamp timestamp, sensor_processing_timestamp timestamp, seq long")


def _docs(spark, rows):
    t = datetime(2020, 5, 20, 10, tzinfo=timezone.utc)
    return spark.createDataFrame([(d, "1", "n", v, t, None, s) for d, v, s in rows], DOC)


def test_replay_in_any_order_gives_last_write(spark):
    store = DocumentStore(spark, run_dir(spark, "test-replay"))
    b0 = _docs(spark, [("a", 1.0, 1), ("b", 2.0, 2)])
    b1 = _docs(spark, [("a", 5.0, 3), ("a", 9.0, 4)])
    for batch, df in [(0, b0), (1, b1), (1, b1), (0, b0)]:
        store.write_batch(df, batch, "raw")
    cur = {r["doc_id"]: r["sensor_value"] for r in store.current().collect()}
    assert cur == {"a": 9.0, "b": 2.0}
    assert store.writes().distinct().count() == 4


def test_compaction_keeps_current_state(spark, sf001):
    store = DocumentStore(spark, run_dir(spark, "test-compact"), history=table_path(sf001, "store_doc"))
    before = store.current()
    store.compact()
    after = store.current()
    assert store.writes().count() == after.count()
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    late = _docs(spark, [("late-doc", 1.0, 1)])
    store.write_batch(late, 10**9, "raw")
    store.compact()
    assert store.current().where(F.col("doc_id") == "late-doc").count() == 1
    assert store.writes().count() == after.count() + 1


def test_current_documents_resolution(spark, sf001):
    writes = read_table(spark, sf001, "store_doc")
    cur = resolve_current(writes)
    assert cur.count() == writes.select("doc_id").distinct().count()
    best = writes.groupBy("doc_id").agg(F.max(F.struct("batch_id", "seq")).alias("m"))
    joined = cur.join(best, "doc_id")
    assert joined.where((F.col("batch_id") != F.col("m.batch_id")) | (F.col("seq") != F.col("m.seq"))).count() == 0


def test_range_scan_prunes_date_partitions(spark, sf001):
    store = DocumentStore(spark, run_dir(spark, "test-scan"), history=table_path(sf001, "store_doc"))
    store.compact()
    start, end = datetime(2026, 3, 9, tzinfo=timezone.utc), datetime(2026, 3, 16, tzinfo=timezone.utc)
    scan = store.scan(["0", "1"], start, end)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    full = store.current().where(F.col("sensor_id").isin("0", "1")
                                 & (F.col("sensor_timestamp") >= F.lit(start))
                                 & (F.col("sensor_timestamp") < F.lit(end)))
    assert scan.exceptAll(full).count() == 0 and full.exceptAll(scan).count() == 0


def test_writes_during_and_after_compaction_are_kept(spark, monkeypatch):
    store = DocumentStore(spark, run_dir(spark, "test-races"))
    store.write_batch(_docs(spark, [("a", 1.0, 1)]), 0, "raw")
    read = DocumentStore._read_writes

    def write_meanwhile(self, ids):
        monkeypatch.setattr(DocumentStore, "_read_writes", read)
        self.write_batch(_docs(spark, [("meanwhile", 2.0, 1)]), 1, "raw")
        return read(self, ids)

    monkeypatch.setattr(DocumentStore, "_read_writes", write_meanwhile)
    store.compact()
    store.write_batch(_docs(spark, [("a", 1.0, 1), ("larger", 3.0, 2)]), 0, "raw")  # the same batch again, with more rows
    assert {r["doc_id"] for r in store.current().collect()} == {"a", "meanwhile", "larger"}


def test_streams_follow_earlier_batches_and_replays_keep_their_id(spark):
    store = DocumentStore(spark, run_dir(spark, "test-ids"))
    store.write_batch(_docs(spark, [("a", 1.0, 1)]), 7, "raw")
    first = store.write_batch(_docs(spark, [("a", 2.0, 1)]), None, "rollup", replay_key="one#0")
    other = store.write_batch(_docs(spark, [("b", 5.0, 1)]), None, "raw", replay_key="two#0")
    again = store.write_batch(_docs(spark, [("a", 2.0, 1)]), None, "rollup", replay_key="one#0")
    assert (first, other, again) == (8, 9, 8)
    assert {r["doc_id"]: r["sensor_value"] for r in store.current().collect()} == {"a": 2.0, "b": 5.0}


def test_a_stopped_write_is_not_read_and_its_id_not_used_again(spark, monkeypatch):
    store = DocumentStore(spark, run_dir(spark, "test-stop"))
    log = DocumentStore._log

    def stop(self, kind, *args):
        if kind == "done":
            raise KeyboardInterrupt
        log(self, kind, *args)

    monkeypatch.setattr(DocumentStore, "_log", stop)
    with pytest.raises(KeyboardInterrupt):
        store.write_batch(_docs(spark, [("a", 1.0, 1)]), None, "raw")
    monkeypatch.setattr(DocumentStore, "_log", log)
    assert store.current().count() == 0 and store.next_batch_id() == 1


STORED = DOC + ", writer string, batch_id long"
