"""Remove every long byte string that a corpus holds more than once, with suffix arrays over shards.

Equal strings must meet in one shard.  Of the short anchors inside a string of
``WIDTH`` bytes, the one with the least hash is the same wherever the string
stands.  So a text is cut into runs of strings that share their least anchor,
and each run's bytes form a context filed under that anchor.

* Anchors with a single context hold no repeats and go no further.
* A context that occurs twice is repeated as a whole.
* Different contexts under one anchor are compared by suffix arrays, in shards
  of bounded size.

An anchor with very many contexts (a passage in a third of all documents, say)
is split: strings are dealt by the place of the anchor within them, one half of
the places at a time, and each half is filed under the bytes that all strings
with such places share.  Halving ends at single places, where equal strings are
equal contexts and need no array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize
from .suffix_arrays import repeated_starts
from .word_hashes import BASE, INVERSE, mixed, powers

WIDTH, ANCHOR = 400, 160
CROWD = 1000  # contexts under one anchor that are compared in one shard at most
SHARD_BYTES = 2 << 20
BLOCK = 1 << 20

FOUND = "key long, context long, first int, last int"


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    rows = np.concatenate([values, np.full(-len(values) % width, ~np.uint64(0))]).reshape(-1, width)
    after = np.minimum.accumulate(rows, axis=1).ravel()
    before = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(before[:n], after[width - 1:width - 1 + n])


def contexts_of(text: np.ndarray, width: int, anchor: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(keys, starts, counts, leads)``: runs of strings that share their least anchor, by the text's blocks.

    ``leads`` tells how far the anchor lies behind the run's start.
    """
    total = len(text) - width + 1
    for low in range(0, total, BLOCK):
        some = text[low:min(low + BLOCK, total) + width - 1]
        sums = np.zeros(len(some) + 1, dtype=np.uint64)
        np.cumsum((some + np.uint64(1)) * powers(BASE, len(some)), out=sums[1:])
        keys = mixed((sums[anchor:] - sums[:-anchor]) * powers(INVERSE, len(some) - anchor + 1))
        place = np.arange(len(keys), dtype=np.uint64)
        least = (window_least(keys & ~np.uint64((1 << 21) - 1) | place, width - anchor + 1) & np.uint64((1 << 21) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(least, prepend=-1))
        yield keys[least[starts]], low + starts, np.diff(starts, append=len(least)), least[starts] - starts


def cut_contexts(texts: DataFrame, width: int, anchor: int) -> DataFrame:
    """``(text_id, start, count, lead, key, context)``: ``count`` strings of ``width`` bytes from ``start`` on."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_id, body in zip(batch.column("text_id"), batch.column("body"), strict=True):
                view = memoryview(body.as_buffer())
                for keys, starts, counts, leads in contexts_of(np.frombuffer(view, dtype=np.uint8), width, anchor):
                    digests = np.array([xxhash.xxh3_64_intdigest(view[a:a + n + width - 1]) for a, n in zip(starts.tolist(), counts.tolist(), strict=True)], dtype=np.uint64)
                    yield pa.record_batch([pa.repeat(text_id, len(keys)), pa.array(starts.astype(np.int32)), pa.array(counts.astype(np.int32)), pa.array(leads.astype(np.int32)),
                                           pa.array(keys.view(np.int64)), pa.array(digests.view(np.int64))], names=["text_id", "start", "count", "lead", "key", "context"])

    return texts.mapInArrow(cut, "text_id binary, start int, count int, lead int, key long, context long")


def compare_in_shards(contexts: DataFrame, width: int) -> DataFrame:
    """Runs of repeated strings in different contexts of the same anchor."""
    size = contexts.agg(F.sum(F.length("body"))).first()[0] or 0

    def compare(group: pa.Table) -> pa.Table:
        found = repeated_starts([x.as_buffer().to_pybytes() for x in group.column("body").combine_chunks()], width)
        rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
        at = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
        opens = np.ones(len(at), dtype=bool)
        opens[1:] = (rows[1:] != rows[:-1]) | (at[1:] != at[:-1] + 1)
        closes = np.append(opens[1:], True) if len(at) else opens
        chosen = group.select(["key", "context"]).take(pa.array(rows[opens]))
        return pa.table([*chosen.columns, pa.array(at[opens].astype(np.int32)), pa.array(at[closes].astype(np.int32))], names=["key", "context", "first", "last"])

    shard = F.pmod(F.xxhash64("key"), F.lit(size // SHARD_BYTES + 1))
    return contexts.select("key", "context", "body", shard.alias("shard")).groupBy("shard").applyInArrow(compare, FOUND)


def halved(contexts: DataFrame, width: int, places: int) -> DataFrame:
    """Every context dealt by the place of the anchor in its strings, ``places`` neighbouring places together."""

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                lead, end = row["lead"], row["lead"] - row["count"]  # the anchor's place falls from lead to end + 1
                while lead > end:
                    least = lead // places * places
                    count = lead - max(least - 1, end)
                    first = row["lead"] - lead
                    body = row["body"][first:first + count + width - 1]
                    shared = row["body"][row["lead"] - least:row["lead"] - least - places + 1 + width]
                    key, context = (int(np.uint64(xxhash.xxh3_64_intdigest(x, seed=least)).view(np.int64)) for x in (shared, body))
                    rows.append((row["key"], row["context"], first, key, context, count, lead, row["copies"], body))
                    lead -= count
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 9, kinds, strict=True)],
                                  names=["old_key", "old_context", "shift", "key", "context", "count", "lead", "copies", "body"])

    return contexts.select("key", "context", "count", "lead", "copies", "body").mapInArrow(
        halve, "old_key long, old_context long, shift int, key long, context long, count int, lead int, copies long, body binary")


def compared(contexts: DataFrame, width: int, folder: str, crowd: int, places: int) -> DataFrame:
    """Runs of repeated strings among different contexts of one anchor, however many there are.

    ``contexts`` has a row for each distinct ``(key, context)`` with its ``count``, ``lead``, ``copies`` and ``body``; the anchor has one of ``places`` places in their strings.
    """
    members = contexts.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    sized = materialize(contexts.join(members, "key"), f"{folder}/contexts")
    found = materialize(compare_in_shards(sized.where(F.col("members") <= crowd), width), f"{folder}/found")
    crowded = sized.where(F.col("members") > crowd)
    if crowded.isEmpty():
        return found
    halves = materialize(halved(crowded, width, places // 2), f"{folder}/halves")
    distinct = halves.groupBy("key", "context").agg(F.sum("copies").alias("copies"), *[F.first(c).alias(c) for c in ("count", "lead", "body")])
    whole = distinct.where("copies > 1").select("key", "context", F.lit(0).alias("first"), (F.col("count") - 1).alias("last"))
    inner = whole.unionByName(compared(distinct, width, f"{folder}/halved", crowd, places // 2))
    moved = halves.join(inner, ["key", "context"]).select(F.col("old_key").alias("key"), F.col("old_context").alias("context"),
                                                          (F.col("first") + F.col("shift")).alias("first"), (F.col("last") + F.col("shift")).alias("last"))
    return found.unionByName(moved)


def repeated_ranges(texts: DataFrame, folder: str, width: int, anchor: int, crowd: int) -> DataFrame:
    """``(text_id, ranges)``: for each text with repeats, the first and last starts of runs of repeated strings."""
    cuts = materialize(cut_contexts(texts, width, anchor), f"{folder}/cuts")
    distinct = materialize(cuts.groupBy("key", "context").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("text_id", "start", "count", "lead")).alias("at")),
                           f"{folder}/distinct")
    several = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("key")
    wanted = (distinct.join(several, "key", "left_semi").groupBy("at.text_id")
              .agg(F.collect_list(F.struct("key", "context", "copies", "at.start", "at.count", "at.lead")).alias("wanted")))
    bodies = (texts.join(wanted, "text_id").select("text_id", "body", F.explode("wanted").alias("w"))
              .select("w.*", F.expr(f"substring(body, w.start + 1, w.count + {width - 1})").alias("body")).dropDuplicates(["key", "context"]))
    whole = distinct.where("copies > 1").select("key", "context", F.lit(0).alias("first"), (F.col("at.count") - 1).alias("last"))
    found = whole.unionByName(compared(bodies.drop("start"), width, f"{folder}/compared", crowd, 1 << (width - anchor).bit_length()))
    return (cuts.join(found, ["key", "context"]).groupBy("text_id")
            .agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))).alias("ranges")))


def remove_repeated_bytes(docs: DataFrame, folder: str, width: int = WIDTH, anchor: int = ANCHOR, crowd: int = CROWD) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs`` (doc_id, text; others are ignored).

    Removes each byte covered by a string of ``width`` bytes that also starts
    anywhere else, in the same text or another; overlapping ones count.
    ``kept`` holds the bytes that remain, joined, and may end inside a
    character.  A null text is empty.  Rows that repeat a doc_id are documents
    of their own, and nothing of a repeated text of ``width`` bytes or more is
    kept.  ``folder`` is a new folder that all executors share.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", body.alias("body"), F.unhex(F.md5(body)).alias("text_id"))
    ranges = repeated_ranges(texts.where(F.length("body") >= width).select("text_id", "body"), folder, width, anchor, crowd)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, ranges in zip(batch.column("body"), batch.column("ranges"), strict=True):
                body = body.as_buffer()
                if not ranges.is_valid:
                    rows.append((len(body), 0, 0, body.to_pybytes()))
                    continue
                first, last = (ranges.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                edges = np.bincount(first, minlength=len(body) + 1) - np.bincount(last + width, minlength=len(body) + 1)
                gone = np.cumsum(edges)[:-1] > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
                rows.append((len(body), int(gone.sum()), spans, np.frombuffer(body, dtype=np.uint8)[~gone].tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 4, kinds, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = dict(docs.dtypes)["doc_id"]
    return texts.join(ranges, "text_id", "left").select("doc_id", "body", "ranges").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
