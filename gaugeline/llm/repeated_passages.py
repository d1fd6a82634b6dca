"""Remove passages that repeat across documents, found with content-defined chunks.

A gear rolling hash runs over the words of a text: each step shifts the hash
left by one bit and adds a random number that belongs to the word.  A chunk
ends at the least hash of every seven words in a row, so none is longer.  That
depends only on the words nearby, so an insertion moves no boundary further on,
and a shared passage is cut alike in every document, wherever it stands.

Single chunks are short enough to meet by chance in a large corpus.  So what is
compared are runs of chunks that together have a least number of words; of equal
runs, the one of the least (doc_id, position) stays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .repeated_keys import part_count, repeated_keys
from .word_hashes import BASE, INVERSE, SLOTS, as_texts, mixed, powers, slices, words

NEAR = 7  # the most words in a chunk; the average is (NEAR + 1) / 2
MIN_WORDS = 20
FOUND = "text string, n_removed long, first_doc_ids array<long>, spans array<struct<start: long, end: long>>"


def chunk_ends(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each word ends a chunk: as the first of the least in some ``NEAR`` words in a row, or as the last of its text."""
    counts = np.diff(offsets)
    at = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts) + 1
    word = np.zeros(len(hashes) + len(counts) + 1, np.uint64)
    word[at] = hashes
    gear = np.zeros_like(word)  # with a zero between texts, less than any word has, so that no stretch of words crosses it
    gear[at] = word[at] + (word[at - 1] << np.uint64(1)) | np.uint64(1)
    reach = np.zeros(len(gear), np.int8)  # words around that are not less
    left, right = np.ones(len(gear), bool), np.ones(len(gear), bool)
    for k in range(1, NEAR):
        left[k:] &= gear[:-k] > gear[k:]
        left[:k] = False
        right[:-k] &= gear[k:] >= gear[:-k]
        right[-k:] = False
        reach += left
        reach += right
    last = reach[at] >= NEAR - 1
    last[offsets[1:][counts > 0] - 1] = True
    return last


def chunks(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """``(text, digest, start word, stop word, start byte, end byte)`` of every chunk, in text order.

    Words and bytes count from the start of the first text; the last chunk of a text ends with the text's last word.
    """
    hashes, offsets, starts, ends = words(texts)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 4
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    stop = np.flatnonzero(chunk_ends(hashes, offsets)) + 1
    start = np.concatenate([[0], stop[:-1]])
    place = np.arange(len(hashes)) - np.repeat(start, stop - start)
    # a word's part in the digest depends on its place in the chunk
    digest = mixed(np.add.reduceat(mixed(hashes + place.astype(np.uint64) * SLOTS[0]), start) + (stop - start).astype(np.uint64))
    return owner[start], digest, start, stop, starts[start], ends[stop - 1]


def shortest_runs(owner: np.ndarray, start: np.ndarray, stop: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(last, first)``: where the shortest run of ``min_words`` words from each chunk on ends, and where the one up to it starts.

    -1 stands for no such run within the text.  In any longer run, these runs cover every chunk.
    """
    last = np.searchsorted(stop, start + min_words)
    last[np.append(owner, -1)[last] != owner] = -1
    first = np.searchsorted(start, stop - min_words, side="right") - 1
    first[owner[first] != owner] = -1
    return last, first


def run_keys(texts: pa.Array, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, key, place)`` of every shortest run: place 2 i for the one from chunk i of the text on, 2 i + 1 for the one up to it."""
    owner, digest, start, stop, _, _ = chunks(texts)
    last, first = shortest_runs(owner, start, stop, min_words)
    at = np.arange(len(owner))
    onward, upward = np.flatnonzero(last >= 0), np.flatnonzero((first >= 0) & (last[first] != at))  # each run once
    a, b = np.concatenate([onward, first[upward]]), np.concatenate([last[onward], upward])
    sums = np.zeros(len(owner) + 1, np.uint64)
    np.cumsum(digest * powers(BASE, len(owner) + 1)[:-1], out=sums[1:])
    place = 2 * (at - np.searchsorted(owner, owner))
    return owner[a], mixed((sums[b + 1] - sums[a]) * powers(INVERSE, len(owner) + 1)[a]), np.concatenate([place[onward], place[upward] + 1])


def covered(n: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Ranges ``(a, b)`` of the ``n`` chunks that lie in any of the runs from ``first`` to ``last``; b is not in the range."""
    inside = np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(last + 1, minlength=n + 1)) > 0
    return np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2)


def repeated_runs(last: np.ndarray, first: np.ndarray, places: np.ndarray, first_places: np.ndarray, first_ids: np.ndarray, doc_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``(ranges, sources)``: chunks of a text to remove, and the documents that hold them.

    A run that overlaps its own earlier copy, as in one word said again and again,
    is no repeat unless another document holds that copy.
    """
    def ends(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, onward = np.minimum(places // 2, len(last) - 1), places % 2 == 0
        return np.where(onward, at, first[at]), np.where(onward, last[at], at)

    there = places // 2 < len(last)
    places, first_places, first_ids = places[there], first_places[there], first_ids[there]
    if not len(places):
        return np.zeros((0, 2), np.int64), first_ids
    (a, b), own = ends(places), first_ids == doc_id
    again = ~own | (ends(first_places)[1] < a) | np.isin(first_places, places[~own])
    again &= (a >= 0) & (b >= 0)
    return covered(len(last), a[again], b[again]), np.unique(first_ids[again])


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, text, n_removed, first_doc_ids, spans)`` for every row of ``docs`` (doc_id, text).

    Columns of ``docs`` named in ``keep`` come with them.

    ``spans`` has the start and the end, in code points of the old text, of each
    removed passage.  Each removed word lies in at least ``min_words`` words that stand
    in the same order in one document with a smaller id or earlier in the same one.
    With the default, every passage of over 50 words that repeats is found, and at
    most 14 words at each of its ends stay.  ``first_doc_ids``
    lists documents that hold the removed words, ``n_removed`` counts removed
    code points, and ``text`` is what remains.  A document without repeats keeps
    its text and has empty lists; null text stays null.  Rows without an id keep
    their text and are no source of repeats.  If rows repeat an id, a passage that
    repeats in one of them is looked for at the same place in the others too.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = (repeated_keys(texts.where("id is not null"), lambda column: run_keys(column, min_words), part_count(docs, "text"))
             .groupBy("id").agg(F.collect_list(F.struct("place", "first_id", "first_place")).alias("repeats")))
    whole = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.struct(F.lit(1).alias("row"), *keep).alias("rest"))
    joined = whole.join(found, "id", "left").select(
        "id", "text", "rest", F.col("repeats.place").alias("places"), F.col("repeats.first_id").alias("first_ids"), F.col("repeats.first_place").alias("first_places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every_text = as_texts(batch.column("text"))
            for low, high in slices(every_text):
                part = batch.slice(low, high - low)
                texts, out = every_text[low:high], []
                owner, _, start_word, stop_word, starts, ends = chunks(texts)
                last, first = shortest_runs(owner, start_word, stop_word, min_words)
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                base = int(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset])
                at_text = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] - base
                columns = (part.column(c) for c in ("id", "text", "places", "first_ids", "first_places"))
                for i, (doc, text, places, first_ids, first_places) in enumerate(zip(*columns, strict=True)):
                    if not places.is_valid or not text.is_valid:
                        out.append((text.as_py(), 0, [], []))
                        continue
                    a, b = bounds[i], bounds[i + 1]
                    runs, sources = repeated_runs(last[a:b] - a, first[a:b] - a, places.values.to_numpy(), first_places.values.to_numpy(), first_ids.values.to_numpy(), doc.as_py())
                    if not len(runs):
                        out.append((text.as_py(), 0, [], []))
                        continue
                    raw = text.as_py().encode()
                    kept, spans, done, chars = [], [], 0, 0
                    for x, y in runs:
                        start, end = int(starts[a + x] - at_text[i]), int(ends[a + y - 1] - at_text[i])
                        before, gone = raw[done:start].decode(), raw[start:end].decode()
                        kept.append(before)
                        spans.append({"start": chars + len(before), "end": chars + len(before) + len(gone)})
                        chars, done = spans[-1]["end"], end
                    kept.append(raw[done:].decode())
                    out.append(("".join(kept), sum(s["end"] - s["start"] for s in spans), sources.tolist(), spans))
                kinds = [pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
                yield pa.record_batch([part.column("id"), part.column("rest"), *(pa.array(c, type=t) for c, t in zip(zip(*out, strict=True), kinds, strict=True))],
                                      names=["doc_id", "rest", "text", "n_removed", "first_doc_ids", "spans"])

    schema = T.StructType([T.StructField("doc_id", T.LongType()), joined.schema["rest"], *T.StructType.fromDDL(FOUND).fields])
    return joined.mapInArrow(cut, schema).select("doc_id", "text", "n_removed", "first_doc_ids", "spans", *(F.col("rest")[c].alias(c) for c in keep))
