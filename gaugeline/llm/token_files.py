"""Token ids in Parquet files that allow selective reads.

Documents lie in ascending order of doc_id, one row each, with their token
ids as a list column.  The ids are dictionary-encoded, which packs a
vocabulary of 50,000 into 16 bits an id; doc_id and the counts are
delta-encoded.  Row groups are bounded in size, and page indexes let a reader
that filters on doc_id skip the pages of all other documents.  The counts can
be read without touching the ids.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .worker_caches import make_room, remembered

LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "compression": "zstd",
}
CACHED_WORDS = 400_000  # words with their punctuation, and as many runs of letters, that a Python worker remembers
JOINED_RUNS = 1_000
LATIN_WORD = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]*)([!-/:-@\[-`{-~]*)")


class CachedEncoder:
    """Token ids as the tokenizers library gives them, asking it only once for each run of letters.

    The tokenizer must ignore case, drop white space, and never join text
    across it or across the border of letters and punctuation.  Then a run has
    the same ids everywhere.
    """

    def __init__(self, definition: str) -> None:
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        model = json.loads(definition)["model"]
        suffix = model.get("end_of_word_suffix")
        self.ends = np.zeros(max(model["vocab"].values()) + 1, dtype=bool)
        self.ends[[i for token, i in model["vocab"].items() if suffix and token.endswith(suffix)]] = True
        self.words: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        make_room(self.words, CACHED_WORDS)
        known = self.words
        split = [t.replace("\n", " ").split(" ") for t in texts]
        missing = list(set().union(*split).difference(known))
        found = [LATIN_WORD.fullmatch(w) for w in missing]
        parts = [(m[1].lower(), m[2]) if m else None for m in found]
        self._learn({run for p in parts if p for run in p})
        others = [w for w, p in zip(missing, parts, strict=True) if not p]
        known.update(zip(others, self._alone(others), strict=True))
        runs = self.runs
        known.update((w, runs[p[0]] + runs[p[1]]) for w, p in zip(missing, parts, strict=True) if p)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _alone(self, texts: list[str]) -> list[bytes]:
        return [array("i", x.ids).tobytes() for start in range(0, len(texts), 10_000)
                for x in self.library.encode_batch_fast(texts[start:start + 10_000], add_special_tokens=False)]

    def _learn(self, wanted: set[str]) -> None:
        """Encode runs of one kind of sign many at a time, and part their ids behind the tokens that end a word."""
        if len(self.runs) > CACHED_WORDS:
            make_room(self.runs, CACHED_WORDS)
            self.runs[""] = b""
        new = list(wanted.difference(self.runs))
        for start in range(0, len(new), JOINED_RUNS):
            some = new[start:start + JOINED_RUNS]
            ids = np.array(self.library.encode(" ".join(some), add_special_tokens=False).ids, "<i4")
            cuts = (np.flatnonzero(self.ends[ids]) + 1).tolist()
            if len(cuts) == len(some):
                packed = ids.tobytes()
                self.runs.update((run, packed[4 * a:4 * b]) for run, a, b in zip(some, [0, *cuts[:-1]], cuts, strict=True))
            else:
                self.runs.update(zip(some, self._alone(some), strict=True))


def encode_texts(texts: list[str], definition: str) -> list[bytes]:
    """Encode with the worker's own :class:`CachedEncoder`."""
    return remembered(f"token files {zlib.crc32(definition.encode())}", lambda: CachedEncoder(definition)).encode(texts)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write it to the new folder ``path``.

    ``end_id`` closes each document; a null text counts as empty and has only
    that.  Rows without a doc_id come first.  Rows that repeat a doc_id are all
    written.  ``tokenizer_file`` is read on Spark's driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<i4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                ids = [x + end for x in encode_texts([x.as_py() or "" for x in some.column("text")], definition.value)]
                counts = np.array([len(x) // 4 for x in ids], np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                                  pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.record_batch([some.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(counts), tokens],
                                      names=["doc_id", "part", "n_tokens", "tokens"])

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, part int, n_tokens int, tokens array<int>").write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, part, n_tokens, tokens)``; filters on doc_id and the choice of columns reach the files."""
    return spark.read.parquet(path)


def token_positions(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` for every row of :func:`read_token_files`.

    ``start`` counts the ids of all documents before this one, and
    ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit
    integers.  The running count is taken within each part of the files and
    raised by the total of the parts before.
    """
    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids, at = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.record_batch([*batch.select(["doc_id", "part", "n_tokens"]).columns, pa.array(sums, pa.int64())],
                                  names=["doc_id", "part", "n_tokens", "ids_crc32"])

    rows = tokens.mapInArrow(checksum, "doc_id long, part int, n_tokens int, ids_crc32 long")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(totals, "part")
            .select("doc_id", (F.col("earlier") + F.col("inside")).alias("start"), F.col("n_tokens").cast("long"), "ids_crc32"))
