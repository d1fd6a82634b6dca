"""Group spelling variants: words that differ by one letter, led by their most frequent form.

Letters are hashed to a few symbols.  A word's reduced form is its symbols in
order, and two words one edit apart have reduced forms at most one edit apart.
Every word makes the full one-edit neighbourhood of its reduced form, which
meets the reduced vocabulary in a join; the join's condition then compares the
words themselves.  A pair of words meets under exactly one key, so nothing has
to be made distinct afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize
from .key_filters import key_filter, may_hold
from .word_hashes import BASE, INVERSE, mixed, powers

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"
SYMBOLS = 8
LEAST_LENGTH, LEAST_COUNT = 5, 3
BLOCK_LETTERS = 1 << 15


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, run)`` for every run of letters of every text, with A-Z in lower case."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))).alias("run"))


def reduced_symbols(letters: np.ndarray) -> np.ndarray:
    """The symbol, from 1 to ``SYMBOLS``, of each code point."""
    return (mixed(letters.astype(np.uint64)) >> np.uint64(32)) % np.uint64(SYMBOLS) + np.uint64(1)


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, symbols)`` for words of one length at a time, a row of symbols for each word."""
    symbols = reduced_symbols(np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32))
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for block in np.array_split(rows, len(rows) * max(int(length), 1) // BLOCK_LETTERS + 1):
            if len(block):
                yield block, symbols[starts[block][:, None] + np.arange(length)]


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of each row; the last is the hash of the whole row."""
    out = np.zeros((len(symbols), symbols.shape[1] + 1), dtype=np.uint64)
    np.cumsum(symbols * powers(BASE, symbols.shape[1])[None, :], axis=1, out=out[:, 1:]) if symbols.shape[1] else None
    return out


def neighbourhood(symbols: np.ndarray) -> np.ndarray:
    """Hashes of each row itself and of every row one replaced, deleted or inserted symbol away, with repeats."""
    n, length = symbols.shape
    power = powers(BASE, length + 1)
    sums = prefix_sums(symbols)
    whole = sums[:, -1:]
    any_symbol = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    replaced = whole[:, :, None] + (any_symbol - symbols[:, :, None]) * power[:-1, None]
    deleted = sums[:, :-1] + (whole - sums[:, 1:]) * np.uint64(INVERSE)
    inserted = (sums + (whole - sums) * np.uint64(BASE))[:, :, None] + any_symbol * power[:, None]
    return np.concatenate([whole, replaced.reshape(n, -1), deleted, inserted.reshape(n, -1)], axis=1)


def reduced_vocabulary(words: DataFrame) -> DataFrame:
    """``words`` with ``key``, the hash of the reduced form."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(len(batch), dtype=np.uint64)
            for rows, symbols in by_length(batch.column("word")):
                keys[rows] = mixed(prefix_sums(symbols)[:, -1])
            yield pa.record_batch([batch.column("word"), batch.column("n"), pa.array(keys.view(np.int64))], names=["word", "n", "key"])

    return words.select("word", "n").mapInArrow(add_keys, "word string, n long, key long")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for every ordered pair of words one edit apart."""
    table = vocabulary.sparkSession.sparkContext.broadcast(key_filter(vocabulary, "key"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, symbols in by_length(batch.column("word")):
                keys = mixed(neighbourhood(symbols))
                row, at = np.nonzero(may_hold(table.value, keys))
                keys = keys[row, at]
                order = np.lexsort((keys, row))
                row, keys = row[order], keys[order]
                fresh = np.ones(len(row), dtype=bool)
                fresh[1:] = (row[1:] != row[:-1]) | (keys[1:] != keys[:-1])
                taken = batch.select(["word", "n"]).take(pa.array(rows[row[fresh]]))
                yield pa.record_batch([*taken.columns, pa.array(keys[fresh].view(np.int64))], names=["word", "n", "key"])

    around = vocabulary.select("word", "n").mapInArrow(expand, "word string, n long, key long")
    other = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("key").alias("near_key"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    return around.join(other, (F.col("key") == F.col("near_key")) & one_edit).select("word", "n", "near", "near_n")


def with_roots(forms: DataFrame, folder: str) -> DataFrame:
    """Add ``root``, the end of each word's chain of forms.

    Every round doubles the stretch that a root spans.  A form is at least
    twice as frequent as its word, so chains are short and few rounds are needed.
    """
    led = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")), f"{folder}/roots-0")
    turn = 0
    while True:
        onward = led.select(F.col("word").alias("root"), F.col("root").alias("_onward"))
        turn += 1
        led = materialize(led.join(onward, "root", "left").select("word", F.coalesce("_onward", "root").alias("root"), F.col("_onward").isNotNull().alias("moved")),
                          f"{folder}/roots-{turn}")
        if led.where("moved").isEmpty():
            return forms.join(led.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
        led = led.drop("moved")


def spelling_variants(words: DataFrame, folder: str, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per distinct word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a column ``word`` with a row for each occurrence; other
    columns are ignored, as are nulls.  Words of fewer than ``least_length``
    code points or ``least_count`` occurrences take no part.  ``n_near``
    counts the words one edit away.  ``form`` is the most frequent of these
    (of equals the first in code-point order) if it is at least twice as
    frequent as the word, else null; ``root`` is the last word that following
    forms leads to.  An empty table gives no rows.  ``folder`` is a new folder
    that all executors share.
    """
    counted = (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= least_count))
    vocabulary = materialize(reduced_vocabulary(counted), f"{folder}/vocabulary")
    alone = vocabulary.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    grouped = alone.unionByName(near_words(vocabulary)).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= 2 * F.col("n")
    forms = materialize(grouped.select("word", "n", "n_near", F.when(leads, F.col("best.near")).alias("form"),
                                       F.when(leads, -F.col("best.less")).alias("form_n")), f"{folder}/forms")
    return with_roots(forms, folder).select("word", "form", "root", "n", "n_near", "form_n")
