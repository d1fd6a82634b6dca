"""Word-first language identification with backoff to character n-grams.

A known word is scored by its log frequency in each language.  An unknown
word is scored by its longest known endings and beginnings instead: n-grams
of 5 characters, then 4, down to single letters, where word edges count as
characters.  A text's score in a language is the sum over its words.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .worker_caches import make_room, remembered

SAMPLE_DOCS = 10_000  # of each language
KNOWN_WORDS = 30_000
LONGEST = 5
UNKNOWN = "und"
LONGEST_WORD = 100  # letters; a longer run, as in scripts without blanks, counts as several words
WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")
CACHED_WORDS = 100_000


@dataclass
class LanguageModel:
    """Log frequencies per language: a row of ``word_scores`` for each whole word, of ``gram_scores`` for each character n-gram."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def backoff(self, marked: str) -> np.ndarray:
        """The mean over the word's places of the longest known n-gram that starts there."""
        found = []
        for i in range(len(marked) - 1):
            for size in range(LONGEST, 0, -1):
                row = self.grams.get(marked[i:i + size])
                if row is not None:
                    found.append(row)
                    break
        return self.gram_scores[found].sum(axis=0) / max(len(found), 1)

    def predict(self, text: str | None, seen: dict[str, np.ndarray] | None = None) -> tuple[str, float]:
        """The likeliest language and its posterior probability, with equal priors, from the mean word.

        ``seen`` keeps the scores of unknown words from text to text.
        """
        counts: dict[str, int] = defaultdict(int)
        for word in WORD.findall((text or "").lower()):
            counts[word] += 1
        for word in [w for w in counts if not w.isalpha()]:  # signs such as a half or a Roman numeral are no letters
            n = counts.pop(word)
            for part in "".join(c if c.isalpha() else " " for c in word).split():
                counts[part] += n
        if not counts or not self.languages:
            return UNKNOWN, 0.0
        known = [(row, n) for word, n in counts.items() if (row := self.words.get(word)) is not None]
        scores = np.zeros(len(self.languages))
        if known:
            rows, times = zip(*known, strict=True)
            scores += np.array(times, float) @ self.word_scores[list(rows)]
        unknown = [(word, n) for word, n in counts.items() if word not in self.words]
        if unknown:
            seen = {} if seen is None else seen
            for word, _ in unknown:
                if word not in seen:
                    seen[word] = self.backoff(f"<{word}>")
            scores += np.array([n for _, n in unknown], float) @ np.stack([seen[word] for word, _ in unknown])
            make_room(seen, CACHED_WORDS)
        # words of a text depend on each other, so evidence grows more slowly than their number
        scores /= np.sqrt(sum(counts.values()))
        odds = np.exp(scores - scores.max())
        best = int(scores.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def learn_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, known_words: int = KNOWN_WORDS) -> LanguageModel:
    """Learn from the rows of ``labelled`` (doc_id, text, lang) that have a text and a language.

    A language with up to ``sample_docs`` documents is learned from all of them, any
    other from about so many, those whose hashed text is smallest, so a rerun learns
    the same and rare languages keep their place as the table grows.  The model keeps the ``known_words``
    most frequent words of each language and n-grams of those words, which
    bounds its size whatever the corpus.
    """
    usable = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("docs"))
    sample = usable.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(10**12)) / 10**12 * F.col("docs") < sample_docs)
    tokens = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{1,{LONGEST_WORD}}})"), 1)).alias("word"))
    counts = tokens.groupBy("lang", "word").agg(F.count("*").alias("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    rows = counts.withColumn("place", order).where(F.col("place") <= known_words).select("lang", "word", "n").collect()
    languages = sorted({r.lang for r in rows})
    column = {x: i for i, x in enumerate(languages)}
    words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for r in rows:
        words[r.word][column[r.lang]] += r.n
        marked = f"<{r.word}>"
        for size in range(1, LONGEST + 1):
            for i in range(len(marked) - size + 1):
                grams[marked[i:i + size]][column[r.lang]] += r.n
    known = {w: c for w, c in words.items() if c.sum() >= 3}
    return LanguageModel(languages, *_log_shares(known, len(languages)), *_log_shares({g: c for g, c in grams.items() if c.sum() >= 5}, len(languages)))


def _log_shares(counts: dict[str, np.ndarray], width: int, smooth: float = 0.5) -> tuple[dict[str, int], np.ndarray]:
    """Each entry's row, and there its log frequency per language, less its mean over languages, which cancels in comparisons."""
    if not counts:
        return {}, np.zeros((0, width), np.float32)
    table = np.stack(list(counts.values())) + smooth
    table = np.log(table / table.sum(axis=0))
    return {entry: row for row, entry in enumerate(counts)}, (table - table.mean(axis=1, keepdims=True)).astype(np.float32)


def add_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``lang_score``, from the whole ``text`` alone.

    ``lang_pred`` is a language the model learned; ``lang_score`` lies between 0
    and 1.  A null text, one without letters, or a model that learned nothing
    gives ``und`` and 0.  Ties go to the language that sorts first.  Columns of
    these names that ``docs`` has already are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = f"languages {uuid.uuid4().hex}"  # another model scores words otherwise

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = shared.value, remembered(name, dict)
        for batch in batches:
            found = [model.predict(x.as_py(), seen) for x in batch.column("text")]
            yield pa.record_batch([*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                                  names=[*batch.schema.names, "lang_pred", "lang_score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())])
    return docs.mapInArrow(predict, schema)
