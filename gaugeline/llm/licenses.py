"""Find licence notices in documents with a trained paragraph classifier.

A logistic regression over single words and word pairs names the licence
family of a paragraph.  It is trained on notices from :mod:`.license_texts`
and ordinary sentences; a class of its own, calibrated on words dropped from
the notices, stands for everything else.  A prediction counts only if the
paragraph also shares enough word pairs with one of the family's notices.

Scanning uses DataFrame functions alone.  The model has a few hundred
weights.  Every paragraph that could be named is scored: those left out hold
none of the marking words, and so share fewer word pairs with any notice than
a finding needs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .license_texts import FAMILIES, MARKS, OTHER

UNKNOWN = "unknown"
WORD = r"[a-z0-9]+(?:\.[0-9]+)*"
STEPS, RATE, DECAY = 600, 0.5, 2e-4
MIN_PROBABILITY, MIN_OVERLAP = 0.5, 0.4


@dataclass(frozen=True)
class LicenseModel:
    classes: tuple[str, ...]
    weights: dict[str, tuple[float, ...]]
    bias: tuple[float, ...]


def word_grams(text: str) -> list[str]:
    words = re.findall(WORD, text.lower())
    return sorted({*words, *map(" ".join, zip(words, words[1:], strict=False))})


@lru_cache(maxsize=2)
def trained_classifier(seed: int = 3) -> LicenseModel:
    """Fit the classifier; each notice also appears cut short and amid other words, each too short a remnant as unknown."""
    rng = np.random.default_rng(seed)
    classes = (*FAMILIES, UNKNOWN)
    examples = [(t, UNKNOWN) for t in OTHER for _ in range(6)]
    for family, texts in FAMILIES.items():
        for text in texts:
            words = text.split()
            for turn in range(12):
                around = " ".join(rng.choice(OTHER).split()[:int(rng.integers(0, 6))])
                kept = words if turn < 4 else [w for w in words if rng.random() < 0.9]
                examples.append((f"{around} {' '.join(kept)} {around if turn % 2 else ''}", family))
            for _ in range(6):  # single words of a notice prove nothing
                examples.append((" ".join([*rng.choice(words, 2), *rng.choice(OTHER).split()]), UNKNOWN))
    grams = sorted({g for t, _ in examples for g in word_grams(t)})
    at = {g: i for i, g in enumerate(grams)}
    x, y = np.zeros((len(examples), len(grams))), np.zeros((len(examples), len(classes)))
    for i, (text, label) in enumerate(examples):
        x[i, [at[g] for g in word_grams(text)]] = 1
        y[i, classes.index(label)] = 1
    w, b = np.zeros((len(grams), len(classes))), np.zeros(len(classes))
    for _ in range(STEPS):
        z = x @ w + b
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        w -= RATE * (x.T @ (p - y) / len(x) * 10 + DECAY * np.sign(w) * 10)
        w[np.abs(w) < DECAY * 5] = 0
        b -= RATE * (p - y).mean(axis=0)
    b[-1] += 1.0  # without evidence a paragraph is unknown
    return LicenseModel(classes, {g: tuple(map(float, w[i])) for g, i in at.items() if w[i].any()}, tuple(map(float, b)))


def grams_of(text: str) -> Column:
    """Distinct words and word pairs of a text column, as :func:`word_grams` gives them."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    return F.transform(F.array(words), lambda w: F.array_distinct(F.concat(
        w, F.zip_with(w, F.slice(w, F.lit(2), F.greatest(F.size(w) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b)))))[0]


def scan_licenses(docs: DataFrame, model: LicenseModel | None = None) -> DataFrame:
    """``(doc_id, paragraph, family, probability, overlap, text)``: every licence notice in ``docs`` (doc_id, text).

    A paragraph is a line; ``paragraph`` counts lines from 0.  ``overlap`` is the
    share of a notice's word pairs that the paragraph has too, for the nearest
    notice of the family.  Null and empty texts have no notices.  Rows that
    repeat an id and a text give their notices once.
    """
    model = model or trained_classifier()
    spark = docs.sparkSession

    def marked() -> Column:
        return F.expr(" or ".join(f"contains(lower(text), '{m}')" for m in MARKS))

    lines = (docs.where(marked()).select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
             .where(marked()).distinct())
    weights = spark.createDataFrame([(g, list(w)) for g, w in model.weights.items()], "gram string, weights array<double>")
    key = ["doc_id", "paragraph", "text"]
    sums = (lines.select(*key, F.explode(grams_of("text")).alias("gram")).join(F.broadcast(weights), "gram")
            .groupBy(*key).agg(*(F.sum(F.col("weights")[i]).alias(f"s{i}") for i in range(len(model.classes)))))
    scores = F.array(*(F.struct((F.col(f"s{i}") + model.bias[i]).alias("score"), F.lit(c).alias("family")) for i, c in enumerate(model.classes)))
    scored = sums.select(*key, scores.alias("scores")).withColumn("best", F.array_max("scores"))
    odds = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s["score"] - F.col("best.score")))
    named = scored.select(*key, F.col("best.family").alias("family"), (1 / odds).alias("probability")).where(
        (F.col("family") != UNKNOWN) & (F.col("probability") >= MIN_PROBABILITY))
    notices = spark.createDataFrame([(f, [[g for g in word_grams(t) if " " in g] for t in texts]) for f, texts in FAMILIES.items()],
                                    "family string, notices array<array<string>>")
    overlap = F.array_max(F.transform("notices", lambda t: F.size(F.array_intersect(t, F.col("grams"))) / F.size(t)))
    return (named.join(F.broadcast(notices), "family").withColumn("grams", grams_of("text")).withColumn("overlap", overlap)
            .where(F.col("overlap") >= MIN_OVERLAP).select("doc_id", "paragraph", "family", "probability", "overlap", "text"))
