"""Spelling variants, phrases and repeated byte strings against brute force, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from gaugeline.llm.phrases import collocations, frequent_phrases
from gaugeline.llm.repeated_bytes import remove_repeated_bytes
from gaugeline.llm.spelling_variants import letter_runs, spelling_variants
from gaugeline.llm.suffix_arrays import repeated_starts
from gaugeline.session import run_dir

DOCS = "doc_id long, text string, lang string, key long, word int, n string"  # the last three clash with names used inside
ODD = [(None, "one two", None), (7, None, "en"), (7, "", "en"), (8, " \n\t ", ""), (9, "É" * 3000, "fr"), (9, "aaaa " * 900, "fr")]


def rows(texts):
    return [(*t, 1, 2, "x") for t in texts]


def sentences(rng, n):
    words = ["alpha", "alphas", "alpa", "ALPHA", "béta", "beta", "bêta", "gamma", "gama", "of", "the", "delta,", "delta", "x.", "omega\n", "omga"]
    weights = [40, 9, 4, 9, 8, 30, 3, 20, 5, 60, 60, 8, 8, 5, 5, 3]
    return " ".join(rng.choices(words, weights, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    texts = [(i, sentences(rng, rng.choice([0, 1, 20, 90])), rng.choice(["en", "en", "de", None])) for i in range(120)]
    return spark.createDataFrame(rows(texts + ODD), DOCS).repartition(4).cache()


def test_spelling_variants_match_brute_force(spark, docs):
    counts = Counter(w for r in docs.collect() for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")))
    known = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}

    def one_edit(a, b):
        if len(a) > len(b):
            a, b = b, a
        i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
        return a != b and (a[i:] == b[i + 1:] or (len(a) == len(b) and a[i + 1:] == b[i + 1:]))

    form, near = {}, {}
    for w in known:
        others = [x for x in known if one_edit(w, x)]
        best = min(others, key=lambda x: (-known[x], x), default=None)
        near[w], form[w] = len(others), best if best and known[best] >= 2 * known[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    words = letter_runs(docs).withColumnRenamed("run", "word")
    found = spelling_variants(words, run_dir(spark, "spelling"), least_length=4, least_count=2).collect()
    assert {tuple(r) for r in found} == {(w, form[w], root(w), known[w], near[w], known.get(form[w])) for w in known}
    assert len(found) == len(known) and any(form.values())
    assert spelling_variants(words.limit(0), run_dir(spark, "spelling")).count() == 0


def brute_collocations(texts, top, least, longest):
    f, n = Counter(), Counter()
    for r in texts:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")):
            w = re.findall("[^ \t]+", piece)
            n[r.lang if r.lang is not None else "und"] += len(w)
            f.update((r.lang if r.lang is not None else "und", *w[i:i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    kept = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *p[i:j]) for p, a in kept.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) - 1 and 100 * a >= 80 * kept[p[0], *p[i:j]]}
    scored = []
    for p, a in kept.items():
        if p not in inner:
            cuts = [(f[p[:k]], f[p[0], *p[k:]]) for k in range(2, len(p))]
            left, right = min(cuts, key=lambda c: 2_000_000 * a // sum(c))
            scored.append((p[0], -(2_000_000 * a // (left + right)), -a, " ".join(p[1:]).encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(scored):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return out


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_match_brute_force(spark, docs, shards):
    found = collocations(docs, run_dir(spark, "phrases"), top=40, least=6, shards=shards).collect()
    assert sorted(map(tuple, found)) == brute_collocations(docs.collect(), 40, 6, 4)
    assert {r.lang for r in found} >= {"en", "und", "fr"}


def test_collocations_keep_languages_apart_that_differ_in_case(spark):
    rng = random.Random(5)
    texts = [(i, sentences(rng, 60), rng.choice(["en", "EN", "En"])) for i in range(60)]
    frame = spark.createDataFrame(rows(texts), DOCS)
    found = collocations(frame, run_dir(spark, "phrases"), top=40, least=6).collect()
    assert sorted(map(tuple, found)) == brute_collocations(frame.collect(), 40, 6, 4)


def test_wordings_of_phrases_are_given_by_few_tasks(spark):
    texts = [(i, " ".join(f"w{(i * 7 + j) % 400}" for j in range(100)), "en") for i in range(2560)]
    folder = run_dir(spark, "phrases")
    found = frequent_phrases(spark.createDataFrame(rows(texts), DOCS).repartition(32), folder).where("length > 0").count()
    given = spark.read.parquet(f"{folder}/wording*").where("phrase is not null").count()
    assert found == 4 * 400 and given < 8 * found


def test_collocations_of_no_documents(spark, docs):
    assert collocations(docs.limit(0), run_dir(spark, "phrases"), shards=1).count() == 0


def brute_removal(texts, width):
    bodies = [(r.text or "").encode() for r in texts]
    starts = Counter(b[i:i + width] for b in bodies for i in range(len(b) - width + 1))
    for r, b in zip(texts, bodies, strict=True):
        gone = bytearray(len(b))
        for i in range(len(b) - width + 1):
            if starts[b[i:i + width]] > 1:
                gone[i:i + width] = b"\1" * width
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        yield r.doc_id, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept


@pytest.mark.parametrize("crowd", [1000, 2])
def test_repeated_bytes_match_brute_force(spark, crowd):
    """Two places to look: shards alone, and anchors split until hardly any context shares one."""
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdé ", k=rng.choice([0, 30, 39, 40, 300]))) for _ in range(60)]
    passage = "".join(rng.choices("abcdé ", k=55))
    texts += [f"{rng.choice(texts)}{passage}{rng.choice(texts)[:rng.randint(0, 99)]}" for _ in range(40)] + [texts[4]] * 5
    docs = spark.createDataFrame(rows([(i, t, "en") for i, t in enumerate(texts)] + ODD), DOCS).repartition(4).cache()
    found = remove_repeated_bytes(docs, run_dir(spark, "bytes"), width=40, anchor=12, crowd=crowd).collect()
    assert sorted(map(repr, ((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found))) == sorted(map(repr, brute_removal(docs.collect(), 40)))
    assert remove_repeated_bytes(docs.limit(0), run_dir(spark, "bytes")).count() == 0


def test_suffix_arrays_find_every_repeat():
    rng = random.Random(3)
    for _ in range(150):
        width, letters = rng.choice([4, 9, 20]), rng.choice([b"ab", b"abcd", b"a z\0", bytes(range(97, 123))])
        texts = [bytes(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(rng.randint(1, 12))]
        texts += [rng.choice(texts)[:rng.randint(0, 30)] + rng.choice(texts) for _ in range(6)] + [b"a" * rng.randint(0, 50)]
        starts = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
        expected = [[i for i in range(len(t) - width + 1) if starts[t[i:i + width]] > 1] for t in texts]
        assert [x.tolist() for x in repeated_starts(texts, width)] == expected
