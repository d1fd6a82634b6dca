"""Every operator on small tables made up for the tests, with odd rows, against brute force or an exact round trip."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugeline.llm.bpe import WordEncoder, encode_and_decode
from gaugeline.llm.components import connected_components
from gaugeline.llm.html_text import extract_main_text
from gaugeline.llm.language import add_languages, learn_languages
from gaugeline.llm.license_texts import FAMILIES, MARKS
from gaugeline.llm.licenses import MIN_OVERLAP, scan_licenses, word_grams
from gaugeline.llm.mixing import cheapest_flow, count_words, mix_to_targets, share_out
from gaugeline.llm.repeated_passages import remove_repeated_passages
from gaugeline.llm.shingle_join import shingle_components
from gaugeline.llm.token_files import read_token_files, token_positions, write_token_files
from gaugeline.llm.top_products import top_products
from gaugeline.llm.vector_near_duplicates import vector_near_duplicates
from gaugeline.session import run_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, component_id string, size int"  # two columns whose names clash with results
ODD = [(901, None, "x", 1), (902, "", "x", 1), (903, " \n\t ", "x", 1), (904, "one", "x", 1), (905, "one", "x", 1), (None, "one", "x", 1), (904, "one", "x", 1)]


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n))


def made_up_docs():
    """Random texts with copies, edited copies, a common line, a very long text and odd rows."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.choice([1, 4, 5, 8, 30, 120, 400])) for _ in range(60)]
    line = sentence(rng, 9)
    texts += [f"{line} {sentence(rng, 12)}" for _ in range(70)]
    for base in (texts[3], texts[10], sentence(rng, 60), sentence(rng, 200)):
        for _ in range(25):
            words = base.split()
            for _ in range(rng.randint(0, 1 + len(words) // 25)):
                words[rng.randrange(len(words))] = sentence(rng, 1)
            texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), sentence(rng, 20_000), "é" * 30_000]
    return [(i, t, "x", 1) for i, t in enumerate(texts)] + ODD


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS).repartition(5).cache()


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_connected_components_of_chains_stars_and_odd_links(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 220)] + [(7, i) for i in range(300, 400)] + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)]
    frame = spark.createDataFrame([*links, (5, 5), (None, 3), *links[:9]], "a long, b long")
    found = {r.node: r.component for r in connected_components(frame, run_dir(spark, "test")).collect()}
    truth = components({x for l in links if l[0] != l[1] for x in l}, links)
    assert found == truth
    assert connected_components(frame.limit(0), run_dir(spark, "test")).count() == 0


def test_shingle_join_equals_brute_force(spark, docs):
    sets = {}
    for i, text, *_ in made_up_docs():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    del sets[None]
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    truth = components(sets, links)
    rows = shingle_components(docs, run_dir(spark, "test")).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {i: (len(sets[i]), truth[i]) for i in sets}
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert len(set(truth.values())) < len(truth) - 40


def test_only_sets_with_copies_are_looked_up(spark):
    rng = random.Random(21)
    once, often, twice = [sentence(rng, 30) for _ in range(40)], sentence(rng, 30), sentence(rng, 3)
    rows = [*enumerate(once, 100), *((i, often) for i in range(50, 80)), (7, twice), (5, twice), (5, twice), (None, often), (1, ""), (2, None), (3, None)]
    folder = run_dir(spark, "test")
    found = shingle_components(spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == sorted(
        [(0, 0), (1, 1), (2, 2), (3, 3), (5, 5), (5, 5), (7, 5), *((i, 50) for i in range(50, 80)), *((i, i) for i in range(100, 140))])
    assert sorted(r.doc for r in spark.read.parquet(f"{folder}/copies").collect()) == [5, 50]


def test_a_group_of_edited_copies_is_joined_before_all_its_pairs_are_compared(spark):
    rng = random.Random(22)
    base = sentence(rng, 150).split()
    texts = {}
    for i in range(240):
        words = list(base)
        for at in rng.sample(range(10, 140, 8), 3):
            words[at] = f"edit{i}x{at}"
        texts[i] = " ".join(words)
    sets = {i: {tuple(t.split()[j:j + 5]) for j in range(146)} for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    folder = run_dir(spark, "test")
    found = shingle_components(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), folder).collect()
    assert {r.doc_id: r.component_id for r in found} == components(sets, links)
    assert len(links) > 1000 and spark.read.parquet(f"{folder}/more-pairs").count() < len(links) // 10


def test_repeated_passages_are_cut_and_other_text_stays(spark):
    rng = random.Random(2)
    shared = sentence(rng, 60)
    made = [(i, f"{sentence(rng, 40 + i)} {shared} {sentence(rng, 30)}", "x", i) for i in range(8)] + [(20 + i, sentence(rng, 200), "x", i) for i in range(8)]
    rows = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(made + ODD[:6], DOCS), keep=["size"]).collect()}
    assert len(rows) == len(made) + 6
    for i, text, _, size in made:
        assert rows[i].size == size
        cut = "".join(text[a:b] for a, b in zip([0, *(s.end for s in rows[i].spans)], [*(s.start for s in rows[i].spans), len(text)], strict=True))
        assert cut == rows[i].text and len(text) - len(cut) == rows[i].n_removed
        if 0 < i < 8:
            assert rows[i].n_removed > len(shared) // 2 and min(rows[i].first_doc_ids) < i and max(rows[i].first_doc_ids) <= i
        else:
            assert rows[i].n_removed == 0 and rows[i].spans == []
    assert rows[901].text is None and rows[902].text == "" and rows[904].text == "one"


def test_text_whose_pieces_stand_in_different_documents_stays(spark):
    rng = random.Random(12)
    words = sentence(rng, 200).split()
    pieces = [(i, f"{sentence(rng, 10)} {' '.join(words[i:i + 18])} {sentence(rng, 10)}", "x", 1) for i in range(0, 200, 2)]
    rows = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame([(500, " ".join(words), "x", 1), (501, " ".join(words), "x", 1), *pieces], DOCS)).collect()}
    assert rows[500].n_removed == 0
    assert rows[501].text == "" and rows[501].first_doc_ids == [500]


def test_every_passage_of_over_50_words_is_found(spark):
    rng = random.Random(13)
    shared = [sentence(rng, 51) for _ in range(3000)] + [" ".join([sentence(rng, n)] * 60) for n in (1, 2) for _ in range(20)]
    rows = [(i + 10_000 * copy, f"{sentence(rng, 9)} {text} {sentence(rng, 9)}", "x", 1) for copy in (0, 1) for i, text in enumerate(shared)]
    found = remove_repeated_passages(spark.createDataFrame(rows, DOCS)).where("n_removed > 0").collect()
    assert {r.doc_id for r in found if r.doc_id >= 10_000} == {10_000 + i for i in range(len(shared))}
    removed = {r.doc_id: sum(len(text[s.start:s.end].split()) for s in r.spans) for r in found for text in [rows[r.doc_id - 10_000 + len(shared)][1]] if r.doc_id >= 10_000}
    assert all(n >= 51 - 28 for n in removed.values())


def test_bpe_equals_the_tokenizers_library(spark, docs):
    library, rng = Tokenizer.from_file(TOKENIZER), random.Random(4)
    parts = ["th", "ing", "er", "é", "Σ", "İ", "'s", "'LL", "!", "...", " ", "\n", "́", "\x85", "12", "中", "<|endoftext|>", "<|", "</w>", "😀", "ﬁ", "A", "ñ"]
    texts = ["", *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(500))]
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        got = encoder.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == ids
        assert encoder.decode(got).decode() == library.decode(ids, skip_special_tokens=False)
    rows = encode_and_decode(docs, TOKENIZER).collect()
    assert len(rows) == docs.count()
    assert {(r.doc_id, r.n_tokens, r.decoded) for r in rows if r.doc_id in (901, 902)} == {(901, 0, ""), (902, 0, "")}


def test_token_files_round_trip_and_hold_page_indexes(spark, docs):
    library, path = Tokenizer.from_file(TOKENIZER), run_dir(spark, "test")
    write_token_files(docs, TOKENIZER, path, 2)
    rows = sorted(token_positions(read_token_files(spark, path)).collect(), key=lambda r: r.start)
    texts = {i: t or "" for i, t, *_ in made_up_docs()}
    start = 0
    for r in rows:
        ids = np.array([*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(rows) == docs.count() and [r.doc_id for r in rows][1:] == sorted(r.doc_id for r in rows[1:])
    write_token_files(docs.limit(0), TOKENIZER, empty := run_dir(spark, "test"), 2)
    assert token_positions(read_token_files(spark, empty)).count() == 0


def test_mixing_meets_targets_and_repeats_at_most_twice(spark):
    assert share_out({"a": 10, "b": 100, None: 0}, {"a": 3, "b": 1, None: 2}, 90, 2) == {"a": 20.0, "b": 70.0, None: 0.0}
    flow = cheapest_flow({0: (100, ["a"]), 1: (100, ["a", "b"]), 2: (50, ["b"])}, {"a": 150, "b": 100}, 2)
    assert sum(v for (_, s), v in flow.items() if s == "a") == 150 and sum(v for (_, s), v in flow.items() if s == "b") == 100
    assert sum(v for (g, _), v in flow.items() if g == 1) == 100  # all text is used once before any is repeated
    rng = random.Random(6)
    rows = [(i, ["a"] if i % 3 else ["b", "a"], rng.randint(1, 90)) for i in range(2000)] + [(5000, None, 7), (5001, [None], 9), (5002, ["a"], None), (5003, ["a"], 0)]
    frame = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    total = sum(r[2] or 0 for r in rows[:2000])
    targets = {"a": total * 0.9, "b": total * 0.4, None: 18.0}
    found = mix_to_targets(frame, targets).collect()
    assert len(found) == len(rows) and all(r.copies in (0, 1, 2) and r.taken == r.copies * r.size for r in found)
    assert abs(sum(r.taken for r in found) - sum(targets.values())) < 10
    taken = {r.doc_id: r.taken for r in found}
    assert taken == {r.doc_id: r.taken for r in mix_to_targets(frame.repartition(7), targets).collect()}
    assert (taken[5000], taken[5001], taken[5002]) == (0, 18, 0)
    assert [r[0] for r in spark.createDataFrame([("a\xa0b  c\n",), (None,)], "t string").select(count_words("t")).collect()] == [2, 0]


def test_a_very_long_document_does_not_spoil_the_mix(spark):
    rows = [(i, ["a"], 500) for i in range(1000)] + [(5000, ["a"], 1_000_000)]
    frame = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    for seed in range(3):
        for target in (1_000_000, 1_200_000, 300_000, 1_800_000):
            found = mix_to_targets(frame, {"a": target}, seed=seed)
            assert found.count() == len(rows) and found.agg(F.sum("taken")).first()[0] == target


def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((150, 24))
    near = base[:30].repeat(4, axis=0) + 0.15 * rng.standard_normal((120, 24))
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(np.concatenate([base, near, base[:5], 3 * base[5:9]]))]
    odd = [(1001, None), (1002, []), (1003, [0.0] * 24), (1004, [None] + [1.0] * 23), (1005, [float("nan")] * 24), (1006, [float("inf")] * 24), (1007, [1.0, 2.0])]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_vector_near_duplicates_equal_brute_force(spark):
    rows, frame = vectors(spark)
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    truth = components(range(len(rows)), [(int(a), int(b)) for a, b in np.argwhere(near) if a < b])
    found = {r.vec_id: r for r in vector_near_duplicates(frame, run_dir(spark, "test")).collect()}
    assert len(found) == len(rows) + 7
    for i, _ in rows:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum() - 1, truth[i], truth[i] == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(1001, 1008))
    assert vector_near_duplicates(frame.limit(0), run_dir(spark, "test")).count() == 0


def test_top_products_equal_brute_force(spark):
    rows, _ = vectors(spark)
    whole = [(i, [int(100 * x * (1 + i % 7)) for x in v]) for i, v in rows]
    frame = spark.createDataFrame([*whole, (500, None), (501, []), (503, [0] * 24), (None, [1] * 24)], "vec_id long, v array<long>")
    x, ids = np.array([v for _, v in whole] + [[0] * 24]), np.array([i for i, _ in whole] + [503])
    found = top_products(frame, F.col("vec_id") % 10 == 3, run_dir(spark, "test")).collect()
    for q in ids[ids % 10 == 3]:
        scores, other = x @ x[ids == q][0], ids != q
        best = np.lexsort((ids[other], -scores[other]))[:10]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert got == [(k + 1, ids[other][i], scores[other][i]) for k, i in enumerate(best)]
    few = top_products(frame.where("vec_id < 4"), F.col("vec_id") == 3, run_dir(spark, "test")).collect()
    assert sorted(r.rank for r in few) == [1, 2, 3]


def test_languages_of_unseen_texts(spark):
    rng = random.Random(8)
    sounds = {"aa": ["ka", "ko", "ki", "mu"], "bb": ["sch", "ung", "lich", "er"], "cc": ["ción", "los", "que", "a"]}  # made-up languages
    rows = [(i, " ".join("".join(rng.choices(sounds[l], k=rng.randint(1, 3))) for _ in range(40)), l) for i, l in enumerate(list(sounds) * 40)]
    frame = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 !?", "bb"), (502, "ka ko", None), (503, "kaka " * 50_000, None)], "doc_id long, text string, lang string")
    model = learn_languages(frame.where("doc_id < 60 or doc_id >= 500"))
    found = {r.doc_id: r for r in add_languages(frame, model).collect()}
    assert sum(found[i].lang_pred == l for i, _, l in rows[60:]) >= 58
    assert all(0 <= r.lang_score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (500, 501, 502, 503)] == ["und", "und", "aa", "aa"]
    assert {r.lang_pred for r in add_languages(frame, learn_languages(frame.limit(0))).collect()} == {"und"}


def test_long_runs_of_letters_are_read_whole(spark):
    rng = random.Random(10)
    run = lambda sounds, n: "".join(rng.choices(sounds, k=n))
    a, b = ["ka", "ko", "mu"], ["xe", "zi", "vy"]  # made-up languages written without blanks
    rows = [(i, run(s, 300), l) for i in range(20) for s, l in ((a, "aa"), (b, "bb"))]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict(run(a, 60) + run(b, 3000) + run(a, 60))[0] == "bb"
    assert model.predict(run(b, 60) + run(a, 3000) + run(b, 60))[0] == "aa"


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    rng = random.Random(14)
    text = lambda sounds: " ".join("".join(rng.choices(sounds, k=3)) for _ in range(30))
    rows = [(i, text(["ka", "ko", "mu"]), "aa") for i in range(4000)] + [(5000 + i, text(["sch", "ung", "er"]), "bb") for i in range(20)]  # made-up languages
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = add_languages(frame, learn_languages(frame, sample_docs=20)).where("doc_id >= 5000 or doc_id < 20").collect()
    assert len(found) == 40 and all(r.lang_pred == r.lang for r in found)


def test_license_notices_are_found_and_named(spark):
    assert all(any(m in text.lower() for m in MARKS) for texts in FAMILIES.values() for text in texts)
    notices = [(f, t) for f, texts in FAMILIES.items() for t in texts]
    rows = [(i, f"Some words first.\n{t}\nThe end.", "x", 1) for i, (_, t) in enumerate(notices)]
    plain = [(700, "The license to fish in the lake was free.", "x", 1), (701, "All rights of way are closed.", "x", 1)]
    found = scan_licenses(spark.createDataFrame(rows + plain + ODD, DOCS)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(i, 1, f) for i, (f, _) in enumerate(notices)}


def test_license_scan_leaves_out_no_paragraph_that_could_be_named(spark):
    for notice in (t for texts in FAMILIES.values() for t in texts):
        pairs = [g for g in word_grams(notice) if " " in g]
        unmarked = [g for g in pairs if not any(m in word for m in MARKS for word in g.split())]
        assert len(unmarked) / len(pairs) < MIN_OVERLAP, notice
    # made up for the test: a notice without the word license
    line = "This program is free software: you can modify it under the terms of the GNU General Public terms as published by the Free Software Foundation"
    found = scan_licenses(spark.createDataFrame([(1, line, "x", 1)], DOCS)).collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(1, 0, "gpl")]


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>var a = '<p>no</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            "<article><h1>A title &amp; more</h1><p>First  words\nof the <b>text</b>, which go on for a while.<p>Second part of the text.</article>"
            "<div class='comments'><h3>Comments</h3><p>A reader wrote this long reply about the article.</p></div><footer>&copy; all</footer></body></html>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p <<< a='"), (None, "u", page), (5, "u", page.replace("Second", "Second " * 50_000))]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    wanted = "A title & more\n\nFirst words of the text, which go on for a while.\n\nSecond part of the text."
    assert found[1].text == wanted == found[None].text and found[1].n_chars == len(wanted)
    assert found[2].text == found[3].text == "" and found[2].n_chars == 0
    assert len(found) == 6 and found[5].n_chars > 300_000
