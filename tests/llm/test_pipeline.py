"""The corpus pipeline on a small made-up corpus with odd rows."""

import random

import corpus_pipeline
from gaugeline.session import run_dir


def test_stages_keep_clean_documents_and_columns(spark):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices(["ka", "lo", "mi", "ser", "tun"], k=3)) for _ in range(n))
    same = text(80)
    rows = [(i, text(60), "aa", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100, same, "aa", "s0", 1), (101, same + " end", "aa", "s1", 1), (102, "123 !!", None, "s1", 6), (103, None, None, None, None), (104, text(50), None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, "").write.parquet(path := f"{run_dir(spark, 'test')}/{i}")
        docs = spark.read.parquet(path)
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert i == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    clean = {*range(60), 100, 104}
    assert kept == [clean | {101}, clean, clean, clean, clean]
    assert docs.count() > len(clean)  # the mix repeats some


def test_unlabelled_documents_stay(spark):
    rows = [(1, "ka lo mi", None), (2, "один два", None), (3, "123 !!", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.known_language(spark, docs, "").collect())) == rows[:2]
