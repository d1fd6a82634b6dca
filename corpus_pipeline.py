"""Clean and mix a document corpus for language-model training, then tokenize it.

Run on a cluster with ``run(spark, base)``, where ``base`` holds
``documents.parquet`` (doc_id, text, lang, source, n_chars).  Each stage's result is
written under ``spark.checkpoint.dir`` and read again, so a lost executor repeats
only tasks of the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.bpe import encode_and_decode
from gaugeline.llm.language import UNKNOWN, add_languages, learn_languages
from gaugeline.llm.mixing import mix_to_targets
from gaugeline.llm.queries import MIX_REPEATS, measured, source_sizes, source_targets, tokenizer_file
from gaugeline.llm.repeated_passages import remove_repeated_passages
from gaugeline.llm.shingle_join import shingle_components
from gaugeline.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents with letters; a missing ``lang`` is filled in if any row has one to learn from.

    Null texts and texts without letters go.  All other rows stay.
    """
    told = F.col("lang_pred") != UNKNOWN
    found = add_languages(docs, learn_languages(docs)).where(told | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.when(told, F.col("lang_pred")))).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document of the least doc_id from each group of near-duplicates.

    Documents without a near-duplicate stay, as do rows without a doc_id; rows that repeat a doc_id share its fate.
    """
    groups = shingle_components(docs, run_dir(spark, "near-duplicates"))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = remove_repeated_passages(docs, keep=others).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    length = {"n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))} if "n_chars" in others else {}
    return cut.withColumns(length).select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat documents of sources that are short of their target.

    A source with more text than its target keeps all of it, so no document goes.  A repeated document has two rows.
    """
    rows = measured(docs)
    sizes = source_sizes(rows)
    targets = {s: max(sizes[s], t) for s, t in source_targets(sizes).items()}
    again = mix_to_targets(rows, targets, MIX_REPEATS).where("copies > 1").select("doc_id", F.col("copies").alias("_copies")).distinct()
    copies = F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)))).alias("_copy")
    return docs.join(again, "doc_id", "left").select(*docs.columns, copies).drop("_copy")


def tokenized(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return encode_and_decode(docs, tokenizer_file()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("mixing", mixed_by_source),
    ("tokens", tokenized),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
