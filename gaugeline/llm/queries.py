"""Jobs over the tables ``documents``, ``pages`` and ``embeddings``.

Each takes ``(spark, base)``, where ``base`` holds ``<table>.parquet``.
Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.common import materialize
from ..session import run_dir
from ..sources.tables import table_path
from .bpe import encode_and_decode
from .html_text import extract_main_text
from .language import add_languages, learn_languages
from .licenses import scan_licenses
from .mixing import count_words, mix_to_targets, share_out
from .phrases import collocations
from .repeated_bytes import remove_repeated_bytes
from .repeated_passages import remove_repeated_passages
from .shingle_join import shingle_components
from .token_files import read_token_files, token_positions, write_token_files
from .top_products import top_products
from .vector_near_duplicates import vector_near_duplicates

SOURCE_WEIGHTS = (3, 1, 2)  # dealt to the sources in order, again and again
MIX_SHARE, MIX_REPEATS = 1.5, 2
END_OF_DOCUMENT = 2


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base, table))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words wanted from each source: 150 % of all words by weight, at most twice the source."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(names)}
    return share_out(sizes, weights, MIX_SHARE * sum(sizes.values()), MIX_REPEATS)


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, sources, size)`` of each document, counted once and kept, since mixing reads it several times."""
    rows = docs.select("doc_id", F.array("source").alias("sources"), count_words("text").alias("size"))
    return materialize(rows, f"{run_dir(docs.sparkSession, 'mixing')}/sizes")


def source_sizes(rows: DataFrame) -> dict[str | None, int]:
    return {r.source: r.n for r in rows.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("n")).collect()}


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    rows = measured(read(spark, base, "documents"))
    sizes = source_sizes(rows)
    targets = source_targets(sizes)
    known = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    mixed = mix_to_targets(rows, targets, MIX_REPEATS).withColumn("source", F.col("sources")[0])
    return mixed.join(F.broadcast(known), mixed["source"].eqNullSafe(known["source"]), "left").select(
        "doc_id", mixed["source"], "size", "source_size", "target", "taken", "copies")


def main_text(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read(spark, base, "pages"))


def token_file_positions(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files, then read back where each lies and its checksum."""
    path = run_dir(spark, "token-files")
    write_token_files(read(spark, base, "documents"), tokenizer_file(), path, END_OF_DOCUMENT)
    return token_positions(read_token_files(spark, path))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_near_duplicates(read(spark, base, "embeddings"), run_dir(spark, "vectors"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return scan_licenses(read(spark, base, "documents"))


def top_embedding_products(spark: SparkSession, base: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding, in steps of 1/1024."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read(spark, base, "embeddings").select("vec_id", F.when(fine, F.transform(v, lambda x: F.floor(1024 * x))).alias("v"))
    return top_products(vectors, F.col("vec_id") % 100 == 0, run_dir(spark, "products"))


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encode_and_decode(read(spark, base, "documents"), tokenizer_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold passages of other documents, and what remains without these."""
    return remove_repeated_passages(read(spark, base, "documents")).where("n_removed > 0")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    docs = read(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return add_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return shingle_components(read(spark, base, "documents"), run_dir(spark, "shingles"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(read(spark, base, "documents"), run_dir(spark, "phrases"))


def repeated_byte_strings(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without the strings of 400 bytes that the corpus holds more than once."""
    left = remove_repeated_bytes(read(spark, base, "documents"), run_dir(spark, "repeated-bytes"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
