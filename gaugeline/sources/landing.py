"""The device relay's landing area: JSON envelopes, one per line of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed_files(spark: SparkSession, path: str, streaming: bool = False,
                      files_per_batch: int = 1000) -> DataFrame:
    """Read landed ``.jsonl`` files as rows of the landing_event shape.

    Only a line feed ends a line.  Each line is one envelope; its bytes become ``payload`` so that the
    decoder, not the reader, judges the encoding.  ``received_at`` is the
    file's modification time.  ``seq`` is an arrival id: unique and increasing
    within each file split in a batch read, and in a stream a hash of file and
    line, which stays the same after a restart (equal lines of a file share it).
    """
    if streaming:
        lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path, lineSep="\n")
    else:
        lines = spark.read.text(path, lineSep="\n")
    seq = F.xxhash64("_metadata.file_path", "value") if streaming else F.monotonically_increasing_id()
    return lines.select(seq.alias("seq"),
                        F.col("_metadata.file_modification_time").alias("received_at"),
                        F.col("_metadata.file_path").alias("file_name"),
                        F.col("value").cast("binary").alias("payload"))
