"""Structured Streaming jobs.

Each job reads a folder of Parquet files of one table as a stream (one or
more files per micro-batch, oldest first), checkpoints its progress, and
writes through idempotent sinks: the file sink's own log, or a
``foreachBatch`` writer that rewrites exactly the partitions of its batch
id, so a batch replayed after a restart changes nothing.
"""
