"""Jobs: each reads the telemetry tables under a folder and returns its result.

Every job function takes ``(spark, base)`` where ``base`` is the folder that
holds the tables as ``<name>.parquet``.  Jobs that write (the store, the
audit table, the topic) write under a fresh run folder in the shared folder
named by ``spark.checkpoint.dir`` and return what they wrote.
"""
