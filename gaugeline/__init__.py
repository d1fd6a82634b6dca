"""gaugeline: sensor telemetry pipelines as Spark DataFrame jobs.

Readings arrive as JSON envelopes from a device relay, as records of a
``sensors`` topic, as rows of a relational measurement table, and as
samples of a device change subscription.  The package normalises them to
one time-series schema, routes them, averages them per sensor over
event-time windows or arrival batches, and upserts raw readings and
rollups into a keyed document store on Parquet that is safe to replay into.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same definition serves batch backfills and
Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
