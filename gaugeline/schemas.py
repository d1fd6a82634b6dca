"""Declared schemas of the inputs, the decoded payloads and the document store."""

from pyspark.sql import types as T

SENSOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

MEASUREMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

LANDING_EVENT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

# Kafka's own record shape, so a topic stored as Parquet reads like the topic.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

DEVICE_SAMPLE = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("source_timestamp", T.TimestampType()),
    T.StructField("seq", T.LongType()),
])

# One write to the document store.
DOCUMENT = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("sensor_value", T.FloatType()),
    T.StructField("sensor_timestamp", T.TimestampType()),
    T.StructField("sensor_processing_timestamp", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("writer", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])
DOCUMENT_COLUMNS = [f.name for f in DOCUMENT.fields]

CORRUPT = "_corrupt_record"

# Envelope fields the readings are taken from.  The fields whose JSON type
# decides whether a reading is usable are kept as VARIANT, so that a quoted
# number or a boolean can be told apart from a number after one parse.
ENVELOPE = T.StructType([
    T.StructField("message", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("sensor", T.VariantType()),
    T.StructField("sensor_id", T.VariantType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.VariantType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

# A record value of the sensors topic: one flat reading.
TOPIC_VALUE = T.StructType([
    T.StructField("sensor_id", T.VariantType()),
    T.StructField("sensor_name", T.StringType()),
    T.StructField("sensor_value", T.VariantType()),
    T.StructField("sensor_timestamp", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

TABLES = {
    "sensor": SENSOR,
    "measurement": MEASUREMENT,
    "landing_event": LANDING_EVENT,
    "sensor_topic": TOPIC_RECORD,
    "device_sample": DEVICE_SAMPLE,
    "store_doc": DOCUMENT,
}

# What a stored document carries if it stands for several others; the mean, least and greatest are those of finite values.
SUMMARY = T.StructType([
    T.StructField("documents", T.LongType()),
    T.StructField("finite", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("least", T.DoubleType()),
    T.StructField("greatest", T.DoubleType()),
])
