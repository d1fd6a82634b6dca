"""Fixed parameters of the pipelines, stated in one place."""

from datetime import datetime, timezone

# Width of the rollup windows and of the consumer's arrival batches.
ROLLUP_WIDTH = "20 seconds"
ROLLUP_WIDTH_SECONDS = 20

# Processing time stamped on backfilled rollups, so that a rerun writes
# byte-identical documents.
BACKFILL_PROCESSING_TIME = datetime(2026, 4, 1, tzinfo=timezone.utc)

# How long the streaming rollups wait for late readings.
STREAM_WATERMARK = "7 hours"

# Fields that normalisation removes from an envelope.
REMOVED_FIELDS = ["name", "timestamp", "value", "id", "logger_name", "level", "host",
                  "stack_info", "type", "sensor", "path", "tags"]

# Route names: sensor_id mod 3 = 0 goes to the topic, 1 to the store.
TOPIC_ROUTE = "topic"
STORE_ROUTE = "store"
TOPIC_NAME = "sensors"

# Largest batch of measurement ids one incremental poll reads.
POLL_BATCH_ROWS = 10_000

# Polls whose documents are written together while a job catches up.
POLLS_PER_WRITE = 400

# Span of seq numbers that one task of the change detector handles per device,
# so that a hot device is split across tasks.
CHANGE_SEQ_SPAN = 1 << 20

# Stretch of event time, an hour, that one task handles per sensor when rows are set beside earlier ones.
TIME_SPAN_MICROS = 3_600_000_000

# Landed or topic files one streaming micro-batch takes at most.
FILES_PER_BATCH = 1000

# How long a measurement waits for its sensor to be registered, from its own time on.
SENSOR_WAIT = "24 hours"

# Measurement ids that share one digest in polls for edited and late rows.
DIGEST_RANGE_IDS = 1_000

# A device that sends nothing for ten minutes is silent.
SILENCE_MICROS = 600_000_000

# Stored documents from before this time give way to daily summaries.
RETAINED_FROM = datetime(2026, 3, 16, tzinfo=timezone.utc)
