"""Reference SQL for the jobs whose result plain SQL can state.

Written for DuckDB over the input tables registered as views under their
own names; tests compare each job with its statement.  Times in the tables
are instants, so the SQL converts them to UTC wall clock before formatting
or truncating.
"""

# Event-time text to a UTC wall-clock timestamp truncated to milliseconds, or null.
PARSED_TIME = """CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?')
  THEN date_trunc('millisecond', TRY_CAST(CASE WHEN regexp_matches({t}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {t} ELSE {t} || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END"""


def parsed_time(column: str) -> str:
    return PARSED_TIME.format(t=column)


MEASUREMENT_MEAN_PER_SENSOR = """
SELECT sensor_id, count(*) AS sample_count, avg(value) AS sensor_value,
       max(id) AS last_seq, arg_max(value, id) AS last_value
FROM measurement GROUP BY sensor_id
"""

SENSOR_MEASUREMENTS = """
SELECT m.id AS seq, m.sensor_id, s.name AS sensor_name, m.value, m.timestamp
FROM measurement m JOIN sensor s ON s.id = m.sensor_id
"""

_CANDIDATES = f"""
WITH c AS (
  SELECT s.name AS sensor_name, m.sensor_id, m.value, m.id AS seq,
         {parsed_time('m.timestamp')} AS sensor_timestamp
  FROM measurement m JOIN sensor s ON s.id = m.sensor_id
  WHERE m.sensor_id % 3 = 1
), d AS (
  SELECT sensor_name || '_' || strftime(sensor_timestamp, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS doc_id,
         CAST(sensor_id AS VARCHAR) AS sensor_id, sensor_name, CAST(value AS FLOAT) AS sensor_value,
         sensor_timestamp, seq, value
  FROM c WHERE sensor_timestamp IS NOT NULL
)"""

TABLE_INGEST_JOB = _CANDIDATES + """
SELECT doc_id, sensor_id, sensor_name, sensor_value, sensor_timestamp, seq
FROM d QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) = 1
"""

DOC_ID_COLLISIONS = _CANDIDATES + """
SELECT doc_id, count(*) AS candidates, count(DISTINCT sensor_id) AS distinct_sensors,
       count(DISTINCT value) AS distinct_values, max(seq) AS kept_seq
FROM d GROUP BY doc_id HAVING count(*) > 1
"""

CURRENT_DOCUMENTS = """
SELECT doc_id, sensor_id, sensor_name, sensor_value, sensor_timestamp AT TIME ZONE 'UTC' AS sensor_timestamp,
       sensor_processing_timestamp AT TIME ZONE 'UTC' AS sensor_processing_timestamp, seq, writer, batch_id
FROM store_doc QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY batch_id DESC, seq DESC) = 1
"""

LATEST_SENSOR_VALUE = f"""
WITH cur AS ({CURRENT_DOCUMENTS})
SELECT sensor_id, doc_id, sensor_name, sensor_value, sensor_timestamp, writer
FROM cur QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY sensor_timestamp DESC, doc_id DESC) = 1
"""

STORE_DAILY_DOCUMENT_COUNTS = f"""
WITH cur AS ({CURRENT_DOCUMENTS})
SELECT CAST(sensor_timestamp AS DATE) AS day, writer, count(*) AS documents,
       count(*) FILTER (WHERE sensor_value IS NULL) AS null_values,
       avg(CAST(sensor_value AS DOUBLE)) FILTER (WHERE isfinite(sensor_value)) AS mean_value
FROM cur GROUP BY ALL
"""

STORE_RANGE_SCAN = f"""
WITH cur AS ({CURRENT_DOCUMENTS})
SELECT * FROM cur
WHERE sensor_id IN ('0', '1')
  AND sensor_timestamp >= TIMESTAMP '2026-03-09 00:00:00' AND sensor_timestamp < TIMESTAMP '2026-03-16 00:00:00'
"""

ENRICH_SAMPLES = """
SELECT d.seq, d.device_id, s.name AS sensor_name, d.value, d.source_timestamp AT TIME ZONE 'UTC' AS source_timestamp
FROM device_sample d LEFT JOIN sensor s ON s.id = d.device_id
"""

FORMAT_SAMPLE_TIMES = """
SELECT seq, strftime(source_timestamp AT TIME ZONE 'Europe/Rome', '%Y-%m-%dT%H:%M:%S.%f') AS local_time
FROM device_sample
"""

LOAD_MEASUREMENTS_JOB = f"""
WITH p AS (
  SELECT m.id, m.sensor_id, m.value, {parsed_time('m.timestamp')} AS sensor_timestamp,
         s.id IS NOT NULL AS known
  FROM measurement m LEFT JOIN (SELECT DISTINCT id FROM sensor) s ON s.id = m.sensor_id
)
SELECT id, sensor_id, value, sensor_timestamp, CAST(sensor_timestamp AS DATE) AS event_date,
       known AND sensor_timestamp IS NOT NULL AS accepted,
       CASE WHEN NOT known THEN 'orphan' WHEN sensor_timestamp IS NULL THEN 'bad_time' END AS reason
FROM p
"""

_CHANGES = """
WITH f AS (
  SELECT *, lag(value) OVER w AS prev, row_number() OVER w AS rn
  FROM device_sample WINDOW w AS (PARTITION BY device_id ORDER BY seq)
), k AS (
  SELECT *, rn = 1 OR prev IS DISTINCT FROM value AS changed FROM f
)"""

DAILY_CHANGE_COUNTS = _CHANGES + """
SELECT device_id, CAST(source_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE changed) AS changes, count(*) AS samples
FROM k GROUP BY ALL HAVING count(*) FILTER (WHERE changed) > 0
"""

DEVICE_CHANGE_RELAY_JOB = _CHANGES + """
SELECT k.seq, k.device_id AS sensor_id, s.name AS sensor_name, k.value AS sensor_value,
       strftime(k.source_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') AS sensor_timestamp,
       'value change' AS message
FROM k LEFT JOIN sensor s ON s.id = k.device_id WHERE k.changed
"""

_INGEST = _CANDIDATES + """, ingest AS (
  SELECT doc_id, sensor_id, sensor_name, sensor_value, sensor_timestamp, seq
  FROM d QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) = 1
), cur AS (""" + CURRENT_DOCUMENTS + """)"""

UPSERT_RAW_READINGS = _INGEST + """
, batch AS (
  SELECT doc_id, sensor_id, sensor_name, sensor_value, sensor_timestamp,
         CAST(NULL AS TIMESTAMP) AS sensor_processing_timestamp, seq, 'raw' AS writer,
         (SELECT max(batch_id) + 1 FROM store_doc) AS batch_id
  FROM ingest
)
SELECT * FROM (SELECT * FROM cur UNION ALL SELECT * FROM batch)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY batch_id DESC, seq DESC) = 1
"""

TABLE_POLL_JOB = _INGEST + """
SELECT i.*, (SELECT max(batch_id) + 1 FROM store_doc) AS batch_id
FROM ingest i LEFT JOIN cur c ON c.doc_id = i.doc_id
WHERE c.doc_id IS NULL OR c.sensor_value IS DISTINCT FROM i.sensor_value
   OR c.sensor_timestamp IS DISTINCT FROM i.sensor_timestamp
"""

POLL_UNTIL_CAUGHT_UP = _CANDIDATES + """
SELECT doc_id, sensor_id, sensor_name, sensor_value, sensor_timestamp, seq,
       CAST(ceil((SELECT count(*) FROM measurement) / 10000.0) AS BIGINT) AS polls
FROM d QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) = 1
"""

INCREMENTAL_TABLE_POLL = f"""
WITH mark AS (
  SELECT id AS m FROM measurement ORDER BY id
  LIMIT 1 OFFSET (SELECT CAST(ceil(count(*) / 2.0) AS BIGINT) - 1 FROM measurement)
), c AS (
  SELECT s.name AS sensor_name, m.sensor_id, m.value, m.id AS seq,
         {parsed_time('m.timestamp')} AS sensor_timestamp
  FROM measurement m JOIN sensor s ON s.id = m.sensor_id
  WHERE m.sensor_id % 3 = 1 AND m.id > (SELECT m FROM mark)
)
SELECT sensor_name || '_' || strftime(sensor_timestamp, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS doc_id,
       CAST(sensor_id AS VARCHAR) AS sensor_id, sensor_name, CAST(value AS FLOAT) AS sensor_value,
       sensor_timestamp, seq,
       (SELECT max(id) FROM measurement WHERE id > (SELECT m FROM mark)) AS high_water_mark
FROM c WHERE sensor_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq DESC) = 1
"""

TIME_WEIGHTED_DEVICE_MEANS = """
WITH s AS (
  SELECT device_id, epoch_us(source_timestamp) AS t, value FROM device_sample WHERE source_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_id, source_timestamp ORDER BY seq DESC) = 1
), h AS (
  SELECT *, lead(t) OVER (PARTITION BY device_id ORDER BY t) AS until FROM s
), d AS (
  SELECT *, unnest(range(t // 86400000000, (until - 1) // 86400000000 + 1)) AS n FROM h
  WHERE until IS NOT NULL AND isfinite(value)
), p AS (
  SELECT *, least(until, (n + 1) * 86400000000) - greatest(t, n * 86400000000) AS us FROM d
)
SELECT device_id, DATE '1970-01-01' + CAST(n AS INTEGER) AS day,
       sum(us) / 1e6 AS measured_seconds, sum(value * us) / sum(us) AS mean_value
FROM p GROUP BY device_id, n
"""

BY_QUERY = {
    "time_weighted_device_means": TIME_WEIGHTED_DEVICE_MEANS,
    "enrich_samples": ENRICH_SAMPLES,
    "format_sample_times": FORMAT_SAMPLE_TIMES,
    "daily_change_counts": DAILY_CHANGE_COUNTS,
    "device_change_relay_job": DEVICE_CHANGE_RELAY_JOB,
}
