"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant reads the pipeline's tables as views named after them and
returns the same columns as the job of the same purpose; tests run both and
compare.  Only jobs whose result plain SQL can state exactly have one.
"""

# topic_stats: per topic partition, records, bytes, offset/time range and gaps.
TOPIC_PARTITION_STATS = """
SELECT topic, "partition",
       count(*) AS records,
       sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS bytes,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets
FROM topic_records
GROUP BY topic, "partition"
"""

# consumer_lag: greatest committed offset per group and partition against the log end.
CONSUMER_GROUP_LAG = """
WITH pos AS (
  SELECT group_id, topic, "partition", max(committed_offset) AS position, max(committed_at) AS last_commit_at
  FROM consumer_commits GROUP BY group_id, topic, "partition"
), ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY topic, "partition"
)
SELECT p.group_id, p.topic, p."partition", p.position, e.end_offset,
       e.end_offset - p.position AS lag, p.last_commit_at
FROM pos p LEFT JOIN ends e ON p.topic = e.topic AND p."partition" = e."partition"
"""

# schema_version_mix: raw records per arrival day and header schema id.
SCHEMA_IDS_PER_ARRIVAL_DAY = """
WITH r AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_date,
         (SELECT trim(decode(h.value)) FROM unnest(headers) AS t(h) WHERE h.key = 'schema_id' LIMIT 1) AS sid_text
  FROM topic_records WHERE topic = 'web.clickstream.raw.events'
), s AS (
  SELECT arrival_date,
         CASE WHEN regexp_full_match(sid_text, '[+-]?[0-9]{1,9}') THEN CAST(sid_text AS INTEGER) END AS schema_id
  FROM r
)
SELECT arrival_date, schema_id, count(*) AS records,
       coalesce(schema_id IN (SELECT schema_id FROM schema_versions), false) AS registered
FROM s GROUP BY arrival_date, schema_id
"""

# resume_from_offset: lines at or after each source's saved offset; unreadable offsets give none.
LINES_FROM_SAVED_OFFSET = """
WITH st AS (
  SELECT source, regexp_replace(state_text, '^\\s+|\\s+$', '', 'g') AS t, state_text FROM replay_state
), off AS (
  SELECT source,
         CASE WHEN state_text IS NULL OR t = '' THEN 0
              WHEN regexp_full_match(t, '\\+?[0-9]{1,18}') THEN CAST(t AS BIGINT) END AS saved_offset
  FROM st
)
SELECT l.source, l.line_no, l.value
FROM event_lines l LEFT JOIN off o ON l.source = o.source
WHERE (o.source IS NULL AND l.line_no >= 0) OR (o.saved_offset IS NOT NULL AND l.line_no >= o.saved_offset)
"""

# scan_topic: raw-topic records with record time in [2024-03-10, 2024-03-11) UTC.
RAW_RECORDS_ON_2024_03_10 = """
SELECT topic, "partition", "offset", "timestamp",
       decode(key) AS key_text, decode(value) AS value_text
FROM topic_records
WHERE topic = 'web.clickstream.raw.events'
  AND "timestamp" >= TIMESTAMPTZ '2024-03-10 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2024-03-11 00:00:00+00'
"""
