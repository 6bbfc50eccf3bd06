"""Queries over the raw envelopes: copies, offsets, replays, validity and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpair.operators import envelopes, fates, payload_fields
from airpair.plans.common import VALID_READINGS_SQL, materialized, messages, readings, sql_hour, sql_window
from airpair.sources.tables import task_count

# Own fields of every JSON object with the type of their last value; NaN and infinity, which DuckDB can't read, become 0.
PAYLOAD_FIELD_PROFILE_SQL = r"""WITH once AS (
    SELECT topic, "partition" AS part, "offset" AS off, any_value("timestamp") AS arrival,
           regexp_replace(any_value(decode(value)), ':\s*[+-]?(NaN|Infinity)', ':0', 'g') AS txt
    FROM sensor_messages WHERE topic IN ('weather-sensors', 'particulate-matter') AND value IS NOT NULL GROUP BY ALL),
objects AS (SELECT * FROM once WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'),
fields AS (SELECT o.topic, o.part, o.off, o.arrival, je.key AS field, arg_max(je.type, je.id) AS type FROM objects o, json_each(o.txt) je GROUP BY ALL)
SELECT topic, field, CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
       WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type, count(*) AS messages, min(arrival) AS first_seen, max(arrival) AS last_seen
FROM fields GROUP BY ALL"""

# Positions landed more than once.
DUPLICATE_ENVELOPE_REPORT_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM sensor_messages GROUP BY ALL HAVING count(*) > 1"""

# Offset range, distinct offsets, extra copies and gaps per topic partition.
TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS copies,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
FROM sensor_messages GROUP BY ALL"""

# Lateness buckets of valid readings, each position once.
LATE_ARRIVAL_PROFILE_SQL = f"""WITH {VALID_READINGS_SQL},
late AS (SELECT *, (epoch_us(arrival) - epoch_us(event_time)) / 1000000.0 AS lateness FROM positions)
SELECT topic, {sql_hour()} AS hour_start,
       CASE WHEN lateness < 0 THEN 'early' WHEN lateness < 10 THEN 'on_time' WHEN lateness < 600 THEN 'late' ELSE 'very_late' END AS bucket,
       count(*) AS readings, max(lateness) AS max_lateness_seconds
FROM late GROUP BY ALL"""

# Windows whose readings carry several batch ids.
SPLIT_WINDOWS_SQL = f"""WITH {VALID_READINGS_SQL},
per_batch AS (
    SELECT {sql_window(10)} AS window_start, batch_id, count(*) AS n,
           count(CASE WHEN topic = 'weather-sensors' THEN 1 END) AS w, count(CASE WHEN topic = 'particulate-matter' THEN 1 END) AS p
    FROM readings GROUP BY ALL)
SELECT window_start, count(*) AS batches, sum(n) AS readings, count(CASE WHEN w > 0 AND p > 0 THEN 1 END) AS joined_batches
FROM per_batch GROUP BY window_start HAVING count(*) > 1"""

# Per-batch monitoring figures.
STREAM_BATCH_METRICS_SQL = f"""WITH {VALID_READINGS_SQL},
per_window AS (
    SELECT batch_id, floor(epoch(event_time) / 10) AS w,
           count(CASE WHEN topic = 'weather-sensors' THEN 1 END) AS wv, count(CASE WHEN topic = 'particulate-matter' THEN 1 END) AS pv,
           min(event_time) AS lo, max(event_time) AS hi, max((epoch_us(arrival) - epoch_us(event_time)) / 1000000.0) AS lag
    FROM readings GROUP BY ALL),
per_batch AS (
    SELECT batch_id, sum(wv) AS weather_valid, sum(pv) AS pm_valid, count(CASE WHEN wv > 0 AND pv > 0 THEN 1 END) AS output_windows,
           min(lo) AS min_event_time, max(hi) AS max_event_time, max(lag) AS max_lag_seconds
    FROM per_window GROUP BY batch_id)
SELECT m.batch_id, m.input_rows, coalesce(weather_valid, 0) AS weather_valid, coalesce(pm_valid, 0) AS pm_valid,
       m.input_rows - coalesce(weather_valid, 0) - coalesce(pm_valid, 0) AS rejected, coalesce(output_windows, 0) AS output_windows,
       min_event_time, max_event_time, max_lag_seconds
FROM (SELECT batch_id, count(*) AS input_rows FROM sensor_messages GROUP BY batch_id) m LEFT JOIN per_batch USING (batch_id)"""

# Readings sent more than once under different offsets.
REPLAYED_PAYLOADS_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT topic, sensor_id, event_time, m1 AS measure_1, m2 AS measure_2, count(*) AS messages,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM positions GROUP BY topic, sensor_id, event_time, m1, m2 HAVING count(*) > 1"""


def dedup_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelopes with re-landed copies removed."""
    return envelopes.dedup_envelopes(messages(spark, base_dir))


def duplicate_envelope_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope positions landed more than once."""
    return envelopes.duplicate_envelope_report(messages(spark, base_dir))


def topic_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset ranges, copies and missing offsets per topic partition."""
    return envelopes.topic_offset_ranges(messages(spark, base_dir))


def replayed_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings sent more than once under different offsets."""
    return envelopes.replayed_payloads(readings(spark, base_dir, distinct_positions=True))


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid and rejected envelopes per topic, arrival hour and outcome."""
    return envelopes.data_quality_report(messages(spark, base_dir))


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lateness buckets per topic and event hour."""
    return envelopes.late_arrival_profile(readings(spark, base_dir, distinct_positions=True))


def stream_batch_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch monitoring figures of the stream."""
    return envelopes.stream_batch_metrics(messages(spark, base_dir))


def split_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows spread over several micro-batches."""
    return envelopes.split_windows(readings(spark, base_dir))


def payload_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields and value types that each topic's payloads carry, and since when."""
    landed = messages(spark, base_dir)
    return payload_fields.payload_field_profile(landed, task_count(landed, landed.count()))


def message_fates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every message, whether the streaming job writes it or where it is lost."""
    landed = messages(spark, base_dir)
    return fates.message_fates(materialized(fates.judged_messages(landed)), landed)
