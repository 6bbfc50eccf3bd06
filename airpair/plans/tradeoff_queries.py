"""Queries that size the streaming job: what other delays and trigger intervals would give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpair.operators import tradeoffs
from airpair.plans.common import VALID_READINGS_SQL, materialized, readings

_WINDOW = "CAST(floor(epoch(event_time) / 10) * 10 AS BIGINT)"

# Readings dropped, and windows written and intact, under each allowed delay of the watermark.
WATERMARK_DELAY_TRADEOFF_SQL = f"""WITH {VALID_READINGS_SQL},
marks AS (SELECT batch_id, max(max(event_time)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
          FROM readings GROUP BY batch_id),
each AS (
    SELECT d.delay_seconds, {_WINDOW} AS w, r.topic,
           coalesce(epoch_us(r.event_time) < epoch_us(m.newest) - d.delay_seconds::BIGINT * 1000000, false) AS dropped
    FROM readings r JOIN marks m USING (batch_id), (SELECT unnest([0, 10, 30, 60, 300, 600, 3600, 10800])::INTEGER AS delay_seconds) d),
windows AS (
    SELECT delay_seconds, w, count(*) AS n, count(*) FILTER (dropped) AS d, count(*) FILTER (NOT dropped AND topic = 'weather-sensors') AS ws,
           count(*) FILTER (NOT dropped AND topic = 'particulate-matter') AS ps
    FROM each GROUP BY ALL),
judged AS (SELECT *, ws > 0 AND ps > 0 AND (w + 10 + delay_seconds) * 1000000 <= (SELECT epoch_us(max(event_time)) FROM readings) AS written FROM windows)
SELECT delay_seconds, sum(n)::BIGINT AS valid_readings, sum(d)::BIGINT AS dropped_readings, count(*) FILTER (written) AS output_windows,
       count(*) FILTER (written AND d = 0) AS intact_windows
FROM judged GROUP BY delay_seconds"""

# Rows written, windows whole and readings lost if batches were cut every few seconds of broker time.
TRIGGER_INTERVAL_TRADEOFF_SQL = f"""WITH {VALID_READINGS_SQL},
parts AS (
    SELECT t.trigger_seconds, floor(epoch(arrival) / t.trigger_seconds) AS batch, {_WINDOW} AS w, count(*) AS n,
           count(DISTINCT topic) = 2 AS written
    FROM readings, (SELECT unnest([5, 10, 30, 60, 300, 600])::INTEGER AS trigger_seconds) t GROUP BY ALL),
judged AS (SELECT *, written AND n = sum(n) OVER (PARTITION BY trigger_seconds, w) AS whole FROM parts)
SELECT trigger_seconds, count(DISTINCT batch) FILTER (written) AS output_batches, count(*) FILTER (written) AS output_rows,
       count(DISTINCT w) FILTER (written) AS windows, count(DISTINCT w) FILTER (whole) AS whole_windows,
       coalesce(sum(n) FILTER (NOT written), 0)::BIGINT AS lost_readings
FROM judged GROUP BY trigger_seconds"""


def watermark_delay_tradeoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late readings dropped and windows kept intact under several watermark delays."""
    narrow = readings(spark, base_dir).select("topic", "batch_id", "event_time")
    return tradeoffs.watermark_delays(materialized(narrow))


def trigger_interval_tradeoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows written whole, split or lost under several trigger intervals."""
    return tradeoffs.trigger_intervals(readings(spark, base_dir))
