"""Queries over the streaming pipeline's windows, alignment and correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpair.config import Profile, use_utc
from airpair.functions.expressions import sorted_json
from airpair.operators import ingest, pipeline, windows
from airpair.plans.common import VALID_READINGS_SQL, sql_half_up_mean, sql_pearson, sql_window
from airpair.sources.merges import replace_partitions
from airpair.sources.tables import sensor_messages
from airpair.streaming.scratch import run_folder


def _sides_sql(window: str, scope: str = "") -> str:
    by = f"{scope}, " if scope else ""
    thi = "sign(100 * m1k + 5 * m2k) * ((abs(100 * m1k + 5 * m2k) + 50) // 100)"
    return f"""WITH {VALID_READINGS_SQL},
sides AS (
    SELECT {by}{window} AS window_start,
        sum(CASE WHEN topic = 'weather-sensors' THEN m1k END) AS ts, sum(CASE WHEN topic = 'weather-sensors' THEN m2k END) AS hs,
        sum(CASE WHEN topic = 'weather-sensors' THEN {thi} END) AS xs,
        count(CASE WHEN topic = 'weather-sensors' THEN 1 END) AS weather_record_count,
        sum(CASE WHEN topic = 'particulate-matter' THEN m1k END) AS p25s, sum(CASE WHEN topic = 'particulate-matter' THEN m2k END) AS p10s,
        count(CASE WHEN topic = 'particulate-matter' THEN 1 END) AS pm_record_count
    FROM readings GROUP BY ALL
),
aligned AS (
    SELECT {by}window_start,
        {sql_half_up_mean('ts', 'weather_record_count')} AS avg_temperature,
        {sql_half_up_mean('hs', 'weather_record_count')} AS avg_humidity,
        {sql_half_up_mean('xs', 'weather_record_count')} AS avg_temperature_humidity_index,
        weather_record_count,
        {sql_half_up_mean('p25s', 'pm_record_count')} AS avg_pm2_5,
        {sql_half_up_mean('p10s', 'pm_record_count')} AS avg_pm10,
        pm_record_count
    FROM sides WHERE weather_record_count > 0 AND pm_record_count > 0
)"""


# Windows of 10 seconds with both topics, over the whole table.
ALIGNED_WINDOWS_SQL = _sides_sql(sql_window(10)) + "\nSELECT * FROM aligned"

# Hourly aligned windows, each with the correlation across all hours.
HOURLY_WINDOW_CORRELATION_SQL = _sides_sql(sql_window(3600)) + f"""
SELECT *, (SELECT {sql_pearson('avg_temperature', 'avg_pm2_5')} FROM aligned) AS temperature_pm25_correlation FROM aligned"""

# Sums and means per batch and window, as the tables ``sides`` and ``aligned``.
BATCH_SIDES_SQL = _sides_sql(sql_window(10), "batch_id")

# The streaming job's rows: windows aligned within each batch, with the batch's correlation.
SENSOR_STREAM_ETL_SQL = BATCH_SIDES_SQL + f""",
stats AS (SELECT batch_id, {sql_pearson('avg_temperature', 'avg_pm2_5')} AS temperature_pm25_correlation FROM aligned GROUP BY batch_id)
SELECT window_start, avg_temperature, avg_humidity, avg_temperature_humidity_index, avg_pm2_5, avg_pm10,
       weather_record_count, pm_record_count, batch_id, temperature_pm25_correlation, 'single_node' AS execution_mode
FROM aligned JOIN stats USING (batch_id)"""

# Per batch with output: windows and the batch's correlation.
BATCH_CORRELATIONS_SQL = _sides_sql(sql_window(10), "batch_id") + f"""
SELECT batch_id, count(*) AS windows, {sql_pearson('avg_temperature', 'avg_pm2_5')} AS temperature_pm25_correlation
FROM aligned GROUP BY batch_id"""

# Per batch: envelope rows and joined windows.
BATCH_WINDOW_COUNTS_SQL = _sides_sql(sql_window(10), "batch_id") + """
SELECT m.batch_id, m.input_rows, coalesce(a.output_rows, 0) AS output_rows
FROM (SELECT batch_id, count(*) AS input_rows FROM sensor_messages GROUP BY batch_id) m
LEFT JOIN (SELECT batch_id, count(*) AS output_rows FROM aligned GROUP BY batch_id) a USING (batch_id)"""

# Windows with readings of one topic only.
UNMATCHED_WINDOWS_SQL = _sides_sql(sql_window(10)) + """
SELECT window_start, CASE WHEN weather_record_count > 0 THEN 'weather' ELSE 'pm' END AS side,
       greatest(weather_record_count, pm_record_count) AS readings
FROM sides WHERE weather_record_count = 0 OR pm_record_count = 0"""

# Weather and PM averages per 10-second window.
WEATHER_BY_WINDOW_SQL = _sides_sql(sql_window(10)) + f"""
SELECT window_start, {sql_half_up_mean('ts', 'weather_record_count')} AS avg_temperature,
       {sql_half_up_mean('hs', 'weather_record_count')} AS avg_humidity,
       {sql_half_up_mean('xs', 'weather_record_count')} AS avg_temperature_humidity_index, weather_record_count
FROM sides WHERE weather_record_count > 0"""
PM_BY_WINDOW_SQL = _sides_sql(sql_window(10)) + f"""
SELECT window_start, {sql_half_up_mean('p25s', 'pm_record_count')} AS avg_pm2_5,
       {sql_half_up_mean('p10s', 'pm_record_count')} AS avg_pm10, pm_record_count
FROM sides WHERE pm_record_count > 0"""


def _readings(spark: SparkSession, base_dir: str, distinct_positions: bool = False) -> DataFrame:
    use_utc(spark)
    return ingest.valid_readings(sensor_messages(spark, base_dir), distinct_positions=distinct_positions)


def valid_weather_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded, validated and enriched weather readings, copies included."""
    return ingest.enrich_weather(_readings(spark, base_dir)).select(
        "partition", "offset", "batch_id", "sensor_id", "event_time", "temperature", "humidity", "window_start", "temperature_humidity_index")


def valid_pm_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded, validated and enriched PM readings, copies included."""
    return ingest.enrich_pm(_readings(spark, base_dir)).select(
        "partition", "offset", "batch_id", "sensor_id", "event_time", "pm2_5", "pm10", "window_start", "air_quality_level")


def quarantine_invalid_messages(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write rejected envelopes of both topics, with the first reason each fails, to the quarantine table at ``path``."""
    use_utc(spark)
    return replace_partitions(ingest.rejected_envelopes(sensor_messages(spark, base_dir)), path or run_folder(spark, "quarantine"), "topic")


def weather_by_window(spark: SparkSession, base_dir: str, window_seconds: int = 10) -> DataFrame:
    """Weather averages per tumbling window over the whole table."""
    return windows.weather_by_window(_readings(spark, base_dir), window_seconds).drop("window_epoch")


def pm_by_window(spark: SparkSession, base_dir: str, window_seconds: int = 10) -> DataFrame:
    """PM averages per tumbling window over the whole table."""
    return windows.pm_by_window(_readings(spark, base_dir), window_seconds).drop("window_epoch")


def aligned_windows(spark: SparkSession, base_dir: str, window_seconds: int = 10) -> DataFrame:
    """Windows with both kinds of reading, both sides' averages and counts."""
    return windows.align_windows(_readings(spark, base_dir), window_seconds).drop("window_epoch")


def unmatched_windows(spark: SparkSession, base_dir: str, window_seconds: int = 10) -> DataFrame:
    """Windows the inner join drops, with the side present."""
    return windows.unmatched_windows(_readings(spark, base_dir), window_seconds)


def window_correlation(spark: SparkSession, base_dir: str, window_seconds: int = 10) -> DataFrame:
    """One row: aligned windows over the whole table and the Pearson r of their mean temperature and PM2.5."""
    aligned = windows.align_windows(_readings(spark, base_dir), window_seconds)
    return windows.correlation_by(aligned, [])


def hourly_window_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly aligned windows, each carrying the correlation across all hours."""
    aligned = windows.align_windows(_readings(spark, base_dir), 3600).drop("window_epoch")
    return windows.with_correlation(aligned)


def batch_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch with output, the window count and the batch's correlation."""
    aligned = windows.align_windows(_readings(spark, base_dir), 10, scope=["batch_id"])
    return windows.correlation_by(aligned, ["batch_id"])


def batch_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct batch_id: envelope rows and joined output windows (0 when none)."""
    use_utc(spark)
    messages = sensor_messages(spark, base_dir)
    inputs = messages.groupBy("batch_id").agg(F.count(F.lit(1)).alias("input_rows"))
    aligned = windows.align_windows(ingest.valid_readings(messages), 10, scope=["batch_id"])
    outputs = aligned.groupBy("batch_id").agg(F.count(F.lit(1)).alias("output_rows"))
    return inputs.join(outputs, "batch_id", "left").select(
        "batch_id", "input_rows", F.coalesce("output_rows", F.lit(0)).alias("output_rows"))


def result_json_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result rows serialized as JSON objects with sorted keys and nulls kept."""
    use_utc(spark)
    results = pipeline.process_batch(sensor_messages(spark, base_dir), Profile.single_node())
    return results.select("batch_id", "window_start", sorted_json(results.columns).alias("json"))
