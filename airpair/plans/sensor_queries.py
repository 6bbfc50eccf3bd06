"""Queries per sensor and per site: activity, silences, sessions, registry, faults and series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpair.config import PM_TOPIC
from airpair.operators import inspections, readings_table
from airpair.operators import sensors as ops
from airpair.operators.windows import correlation_by
from airpair.plans.common import (
    VALID_READINGS_SQL,
    faults,
    materialized,
    readings,
    sensor_readings,
    sensors,
    sql_half_up_mean,
    sql_pearson,
    sql_window,
)
from airpair.sources.merges import merge_rows, replace_partitions
from airpair.streaming.scratch import run_folder

# Distinct readings with the registration in force and a mark for confirmed faults.
READING_FACT_TABLE_SQL = f"""WITH {VALID_READINGS_SQL},
once AS (SELECT DISTINCT topic, sensor_id, event_time, m1, m2, nullif(lower(trim(sensor_id)), '') AS id FROM readings)
SELECT o.topic, o.sensor_id, o.event_time, o.m1 AS measure_1, o.m2 AS measure_2, CAST(o.event_time AS DATE) AS event_date, s.site_code, s.model,
       o.id IS NOT NULL AND EXISTS (SELECT 1 FROM sensor_faults f WHERE lower(trim(f.sensor_id)) = o.id AND f.fault_kind <> 'suspected'
            AND f.fault_start <= o.event_time AND (f.fault_end IS NULL OR f.fault_end > o.event_time)) AS in_fault
FROM once o LEFT JOIN sensors s ON lower(trim(s.sensor_id)) = o.id AND s.installed_at <= o.event_time
     AND (s.retired_at IS NULL OR s.retired_at > o.event_time)
QUALIFY row_number() OVER (PARTITION BY o.topic, o.sensor_id, o.event_time, o.m1, o.m2
                           ORDER BY s.installed_at DESC, s.site_code, s.model NULLS LAST) = 1"""

# Per sensor: readings, distinct times, event range and 10-second windows.
SENSOR_ACTIVITY_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT topic, sensor_id, count(*) AS readings, count(DISTINCT event_time) AS distinct_times, min(event_time) AS first_event,
       max(event_time) AS last_event, count(DISTINCT floor(epoch(event_time) / 10)) AS windows
FROM positions WHERE sensor_id IS NOT NULL GROUP BY ALL"""

# Consecutive distinct event times of a sensor more than 300 seconds apart.
SENSOR_SILENCE_GAPS_SQL = f"""WITH {VALID_READINGS_SQL},
times AS (SELECT DISTINCT topic, sensor_id, event_time FROM positions WHERE sensor_id IS NOT NULL),
pairs AS (SELECT *, lag(event_time) OVER (PARTITION BY topic, sensor_id ORDER BY event_time) AS prev FROM times)
SELECT topic, sensor_id, prev AS gap_start, event_time AS gap_end, (epoch_us(event_time) - epoch_us(prev)) / 1000000.0 AS gap_seconds
FROM pairs WHERE prev IS NOT NULL AND (epoch_us(event_time) - epoch_us(prev)) > 300000000"""

# Each sensor's latest reading (ties: broker time, partition, offset).
LATEST_READING_PER_SENSOR_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT topic, sensor_id, event_time, m1 AS measure_1, m2 AS measure_2, part AS "partition", off AS "offset"
FROM positions WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, sensor_id ORDER BY event_time DESC, arrival DESC, part DESC, off DESC) = 1"""

# Exact means per sensor and one-minute window, copies included.
PER_SENSOR_WINDOW_AVERAGES_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT topic, sensor_id, {sql_window(60)} AS window_start, {sql_half_up_mean('sum(m1k)', 'count(*)')} AS measure_1,
       {sql_half_up_mean('sum(m2k)', 'count(*)')} AS measure_2, count(*) AS readings
FROM readings WHERE sensor_id IS NOT NULL GROUP BY ALL"""

# Clean readings per site and hour; every site is listed for each hour with readings.
SITE_HOURLY_REPORT_SQL = f"""WITH clean AS (
    SELECT site_code, make_timestamp(CAST(floor(epoch(event_time) / 3600) * 3600000000 AS BIGINT)) AS hour_start, topic,
           round(measure_1 * 1000)::HUGEINT AS a, round(measure_2 * 1000)::HUGEINT AS b, floor(epoch(event_time) / 60) AS minute
    FROM ({READING_FACT_TABLE_SQL}) WHERE NOT in_fault AND site_code IS NOT NULL),
sums AS (
    SELECT site_code, hour_start, sum(a) FILTER (topic = 'weather-sensors') AS t, sum(b) FILTER (topic = 'weather-sensors') AS h,
           count(*) FILTER (topic = 'weather-sensors') AS w, sum(a) FILTER (topic = 'particulate-matter') AS p25,
           sum(b) FILTER (topic = 'particulate-matter') AS p10, count(*) FILTER (topic = 'particulate-matter') AS p,
           count(DISTINCT minute) FILTER (topic = 'weather-sensors') AS wm, count(DISTINCT minute) FILTER (topic = 'particulate-matter') AS pm
    FROM clean GROUP BY ALL),
means AS (
    SELECT site_code, hour_start, CASE WHEN w > 0 THEN {sql_half_up_mean('t', 'w')} END AS avg_temperature,
           CASE WHEN w > 0 THEN {sql_half_up_mean('h', 'w')} END AS avg_humidity, CASE WHEN p > 0 THEN {sql_half_up_mean('p25', 'p')} END AS avg_pm2_5,
           CASE WHEN p > 0 THEN {sql_half_up_mean('p10', 'p')} END AS avg_pm10, wm, pm FROM sums)
SELECT s.site_code, h.hour_start, avg_temperature, avg_humidity, avg_pm2_5, avg_pm10,
       CASE WHEN avg_pm2_5 <= 12 THEN 'good' WHEN avg_pm2_5 <= 35.4 THEN 'moderate' WHEN avg_pm2_5 <= 55.4 THEN 'unhealthy_sensitive'
            WHEN avg_pm2_5 IS NOT NULL THEN 'unhealthy' END AS air_quality_level, coalesce(wm, 0) AS weather_minutes, coalesce(pm, 0) AS pm_minutes
FROM (SELECT DISTINCT site_code FROM sensors) s CROSS JOIN (SELECT DISTINCT hour_start FROM clean) h LEFT JOIN means m USING (site_code, hour_start)"""

_SITES = """sites AS (
    SELECT lower(trim(sensor_id)) AS id, arg_max(site_code, installed_at) AS site_code FROM sensors GROUP BY 1
)"""

# Weather and PM paired per site and one-minute window.
SITE_PAIRED_WINDOWS_SQL = f"""WITH {VALID_READINGS_SQL}, {_SITES},
paired AS (
    SELECT s.site_code, {sql_window(60)} AS window_start,
           sum(CASE WHEN topic = 'weather-sensors' THEN m1k END) AS ts, count(CASE WHEN topic = 'weather-sensors' THEN 1 END) AS weather_readings,
           sum(CASE WHEN topic = 'particulate-matter' THEN m1k END) AS ps, count(CASE WHEN topic = 'particulate-matter' THEN 1 END) AS pm_readings
    FROM readings r JOIN sites s ON lower(trim(r.sensor_id)) = s.id GROUP BY ALL)
SELECT site_code, window_start, {sql_half_up_mean('ts', 'weather_readings')} AS avg_temperature,
       {sql_half_up_mean('ps', 'pm_readings')} AS avg_pm2_5, weather_readings, pm_readings
FROM paired WHERE weather_readings > 0 AND pm_readings > 0"""

# Per site, the correlation across its paired windows.
SITE_CORRELATIONS_SQL = f"""SELECT site_code, count(*) AS windows, {sql_pearson('avg_temperature', 'avg_pm2_5')} AS temperature_pm25_correlation
FROM ({SITE_PAIRED_WINDOWS_SQL}) GROUP BY site_code"""

# Readings of registered sensors outside every service period.
READINGS_OUTSIDE_SERVICE_SQL = f"""WITH {VALID_READINGS_SQL},
marked AS (
    SELECT r.topic, lower(trim(r.sensor_id)) AS sensor_id, r.event_time, r.part, r.off,
           bool_or(s.installed_at <= r.event_time AND (s.retired_at IS NULL OR s.retired_at > r.event_time)) AS served
    FROM positions r JOIN sensors s ON lower(trim(r.sensor_id)) = lower(trim(s.sensor_id))
    GROUP BY r.topic, lower(trim(r.sensor_id)), r.event_time, r.part, r.off)
SELECT topic, sensor_id, count(*) AS readings, min(event_time) AS first_event, max(event_time) AS last_event
FROM marked WHERE NOT served GROUP BY ALL"""

# Readings inside each reported fault period.
FAULT_PERIOD_READINGS_SQL = f"""WITH {VALID_READINGS_SQL},
hits AS (
    SELECT f.fault_id, count(*) AS readings, {sql_half_up_mean('sum(r.m1k)', 'count(*)')} AS mean_measure_1,
           min(r.m1) AS min_measure_1, max(r.m1) AS max_measure_1
    FROM sensor_faults f JOIN positions r ON lower(trim(r.sensor_id)) = lower(trim(f.sensor_id))
         AND f.fault_start <= r.event_time AND (f.fault_end IS NULL OR r.event_time < f.fault_end)
    GROUP BY f.fault_id)
SELECT f.fault_id, f.sensor_id, f.fault_kind, coalesce(h.readings, 0) AS readings, h.mean_measure_1, h.min_measure_1, h.max_measure_1
FROM sensor_faults f LEFT JOIN hits h USING (fault_id)"""

# Changes of a PM sensor's level between consecutive readings.
LEVEL_TRANSITIONS_SQL = f"""WITH {VALID_READINGS_SQL},
lv AS (
    SELECT sensor_id, event_time, part, off,
           CASE WHEN m1k <= 12000 THEN 'good' WHEN m1k <= 35400 THEN 'moderate' WHEN m1k <= 55400 THEN 'unhealthy_sensitive'
                ELSE 'unhealthy' END AS level
    FROM positions WHERE topic = 'particulate-matter' AND sensor_id IS NOT NULL),
seq AS (SELECT *, lag(level) OVER (PARTITION BY sensor_id ORDER BY event_time, part, off) AS prev FROM lv)
SELECT sensor_id, event_time, part AS "partition", off AS "offset", prev AS from_level, level AS to_level
FROM seq WHERE prev IS NOT NULL AND prev <> level"""


def sensor_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, distinct times, event range and windows per sensor."""
    return ops.sensor_activity(readings(spark, base_dir, distinct_positions=True))


def sensor_silence_gaps(spark: SparkSession, base_dir: str, gap_seconds: float = 300) -> DataFrame:
    """Silences longer than the gap per sensor."""
    return ops.sensor_silence_gaps(sensor_readings(spark, base_dir), gap_seconds)


def sensor_sessions(spark: SparkSession, base_dir: str, gap_seconds: float = 60) -> DataFrame:
    """Activity sessions per sensor."""
    return ops.sensor_sessions(sensor_readings(spark, base_dir), gap_seconds)


def latest_reading_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's most recent reading."""
    return ops.latest_reading_per_sensor(readings(spark, base_dir, distinct_positions=True))


def per_sensor_window_averages(spark: SparkSession, base_dir: str, window_seconds: int = 60) -> DataFrame:
    """Exact means per sensor and window."""
    out = ops.per_sensor_window_averages(readings(spark, base_dir), window_seconds)
    return out.select("topic", "sensor_id", "window_start", "measure_1", "measure_2", "readings")


def reading_fact_table(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The clean readings table at ``path``, partitioned by event date; dates that are loaded again are replaced."""
    once = materialized(readings_table.distinct_readings(readings(spark, base_dir)))
    facts = readings_table.with_registration(once, sensors(spark, base_dir), faults(spark, base_dir))
    return replace_partitions(facts, path or run_folder(spark, "readings"), "event_date")


def site_hourly_report(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The report of clean readings per site and hour at ``path``; dates that are reported again are replaced."""
    report = readings_table.site_hours(reading_fact_table(spark, base_dir), sensors(spark, base_dir))
    dated = report.withColumn("report_date", F.to_date("hour_start"))
    return replace_partitions(dated, path or run_folder(spark, "site_hours"), "report_date").drop("report_date")


def registry_current(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The registry table at ``path`` after merging the landed registrations: one current row per normalized sensor id."""
    current = ops.registry_current(sensors(spark, base_dir)).withColumn("bucket", F.pmod(F.crc32("sensor_id"), F.lit(8)).cast("int"))
    return merge_rows(materialized(current), path or run_folder(spark, "registry"), "bucket", ops.latest_rows).drop("bucket")


def unregistered_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensors sending valid readings without any registry entry, with their reading counts and event range."""
    r = readings(spark, base_dir, distinct_positions=True).withColumn("_id", ops.normalized_id()).where(F.col("_id") != "")
    known = ops.registry_current(sensors(spark, base_dir)).select(F.col("sensor_id").alias("_id"))
    missing = r.join(known, "_id", "left_anti")
    return missing.groupBy("topic", F.col("_id").alias("sensor_id")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))


def readings_outside_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings sent while a registered sensor was not in service."""
    return ops.readings_outside_service(readings(spark, base_dir, distinct_positions=True), sensors(spark, base_dir))


def site_paired_windows(spark: SparkSession, base_dir: str, window_seconds: int = 60) -> DataFrame:
    """Weather and PM averages paired per site and window."""
    return ops.site_paired_windows(readings(spark, base_dir), sensors(spark, base_dir), window_seconds).drop("window_epoch")


def site_correlations(spark: SparkSession, base_dir: str, window_seconds: int = 60) -> DataFrame:
    """Per site, the correlation of paired window means."""
    paired = ops.site_paired_windows(readings(spark, base_dir), sensors(spark, base_dir), window_seconds)
    return correlation_by(paired, ["site_code"])


def asof_weather_for_pm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each PM reading with the latest same-site weather reading within a minute before it."""
    return ops.asof_weather_for_pm(readings(spark, base_dir, distinct_positions=True), sensors(spark, base_dir))


def stuck_sensor_detection(spark: SparkSession, base_dir: str, min_readings: int = 10) -> DataFrame:
    """Runs of identical consecutive readings."""
    read = sensor_readings(spark, base_dir)
    return ops.stuck_runs(read, min_readings, tasks=read.rdd.getNumPartitions())


def spike_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings far from their sensor's median by a robust score."""
    return ops.spike_scores(sensor_readings(spark, base_dir))


def unreported_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stuck, silent or spiking periods that the maintenance log doesn't cover, for a technician to check."""
    read = sensor_readings(spark, base_dir)
    sign = lambda df, start, end, name: df.select("topic", "sensor_id", F.col(start).alias("start"), F.col(end).alias("end"), F.lit(name).alias("sign"))
    signs = (sign(ops.stuck_runs(read, tasks=read.rdd.getNumPartitions()), "run_start", "run_end", "stuck")
             .union(sign(ops.sensor_silence_gaps(read), "gap_start", "gap_end", "silent"))
             .union(sign(ops.spike_scores(read), "event_time", "event_time", "spiking")))
    return inspections.unreported_faults(signs, faults(spark, base_dir), sensors(spark, base_dir))


def sensor_trend_slopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares trend of each sensor's first measure per hour."""
    return ops.trend_slopes(readings(spark, base_dir, distinct_positions=True))


def fault_period_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings inside each reported fault period."""
    return ops.fault_period_readings(readings(spark, base_dir, distinct_positions=True), faults(spark, base_dir))


def clean_aligned_windows(spark: SparkSession, base_dir: str, window_seconds: int = 10) -> DataFrame:
    """Aligned windows recomputed without readings inside reported fault periods."""
    from airpair.operators.windows import align_windows

    kept = ops.without_fault_readings(readings(spark, base_dir), faults(spark, base_dir))
    return align_windows(kept, window_seconds).drop("window_epoch")


def level_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of a PM sensor's air-quality level between consecutive readings."""
    pm = sensor_readings(spark, base_dir).where(F.col("topic") == PM_TOPIC)
    return ops.level_transitions(pm)


def exceedance_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spells of one-minute windows above the unhealthy-for-sensitive threshold."""
    windows = ops.per_sensor_window_averages(readings(spark, base_dir), 60).where(F.col("topic") == PM_TOPIC)
    return ops.exceedance_episodes(materialized(windows))


def gap_filled_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regular one-minute series per sensor with interpolated gaps."""
    return ops.gap_filled_series(materialized(ops.per_sensor_window_averages(readings(spark, base_dir), 60)))


def sensor_health_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, rejected messages, silences and reported faults per sensor."""
    from airpair.operators.ingest import parse_envelopes
    from airpair.plans.common import messages

    named = sensor_readings(spark, base_dir)
    activity = ops.sensor_activity(named).select("topic", "sensor_id", "readings")
    rejected = parse_envelopes(messages(spark, base_dir)).where(F.col("reason").isNotNull()).groupBy(
        "topic", F.col("key_text").alias("sensor_id")).agg(F.count(F.lit(1)).alias("rejected"))
    gaps = ops.sensor_silence_gaps(named, 300).groupBy("topic", "sensor_id").agg(
        F.count(F.lit(1)).alias("gaps"))
    reported = faults(spark, base_dir).where(F.col("fault_kind") != "suspected").groupBy(
        ops.normalized_id().alias("_id")).agg(F.count(F.lit(1)).alias("faults_reported"))
    zero = F.lit(0).cast("long")
    out = (activity.join(rejected, ["topic", "sensor_id"], "left").join(gaps, ["topic", "sensor_id"], "left")
           .withColumn("_id", ops.normalized_id()).join(reported, "_id", "left"))
    return out.select("topic", "sensor_id", "readings",
                      F.coalesce("rejected", zero).alias("rejected"), F.coalesce("gaps", zero).alias("gaps"),
                      F.coalesce("faults_reported", zero).alias("faults_reported"))
