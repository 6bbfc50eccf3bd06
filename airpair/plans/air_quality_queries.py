"""Queries over PM levels, percentiles, rankings, correlations and sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpair.config import PM_TOPIC, WEATHER_TOPIC
from airpair.functions.expressions import epoch_floor, exact_mean, window_label
from airpair.operators import air_quality, correlation, pollution_map, windows
from airpair.plans.common import VALID_READINGS_SQL, readings, sensors, sql_half_up_mean, sql_hour
from airpair.plans.pipeline_queries import ALIGNED_WINDOWS_SQL

_LEVEL = ("CASE WHEN m1k <= 12000 THEN 'good' WHEN m1k <= 35400 THEN 'moderate' WHEN m1k <= 55400 THEN 'unhealthy_sensitive' "
          "ELSE 'unhealthy' END")

# Hourly distribution of PM readings over the levels.
AIR_QUALITY_LEVEL_COUNTS_SQL = f"""WITH {VALID_READINGS_SQL},
c AS (SELECT {sql_hour()} AS hour_start, {_LEVEL} AS air_quality_level, count(*) AS readings, count(DISTINCT sensor_id) AS sensors
      FROM readings WHERE topic = 'particulate-matter' GROUP BY ALL)
SELECT *, readings / sum(readings) OVER (PARTITION BY hour_start) AS share FROM c"""

# PM counts and means by hour and level with subtotals and a grand total.
AIR_QUALITY_ROLLUP_SQL = f"""WITH {VALID_READINGS_SQL},
pm AS (SELECT {sql_hour()} AS hour_start, {_LEVEL} AS air_quality_level, m1k FROM readings WHERE topic = 'particulate-matter')
SELECT hour_start, air_quality_level, CAST(grouping(hour_start) + grouping(air_quality_level) AS INTEGER) AS grouping_level,
       count(*) AS readings, {sql_half_up_mean('sum(m1k)', 'count(*)')} AS mean_pm2_5
FROM pm GROUP BY ROLLUP (hour_start, air_quality_level)"""

# Nearest-rank hourly median and 95th percentile of PM2.5.
HOURLY_PM_PERCENTILES_SQL = f"""WITH {VALID_READINGS_SQL},
pm AS (SELECT {sql_hour()} AS hour_start, m1 FROM readings WHERE topic = 'particulate-matter'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY m1) AS k, count(*) OVER (PARTITION BY hour_start) AS n FROM pm)
SELECT hour_start, any_value(n) AS readings, min(CASE WHEN k >= ceil(n * 0.5) THEN m1 END) AS median_pm2_5,
       min(CASE WHEN k * 100 >= n * 95 THEN m1 END) AS p95_pm2_5, max(m1) AS max_pm2_5
FROM ranked GROUP BY hour_start"""

# PM2.5 per hour and grid cell from the sensors within 10 km of its centre, weighted by 1 / distance squared.
HOURLY_POLLUTION_MAP_SQL = f"""WITH {VALID_READINGS_SQL},
places AS (
    SELECT lower(trim(sensor_id)) AS id, latitude AS lat, longitude AS lon FROM sensors WHERE trim(sensor_id) <> ''
    QUALIFY row_number() OVER (PARTITION BY lower(trim(sensor_id)) ORDER BY installed_at DESC, latitude, longitude) = 1),
boxes AS (
    SELECT *, unnest(range(CAST(floor((lat - 0.15) / 0.05) AS BIGINT), CAST(floor((lat + 0.15) / 0.05) AS BIGINT) + 1)) AS lat_cell,
           CAST(ceil(0.15 / cos(radians(lat)) / 0.05) AS BIGINT) AS reach
    FROM places),
cells AS (SELECT *, unnest(range(CAST(floor(lon / 0.05) AS BIGINT) - reach, CAST(floor(lon / 0.05) AS BIGINT) + reach + 1)) AS lon_cell FROM boxes),
near AS (
    SELECT id, lat_cell, lon_cell, 2 * 6371 * asin(sqrt(pow(sin(radians((lat_cell + 0.5) * 0.05 - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians((lat_cell + 0.5) * 0.05)) * pow(sin(radians((lon_cell + 0.5) * 0.05 - lon) / 2), 2))) AS km
    FROM cells),
means AS (SELECT lower(trim(sensor_id)) AS id, {sql_hour()} AS hour_start, avg(m1) AS m FROM readings
          WHERE topic = 'particulate-matter' AND trim(sensor_id) <> '' GROUP BY ALL)
SELECT hour_start, lat_cell, lon_cell, sum(m / pow(greatest(km, 0.1), 2)) / sum(1 / pow(greatest(km, 0.1), 2)) AS pm2_5, count(*) AS sensors
FROM means JOIN near USING (id) WHERE km <= 10 GROUP BY ALL"""

# The ten aligned 10-second windows with the highest mean PM2.5.
TOP_POLLUTED_WINDOWS_SQL = f"""WITH aligned AS ({ALIGNED_WINDOWS_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_pm2_5 DESC, window_start ASC) AS INTEGER) AS rank, window_start, avg_pm2_5, avg_pm10,
       avg_temperature, avg_humidity
FROM aligned ORDER BY avg_pm2_5 DESC, window_start ASC LIMIT 10"""

# PM sensors with at least 30 readings ranked by exact mean PM2.5.
TOP_SENSORS_BY_PM_SQL = f"""WITH {VALID_READINGS_SQL},
s AS (SELECT sensor_id, count(*) AS readings, sum(m1k) AS total, avg(CASE WHEN m1k > 55400 THEN 1.0 ELSE 0.0 END) AS unhealthy_share
      FROM positions WHERE topic = 'particulate-matter' AND sensor_id IS NOT NULL GROUP BY sensor_id HAVING count(*) >= 30)
SELECT CAST(row_number() OVER (ORDER BY total / readings DESC, sensor_id) AS INTEGER) AS rank, sensor_id, readings,
       {sql_half_up_mean('total', 'readings')} AS mean_pm2_5, unhealthy_share
FROM s ORDER BY total / readings DESC, sensor_id LIMIT 20"""

# Pooled one-minute averages sliding every ten seconds.
SLIDING_WINDOW_AVERAGES_SQL = f"""WITH {VALID_READINGS_SQL},
fan AS (SELECT topic, m1k, CAST(floor(epoch(event_time) / 10) * 10 AS BIGINT) - 10 * k AS w
        FROM readings, range(0, 6) t(k)),
agg AS (SELECT w, sum(CASE WHEN topic = 'weather-sensors' THEN m1k END) AS ts, count(CASE WHEN topic = 'weather-sensors' THEN 1 END) AS weather_readings,
               sum(CASE WHEN topic = 'particulate-matter' THEN m1k END) AS ps, count(CASE WHEN topic = 'particulate-matter' THEN 1 END) AS pm_readings
        FROM fan GROUP BY w)
SELECT strftime(make_timestamp(w * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       CASE WHEN weather_readings > 0 THEN {sql_half_up_mean('ts', 'weather_readings')} END AS avg_temperature,
       CASE WHEN pm_readings > 0 THEN {sql_half_up_mean('ps', 'pm_readings')} END AS avg_pm2_5, weather_readings, pm_readings
FROM agg"""


def air_quality_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly distribution of PM readings over the levels."""
    return air_quality.level_counts(readings(spark, base_dir))


def air_quality_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """PM counts and means by hour and level with subtotals and a grand total."""
    return air_quality.level_rollup(readings(spark, base_dir))


def hourly_pm_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact hourly median and 95th percentile of PM2.5."""
    return air_quality.hourly_percentiles(readings(spark, base_dir))


def approx_hourly_pm_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based hourly median and 95th percentile of PM2.5."""
    return air_quality.approx_hourly_percentiles(readings(spark, base_dir))


def approx_distinct_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct sensors per topic and hour, over readings with a sensor id."""
    return air_quality.approx_distinct_sensors(readings(spark, base_dir).where(F.col("sensor_id").isNotNull()))


def top_polluted_windows(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k aligned windows with the highest mean PM2.5."""
    return air_quality.top_windows(windows.align_windows(readings(spark, base_dir), 10), k)


def top_sensors_by_pm(spark: SparkSession, base_dir: str, k: int = 20, min_readings: int = 30) -> DataFrame:
    """PM sensors ranked by mean PM2.5."""
    return air_quality.top_sensors(readings(spark, base_dir, distinct_positions=True), k, min_readings)


def measure_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise correlations of the four window means."""
    return correlation.measure_matrix(windows.align_windows(readings(spark, base_dir), 10))


def lagged_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temperature against PM2.5 at window lags -6..6 of one minute."""
    r = readings(spark, base_dir)
    return correlation.lagged(windows.weather_by_window(r, 60), windows.pm_by_window(r, 60), range(-6, 7), 60)


def sliding_window_averages(spark: SparkSession, base_dir: str, size: int = 60, step: int = 10) -> DataFrame:
    """Pooled averages over windows of ``size`` seconds starting every ``step`` seconds.

    Each reading is fanned out to the size/step windows that contain it,
    before the partial aggregation, as Spark's own sliding windows do.
    """
    r = readings(spark, base_dir)
    starts = F.sequence(F.lit(0), F.lit(size // step - 1))
    fanned = r.select("topic", "measure_1", "measure_1_exact", epoch_floor(F.col("event_time"), step).alias("_s"),
                      F.explode(starts).alias("_k"))
    fanned = fanned.withColumn("window_epoch", F.col("_s") - F.col("_k") * step)
    is_w, is_p = F.col("topic") == WEATHER_TOPIC, F.col("topic") == PM_TOPIC
    out = fanned.groupBy("window_epoch").agg(
        exact_mean(F.when(is_w, F.col("measure_1_exact")), F.when(is_w, F.col("measure_1"))).alias("avg_temperature"),
        exact_mean(F.when(is_p, F.col("measure_1_exact")), F.when(is_p, F.col("measure_1"))).alias("avg_pm2_5"),
        F.count(F.when(is_w, 1)).alias("weather_readings"),
        F.count(F.when(is_p, 1)).alias("pm_readings"),
    )
    return out.select(window_label(F.col("window_epoch")).alias("window_start"), "avg_temperature", "avg_pm2_5",
                      "weather_readings", "pm_readings")


def hourly_pollution_map(spark: SparkSession, base_dir: str, radius_km: float = 10.0) -> DataFrame:
    """PM2.5 over the monitored area per hour, estimated from nearby sensors."""
    return pollution_map.pollution_map(readings(spark, base_dir), sensors(spark, base_dir), radius_km)
