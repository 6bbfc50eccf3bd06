"""Air-quality distributions, percentiles, rankings and rollups over PM readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpair.config import AIR_QUALITY_BOUNDS, PM_TOPIC
from airpair.functions.expressions import air_quality_level, exact_mean, hour_start
from airpair.operators.sequences import nearest_rank


def pm_only(readings: DataFrame) -> DataFrame:
    """PM readings with their air-quality level."""
    return readings.where(F.col("topic") == PM_TOPIC).withColumn("air_quality_level", air_quality_level(F.col("measure_1")))


def level_counts(readings: DataFrame) -> DataFrame:
    """Per hour and level: readings, distinct sensors and the level's share of the hour's readings."""
    pm = pm_only(readings).withColumn("hour_start", hour_start(F.col("event_time")))
    counts = pm.groupBy("hour_start", "air_quality_level").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("sensor_id").alias("sensors"))
    hour = Window.partitionBy("hour_start")
    return counts.withColumn("share", F.col("readings") / F.sum("readings").over(hour))


def level_rollup(readings: DataFrame) -> DataFrame:
    """Readings and exact mean PM2.5 by hour and level, with hourly subtotals and a grand total."""
    pm = pm_only(readings).withColumn("hour_start", hour_start(F.col("event_time")))
    out = pm.rollup("hour_start", "air_quality_level").agg(
        (F.grouping("hour_start") + F.grouping("air_quality_level")).cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("readings"),
        exact_mean(F.col("measure_1_exact"), F.col("measure_1")).alias("mean_pm2_5"),
    )
    return out.select("hour_start", "air_quality_level", "grouping_level", "readings", "mean_pm2_5")


def hourly_percentiles(readings: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 95th percentile of PM2.5 per event hour, with count and maximum."""
    pm = pm_only(readings).withColumn("hour_start", hour_start(F.col("event_time")))
    ranks = nearest_rank(pm, ["hour_start"], "measure_1", {"median_pm2_5": 0.5, "p95_pm2_5": 0.95}, count_name="readings")
    top = pm.groupBy("hour_start").agg(F.max("measure_1").alias("max_pm2_5"))
    return ranks.join(top, "hour_start").select("hour_start", "readings", "median_pm2_5", "p95_pm2_5", "max_pm2_5")


def approx_hourly_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of PM2.5 per hour from a mergeable sketch; exact count.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most 1/accuracy of the hour's count.
    """
    pm = pm_only(readings).withColumn("hour_start", hour_start(F.col("event_time")))
    q = F.percentile_approx("measure_1", [0.5, 0.95], accuracy)
    out = pm.groupBy("hour_start").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select("hour_start", "readings", F.col("_q")[0].alias("median_pm2_5"), F.col("_q")[1].alias("p95_pm2_5"))


def approx_distinct_sensors(readings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct sensors per topic and hour, with the exact reading count."""
    r = readings.withColumn("hour_start", hour_start(F.col("event_time")))
    return r.groupBy("topic", "hour_start").agg(
        F.approx_count_distinct("sensor_id", rsd).cast("double").alias("sensors_estimate"),
        F.count(F.lit(1)).alias("readings"),
    )


def top_windows(aligned: DataFrame, k: int = 10) -> DataFrame:
    """The k aligned windows with the highest mean PM2.5 (ties by window start), ranked 1..k."""
    order = [F.col("avg_pm2_5").desc(), F.col("window_start").asc()]
    top = aligned.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "window_start", "avg_pm2_5", "avg_pm10", "avg_temperature", "avg_humidity",
    )


def top_sensors(readings: DataFrame, k: int = 20, min_readings: int = 30) -> DataFrame:
    """PM sensors with at least ``min_readings`` readings ranked by exact mean PM2.5, with the unhealthy share."""
    pm = pm_only(readings).where(F.col("sensor_id").isNotNull())
    unhealthy = AIR_QUALITY_BOUNDS[2]
    stats = pm.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("measure_1_exact").alias("_mean"),
        F.avg(F.when(F.col("measure_1") > unhealthy, 1.0).otherwise(0.0)).alias("unhealthy_share"),
    ).where(F.col("readings") >= min_readings)
    order = [F.col("_mean").desc(), F.col("sensor_id").asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "sensor_id", "readings", F.round("_mean", 3).cast("double").alias("mean_pm2_5"), "unhealthy_share",
    )
