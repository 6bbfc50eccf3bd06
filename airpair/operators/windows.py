"""Tumbling event-time windows: per-topic averages, alignment of the two streams, correlation.

Alignment is written as one conditional aggregation grouped by the window
(and any scope such as the micro-batch) with both counts required to be
positive.  Because each side has one row per window, this equals the inner
join of the two per-topic aggregates, but costs a single shuffle with
map-side partial aggregation instead of two aggregations and a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpair.config import DEFAULT_WINDOW_SECONDS, PM_TOPIC, WEATHER_TOPIC
from airpair.functions.expressions import (
    epoch_floor,
    exact_mean,
    plain_index,
    temperature_humidity_index,
    window_label,
)
from airpair.functions.stats import pearson

WEATHER_WINDOW_COLUMNS = ("avg_temperature", "avg_humidity", "avg_temperature_humidity_index", "weather_record_count")
PM_WINDOW_COLUMNS = ("avg_pm2_5", "avg_pm10", "pm_record_count")
ALIGNED_COLUMNS = ("window_start",) + WEATHER_WINDOW_COLUMNS + PM_WINDOW_COLUMNS


def with_window(readings: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Add ``window_epoch``: event time floored to a multiple of the window size, in epoch seconds."""
    return readings.withColumn("window_epoch", epoch_floor(F.col("event_time"), window_seconds))


def _mean(when, measure: str):
    return exact_mean(F.when(when, F.col(f"{measure}_exact")), F.when(when, F.col(measure)))


def _weather_aggs(when=None):
    is_w = F.col("topic") == WEATHER_TOPIC
    cond = is_w if when is None else (is_w & when)
    thi = temperature_humidity_index(F.col("measure_1_exact"), F.col("measure_2_exact"))
    return [
        _mean(cond, "measure_1").alias("avg_temperature"),
        _mean(cond, "measure_2").alias("avg_humidity"),
        exact_mean(F.when(cond, thi), F.when(cond, plain_index(F.col("measure_1"), F.col("measure_2")))).alias("avg_temperature_humidity_index"),
        F.count(F.when(cond, F.lit(1))).alias("weather_record_count"),
    ]


def _pm_aggs(when=None):
    is_p = F.col("topic") == PM_TOPIC
    cond = is_p if when is None else (is_p & when)
    return [
        _mean(cond, "measure_1").alias("avg_pm2_5"),
        _mean(cond, "measure_2").alias("avg_pm10"),
        F.count(F.when(cond, F.lit(1))).alias("pm_record_count"),
    ]


def weather_by_window(readings: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS, scope: Sequence[str] = ()) -> DataFrame:
    """Per window (and scope), mean temperature, humidity and index, and the reading count."""
    w = with_window(readings.where(F.col("topic") == WEATHER_TOPIC), window_seconds)
    out = w.groupBy(*scope, "window_epoch").agg(*_weather_aggs())
    return out.select(*scope, "window_epoch", window_label(F.col("window_epoch")).alias("window_start"), *WEATHER_WINDOW_COLUMNS)


def pm_by_window(readings: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS, scope: Sequence[str] = ()) -> DataFrame:
    """Per window (and scope), mean PM2.5 and PM10, and the reading count."""
    p = with_window(readings.where(F.col("topic") == PM_TOPIC), window_seconds)
    out = p.groupBy(*scope, "window_epoch").agg(*_pm_aggs())
    return out.select(*scope, "window_epoch", window_label(F.col("window_epoch")).alias("window_start"), *PM_WINDOW_COLUMNS)


def window_sides(readings: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS, scope: Sequence[str] = ()) -> DataFrame:
    """Both sides' aggregates per window and scope, including windows with one side only."""
    w = with_window(readings, window_seconds)
    out = w.groupBy(*scope, "window_epoch").agg(*_weather_aggs(), *_pm_aggs())
    return out.withColumn("window_start", window_label(F.col("window_epoch")))


def align_windows(readings: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS, scope: Sequence[str] = ()) -> DataFrame:
    """Windows holding readings of both topics, with both sides' averages and counts.

    Returns ``scope`` columns, ``window_epoch`` and ``ALIGNED_COLUMNS``.
    """
    sides = window_sides(readings, window_seconds, scope)
    both = sides.where((F.col("weather_record_count") > 0) & (F.col("pm_record_count") > 0))
    return both.select(*scope, "window_epoch", *ALIGNED_COLUMNS)


def unmatched_windows(readings: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Windows with readings of exactly one topic, the side present and its reading count."""
    sides = window_sides(readings, window_seconds)
    one = sides.where((F.col("weather_record_count") == 0) | (F.col("pm_record_count") == 0))
    return one.select(
        "window_start",
        F.when(F.col("weather_record_count") > 0, F.lit("weather")).otherwise(F.lit("pm")).alias("side"),
        F.greatest("weather_record_count", "pm_record_count").alias("readings"),
    )


def with_correlation(aligned: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Attach the Pearson r of avg_temperature and avg_pm2_5 over each scope's rows.

    With a scope (for example the micro-batch) the statistic is a window
    function partitioned by the scope: rows per scope are windows, not
    readings, so each partition stays small.  Without a scope the statistic is
    one global aggregate evaluated as a scalar subquery and attached to every row.
    """
    if scope:
        w = Window.partitionBy(*scope)
        return aligned.withColumn("temperature_pm25_correlation", pearson(F.col("avg_temperature"), F.col("avg_pm2_5"), window=w))
    stat = aligned.agg(pearson(F.col("avg_temperature"), F.col("avg_pm2_5")))
    return aligned.withColumn("temperature_pm25_correlation", stat.scalar())


def correlation_by(aligned: DataFrame, keys: Sequence[str], count_name: str = "windows") -> DataFrame:
    """Per key, the number of aligned rows and the Pearson r of avg_temperature and avg_pm2_5."""
    return aligned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        pearson(F.col("avg_temperature"), F.col("avg_pm2_5")).alias("temperature_pm25_correlation"),
    )
