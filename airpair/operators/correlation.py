"""Correlation across measures, lags and sites over window averages."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpair.functions.stats import pearson

MEASURES = ("avg_temperature", "avg_humidity", "avg_pm2_5", "avg_pm10")


def measure_matrix(aligned: DataFrame, measures=MEASURES) -> DataFrame:
    """Pearson r for every unordered pair of measures over all aligned windows, one row per pair.

    All pairs come from a single aggregate over the windows, then are
    unpivoted into rows.
    """
    pairs = list(combinations(measures, 2))
    stats = aligned.agg(
        F.count(F.lit(1)).alias("windows"),
        *[pearson(F.col(a), F.col(b)).alias(f"r{i}") for i, (a, b) in enumerate(pairs)],
    )
    rows = F.array(*[F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), F.col(f"r{i}").alias("correlation"))
                     for i, (a, b) in enumerate(pairs)])
    return stats.select("windows", F.inline(rows)).select("measure_a", "measure_b", "windows", "correlation")


def lagged(weather_windows: DataFrame, pm_windows: DataFrame, lags=range(-6, 7), window_seconds: int = 60) -> DataFrame:
    """Per lag k: pairs of a weather window at t with the PM window at t + k windows, and their Pearson r.

    The weather side, one row per window, is fanned out once per lag and
    equi-joined to the PM windows on the shifted start.
    """
    lag_values = F.array(*[F.lit(int(k)) for k in lags])
    w = weather_windows.select("window_epoch", "avg_temperature", F.explode(lag_values).alias("lag"))
    w = w.withColumn("_target", F.col("window_epoch") + F.col("lag") * window_seconds)
    p = pm_windows.select(F.col("window_epoch").alias("_target"), "avg_pm2_5")
    pairs = w.join(p, "_target")
    found = pairs.groupBy("lag").agg(F.count(F.lit(1)).alias("pairs"),
                                     pearson(F.col("avg_temperature"), F.col("avg_pm2_5")).alias("correlation"))
    every = weather_windows.sparkSession.range(1).select(F.explode(lag_values).alias("lag"))
    return every.join(found, "lag", "left").select(
        F.col("lag").cast("int"), F.coalesce("pairs", F.lit(0).cast("long")).alias("pairs"), "correlation")
