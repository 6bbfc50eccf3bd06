"""One table of whole windows per run, from the partial rows that its batches wrote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpair.sources.merges import replace_partitions

WEATHER_MEANS = ("avg_temperature", "avg_humidity", "avg_temperature_humidity_index")
PM_MEANS = ("avg_pm2_5", "avg_pm10")
RUN_WINDOW_COLUMNS = ("run_name", "window_start", *WEATHER_MEANS, "weather_record_count", *PM_MEANS, "pm_record_count", "batches")


def weighted_mean(value: str, count: str) -> Column:
    """Aggregate: the mean of ``value`` weighted by ``count``, rounded half up to 3 decimals.

    It is exact for values of up to 14 digits before and 8 after the point; a
    group with a larger value gets the mean of its doubles.
    """
    exact = F.col(value).try_cast("decimal(22,8)")
    exactly = F.round(F.sum(exact * F.col(count).cast("decimal(12,0)")) / F.sum(count).cast("decimal(14,0)"), 3).cast("double")
    nearly = F.round(F.sum(F.col(value) * F.col(count)) / F.sum(count), 3)
    return F.when(F.count(exact) == F.count(value), exactly).otherwise(nearly).alias(value)


def run_windows(records: DataFrame) -> DataFrame:
    """Per run and window: summed counts, weighted means, and how many batches wrote a part of it.

    Records without a run, window, batch, mean or count, or with a count below
    1, are left out; repeated ones count each time.
    """
    needed = ("run_name", "window_start", "batch_id", *WEATHER_MEANS, *PM_MEANS)
    whole = records.dropna(subset=list(needed)).where((F.col("weather_record_count") >= 1) & (F.col("pm_record_count") >= 1))
    return whole.groupBy("run_name", "window_start").agg(
        *(weighted_mean(m, "weather_record_count") for m in WEATHER_MEANS), *(weighted_mean(m, "pm_record_count") for m in PM_MEANS),
        *(F.sum(c).alias(c) for c in ("weather_record_count", "pm_record_count")), F.countDistinct("batch_id").alias("batches"),
    ).select(*RUN_WINDOW_COLUMNS)


def write_run_windows(windows: DataFrame, path: str) -> DataFrame:
    """Write the windows with one folder per run and few files in it; runs written before are replaced."""
    return replace_partitions(windows.hint("rebalance", "run_name"), path, "run_name")
