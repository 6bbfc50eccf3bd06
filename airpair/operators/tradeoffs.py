"""What other settings of the streaming job would do to the same messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpair.config import PM_TOPIC, WEATHER_TOPIC
from airpair.functions.expressions import epoch_floor
from airpair.operators.sequences import earlier_maximum

DELAYS = (0, 10, 30, 60, 300, 600, 3600, 10800)
TRIGGERS = (5, 10, 30, 60, 300, 600)


def _summed(rows: DataFrame, name: str, settings: Sequence[int], **counts: Column) -> DataFrame:
    """One row per setting with its ``counts``, 0 where nothing qualifies."""
    found = rows.groupBy(name).agg(*(c.alias(n) for n, c in counts.items()))
    every = rows.sparkSession.range(1).select(F.explode(F.array(*(F.lit(int(s)) for s in settings))).alias(name))
    return every.join(found, name, "left").select(name, *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts))


def watermark_delays(readings: DataFrame, delays: Sequence[int] = DELAYS, window_seconds: int = 10) -> DataFrame:
    """Per allowed delay: valid readings, those dropped as late, windows written, and windows written whole.

    A reading needs a delay of at least the time by which the newest reading
    of earlier batches is ahead of it.  Once every reading has that figure,
    one pass over the windows answers for all delays.  ``readings`` are read
    twice, so pass a written or checkpointed table.
    """
    marks = earlier_maximum(readings.groupBy("batch_id").agg(F.max(F.unix_micros("event_time")).alias("newest")), "batch_id", "newest")
    needs = F.coalesce(F.col("earlier_newest") - F.unix_micros("event_time"), F.lit(-1))
    rows = readings.join(marks.select("batch_id", "earlier_newest"), "batch_id").withColumn("needs", needs)
    least = lambda topic: F.min(F.when(F.col("topic") == topic, F.col("needs")))
    settings = F.array(*(F.struct(F.lit(int(d)).alias("delay_seconds"), F.count_if(F.col("needs") > int(d) * 1_000_000).alias("dropped"))
                         for d in delays))
    windows = rows.groupBy(epoch_floor(F.col("event_time"), window_seconds).alias("start")).agg(
        F.count(F.lit(1)).alias("n"), least(WEATHER_TOPIC).alias("weather"), least(PM_TOPIC).alias("pm"), settings.alias("settings"))
    each = windows.select("*", F.inline("settings")).withColumn("delay", F.col("delay_seconds").cast("long") * 1_000_000)
    ended = (F.col("start") + window_seconds) * 1_000_000 <= readings.agg(F.max(F.unix_micros("event_time"))).scalar() - F.col("delay")
    written = (F.col("weather") <= F.col("delay")) & (F.col("pm") <= F.col("delay")) & ended
    return _summed(each, "delay_seconds", delays, valid_readings=F.sum("n"), dropped_readings=F.sum("dropped"),
                   output_windows=F.count_if(written), intact_windows=F.count_if(written & (F.col("dropped") == 0)))


def trigger_intervals(readings: DataFrame, triggers: Sequence[int] = TRIGGERS, window_seconds: int = 10) -> DataFrame:
    """Per trigger interval: batches and rows written, their windows, windows written whole, and readings lost.

    Readings are counted once per window and stretch of the shortest interval,
    of which the others must be multiples; longer intervals add these counts up.
    """
    shortest = min(triggers)
    if any(t % shortest for t in triggers):
        raise ValueError(f"every interval must be a multiple of {shortest} seconds")
    side = lambda topic: F.count_if(F.col("topic") == topic)
    counts = readings.groupBy(epoch_floor(F.col("event_time"), window_seconds).alias("window"),
                              epoch_floor(F.col("arrival_time"), shortest).alias("batch")).agg(
        side(WEATHER_TOPIC).alias("weather"), side(PM_TOPIC).alias("pm"))
    each = counts.withColumn("trigger_seconds", F.explode(F.array(*(F.lit(int(t)) for t in triggers))))
    batches = each.groupBy("trigger_seconds", "window", (F.col("batch") - F.pmod("batch", "trigger_seconds")).alias("batch")).agg(
        F.sum("weather").alias("weather"), F.sum("pm").alias("pm"))
    n = F.col("weather") + F.col("pm")
    written = F.when((F.col("weather") > 0) & (F.col("pm") > 0), n)
    windows = batches.groupBy("trigger_seconds", "window").agg(
        F.sum(n).alias("readings"), F.count(written).alias("rows"), F.sum(written).alias("kept"), F.max(written).alias("most"))
    sums = _summed(windows, "trigger_seconds", triggers, output_rows=F.sum("rows"), windows=F.count_if(F.col("rows") > 0),
                   whole_windows=F.count_if(F.col("most") == F.col("readings")),
                   lost_readings=F.sum(F.col("readings") - F.coalesce("kept", F.lit(0))))
    output = _summed(batches.where(written.isNotNull()).select("trigger_seconds", "batch").distinct(), "trigger_seconds", triggers,
                     output_batches=F.count(F.lit(1)))
    return output.join(sums, "trigger_seconds")
