"""Envelope-level operators: copies, offsets, replays, validity and lateness profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpair.functions.expressions import epoch_floor, hour_start
from airpair.operators.ingest import parse_envelopes, valid_readings

ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type", "batch_id")


def dedup_envelopes(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): re-landed copies removed, re-sent payloads kept."""
    return messages.dropDuplicates(["topic", "partition", "offset"]).select(*ENVELOPE_COLUMNS)


def duplicate_envelope_report(messages: DataFrame) -> DataFrame:
    """Message positions that occur on more than one row, with the number of rows."""
    return (
        messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def topic_offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, extra copies and offsets missing from the range."""
    per_offset = messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_rows"))
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("_rows") - 1).alias("copies"),
    ).withColumn("missing_offsets", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))


def replayed_payloads(readings: DataFrame) -> DataFrame:
    """Readings sent more than once under different offsets.

    ``readings`` holds valid readings counted once per position.  Readings are
    the same when topic, sensor id (nulls equal), event time and both
    measures are equal.
    """
    return (
        readings.groupBy("topic", "sensor_id", "event_time", "measure_1", "measure_2")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
        )
        .where(F.col("messages") > 1)
    )


def data_quality_report(messages: DataFrame) -> DataFrame:
    """Envelope counts per topic, arrival hour and outcome ('valid' or the rejection reason)."""
    parsed = parse_envelopes(messages)
    return parsed.groupBy(
        "topic",
        hour_start(F.col("arrival_time")).alias("arrival_hour"),
        F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def lateness_seconds() -> F.Column:
    """Broker time minus event time, in fractional seconds."""
    return (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)


def late_arrival_profile(readings: DataFrame) -> DataFrame:
    """Readings per topic, event hour and lateness bucket, with the greatest lateness."""
    late = lateness_seconds()
    bucket = (
        F.when(late < 0, "early").when(late < 10, "on_time").when(late < 600, "late").otherwise("very_late")
    )
    return readings.groupBy("topic", hour_start(F.col("event_time")).alias("hour_start"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(late).alias("max_lateness_seconds"),
    )


def stream_batch_metrics(messages: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Per batch: input rows, valid rows per topic, rejected rows, output windows and event-time bounds and lag.

    Valid readings are aggregated per (batch, window) once; the per-batch
    figures, including the number of windows with both topics, come from
    those partial rows, so the envelopes are parsed a single time.
    """
    from airpair.config import PM_TOPIC, WEATHER_TOPIC

    inputs = messages.groupBy("batch_id").agg(F.count(F.lit(1)).alias("input_rows"))
    readings = valid_readings(messages)
    per_window = readings.groupBy("batch_id", epoch_floor(F.col("event_time"), window_seconds).alias("_w")).agg(
        F.count(F.when(F.col("topic") == WEATHER_TOPIC, 1)).alias("_wv"),
        F.count(F.when(F.col("topic") == PM_TOPIC, 1)).alias("_pv"),
        F.min("event_time").alias("_min"),
        F.max("event_time").alias("_max"),
        F.max(lateness_seconds()).alias("_lag"),
    )
    per_batch = per_window.groupBy("batch_id").agg(
        F.sum("_wv").alias("weather_valid"),
        F.sum("_pv").alias("pm_valid"),
        F.count(F.when((F.col("_wv") > 0) & (F.col("_pv") > 0), 1)).alias("output_windows"),
        F.min("_min").alias("min_event_time"),
        F.max("_max").alias("max_event_time"),
        F.max("_lag").alias("max_lag_seconds"),
    )
    out = inputs.join(per_batch, "batch_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "batch_id", "input_rows",
        F.coalesce("weather_valid", zero).alias("weather_valid"),
        F.coalesce("pm_valid", zero).alias("pm_valid"),
        (F.col("input_rows") - F.coalesce("weather_valid", zero) - F.coalesce("pm_valid", zero)).alias("rejected"),
        F.coalesce("output_windows", zero).alias("output_windows"),
        "min_event_time", "max_event_time", "max_lag_seconds",
    )


def split_windows(readings: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Windows whose readings carry more than one batch id, with the batches that joined them."""
    from airpair.config import PM_TOPIC, WEATHER_TOPIC

    per_batch = readings.groupBy(epoch_floor(F.col("event_time"), window_seconds).alias("window_epoch"), "batch_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("topic") == WEATHER_TOPIC, 1)).alias("_w"),
        F.count(F.when(F.col("topic") == PM_TOPIC, 1)).alias("_p"),
    )
    from airpair.functions.expressions import window_label

    return (
        per_batch.groupBy("window_epoch").agg(
            F.count(F.lit(1)).alias("batches"),
            F.sum("_rows").alias("readings"),
            F.count(F.when((F.col("_w") > 0) & (F.col("_p") > 0), 1)).alias("joined_batches"),
        )
        .where(F.col("batches") > 1)
        .select(window_label(F.col("window_epoch")).alias("window_start"), "batches", "readings", "joined_batches")
    )
