"""The per-batch flow of the streaming job as one DataFrame-to-DataFrame function.

Windows, the join and the correlation are scoped to a micro-batch: a window
spread over batches gives one partial row per batch that holds both sides,
and readings whose other side lies in another batch are lost.  Scoping by a
``batch_id`` column makes the same function serve a whole landed table (one
scope per batch) and a single streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpair.config import DEFAULT_WINDOW_SECONDS, RESULT_COLUMNS, Profile
from airpair.operators.ingest import valid_readings
from airpair.operators.windows import align_windows, with_correlation


def batch_windows(readings: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS, batch_column: str = "batch_id") -> DataFrame:
    """Aligned windows per batch with the batch's temperature-PM2.5 correlation on each row."""
    aligned = align_windows(readings, window_seconds, scope=[batch_column])
    if batch_column != "batch_id":
        aligned = aligned.withColumnRenamed(batch_column, "batch_id")
    return with_correlation(aligned, scope=["batch_id"])


def stamp(results: DataFrame, profile: Profile) -> DataFrame:
    """Label result rows with the execution mode and, when distributed, the partition count."""
    out = results.withColumn("execution_mode", F.lit(profile.execution_mode))
    cols = list(RESULT_COLUMNS)
    if profile.partitions is not None:
        out = out.withColumn("spark_partitions", F.lit(int(profile.partitions)).cast("int"))
        cols.append("spark_partitions")
    return out.select(*cols)


def process_batch(messages: DataFrame, profile: Profile = Profile(), window_seconds: int = DEFAULT_WINDOW_SECONDS,
                  batch_column: str = "batch_id") -> DataFrame:
    """Envelopes in, result rows out: route, parse, validate, window, align, correlate, stamp.

    The distributed profile repartitions the parsed readings to the profile's
    partition count; values never depend on it.
    """
    readings = valid_readings(messages)
    if profile.partitions is not None:
        readings = readings.repartition(profile.partitions)
    return stamp(batch_windows(readings, window_seconds, batch_column), profile)
