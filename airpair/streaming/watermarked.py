"""Opt-in watermarked mode: windows merged across micro-batches, written once when they close.

The watermark of a batch id is the newest event time of all earlier ones minus
the allowed delay.  A reading older than its batch's watermark is dropped as
late.  A window closes when the watermark reaches its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpair.operators.ingest import valid_readings
from airpair.streaming.epochs import read_epochs, start_job, write_epoch
from airpair.streaming.upsert import TOTALS_SCHEMA, merged_totals, window_means, window_totals


def start_watermarked_windows(source: DataFrame, root: str, checkpoint: str, window_seconds: int = 10, delay_seconds: int = 30,
                              **options) -> StreamingQuery:
    """Append closed windows to ``closed`` below ``root``; ``open`` and ``newest`` carry state between micro-batches.

    ``options`` are those of ``start_job``.
    """

    def advance(envelopes: DataFrame, epoch_id: int) -> None:
        spark = envelopes.sparkSession
        before = lambda name, schema: read_epochs(spark, f"{root}/{name}", schema, before=epoch_id).where(F.col("epoch") == epoch_id - 1)
        was = before("newest", "event_time timestamp").agg(F.max("event_time")).first()[0]
        readings = valid_readings(envelopes).select("topic", "batch_id", "event_time", "measure_1", "measure_2", "measure_1_exact", "measure_2_exact").persist()
        try:
            earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each batch id
            marks = readings.groupBy("batch_id").agg(F.max("event_time").alias("newest")).select(
                "batch_id", F.greatest(F.max("newest").over(earlier), F.lit(was).cast("timestamp")).alias("newest"))
            delay = F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
            in_time = readings.join(marks, "batch_id").where(F.col("newest").isNull() | (F.col("event_time") >= F.col("newest") - delay))
            newest = readings.agg(F.greatest(F.max("event_time"), F.lit(was).cast("timestamp")).alias("event_time"))
            write_epoch(newest, f"{root}/newest", epoch_id)
            now = F.lit(newest.first()[0]).cast("timestamp") - delay
            totals = merged_totals(window_totals(in_time, window_seconds).unionByName(before("open", TOTALS_SCHEMA).drop("epoch")))
            closed = F.coalesce(F.timestamp_seconds(F.col("window_epoch") + window_seconds) <= now, F.lit(False))
            write_epoch(totals.where(~closed), f"{root}/open", epoch_id)
            write_epoch(totals.where(closed), f"{root}/closed", epoch_id)
        finally:
            readings.unpersist()

    return start_job(source, advance, checkpoint, **options)


def read_closed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Closed windows that hold readings of both topics, with their means."""
    return window_means(read_epochs(spark, f"{root}/closed", TOTALS_SCHEMA))
