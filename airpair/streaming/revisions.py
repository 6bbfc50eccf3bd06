"""Publish a corrected row for a window whenever a batch brings more of its readings.

The table is a history: every batch adds the running totals of the windows that
it touches, and earlier rows are never changed.  A window's last row therefore
carries all that a later batch must know, however late its readings come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpair.operators.ingest import valid_readings
from airpair.streaming.epochs import read_epochs, start_job, write_epoch
from airpair.streaming.upsert import COUNTS, LARGE, SUMS, TOTALS_SCHEMA, added_up, window_means, window_totals

HISTORY_SCHEMA = f"{TOTALS_SCHEMA}, batch_id long, revision long, day long"
DAY = 86_400


def start_window_revisions(source: DataFrame, table_path: str, checkpoint: str, window_seconds: int = 10, **options) -> StreamingQuery:
    """Append the revisions of each batch; ``options`` are those of ``start_job``.

    Batches must come in the order of ``batch_id``; a micro-batch may hold
    several.  ``revision`` counts a window's rows from the first that has
    readings of both topics; rows before that have revision 0.  The table is
    partitioned by micro-batch and event day, so a replayed micro-batch
    replaces its own rows, and the search for earlier totals reads only the days
    that the new readings fall on.
    """

    def revise(envelopes: DataFrame, epoch_id: int) -> None:
        spark = envelopes.sparkSession
        new = window_totals(valid_readings(envelopes), window_seconds, ["batch_id"]).withColumn(
            "day", F.floor(F.col("window_epoch") / DAY)).persist()
        try:
            days = [r.day for r in new.select("day").distinct().collect()]
            known = read_epochs(spark, table_path, HISTORY_SCHEMA, before=epoch_id).where(F.col("day").isin(days))
            values = [*SUMS, *LARGE, *COUNTS]
            last = known.groupBy("window_epoch").agg(F.max_by(F.struct("day", *values, "revision"), "batch_id").alias("last"))
            base = last.join(new.select("window_epoch").distinct(), "window_epoch", "left_semi").select(
                F.lit(None).cast("long").alias("batch_id"), "window_epoch", "last.*")
            so_far = Window.partitionBy("window_epoch").orderBy(F.col("batch_id").asc_nulls_first()).rowsBetween(
                Window.unboundedPreceding, Window.currentRow)
            rows = base.unionByName(new.withColumn("revision", F.lit(0).cast("long"))).select(
                "batch_id", "window_epoch", "day", "revision", *added_up(lambda c: F.sum(c).over(so_far)))
            both = F.when(F.col("batch_id").isNotNull() & (F.col("w_n") > 0) & (F.col("p_n") > 0), 1).otherwise(F.col("revision"))
            numbered = rows.withColumn("revision", F.sum(both).over(so_far)).where(F.col("batch_id").isNotNull())
            write_epoch(numbered, table_path, epoch_id, "day")
        finally:
            new.unpersist()

    return start_job(source, revise, checkpoint, **options)


def read_revisions(spark: SparkSession, table_path: str) -> DataFrame:
    """All revisions so far, each with the means and counts of its window up to its batch."""
    rows = window_means(read_epochs(spark, table_path, HISTORY_SCHEMA), "batch_id", "revision")
    return rows.select("batch_id", *(c for c in rows.columns if c != "batch_id"))
