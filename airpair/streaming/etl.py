"""The streaming job: per micro-batch, joined window averages written as JSON lines per batch.

Each trigger hands a micro-batch to ``process_batch`` (route, parse,
validate, window, align, correlate, stamp), all in one Catalyst plan.  Rows
are written under ``<output>/batch_<id>/``; a batch without joined windows
writes nothing.  Progress is checkpointed, and because every batch folder is
replaced on write, a batch replayed after a failure overwrites its own
output, so the output equals one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpair.config import DEFAULT_TRIGGER, DEFAULT_WINDOW_SECONDS, RESULT_COLUMNS, Profile
from airpair.operators.pipeline import process_batch
from airpair.sources.merges import any_match
from airpair.sources.sinks import write_batches_json
from airpair.streaming.epochs import Reader, start_job


class InjectedFailure(RuntimeError):
    """Raised by a failure hook to stop the job after a batch is written but before it is committed."""


def batch_writer(output_root: str, profile: Profile, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                 batch_column: str | None = "batch_id", fail_after: Callable[[int], bool] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function of the job.

    With ``batch_column`` the batch id comes from that column of the
    envelopes (a replayed table); without it, the micro-batch id is used
    (a live topic).  ``fail_after(epoch)`` returning true raises after the
    batch's folders are written, leaving the batch uncommitted.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        envelopes = batch if batch_column else batch.withColumn("batch_id", F.lit(int(epoch_id)).cast("long"))
        results = process_batch(envelopes, profile, window_seconds, batch_column or "batch_id").persist()
        try:
            if not results.isEmpty():
                write_batches_json(results, output_root, epoch_id, profile.partitions)
        finally:
            results.unpersist()
        if fail_after is not None and fail_after(epoch_id):
            raise InjectedFailure(f"stopped after writing micro-batch {epoch_id}")

    return handle


def start_etl(source: DataFrame, output_root: str, checkpoint: str, profile: Profile = Profile(),
              trigger: str = DEFAULT_TRIGGER, available_now: bool = False, window_seconds: int = DEFAULT_WINDOW_SECONDS,
              batch_column: str | None = "batch_id", fail_after: Callable[[int], bool] | None = None,
              read: Reader | None = None) -> StreamingQuery:
    """Start the job on a streaming source; ``read`` leads from a micro-batch to its envelopes if it isn't them."""
    handle = batch_writer(output_root, profile, window_seconds, batch_column, fail_after)
    return start_job(source, handle, checkpoint, read, available_now, trigger)


def read_output(spark: SparkSession, output_root: str, profile: Profile = Profile()) -> DataFrame:
    """Read the job's batch folders back as result rows; a root without batches gives no rows."""
    from pyspark.sql import types as T

    fields = [
        T.StructField("window_start", T.StringType()), T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("avg_humidity", T.DoubleType()), T.StructField("avg_temperature_humidity_index", T.DoubleType()),
        T.StructField("avg_pm2_5", T.DoubleType()), T.StructField("avg_pm10", T.DoubleType()),
        T.StructField("weather_record_count", T.LongType()), T.StructField("pm_record_count", T.LongType()),
        T.StructField("batch_id", T.LongType()), T.StructField("temperature_pm25_correlation", T.DoubleType()),
        T.StructField("execution_mode", T.StringType()), T.StructField("spark_partitions", T.IntegerType()),
    ]
    schema = T.StructType(fields)
    cols = list(RESULT_COLUMNS) + (["spark_partitions"] if profile.partitions is not None else [])
    batches = f"{output_root.rstrip('/')}/batch_*"
    if not any_match(spark, batches):
        return spark.createDataFrame([], schema).select(*cols)
    return spark.read.schema(schema).json(batches).select(*cols)
