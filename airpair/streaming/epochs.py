"""Tables that a streaming job writes micro-batch by micro-batch, each into its own partition.

A micro-batch that is replayed after a failure replaces its own partition and
reads only what earlier ones wrote.  The table then equals that of one
uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpair.config import DEFAULT_TRIGGER, use_utc

#: Leads from the rows of a micro-batch to its envelopes.
Reader = Callable[[DataFrame], DataFrame]


def write_epoch(rows: DataFrame, path: str, epoch_id: int, *partition_by: str) -> None:
    """Write the rows of one micro-batch, replacing an earlier attempt."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/epoch={int(epoch_id)}")


def read_epochs(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """What all micro-batches wrote, or those before one, with the column ``epoch``."""
    schema = f"{schema}, epoch long"
    if before == 0:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if before is None else rows.where(F.col("epoch") < before)


def start_job(source: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, read: Reader | None = None,
              available_now: bool = False, trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Run ``handle(envelopes, epoch_id)`` for every micro-batch of ``source``.

    ``read`` turns a micro-batch into its envelopes; without it, the rows of
    ``source`` are the envelopes.
    """
    use_utc(source.sparkSession)
    writer = source.writeStream.foreachBatch(lambda batch, epoch_id: handle(read(batch) if read else batch, int(epoch_id)))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()
