"""Land the envelope stream unchanged in a Parquet table partitioned by topic and arrival date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpair.streaming.epochs import read_epochs, start_job, write_epoch

COLUMNS = ("key binary", "value binary", "topic string", "partition int", "offset long", "timestamp timestamp",
           "timestamp_type int", "batch_id long", "arrival_date date")


def start_archive(source: DataFrame, table_path: str, checkpoint: str, **options) -> StreamingQuery:
    """Append every envelope once, adding ``arrival_date`` (UTC date of the broker time).

    ``options`` are those of ``start_job``.
    """

    def land(envelopes: DataFrame, epoch_id: int) -> None:
        write_epoch(envelopes.withColumn("arrival_date", F.to_date("timestamp")), table_path, epoch_id, "topic", "arrival_date")

    return start_job(source, land, checkpoint, **options)


def read_archive(spark: SparkSession, table_path: str) -> DataFrame:
    """The archived envelopes in their original column order plus ``arrival_date``."""
    return read_epochs(spark, table_path, ", ".join(COLUMNS)).select(*(c.split()[0] for c in COLUMNS))
