"""Landed tables, one Parquet dataset per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])

#: Rows that one task holds or sorts at a time, about.
TASK_ROWS = 250_000


def task_count(df: DataFrame, rows: int) -> int:
    """How many tasks share ``rows`` rows: a multiple of the cores, so that a task's memory doesn't grow with the table."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, -(-rows // (TASK_ROWS * cores)))


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the session has cores over all of them.

    Parsing envelopes is CPU-bound, so a small table stored in a few row
    groups would otherwise run on a few cores.  Large inputs already have more
    splits than cores and are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def sensor_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed topic envelopes with their declared schema."""
    return spread(spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{base_dir.rstrip('/')}/sensor_messages.parquet"))
