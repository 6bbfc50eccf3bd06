"""Stream jobs that remember earlier micro-batches: de-duplication of readings and air-quality alerts.

What a job remembers lies in tables, not in the memory of its tasks, and has no
time limit: a copy is recognised and a late reading counts however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airpair.config import AIR_QUALITY_LEVELS, PM_TOPIC
from airpair.functions.expressions import air_quality_level, epoch_floor, level_rank
from airpair.operators.ingest import valid_readings
from airpair.operators.sequences import previous_values
from airpair.streaming.epochs import read_epochs, start_job, write_epoch

READING = ("topic", "sensor_id", "event_time", "measure_1", "measure_2")
READING_SCHEMA = "topic string, sensor_id string, event_time timestamp, measure_1 double, measure_2 double, batch_id long, partition int, offset long"
ALERT_MIN_RANK = AIR_QUALITY_LEVELS.index("unhealthy_sensitive")
RANKED_SCHEMA = "sensor_id string, batch_id long, event_time timestamp, partition int, offset long, rank int, previous int"
#: Batch ids whose readings of one sensor are put in order together.
BATCHES_TOGETHER = 64


def start_first_readings(source: DataFrame, table_path: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep each distinct reading once, from its first arrival (least batch, then partition, then offset).

    The table is partitioned by event hour; a micro-batch looks only at the
    hours that its own readings fall into.
    """

    def keep_new(envelopes: DataFrame, epoch_id: int) -> None:
        place = F.struct("batch_id", "partition", "offset")
        found = valid_readings(envelopes).groupBy(*READING).agg(F.min(place).alias("place")).select(
            *READING, "place.*", epoch_floor(F.col("event_time"), 3600).alias("event_hour"))
        found = found.persist()
        try:
            hours = [r.event_hour for r in found.select("event_hour").distinct().collect()]
            known = read_epochs(envelopes.sparkSession, table_path, f"{READING_SCHEMA}, event_hour long", before=epoch_id)
            known = known.where(F.col("event_hour").isin(hours)).select(*(F.col(c).alias(f"known_{c}") for c in READING))
            same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in READING]
            write_epoch(found.join(known, same, "left_anti"), table_path, epoch_id, "event_hour")
        finally:
            found.unpersist()

    return start_job(source, keep_new, checkpoint, **options)


def read_first_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """The distinct readings kept so far."""
    return read_epochs(spark, table_path, f"{READING_SCHEMA}, event_hour long").drop("event_hour", "epoch")


def ranked_once(pm: DataFrame) -> DataFrame:
    """The rank of each PM reading's level, once for each envelope position: from its first arrival.

    Replayed envelopes are dealt by topic, partition and offset, so the grouping needs no shuffle of its own.
    """
    level = level_rank(air_quality_level(F.col("measure_1"))).cast("int").alias("rank")
    return pm.groupBy("offset", "partition", "topic").agg(F.min(F.struct("batch_id", "event_time", "sensor_id", level)).alias("r")).select(
        "partition", "offset", "r.*")


def start_level_alerts(source: DataFrame, root: str, checkpoint: str, **options) -> StreamingQuery:
    """Rank every PM reading beside its sensor's reading before it, in order of batch, then event time.

    Copies of an envelope position count once.  ``root`` gets two tables:
    ``readings``, and ``levels`` with each sensor's last reading after every
    micro-batch.  Offsets rise with time, so the search for copies skips files
    that end before the micro-batch's least offset.
    """
    order = ("batch_id", "event_time", "partition", "offset")

    def rank(envelopes: DataFrame, epoch_id: int) -> None:
        spark = envelopes.sparkSession
        pm = valid_readings(envelopes).where((F.col("topic") == PM_TOPIC) & F.col("sensor_id").isNotNull())
        once = ranked_once(pm).persist()
        try:
            least = once.agg(F.min("offset")).first()[0]
            known = read_epochs(spark, f"{root}/readings", RANKED_SCHEMA, before=epoch_id).where(F.col("offset") >= F.lit(least))
            new = once.join(known.select("partition", "offset"), ["partition", "offset"], "left_anti").withColumn("epoch", F.lit(epoch_id))
            last = read_epochs(spark, f"{root}/levels", RANKED_SCHEMA, before=epoch_id).where(F.col("epoch") == epoch_id - 1)
            rows = new.unionByName(last.select(new.columns)).withColumn("_chunk", F.floor(F.col("batch_id") / BATCHES_TOGETHER))
            ranked = previous_values(rows, ["sensor_id"], order, ["rank"]).where(F.col("epoch") == epoch_id)
            write_epoch(ranked.select("sensor_id", *order, "rank", F.col("prev_rank").alias("previous")), f"{root}/readings", epoch_id)
            written = read_epochs(spark, f"{root}/readings", RANKED_SCHEMA).where(F.col("epoch") == epoch_id)
            seen = written.unionByName(last).select("sensor_id", *order, "rank")
            ends = seen.groupBy("sensor_id").agg(F.max("batch_id").alias("batch_id"))  # leaves few rows to put in order
            newest = seen.join(ends, ["sensor_id", "batch_id"], "left_semi").groupBy("sensor_id").agg(
                F.max(F.struct(*order, "rank")).alias("r")).select("sensor_id", "r.*")
            write_epoch(newest, f"{root}/levels", epoch_id)
        finally:
            once.unpersist()

    return start_job(source, rank, checkpoint, **options)


def read_level_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose level is unhealthy for some or all and worse than the sensor's level before."""
    name = lambda c: F.element_at(F.array(*map(F.lit, AIR_QUALITY_LEVELS)), F.col(c) + 1)
    rises = read_epochs(spark, f"{root}/readings", RANKED_SCHEMA).where((F.col("rank") >= ALERT_MIN_RANK) & (F.col("rank") > F.col("previous")))
    return rises.select("sensor_id", "batch_id", "event_time", "partition", "offset",
                        name("previous").alias("from_level"), name("rank").alias("to_level"))
