"""Queries that run the streaming jobs over the landed envelopes replayed as a stream.

Each replays ``sensor_messages`` in ranges of batch ids, one per micro-batch,
runs the job to the end and reads back what it wrote.
Working folders go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpair.config import Profile
from airpair.plans.common import VALID_READINGS_SQL, messages, sql_half_up_mean
from airpair.plans.pipeline_queries import ALIGNED_WINDOWS_SQL, BATCH_SIDES_SQL, SENSOR_STREAM_ETL_SQL
from airpair.streaming import archive, recovery, revisions, stateful, upsert, watermarked
from airpair.streaming.etl import read_output, start_etl
from airpair.streaming.replay import Replay
from airpair.streaming.scratch import run_folder

# Running means of each window after every batch that brings some of its readings.
WINDOW_REVISIONS_SQL = f"""{BATCH_SIDES_SQL},
totals AS (
    SELECT batch_id, window_start, sum(ts) OVER so_far AS ts, sum(hs) OVER so_far AS hs, sum(xs) OVER so_far AS xs, sum(weather_record_count) OVER so_far AS w,
           sum(p25s) OVER so_far AS p25s, sum(p10s) OVER so_far AS p10s, sum(pm_record_count) OVER so_far AS p
    FROM sides WINDOW so_far AS (PARTITION BY window_start ORDER BY batch_id))
SELECT batch_id, window_start, {sql_half_up_mean('ts', 'w')} AS avg_temperature, {sql_half_up_mean('hs', 'w')} AS avg_humidity,
       {sql_half_up_mean('xs', 'w')} AS avg_temperature_humidity_index, w::BIGINT AS weather_record_count,
       {sql_half_up_mean('p25s', 'p')} AS avg_pm2_5, {sql_half_up_mean('p10s', 'p')} AS avg_pm10, p::BIGINT AS pm_record_count,
       row_number() OVER (PARTITION BY window_start ORDER BY batch_id) AS revision
FROM totals WHERE w > 0 AND p > 0"""

# After a failure and a restart, the output equals one uninterrupted run of the job.
STREAM_RESTART_RECOVERY_SQL = SENSOR_STREAM_ETL_SQL

# The per-window table after the whole stream equals the whole-table alignment.
STREAMING_WINDOW_UPSERT_SQL = ALIGNED_WINDOWS_SQL

# The archive holds every envelope exactly once, with its arrival date.
RAW_MESSAGE_ARCHIVE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestamp_type, batch_id, CAST("timestamp" AS DATE) AS arrival_date
FROM sensor_messages"""

# Each distinct reading from its first arrival.
STREAMING_DEDUP_READINGS_SQL = f"""WITH {VALID_READINGS_SQL}
SELECT topic, sensor_id, event_time, m1 AS measure_1, m2 AS measure_2, batch_id, part AS "partition", off AS "offset"
FROM readings
QUALIFY row_number() OVER (PARTITION BY topic, sensor_id, event_time, m1, m2 ORDER BY batch_id, part, off) = 1"""

# Rises of a PM sensor's level to an unhealthy level, in batch order.
STREAMING_LEVEL_ALERTS_SQL = f"""WITH {VALID_READINGS_SQL},
ranked AS (
    SELECT sensor_id, batch_id, event_time, part, off,
           CASE WHEN m1k <= 12000 THEN 0 WHEN m1k <= 35400 THEN 1 WHEN m1k <= 55400 THEN 2 ELSE 3 END AS r
    FROM positions WHERE topic = 'particulate-matter' AND sensor_id IS NOT NULL),
seq AS (SELECT *, lag(r) OVER (PARTITION BY sensor_id ORDER BY batch_id, event_time, part, off) AS p FROM ranked)
SELECT sensor_id, batch_id, event_time, part AS "partition", off AS "offset",
       ['good', 'moderate', 'unhealthy_sensitive', 'unhealthy'][p + 1] AS from_level,
       ['good', 'moderate', 'unhealthy_sensitive', 'unhealthy'][r + 1] AS to_level
FROM seq WHERE p IS NOT NULL AND r >= 2 AND r > p"""


def _streamed_etl(spark: SparkSession, base_dir: str, profile: Profile, output: str | None) -> DataFrame:
    root = run_folder(spark, "etl")
    output = output or f"{root}/output"
    replay = Replay(messages(spark, base_dir), f"{root}/ranges").stage()
    start_etl(replay.stream(), output, f"{root}/checkpoint", profile, available_now=True, read=replay.envelopes).awaitTermination()
    return read_output(spark, output, profile)


def sensor_stream_etl(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Run the single-node job over the envelope stream and read back the batch folders that it wrote to ``output``."""
    return _streamed_etl(spark, base_dir, Profile.single_node(), output)


def sensor_stream_etl_distributed(spark: SparkSession, base_dir: str, output: str | None = None, partitions: int = 4) -> DataFrame:
    """The same job in its distributed profile: every micro-batch is spread over ``partitions``, which its rows name."""
    return _streamed_etl(spark, base_dir, Profile.distributed(partitions), output)


def window_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """A corrected row for a window whenever a batch brings more of its readings."""
    return revisions.read_revisions(spark, _replayed(spark, base_dir, revisions.start_window_revisions))


def stream_restart_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job's output after a failure between write and commit and a restart from the checkpoint."""
    return recovery.run_with_restart(spark, messages(spark, base_dir), Profile.single_node())


def raw_message_archive(spark: SparkSession, base_dir: str, ranges: int = 4) -> DataFrame:
    """The archive table after landing the stream in two runs, stopped and restarted in between."""
    root = run_folder(spark, "archive")
    replay = Replay(messages(spark, base_dir), f"{root}/ranges", ranges)
    for count in (ranges // 2, None):
        archive.start_archive(replay.stage(count).stream(), f"{root}/table", f"{root}/checkpoint", read=replay.envelopes,
                              available_now=True).awaitTermination()
    return archive.read_archive(spark, f"{root}/table")


def _replayed(spark: SparkSession, base_dir: str, start) -> str:
    """Run a job over all envelopes and return the folder that it wrote."""
    root = run_folder(spark, "stream")
    replay = Replay(messages(spark, base_dir), f"{root}/ranges").stage()
    start(replay.stream(), f"{root}/table", f"{root}/checkpoint", read=replay.envelopes, available_now=True).awaitTermination()
    return f"{root}/table"


def streaming_window_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-window table after the whole stream: windows made whole across micro-batches."""
    return upsert.read_window_table(spark, _replayed(spark, base_dir, upsert.start_window_upsert))


def streaming_level_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts when a PM sensor's level worsens to an unhealthy level, with each sensor's last level kept between batches."""
    return stateful.read_level_alerts(spark, _replayed(spark, base_dir, stateful.start_level_alerts))


def streaming_dedup_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct reading once, from its first arrival."""
    return stateful.read_first_readings(spark, _replayed(spark, base_dir, stateful.start_first_readings))


def watermarked_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows merged across micro-batches under a watermark of 30 seconds; late readings dropped."""
    return watermarked.read_closed_windows(spark, _replayed(spark, base_dir, watermarked.start_watermarked_windows))


def throughput_benchmark_run(spark: SparkSession, base_dir: str, partitions: int = 4) -> DataFrame:
    """Run the job single-node and distributed over the same replayed input; summarize each run.

    Elapsed time is measured around each run on the driver; everything else
    (output records, batches, windows, correlation, throughput) comes from
    the run summary over the files each run wrote.
    """
    import time
    from datetime import datetime, timezone

    from airpair.operators.report import run_summary

    root = run_folder(spark, "throughput")
    replay = Replay(messages(spark, base_dir), f"{root}/ranges").stage()
    runs, outputs = [], []
    for order, profile in enumerate((Profile.single_node(), Profile.distributed(partitions)), start=1):
        out = f"{root}/{profile.execution_mode}"
        started = datetime.now(timezone.utc)
        t0 = time.perf_counter()
        start_etl(replay.stream(), out, f"{root}/checkpoint_{order}", profile,
                  available_now=True, read=replay.envelopes).awaitTermination()
        elapsed = time.perf_counter() - t0
        runs.append((profile.execution_mode, profile.execution_mode, out, float(elapsed), profile.partitions, "available now", order, started))
        outputs.append(read_output(spark, out, Profile()).select(
            "window_start", "batch_id", "temperature_pm25_correlation", "execution_mode").withColumn(
            "run_name", F.lit(profile.execution_mode)))
    run_table = spark.createDataFrame(runs, "run_name string, execution_mode string, output_root string, elapsed_seconds double, "
                                            "spark_partitions int, trigger_interval string, run_order int, started_at timestamp")
    records = outputs[0].unionByName(outputs[1])
    return run_summary(records, run_table).drop("run_order")
