"""Streaming jobs over a file source: batch scoping, empty batches, restart and replay, state across batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from airpair.config import Profile
from airpair.operators.ingest import valid_readings
from airpair.operators.pipeline import process_batch
from airpair.operators.windows import align_windows
from airpair.streaming import archive, stateful, watermarked
from airpair.streaming.etl import read_output, start_etl
from airpair.streaming.replay import Replay

from envelopes import envelopes, pm, weather

W, P = "weather-sensors", "particulate-matter"


def split_case(spark):
    rows = [
        (W, {**weather(1, 10, 1), "_batch": 0}), (P, {**pm(2, 5, 1), "_batch": 0}), (W, {**weather(11, 20, 1), "_batch": 0}),
        (W, {**weather(5, 30, 1), "_batch": 1}), (P, {**pm(12, 7, 1), "_batch": 1}),
        (W, {**weather(100, 1, 1), "_batch": 2}), (P, {**pm(100, 1, 1), "_batch": 2}),
        (W, {**weather(200, 1, 1), "_batch": 3}), (P, {**pm(200, 1, 1), "_batch": 3}),
        (W, {**weather(3, 99, 1), "_batch": 4}), (P, {**pm(3, 99, 1), "_batch": 4}),
    ]
    return envelopes(spark, rows)


def test_stream_scopes_windows_by_batch_and_skips_empty_batches(spark, scratch):
    replay = Replay(split_case(spark), f"{scratch}/in", ranges=5).stage()
    q = start_etl(replay.stream(), f"{scratch}/out", f"{scratch}/ck", available_now=True, read=replay.envelopes)
    q.awaitTermination()
    got = sorted((r.batch_id, r.window_start[-9:-1], r.avg_temperature, r.avg_pm2_5) for r in read_output(spark, f"{scratch}/out").collect())
    assert got == [(0, "10:00:00", 10.0, 5.0), (2, "10:01:40", 1.0, 1.0), (3, "10:03:20", 1.0, 1.0), (4, "10:00:00", 99.0, 99.0)]
    assert sorted(d for d in os.listdir(f"{scratch}/out") if d.startswith("batch_")) == ["batch_0", "batch_2", "batch_3", "batch_4"]


def test_a_range_that_lies_in_one_file_is_read_by_many_tasks(spark, scratch):
    rows = [(W, {**weather(i, 10, 1), "_batch": i // 100}) for i in range(400)]
    envelopes(spark, rows).coalesce(1).write.parquet(f"{scratch}/landed")
    replay = Replay(spark.read.parquet(f"{scratch}/landed"), f"{scratch}/in", ranges=2)
    found = replay.envelopes(spark.createDataFrame([replay.bounds[0]], "low long, high long"))
    shares = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 200 and len(shares) == spark.sparkContext.defaultParallelism and max(shares) < 60


def test_stream_equals_static_pipeline(spark, scratch):
    df = split_case(spark)
    replay = Replay(df, f"{scratch}/in", ranges=2).stage()
    start_etl(replay.stream(), f"{scratch}/out", f"{scratch}/ck", available_now=True, read=replay.envelopes).awaitTermination()
    streamed = sorted(map(tuple, read_output(spark, f"{scratch}/out").collect()))
    assert streamed == sorted(map(tuple, process_batch(df).collect()))


def test_failure_between_write_and_commit_replays_without_duplicates(spark, scratch):
    df = split_case(spark)
    replay = Replay(df, f"{scratch}/in", ranges=5).stage()
    first = start_etl(replay.stream(), f"{scratch}/out", f"{scratch}/ck", available_now=True, read=replay.envelopes,
                      fail_after=lambda epoch: epoch == 2)
    try:
        first.awaitTermination()
        raise AssertionError("the injected failure did not stop the job")
    except StreamingQueryException:
        pass
    start_etl(replay.stream(), f"{scratch}/out", f"{scratch}/ck", available_now=True, read=replay.envelopes).awaitTermination()
    out = read_output(spark, f"{scratch}/out", Profile())
    assert out.count() == 4
    assert out.groupBy("batch_id", "window_start").count().where("count > 1").count() == 0


def test_archive_holds_each_row_once_across_restarts(spark, scratch):
    df = split_case(spark)
    replay = Replay(df, f"{scratch}/in", ranges=5)
    for count in (2, None):
        archive.start_archive(replay.stage(count).stream(), f"{scratch}/arch", f"{scratch}/ck", available_now=True,
                              read=replay.envelopes).awaitTermination()
    got = archive.read_archive(spark, f"{scratch}/arch")
    assert got.count() == df.count()
    assert got.select("topic", "offset").distinct().count() == df.count()
    assert {r.arrival_date.isoformat() for r in got.collect()} == {"2030-05-01"}


def run(start, df, scratch, ranges=5):
    replay = Replay(df, f"{scratch}/in", ranges=ranges).stage()
    start(replay.stream(), f"{scratch}/out", f"{scratch}/ck", available_now=True, read=replay.envelopes).awaitTermination()
    return f"{scratch}/out"


@pytest.mark.parametrize("ranges", [1, 2, 5])
def test_level_alerts_carry_state_across_batches(spark, scratch, ranges):
    rows = [(P, {**pm(1, 5, 1), "_batch": 0}), (P, {**pm(2, 40, 1), "_batch": 1}), (P, {**pm(3, 60, 1), "_batch": 2}),
            (P, {**pm(4, 10, 1), "_batch": 3}), (P, {**pm(5, 70, 1), "_batch": 4}), (P, {**pm(1, 80, 1, sensor="p-2"), "_batch": 4})]
    df = envelopes(spark, rows)
    late = F.when(F.col("batch_id") == 4, F.col("timestamp") - F.expr("INTERVAL 2 HOURS")).otherwise(F.col("timestamp"))
    df = df.withColumn("timestamp", late)
    again = df.where("batch_id = 1").withColumn("batch_id", F.lit(4).cast("long"))  # a copy counts once, however late
    got = stateful.read_level_alerts(spark, run(stateful.start_level_alerts, df.unionByName(again), scratch, ranges))
    assert sorted((r.batch_id, r.from_level, r.to_level) for r in got.collect()) == [
        (1, "good", "unhealthy_sensitive"), (2, "unhealthy_sensitive", "unhealthy"), (4, "good", "unhealthy")]


def test_copies_of_dealt_envelopes_are_found_without_another_shuffle(spark, scratch):
    df = envelopes(spark, [(P, {**pm(i, 40, 1), "_batch": 0}) for i in range(20)])
    replay = Replay(df.unionByName(df.withColumn("batch_id", F.lit(1).cast("long"))), f"{scratch}/in", ranges=1)
    dealt = replay.envelopes(spark.createDataFrame([replay.bounds[0]], "low long, high long"))
    found = stateful.ranked_once(valid_readings(dealt).where(F.col("topic") == P))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.offset, r.batch_id, r["rank"]) for r in found.collect()) == [(i, 0, 2) for i in range(20)]


def test_dedup_keeps_first_arrival_and_late_readings(spark, scratch):
    rows = [(W, {**weather(50_400, 10, 1), "_batch": 0}), (W, {**weather(50_400, 10, 1), "_batch": 1}), (W, {**weather(2, 10, 1), "_batch": 1}),
            (W, {**weather(2, 10, 1), "_batch": 2}), (W, {**weather(50_400, 11, 1), "_batch": 2})]
    got = stateful.read_first_readings(spark, run(stateful.start_first_readings, envelopes(spark, rows), scratch))
    assert sorted((r.batch_id, r.offset) for r in got.collect()) == [(0, 0), (1, 2), (2, 4)]


def windows_by_hand(rows, delay=30):
    """Closed windows from (batch, topic, seconds, value), by going through the batches one by one."""
    newest, kept = None, []
    for batch in sorted({r[0] for r in rows}):
        own = [r for r in rows if r[0] == batch]
        kept += [r for r in own if newest is None or r[2] >= newest - delay]
        newest = max([r[2] for r in own] + ([] if newest is None else [newest]))
    found = []
    for start in sorted({r[2] // 10 * 10 for r in kept}):
        sides = [[r[3] for r in kept if r[1] == t and r[2] // 10 * 10 == start] for t in (W, P)]
        if all(sides) and start + 10 <= newest - delay:
            found.append((len(sides[0]), len(sides[1]), *(round(sum(s) / len(s), 3) for s in sides)))
    return found


@pytest.mark.parametrize("ranges", [1, 3, 12])
def test_watermark_drops_late_readings_alike_in_any_grouping(spark, scratch, ranges):
    rows = [(b, t, b * 9 + (7 * k * b) % 50, float(k + b)) for b in range(12) for k in range(4) for t in (W, P)]
    made = [(t, {**(weather if t == W else pm)(s, v, 1), "_batch": b}) for b, t, s, v in rows]
    out = run(watermarked.start_watermarked_windows, envelopes(spark, made), scratch, ranges)
    got = [(r.weather_record_count, r.pm_record_count, r.avg_temperature, r.avg_pm2_5)
           for r in watermarked.read_closed_windows(spark, out).orderBy("window_start").collect()]
    assert got == windows_by_hand(rows) and len(got) > 3
