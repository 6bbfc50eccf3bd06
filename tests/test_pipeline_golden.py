"""The per-batch flow on a small hand-worked case: windows, join, correlation, stamping."""

from __future__ import annotations

from airpair.config import Profile
from airpair.operators.ingest import valid_readings
from airpair.operators.pipeline import process_batch
from airpair.operators.windows import align_windows, unmatched_windows

from envelopes import envelopes, pm, weather

W, P = "weather-sensors", "particulate-matter"
GOLDEN = [
    (W, weather(0, 10, 50)), (W, weather(9.999, 12, 60)), (W, weather(10, 15, 40)), (W, weather(21, 18, 30)),
    (W, weather(28, 20, 50)), (W, weather(31, 25, 20)),
    (P, pm(3, 12, 20)), (P, pm(10, 35, 50)), (P, pm(19, 45, 70)), (P, pm(25, 26, 41)), (P, pm(44, 60, 90)),
]


def test_golden_windows_and_correlation(spark):
    out = process_batch(envelopes(spark, GOLDEN)).orderBy("window_start").collect()
    assert [r.window_start[-3:] for r in out] == ["00Z", "10Z", "20Z"]
    assert [(r.avg_temperature, r.avg_humidity, r.avg_temperature_humidity_index) for r in out] == [
        (11.0, 55.0, 13.75), (15.0, 40.0, 17.0), (19.0, 40.0, 21.0)]
    assert [(r.avg_pm2_5, r.avg_pm10) for r in out] == [(12.0, 20.0), (40.0, 60.0), (26.0, 41.0)]
    assert [(r.weather_record_count, r.pm_record_count) for r in out] == [(2, 1), (1, 2), (2, 1)]
    assert {r.temperature_pm25_correlation for r in out} == {0.5}
    assert {r.execution_mode for r in out} == {"single_node"}


def test_one_sided_windows_are_dropped_and_listed(spark):
    readings = valid_readings(envelopes(spark, GOLDEN))
    assert align_windows(readings).count() == 3
    sides = {(r.window_start[-3:], r.side, r.readings) for r in unmatched_windows(readings).collect()}
    assert sides == {("30Z", "weather", 1), ("40Z", "pm", 1)}


def test_distributed_profile_labels_rows_and_keeps_values(spark):
    single = process_batch(envelopes(spark, GOLDEN)).drop("execution_mode")
    dist = process_batch(envelopes(spark, GOLDEN), Profile.distributed(3))
    assert {r.spark_partitions for r in dist.collect()} == {3}
    assert {r.execution_mode for r in dist.collect()} == {"distributed_4_workers"}
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, dist.drop("execution_mode", "spark_partitions").collect()))


def test_batches_scope_windows(spark):
    rows = [(W, weather(1, 10, 50)), (P, pm(2, 5, 6)), (W, {**weather(5, 30, 50), "_batch": 1}), (P, {**pm(12, 7, 8), "_batch": 1})]
    out = process_batch(envelopes(spark, rows)).collect()
    assert [(r.batch_id, r.avg_temperature, r.avg_pm2_5) for r in out] == [(0, 10.0, 5.0)]


def test_constant_column_or_single_window_gives_null_correlation(spark):
    one = process_batch(envelopes(spark, [(W, weather(1, 10, 50)), (P, pm(2, 5, 6))])).collect()
    assert one[0].temperature_pm25_correlation is None
    flat = [(W, weather(1, 10, 50)), (P, pm(2, 5, 6)), (W, weather(11, 10, 50)), (P, pm(12, 9, 6))]
    assert {r.temperature_pm25_correlation for r in process_batch(envelopes(spark, flat)).collect()} == {None}


def test_rounding_tie_rounds_half_up(spark):
    rows = [(W, weather(1, 2.062, 1)), (W, weather(2, 2.063, 1)), (P, pm(3, 1, 1))]
    out = process_batch(envelopes(spark, rows)).collect()
    assert out[0].avg_temperature == 2.063


def test_duplicates_count_twice(spark):
    rows = [(W, weather(1, 10, 50)), (W, weather(1, 10, 50)), (P, pm(2, 5, 6))]
    assert process_batch(envelopes(spark, rows)).collect()[0].weather_record_count == 2
