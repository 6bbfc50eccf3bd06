"""Delays, trigger intervals, revisions, maps, fields and run windows on small cases worked out in plain Python."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airpair.operators import payload_fields, pollution_map, run_windows, tradeoffs
from airpair.operators.ingest import valid_readings
from airpair.operators.windows import align_windows
from airpair.streaming import revisions
from airpair.streaming.replay import Replay

from bruteforce import classify, half_up, window_start
from envelopes import BASE, envelopes, pm, weather

W, P = "weather-sensors", "particulate-matter"


@pytest.fixture(scope="module")
def stream():
    """(topic, batch, event second, value) of a stream in which some readings come late."""
    pick = random.Random(5)
    return [(pick.choice((W, P)), b, max(0, b * 8 - pick.choice((0, 1, 3, 20, 45, 200)) + pick.randrange(8)), float(pick.randrange(90)))
            for b in range(40) for _ in range(6)]


@pytest.fixture(scope="module")
def messages(spark, stream):
    made = [(t, {**(weather if t == W else pm)(s, v, 1), "_batch": b}) for t, b, s, v in stream]
    return envelopes(spark, made).withColumn("timestamp", F.lit(BASE) + F.make_dt_interval(secs=F.col("batch_id") * 8))


def test_watermark_delays(messages, stream):
    delays, got = (0, 10, 60, 3600), {}
    for d in delays:
        newest, kept, dropped = -math.inf, defaultdict(set), defaultdict(int)
        for b in range(40):
            own = [r for r in stream if r[1] == b]
            for t, _, s, _ in own:
                if s < newest - d:
                    dropped[s // 10] += 1
                else:
                    kept[s // 10].add(t)
            newest = max([newest, *(r[2] for r in own)])
        out = [w for w, sides in kept.items() if len(sides) == 2 and w * 10 + 10 <= newest - d]
        got[d] = (d, len(stream), sum(dropped.values()), len(out), sum(not dropped[w] for w in out))
    assert sorted(map(tuple, tradeoffs.watermark_delays(valid_readings(messages), delays).collect())) == sorted(got.values())


def test_trigger_intervals(messages, stream):
    expected = []
    for t in (5, 15, 600):
        parts, whole = defaultdict(list), defaultdict(int)
        for topic, b, s, _ in stream:
            parts[b * 8 // t, s // 10].append(topic)
            whole[s // 10] += 1
        out = {k: v for k, v in parts.items() if len(set(v)) == 2}
        expected.append((t, len({b for b, _ in out}), len(out), len({w for _, w in out}),
                         sum(len(v) == whole[w] for (_, w), v in out.items()), len(stream) - sum(map(len, out.values()))))
    assert sorted(map(tuple, tradeoffs.trigger_intervals(valid_readings(messages), (5, 15, 600)).collect())) == expected
    with pytest.raises(ValueError):
        tradeoffs.trigger_intervals(valid_readings(messages), (5, 7))


def test_settings_without_readings_count_zero(spark):
    none = valid_readings(envelopes(spark, [(W, "no reading")]))
    assert sorted(tuple(r) for r in tradeoffs.watermark_delays(none, (0, 30)).collect()) == [(0, 0, 0, 0, 0), (30, 0, 0, 0, 0)]
    assert [tuple(r) for r in tradeoffs.trigger_intervals(none, (5,)).collect()] == [(5, 0, 0, 0, 0, 0)]


def test_revisions_follow_late_readings_and_survive_a_restart(spark, messages, stream, scratch):
    expected, seen, count = [], defaultdict(list), defaultdict(int)
    for b in range(40):
        touched = {s // 10 for _, k, s, _ in stream if k == b}
        for t, k, s, v in stream:
            if k == b:
                seen[s // 10].append((t, v))
        for w in touched:
            sides = [[v for t, v in seen[w] if t == topic] for topic in (W, P)]
            if all(sides):
                count[w] += 1
                means = [half_up(Decimal(sum(x)) / len(x)) for x in sides]
                expected.append((b, (BASE + timedelta(seconds=w * 10)).strftime("%Y-%m-%dT%H:%M:%SZ"), *means, *map(len, sides), count[w]))
    replay = Replay(messages, f"{scratch}/ranges", ranges=5)
    for more in (2, None):
        revisions.start_window_revisions(replay.stage(more).stream(), f"{scratch}/t", f"{scratch}/ck", available_now=True,
                                         read=replay.envelopes).awaitTermination()
    got = revisions.read_revisions(spark, f"{scratch}/t")
    columns = ("batch_id", "window_start", "avg_temperature", "avg_pm2_5", "weather_record_count", "pm_record_count", "revision")
    assert sorted(map(tuple, got.select(*columns).collect())) == sorted(expected)
    last = got.groupBy("window_start").agg(F.max_by(F.struct("avg_temperature", "avg_pm10", "pm_record_count"), "revision").alias("r"))
    whole = align_windows(valid_readings(messages)).select("window_start", "avg_temperature", "avg_pm10", "pm_record_count")
    assert sorted(map(tuple, last.select("window_start", "r.*").collect())) == sorted(map(tuple, whole.collect()))


def km(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in c] for c in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_map_finds_every_cell_within_the_radius(spark):
    places = {"a": (47.31, 8.52), "b": (47.36, 8.6), "c": (-33.9, 179.98), "d": (89.7, 0.0), "e": (0.0, -179.99)}
    found = pollution_map.cells_around(spark.createDataFrame([(k, *v) for k, v in places.items()], "_id string, latitude double, longitude double"), 60.0, 0.5)
    got = sorted((r._id, r.lat_cell, r.lon_cell) for r in found.collect())
    assert got == [(k, i, j) for k, v in sorted(places.items()) for i in range(-180, 180) for j in range(-360, 360)
                   if km(v, ((i + 0.5) / 2, (j + 0.5) / 2)) <= 60]


def test_map_weighs_sensors_by_distance(spark):
    registry = [("A ", "pm", BASE, 47.31, 8.52), ("a", "pm", BASE - timedelta(days=1), 0.0, 0.0), ("b", "pm", BASE, 47.36, 8.6)]
    rows = [(P, pm(1, 10, 1, sensor="a")), (P, pm(2, 20, 1, sensor="a")), (P, pm(3, 90, 1, sensor="B")), (P, pm(3, 5, 1, sensor="z")),
            (P, pm(4000, 7, 1, sensor="b")), (W, weather(3, 5, 1, sensor="a"))]
    got = pollution_map.pollution_map(valid_readings(envelopes(spark, rows)), spark.createDataFrame(
        registry, "sensor_id string, kind string, installed_at timestamp, latitude double, longitude double")).collect()
    for r in got:
        means = {(47.31, 8.52): 15, (47.36, 8.6): 90} if r.hour_start.hour % 24 == min(x.hour_start.hour for x in got) else {(47.36, 8.6): 7}
        near = [(m, 1 / max(0.1, d) ** 2) for p, m in means.items() if (d := km(p, ((r.lat_cell + 0.5) * 0.05, (r.lon_cell + 0.5) * 0.05))) <= 10]
        assert r.sensors == len(near) and r.pm2_5 == pytest.approx(sum(m * w for m, w in near) / sum(w for _, w in near))
    assert {r.sensors for r in got} == {1, 2}


def test_fields_are_typed_as_written(spark):
    texts = [r'{"a": "21.4", "b": 21.4, "a": null, "c": {"x": 1, "x": 2}, "d": [1, "]"], "e": "q\"}{\\", "f": true, "g": NaN}',
             r'{"l\"m": "true", "A": "null", "k": -Infinity, "": ""}', "{}", "[1]", "{'a': 1}", '{"a": 1} x', None]
    rows = envelopes(spark, [(W, t) for t in texts])
    got = payload_fields.payload_field_profile(rows.unionByName(rows)).collect()
    assert sorted((r.field, r.json_type, r.messages) for r in got) == sorted(
        [("b", "number", 1), ("a", "null", 1), ("c", "object", 1), ("d", "array", 1), ("e", "string", 1), ("f", "boolean", 1), ("g", "number", 1),
         ('l"m', "string", 1), ("A", "string", 1), ("k", "number", 1), ("", "string", 1)])


def test_run_windows_merge_parts_exactly(spark, scratch):
    def record(run, window, batch, mean, w, p=1):
        return run, window, batch, mean, mean, mean, mean, mean, w, p

    schema = ("run_name string, window_start string, batch_id long, avg_temperature double, avg_humidity double, "
              "avg_temperature_humidity_index double, avg_pm2_5 double, avg_pm10 double, weather_record_count long, pm_record_count long")
    parts = [record("a", "w1", 1, 2.062, 1), record("a", "w1", 2, 2.063, 1), record("a", "w1", 2, 2.063, 2, 6), record("a", "w2", 1, 1e20, 1),
             record("a", "w3", 1, None, 1), record("a", "w3", 1, 1.0, 0), record(None, "w3", 1, 1.0, 1), record("b", "w1", 7, -0.5, 3)]
    windows = run_windows.run_windows(spark.createDataFrame(parts, schema))
    run_windows.write_run_windows(windows, f"{scratch}/t")
    got = run_windows.write_run_windows(windows.where("run_name = 'a'"), f"{scratch}/t").collect()
    assert sorted((r.run_name, r.window_start, r.avg_temperature, r.avg_pm10, r.weather_record_count, r.batches) for r in got) == [
        ("a", "w1", half_up((Decimal("2.062") + 3 * Decimal("2.063")) / 4), half_up((Decimal("2.062") + 7 * Decimal("2.063")) / 8), 4, 2),
        ("a", "w2", 1e20, 1e20, 1, 1), ("b", "w1", -0.5, -0.5, 3, 1)]


def test_means_of_values_too_large_for_decimals(spark):
    rows = [(W, weather(1, 1e21, 1e21)), (W, weather(2, 10, 10)), (P, pm(3, 1, 1)), (W, weather(11, 9.9e19, 9e19)), (P, pm(12, 1e300, 2))]
    got = align_windows(valid_readings(envelopes(spark, rows))).orderBy("window_start").collect()
    assert [(r.avg_temperature, r.avg_temperature_humidity_index, r.avg_pm2_5, r.weather_record_count) for r in got] == [
        (5e20, 5.25e20, 1.0, 2), (9.9e19, pytest.approx(1.035e20), 1e300, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_message_has_its_fate(spark, data_dir, folder):
    from airpair.plans.envelope_queries import message_fates
    from airpair.sources.tables import sensor_messages

    rows, sides = [], defaultdict(set)
    for m in sensor_messages(spark, f"{data_dir}/{folder}").collect():
        place = (m.topic, m.partition, m.offset, m.batch_id)
        reason, reading = classify(m.topic, None if m.value is None else bytes(m.value)) if m.topic in (W, P) else ("other", None)
        window = window_start(reading["event_time"], 10) if reading else None
        rows.append((*place, reason, window))
        if window:
            sides[window].add(m.topic)
            sides[m.batch_id, window].add(m.topic)

    def fate(batch, reason, window):
        if reason:
            return "other_topic" if reason == "other" else "rejected"
        return "written" if len(sides[batch, window]) == 2 else "split" if len(sides[window]) == 2 else "unmatched"

    expected = Counter((t, p, o, b, fate(b, r, w), None if r == "other" else r, w) for t, p, o, b, r, w in rows)
    assert Counter(map(tuple, message_fates(spark, f"{data_dir}/{folder}").collect())) == expected
