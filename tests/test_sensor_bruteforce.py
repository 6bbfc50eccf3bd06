"""Per-sensor sequence operators agree with direct pandas computations over the same readings."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from airpair.operators import air_quality, sensors as ops
from airpair.operators.ingest import valid_readings
from airpair.sources.tables import sensor_messages, table

from compare import diff

LEVELS = ["good", "moderate", "unhealthy_sensitive", "unhealthy"]


def level(v):
    return LEVELS[0] if v <= 12 else LEVELS[1] if v <= 35.4 else LEVELS[2] if v <= 55.4 else LEVELS[3]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    base = f"{data_dir}/{request.param}"
    r = valid_readings(sensor_messages(spark, base), distinct_positions=True)
    pdf = r.select("topic", "partition", "offset", "sensor_id", "event_time", "arrival_time", "measure_1", "measure_2",
                   r.measure_1_exact.cast("string").alias("x1")).toPandas()
    pdf["event_time"] = pd.to_datetime(pdf["event_time"], utc=True)
    return r, pdf, base


def named(pdf):
    return pdf[pdf.sensor_id.notna()]


def test_silence_gaps(case):
    r, pdf, _ = case
    want = []
    for (t, s), g in named(pdf).groupby(["topic", "sensor_id"]):
        times = sorted(g.event_time.unique())
        for a, b in zip(times, times[1:]):
            gap = (b - a).total_seconds()
            if gap > 300:
                want.append((t, s, a.to_pydatetime(), b.to_pydatetime(), gap))
    got = [tuple(x) for x in ops.sensor_silence_gaps(r).collect()]
    assert diff(got, want) == ([], [])


def test_sessions(case):
    r, pdf, _ = case
    want = []
    for (t, s), g in named(pdf).groupby(["topic", "sensor_id"]):
        times = sorted(g.event_time)
        start, last, n = times[0], times[0], 0
        for x in times:
            if (x - last).total_seconds() > 60:
                want.append((t, s, start.to_pydatetime(), (last + pd.Timedelta(seconds=60)).to_pydatetime(), n))
                start, n = x, 0
            last, n = x, n + 1
        want.append((t, s, start.to_pydatetime(), (last + pd.Timedelta(seconds=60)).to_pydatetime(), n))
    got = [tuple(x) for x in ops.sensor_sessions(r).collect()]
    assert diff(got, want) == ([], [])


def test_level_transitions(case):
    r, pdf, _ = case
    pm = named(pdf[pdf.topic == "particulate-matter"]).sort_values(["sensor_id", "event_time", "partition", "offset"])
    want = []
    for s, g in pm.groupby("sensor_id"):
        prev = None
        for row in g.itertuples():
            lv = level(row.measure_1)
            if prev is not None and lv != prev:
                want.append((s, row.event_time.to_pydatetime(), row.partition, row.offset, prev, lv))
            prev = lv
    got = [tuple(x) for x in ops.level_transitions(r.where("topic = 'particulate-matter'")).collect()]
    assert diff(got, want) == ([], [])


def test_stuck_runs(case):
    r, pdf, _ = case
    want = []
    for (t, s), g in named(pdf).sort_values(["event_time", "partition", "offset"]).groupby(["topic", "sensor_id"]):
        rows = list(g.itertuples())
        i = 0
        while i < len(rows):
            j = i
            while j + 1 < len(rows) and rows[j + 1].measure_1 == rows[i].measure_1 and rows[j + 1].measure_2 == rows[i].measure_2:
                j += 1
            if j - i + 1 >= 3:
                want.append((t, s, rows[i].event_time.to_pydatetime(), rows[j].event_time.to_pydatetime(), j - i + 1,
                             rows[i].measure_1, rows[i].measure_2))
            i = j + 1
    got = [tuple(x) for x in ops.stuck_runs(r, min_readings=3).collect()]
    assert diff(got, want) == ([], [])


def half_up(values, digits=3):
    m = sum(values, Decimal(0)) / len(values)
    return float(m.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_exceedance_episodes(case):
    r, pdf, _ = case
    pm = named(pdf[pdf.topic == "particulate-matter"]).copy()
    pm["w"] = pm.event_time.map(lambda t: math.floor(t.timestamp()) // 60 * 60)
    means = pm.groupby(["sensor_id", "w"]).x1.apply(lambda xs: half_up([Decimal(x) for x in xs])).reset_index()
    over = means[means.x1 > 35.4].sort_values(["sensor_id", "w"])
    want = []
    for s, g in over.groupby("sensor_id"):
        run = []
        for w, v in zip(g.w, g.x1):
            if run and w != run[-1][0] + 60:
                want.append((s, run[0][0], run[-1][0] + 60, len(run), max(x for _, x in run)))
                run = []
            run.append((w, v))
        if run:
            want.append((s, run[0][0], run[-1][0] + 60, len(run), max(x for _, x in run)))
    want = [(s, pd.Timestamp(a, unit="s", tz="UTC").to_pydatetime(), pd.Timestamp(b, unit="s", tz="UTC").to_pydatetime(), n, p)
            for s, a, b, n, p in want]
    # The per-sensor windows count copies, as the operator's input does.
    windows = ops.per_sensor_window_averages(r, 60).where("topic = 'particulate-matter'")
    got = [tuple(x) for x in ops.exceedance_episodes(windows).collect()]
    assert diff(got, want) == ([], [])


def test_hourly_percentiles(case):
    r, pdf, _ = case
    pm = pdf[pdf.topic == "particulate-matter"].copy()
    pm["h"] = pm.event_time.dt.floor("h")
    want = []
    for h, g in pm.groupby("h"):
        v = sorted(g.measure_1)
        n = len(v)
        want.append((h.to_pydatetime(), n, v[math.ceil(0.5 * n) - 1], v[math.ceil(0.95 * n) - 1], v[-1]))
    got = [tuple(x) for x in air_quality.hourly_percentiles(r).collect()]
    assert diff(got, want) == ([], [])


def test_spikes(case):
    r, pdf, _ = case
    want = []
    for (t, s), g in named(pdf).groupby(["topic", "sensor_id"]):
        if len(g) < 20:
            continue
        xs = sorted(Decimal(x) for x in g.x1)
        med = xs[math.ceil(0.5 * len(xs)) - 1]
        devs = sorted(abs(Decimal(x) - med) for x in g.x1)
        mad = devs[math.ceil(0.5 * len(devs)) - 1]
        if mad <= 0:
            continue
        for row in g.itertuples():
            d = abs(Decimal(row.x1) - med)
            if d > 5 * mad:
                score = float((d / mad).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))
                want.append((t, row.partition, row.offset, s, row.event_time.to_pydatetime(), row.measure_1, score))
    got = [tuple(x) for x in ops.spike_scores(r).collect()]
    assert diff(got, want) == ([], [])


def test_asof_weather(case, spark):
    r, pdf, base = case
    reg = ops.registry_current(table(spark, base, "sensors")).toPandas()
    site = dict(zip(reg.sensor_id, reg.site_code))
    pdf = pdf.copy()
    pdf["site"] = pdf.sensor_id.map(lambda s: None if s is None else site.get(s.strip().lower()))
    wx = pdf[(pdf.topic == "weather-sensors") & pdf.site.notna()].sort_values(["event_time", "partition", "offset"])
    want = []
    by_site = {k: g for k, g in wx.groupby("site")}
    for row in pdf[pdf.topic == "particulate-matter"].itertuples():
        t = row.event_time
        found = (None, None, None)
        g = by_site.get(row.site)
        if g is not None:
            c = g[(g.event_time <= t) & (g.event_time >= t - pd.Timedelta(seconds=60))]
            if len(c):
                b = c.iloc[-1]
                found = (b.event_time.to_pydatetime(), b.measure_1, b.measure_2)
        want.append((row.partition, row.offset, row.sensor_id, t.to_pydatetime(), row.measure_1, row.site, *found))
    got = [tuple(x) for x in ops.asof_weather_for_pm(r, table(spark, base, "sensors")).collect()]
    assert diff(got, want) == ([], [])


def test_sensor_activity_counts_without_multiplying_rows(spark):
    rows = [("weather-sensors", "a", s) for s in (0, 0, 3, 9, 10, 25)] + [("particulate-matter", "a", 7), ("weather-sensors", None, 1)]
    readings = spark.createDataFrame(rows, "topic string, sensor_id string, s long").selectExpr("topic", "sensor_id", "timestamp_seconds(s) AS event_time")
    activity = ops.sensor_activity(readings)
    found = activity.selectExpr("topic", "sensor_id", "readings", "distinct_times", "unix_seconds(first_event)", "unix_seconds(last_event)", "windows")
    assert {tuple(r) for r in found.collect()} == {("weather-sensors", "a", 6, 5, 0, 25, 3), ("particulate-matter", "a", 1, 1, 7, 7, 1)}
    assert "Expand" not in activity._jdf.queryExecution().optimizedPlan().toString()
