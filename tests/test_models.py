"""Statistical queries meet their stated requirements on the landed tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from airpair.plans import sensor_queries, air_quality_queries
from airpair.operators.faults import unit_features
from airpair.operators.ingest import valid_readings
from airpair.plans.common import readings

from envelopes import envelopes, pm


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_percentiles_within_rank_tolerance(spark, base):
    exact = readings(spark, base).where("topic = 'particulate-matter'").selectExpr(
        "measure_1", "timestamp_seconds(unix_seconds(event_time) - pmod(unix_seconds(event_time), 3600)) as hour_start").toPandas()
    approx = air_quality_queries.approx_hourly_pm_percentiles(spark, base).toPandas()
    for row in approx.itertuples():
        v = np.sort(exact[exact.hour_start == row.hour_start].measure_1.to_numpy())
        n = len(v)
        assert row.readings == n
        for p, got in ((0.5, row.median_pm2_5), (0.95, row.p95_pm2_5)):
            target = math.ceil(p * n)
            ranks = np.nonzero(v == got)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n


def test_approx_distinct_within_ten_percent(spark, base):
    r = readings(spark, base).where("sensor_id is not null").selectExpr(
        "topic", "sensor_id", "timestamp_seconds(unix_seconds(event_time) - pmod(unix_seconds(event_time), 3600)) as hour_start")
    from pyspark.sql import functions as F

    counts = r.groupBy("topic", "hour_start").agg(F.countDistinct("sensor_id").alias("n"))
    exact = {(x.topic, x.hour_start): x.n for x in counts.collect()}
    for x in air_quality_queries.approx_distinct_sensors(spark, base).collect():
        assert abs(x.sensors_estimate - exact[(x.topic, x.hour_start)]) <= 0.1 * exact[(x.topic, x.hour_start)]


def test_gap_filling_interpolates_between_observed_windows(spark, base):
    series = sensor_queries.gap_filled_series(spark, base).toPandas()
    observed = sensor_queries.per_sensor_window_averages(spark, base).toPandas()
    for (t, s), g in series.groupby(["topic", "sensor_id"]):
        g = g.sort_values("window_start")
        obs = observed[(observed.topic == t) & (observed.sensor_id == s)].sort_values("window_start")
        times = pd.to_datetime(g.window_start)
        assert (times.diff().dropna() == pd.Timedelta(seconds=60)).all()
        assert times.iloc[0] == pd.to_datetime(obs.window_start).min() and times.iloc[-1] == pd.to_datetime(obs.window_start).max()
        assert (~g.filled).sum() == len(obs)
        ot = pd.to_datetime(obs.window_start).astype("int64").to_numpy()
        want = np.interp(times.astype("int64").to_numpy(), ot, obs.measure_1.to_numpy())
        assert np.allclose(g.measure_1.to_numpy(), want, atol=0.0011)


def parses_json(df):
    return "from_json" in df._jdf.queryExecution().toString()


def test_unit_features_parse_envelopes_once(spark):
    found = unit_features(valid_readings(envelopes(spark, [("particulate-matter", pm(s, s, 1)) for s in (0, 5, 601)])))
    assert not parses_json(found)
    assert sorted((r.n, r.range_1) for r in found.collect()) == [(1, 0.0), (2, 5.0)]
