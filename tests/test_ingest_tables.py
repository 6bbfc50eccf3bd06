"""Validation over the landed tables agrees row by row with a plain-Python restatement of the rules."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from airpair.operators.ingest import parse_envelopes
from airpair.sources.tables import sensor_messages

from bruteforce import classify


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reasons_match_bruteforce(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    raw = pd.read_parquet(f"{base}/sensor_messages.parquet")
    raw = raw[raw.topic.isin(["weather-sensors", "particulate-matter"])]
    expected = Counter()
    for topic, partition, offset, value in zip(raw.topic, raw.partition, raw.offset, raw.value):
        reason, reading = classify(topic, value)
        m1 = None if reading is None else float(reading["m1"])
        expected[(topic, int(partition), int(offset), reason, m1)] += 1
    got = Counter()
    for r in parse_envelopes(sensor_messages(spark, base)).select("topic", "partition", "offset", "reason", "measure_1").collect():
        got[(r.topic, r.partition, r.offset, r.reason, r.measure_1)] += 1
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])


def test_valid_plus_rejected_is_everything(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    parsed = parse_envelopes(sensor_messages(spark, base))
    total = sensor_messages(spark, base).where("topic in ('weather-sensors', 'particulate-matter')").count()
    assert parsed.where("reason is null").count() + parsed.where("reason is not null").count() == total
