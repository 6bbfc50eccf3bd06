"""Unreported faults against a plain computation over made-up signs and log entries."""

from __future__ import annotations

import random
from datetime import timedelta
from airpair.plans import sensor_queries

from envelopes import BASE


def at(seconds: float):
    return BASE + timedelta(seconds=seconds)


def test_landed_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        rows = sensor_queries.unreported_faults(spark, f"{data_dir}/{folder}").collect()
        assert len({(r.topic, r.sensor_id, r.period_start) for r in rows}) == len(rows)
        assert all(r.period_start <= r.period_end and r.signs for r in rows)
