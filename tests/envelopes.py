"""Build small envelope tables for tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from airpair.sources.tables import ENVELOPE_SCHEMA

BASE = datetime(2030, 5, 1, 10, 0, 0, tzinfo=timezone.utc)


def at(seconds: float) -> str:
    """ISO-8601 UTC text ``seconds`` after a fixed instant that is a multiple of ten epoch seconds."""
    t = BASE + timedelta(seconds=seconds)
    text = t.strftime("%Y-%m-%dT%H:%M:%S")
    if t.microsecond:
        text += f".{t.microsecond // 1000:03d}"
    return text + "Z"


def weather(t: float, temperature, humidity, sensor="w-1", **extra) -> dict:
    return {"sensor_id": sensor, "timestamp": at(t), "temperature": temperature, "humidity": humidity, **extra}


def pm(t: float, pm2_5, pm10, sensor="p-1", **extra) -> dict:
    return {"sensor_id": sensor, "timestamp": at(t), "pm2_5": pm2_5, "pm10": pm10, **extra}


def envelopes(spark, rows, batch_id: int = 0):
    """rows: (topic, payload) pairs, payload a dict (serialized), text (as is) or None (tombstone)."""
    out = []
    for i, (topic, payload) in enumerate(rows):
        value = None if payload is None else (payload if isinstance(payload, str) else json.dumps(payload)).encode("utf-8")
        key = payload.get("sensor_id") if isinstance(payload, dict) else None
        b = payload.pop("_batch", batch_id) if isinstance(payload, dict) and "_batch" in payload else batch_id
        if isinstance(payload, dict) and "_batch" in payload:
            value = json.dumps({k: v for k, v in payload.items() if k != "_batch"}).encode("utf-8")
        out.append((None if key is None else str(key).encode("utf-8"), value, topic, 0, i, BASE, 0, b))
    return spark.createDataFrame(out, ENVELOPE_SCHEMA)
