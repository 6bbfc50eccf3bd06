"""Plain-Python restatements of the validation and window rules, used to check the Spark operators."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

WEATHER = "weather-sensors"
PM = "particulate-matter"
MEASURES = {WEATHER: ("temperature", "humidity"), PM: ("pm2_5", "pm10")}
TS = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?")
NUM = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")


def parse_time(text: str) -> datetime:
    t = text.replace(" ", "T", 1)
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    m = re.match(r"^(.*T\d{2}:\d{2}(?::\d{2})?)(\.\d+)?(.*)$", t)
    base, frac, zone = m.group(1), m.group(2) or "", m.group(3)
    frac = (frac + "000000")[:7] if frac else ""
    dt = datetime.fromisoformat(base + frac + zone)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt


def measure(v):
    """(ok, Decimal) of one measure value."""
    if v is None:
        return False, None
    if isinstance(v, bool):
        return True, Decimal(int(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and not math.isfinite(v):
            return False, None
        return True, Decimal(repr(v)) if isinstance(v, float) else Decimal(v)
    if isinstance(v, str) and NUM.fullmatch(v):
        f = float(v)
        if not math.isfinite(f):
            return False, None
        return True, Decimal(v.strip())
    return False, None


def classify(topic: str, value: bytes | None):
    """(reason or None, reading dict or None) for one envelope."""
    if value is None:
        return "null_value", None
    text = value.decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    keys = ("sensor_id", "timestamp") + MEASURES[topic]
    if any(k not in obj for k in keys):
        return "missing_key", None
    ts = obj["timestamp"]
    if not isinstance(ts, str) or not TS.fullmatch(ts):
        return "bad_timestamp", None
    values = []
    for k in MEASURES[topic]:
        ok, d = measure(obj[k])
        if not ok:
            return "bad_measure", None
        values.append(d)
    sid = obj["sensor_id"]
    return None, {"sensor_id": None if sid is None else str(sid), "event_time": parse_time(ts), "m1": values[0], "m2": values[1]}


def half_up(d: Decimal, digits: int = 3) -> float:
    return float(d.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def window_start(dt: datetime, seconds: int) -> str:
    epoch = math.floor(dt.timestamp())
    w = epoch - epoch % seconds
    return datetime.fromtimestamp(w, timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
