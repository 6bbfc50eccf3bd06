"""Compare Spark query results with reference rows as multisets, floats within a tolerance."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def diff(got, expected, limit: int = 5):
    """(missing from got, unexpected in got) as short lists."""
    g, e = rows(got), rows(expected)
    return list((e - g).items())[:limit], list((g - e).items())[:limit]
