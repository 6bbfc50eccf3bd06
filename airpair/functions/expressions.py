"""Scalar column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from airpair.config import AIR_QUALITY_BOUNDS, AIR_QUALITY_LEVELS

# Exact decimal type for measures as written: 20 integer and 10 fractional digits.
EXACT = "decimal(30,10)"

# Accepted event-time text: a date, a time with optional seconds and fraction,
# and an optional zone (Z or +hh:mm); 'T' or a space between date and time.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})\z"

# Numeric text as a JSON producer would write it inside a string.
NUMBER_TEXT_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

WINDOW_LABEL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def event_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is read as UTC.

    Returns null for anything that is not a full date and time, so that bare
    times such as ``10:00:00`` do not pick up today's date.
    """
    shaped = text.rlike(TIMESTAMP_PATTERN)
    zoned = F.when(text.endswith("Z") | text.rlike(ZONE_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(shaped, zoned.try_cast("timestamp"))


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Epoch seconds of ``ts`` floored to a multiple of ``seconds``."""
    s = F.unix_seconds(ts)
    return s - F.pmod(s, F.lit(int(seconds)))


def window_label(epoch_seconds: Column) -> Column:
    """Window start as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC."""
    return F.date_format(F.timestamp_seconds(epoch_seconds), WINDOW_LABEL_FORMAT)


def hour_start(ts: Column) -> Column:
    """Timestamp floored to its UTC hour."""
    return F.timestamp_seconds(epoch_floor(ts, 3600))


def temperature_humidity_index(temperature_exact: Column, humidity_exact: Column) -> Column:
    """Temperature plus 5% of humidity, rounded half up to 3 decimals, as an exact decimal; null if too large for one."""
    return F.round(temperature_exact + F.lit(0.05).cast("decimal(3,2)") * humidity_exact, 3).try_cast(EXACT)


def plain_index(temperature: Column, humidity: Column) -> Column:
    """The same index from doubles, for values too large for an exact decimal."""
    return F.round(temperature + F.lit(0.05) * humidity, 3)


def air_quality_level(pm2_5: Column) -> Column:
    """Air-quality level of a PM2.5 value (upper bounds inclusive)."""
    good, moderate, sensitive = AIR_QUALITY_BOUNDS
    return (
        F.when(pm2_5 <= good, AIR_QUALITY_LEVELS[0])
        .when(pm2_5 <= moderate, AIR_QUALITY_LEVELS[1])
        .when(pm2_5 <= sensitive, AIR_QUALITY_LEVELS[2])
        .when(pm2_5.isNotNull(), AIR_QUALITY_LEVELS[3])
    )


def level_rank(level: Column) -> Column:
    """Position of a level in rising order of severity (0 = good)."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(AIR_QUALITY_LEVELS))):
        expr = F.when(level == name, F.lit(i)).otherwise(expr)
    return expr


def round_half_up(x: Column, digits: int) -> Column:
    """Round half up to ``digits`` decimals and return a double."""
    return F.round(x, digits).cast("double")


def exact_mean(exact: Column, value: Column, digits: int = 3) -> Column:
    """Aggregate: the exact decimal mean, rounded half up, as a double.

    ``value`` holds the same values as doubles.  A group with a value too large
    for an exact decimal gets the mean of its doubles.
    """
    exactly = F.round(F.avg(exact), digits).cast("double")
    return F.when(F.count(exact) == F.count(value), exactly).otherwise(F.round(F.avg(value), digits))


def ends_plainly(text: Column) -> Column:
    """Whether ``text`` ends with its only closing bracket, as most JSON objects do."""
    return (F.instr(text, "}") == F.length(text)) & ~F.contains(text, F.lit("]"))


def ends_with_object(text: Column, options: dict[str, str]) -> Column:
    """Whether nothing but white space follows the JSON object that ``text`` starts with.

    The parser stops at the end of the first object.  Texts with more after a
    closing bracket are parsed again inside an object and inside an array,
    where anything left over breaks one of the two.
    """
    more = text.rlike(r"[}\]]\s*\S") | ~text.rlike(r"\}\s*$")
    inner = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, _corrupt_record string", options)
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", options)
    alone = inner.isNotNull() & inner.getField("_corrupt_record").isNull() & F.coalesce(F.size(listed) == 1, F.lit(False))
    return F.when(ends_plainly(text), True).when(more, alone).otherwise(True)


def sorted_json(columns: Sequence[str]) -> Column:
    """One JSON object per row with keys in alphabetical order and nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in sorted(columns)]), {"ignoreNullFields": "false"})
