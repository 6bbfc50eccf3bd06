"""Route, decode, parse, validate and enrich sensor envelopes.

One JSON parse serves both topics.  Payload fields are read as text, which
is enough to judge timestamps and most measures: a timestamp must be text of
the accepted form and a measure a finite number, numeric text or a boolean, so
nested values and NaN fall out of the same checks.  Only rows
where a required field comes back null are parsed a second time with VARIANT
fields, to tell an absent key (SQL null) from a JSON null (variant null);
the second parse runs inside a CASE branch, so clean rows never pay for it.
Each envelope gets the first reason it fails, or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpair.config import PM_TOPIC, TOPICS, WEATHER_TOPIC
from airpair.functions.expressions import (
    EXACT,
    NUMBER_TEXT_PATTERN,
    air_quality_level,
    ends_plainly,
    ends_with_object,
    epoch_floor,
    event_time,
    plain_index,
    temperature_humidity_index,
    window_label,
)

PAYLOAD_FIELDS = ("sensor_id", "timestamp", "temperature", "humidity", "pm2_5", "pm10")
TEXT_SCHEMA = ", ".join(f"{f} string" for f in PAYLOAD_FIELDS) + ", _corrupt_record string"
VARIANT_SCHEMA = ", ".join(f"{f} variant" for f in PAYLOAD_FIELDS)
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}
# A bare NaN or Infinity is a JSON number here, so such text is valid JSON that is not an object.
NON_NUMERIC_LITERAL = r"^\s*[+-]?(NaN|Infinity)\s*$"

# Columns a parsed envelope carries, in order.
PARSED_COLUMNS = (
    "topic", "partition", "offset", "batch_id", "arrival_time", "key_text", "value_text", "reason",
    "sensor_id", "event_time", "measure_1", "measure_2", "measure_1_exact", "measure_2_exact",
)


def route(messages: DataFrame, topics=TOPICS) -> DataFrame:
    """Keep envelopes of the given topics, matched by exact name."""
    return messages.where(F.col("topic").isin(list(topics)))


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Parse and validate envelopes of both topics in one pass.

    Output columns are ``PARSED_COLUMNS``.  ``reason`` is null for a valid
    reading, otherwise the first of: null_value (no value), not_json (not
    valid JSON, including empty text and single quotes), not_object (JSON but
    not an object), missing_key (a required key absent), bad_timestamp (null,
    not text or not a full ISO-8601 date and time), bad_measure (a measure
    null, non-numeric, non-finite or of another type; true counts as 1 and false as 0).
    ``measure_1`` and ``measure_2`` are temperature and humidity, or pm2_5 and
    pm10; the ``_exact`` forms are decimals of the values as written.
    """
    is_weather = F.col("topic") == WEATHER_TOPIC
    j = F.from_json(F.col("value_text"), TEXT_SCHEMA, JSON_OPTIONS)
    df = (
        route(messages)
        .select(
            "topic", "partition", "offset", "batch_id",
            F.col("timestamp").alias("arrival_time"),
            F.col("key").cast("string").alias("key_text"),
            F.col("value").cast("string").alias("value_text"),
        )
        # The parse sits in a one-element explode: filters on anything derived
        # from it cannot be pushed below a generator, so the JSON is parsed
        # once per row instead of once per predicate that mentions it.
        .select("*", F.explode(F.array(j)).alias("_j"))
    )
    parsed_object = F.col("_j").isNotNull() & F.col("_j._corrupt_record").isNull()
    trimmed = F.trim(F.col("value_text"))
    json_non_object = F.try_parse_json(trimmed).isNotNull() | trimmed.rlike(NON_NUMERIC_LITERAL)

    sensor = F.col("_j.sensor_id")
    ts = F.col("_j.timestamp")
    m1 = F.when(is_weather, F.col("_j.temperature")).otherwise(F.col("_j.pm2_5"))
    m2 = F.when(is_weather, F.col("_j.humidity")).otherwise(F.col("_j.pm10"))
    typed = F.from_json(F.col("value_text"), VARIANT_SCHEMA, JSON_OPTIONS)

    def flag(text: Column, weather_field: str, pm_field: str) -> Column:
        """1 or 0 for an unquoted true or false, which only a typed parse tells from quoted text."""
        kind = F.schema_of_variant(F.when(is_weather, typed.getField(weather_field)).otherwise(typed.getField(pm_field)))
        return F.when(text.isin("true", "false"), F.when(kind == "BOOLEAN", F.when(text == "true", "1").otherwise("0")))

    absent = (
        typed.getField("sensor_id").isNull() | typed.getField("timestamp").isNull()
        | F.when(is_weather, typed.getField("temperature").isNull() | typed.getField("humidity").isNull())
        .otherwise(typed.getField("pm2_5").isNull() | typed.getField("pm10").isNull())
    )
    any_null = sensor.isNull() | ts.isNull() | m1.isNull() | m2.isNull()

    second_look = F.struct(
        F.when(F.col("value_text").isNull(), "null_value")
        .when(F.col("_j").isNull(), "not_json")
        .when(~parsed_object & ~json_non_object, "not_json")
        .when(~parsed_object, "not_object")
        .when(~ends_with_object(F.col("value_text"), JSON_OPTIONS), "not_json")
        .when(any_null & absent, "missing_key")
        .alias("_shape"),
        flag(m1, "temperature", "pm2_5").alias("_flag1"),
        flag(m2, "humidity", "pm10").alias("_flag2"),
    )
    # Spark compiles no step that parses JSON, so the checks that most envelopes need stand in steps of their own.
    # Each set of checks sits in a generator, so a filter on ``reason`` doesn't repeat it.
    odd = ~parsed_object | any_null | ~ends_plainly(F.col("value_text")) | m1.isin("true", "false") | m2.isin("true", "false")
    kept = ("topic", "partition", "offset", "batch_id", "arrival_time", "key_text", "value_text")
    looked = df.select(*kept, sensor.alias("_sensor"), ts.alias("_ts"), m1.alias("_m1"), m2.alias("_m2"), "_j",
                       F.coalesce(odd, F.lit(True)).alias("_odd"))
    looked = looked.select("*", F.explode(F.array(F.when(F.col("_odd"), second_look))).alias("_c"))

    def number(text: str, flag: str) -> Column:
        return F.when(F.trim(text).rlike(NUMBER_TEXT_PATTERN), F.trim(text)).otherwise(F.col(flag))

    # Spark works out a column once but an expression inside a generator each time, so the texts are columns.
    looked = looked.select(*kept, "_sensor", "_ts", F.col("_c._shape").alias("_shape"),
                           number("_m1", "_c._flag1").alias("_t1"), number("_m2", "_c._flag2").alias("_t2"))
    t1, t2 = F.col("_t1"), F.col("_t2")
    values = F.struct(event_time(F.col("_ts")).alias("_et"), t1.try_cast("double").alias("_v1"), t1.try_cast(EXACT).alias("_x1"),
                      t2.try_cast("double").alias("_v2"), t2.try_cast(EXACT).alias("_x2"))
    numbers = looked.select(*kept, "_sensor", "_shape", F.explode(F.array(values)).alias("_n")).select(
        *kept, "_sensor", "_shape", "_n.*")
    reason = (
        F.when(F.col("_shape").isNotNull(), F.col("_shape"))
        .when(F.col("_et").isNull(), "bad_timestamp")
        .when(~(_finite(F.col("_v1")) & _finite(F.col("_v2"))), "bad_measure")
    )
    valid = F.col("reason").isNull()
    return numbers.withColumn("reason", reason).select(
        "topic", "partition", "offset", "batch_id", "arrival_time", "key_text", "value_text", "reason",
        F.when(valid, F.col("_sensor")).alias("sensor_id"),
        F.when(valid, F.col("_et")).alias("event_time"),
        F.when(valid, F.col("_v1")).alias("measure_1"),
        F.when(valid, F.col("_v2")).alias("measure_2"),
        F.when(valid, F.col("_x1")).alias("measure_1_exact"),
        F.when(valid, F.col("_x2")).alias("measure_2_exact"),
    )


def once_per_position(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row for each (topic, partition, offset).

    Copies are found by sorting.  With ``tasks`` the rows are dealt over that
    many tasks first, so none sorts more than its share; otherwise each task
    first sorts whatever it read.
    """
    position = ["topic", "partition", "offset"]
    return (rows if tasks is None else rows.repartition(tasks, *position)).dropDuplicates(position)


def valid_readings(messages: DataFrame, distinct_positions: bool = False, tasks: int | None = None) -> DataFrame:
    """Valid readings of both topics with pooled measure columns.

    With ``distinct_positions`` each (topic, partition, offset) is counted once;
    the de-duplication runs after parsing, on the narrow parsed rows, so the
    shuffle never carries the raw payloads.  ``tasks`` is that of ``once_per_position``.
    """
    parsed = parse_envelopes(messages).where(F.col("reason").isNull()).drop("reason", "value_text")
    return once_per_position(parsed, tasks) if distinct_positions else parsed


def rejected_envelopes(messages: DataFrame) -> DataFrame:
    """Every envelope of the two topics that fails validation, copies included, with its reason."""
    return (
        parse_envelopes(messages)
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "batch_id", "reason", "value_text")
    )


def enrich_weather(readings: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Typed weather readings with window label and temperature-humidity index."""
    w = readings.where(F.col("topic") == WEATHER_TOPIC)
    thi = temperature_humidity_index(F.col("measure_1_exact"), F.col("measure_2_exact"))
    return w.select(
        "topic", "partition", "offset", "batch_id", "arrival_time", "sensor_id", "event_time",
        window_label(epoch_floor(F.col("event_time"), window_seconds)).alias("window_start"),
        F.col("measure_1").alias("temperature"),
        F.col("measure_2").alias("humidity"),
        F.coalesce(thi.cast("double"), plain_index(F.col("measure_1"), F.col("measure_2"))).alias("temperature_humidity_index"),
    )


def enrich_pm(readings: DataFrame, window_seconds: int = 10) -> DataFrame:
    """Typed PM readings with window label and air-quality level."""
    p = readings.where(F.col("topic") == PM_TOPIC)
    return p.select(
        "topic", "partition", "offset", "batch_id", "arrival_time", "sensor_id", "event_time",
        window_label(epoch_floor(F.col("event_time"), window_seconds)).alias("window_start"),
        F.col("measure_1").alias("pm2_5"),
        F.col("measure_2").alias("pm10"),
        air_quality_level(F.col("measure_1")).alias("air_quality_level"),
    )
