"""Shared inputs of the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpair.config import use_utc
from airpair.operators import ingest
from airpair.sources.tables import sensor_messages, table, task_count


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return sensor_messages(spark, base_dir)


def readings(spark: SparkSession, base_dir: str, distinct_positions: bool = False) -> DataFrame:
    """Valid readings of both topics; with ``distinct_positions`` each envelope position counts once."""
    landed = messages(spark, base_dir)
    tasks = task_count(landed, landed.count()) if distinct_positions else None
    return ingest.valid_readings(landed, distinct_positions, tasks)


def _landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return table(spark, base_dir, name)


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and continue from the written copy.

    Ordered per-sensor operators read their input in several branches (rows
    and per-chunk summaries); without this each branch would parse the
    envelopes again.  The copy holds only the narrow parsed columns.
    """
    from airpair.streaming.scratch import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sensor_readings(spark: SparkSession, base_dir: str, distinct_positions: bool = True) -> DataFrame:
    """Valid readings with a sensor id, written once for operators that read them more than once."""
    from pyspark.sql import functions as F

    r = readings(spark, base_dir, distinct_positions=distinct_positions)
    cols = ["topic", "partition", "offset", "batch_id", "arrival_time", "key_text", "sensor_id", "event_time",
            "measure_1", "measure_2", "measure_1_exact", "measure_2_exact"]
    return materialized(r.where(F.col("sensor_id").isNotNull()).select(*cols))


def sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    return _landed(spark, base_dir, "sensors")


def faults(spark: SparkSession, base_dir: str) -> DataFrame:
    return _landed(spark, base_dir, "sensor_faults")


def runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _landed(spark, base_dir, "runs")


def result_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _landed(spark, base_dir, "result_lines")


def reading_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _landed(spark, base_dir, "reading_lines")


# DuckDB statement of the valid readings of both topics, as a WITH clause.
# A reading is valid when its payload is a JSON object holding the topic's
# four keys (a repeated key counts by its last occurrence), the timestamp is text of the accepted form and each measure is a
# number, numeric text or a boolean (1 or 0).  Measures come out scaled to integers (x * 1000),
# exact for values with up to three decimals.
VALID_READINGS_SQL = r"""
env AS (
    SELECT row_number() OVER () AS rid, topic, "partition" AS part, "offset" AS off, batch_id, "timestamp" AS arrival,
           decode(value) AS txt,
           CASE WHEN topic = 'weather-sensors' THEN 'temperature' ELSE 'pm2_5' END AS k1,
           CASE WHEN topic = 'weather-sensors' THEN 'humidity' ELSE 'pm10' END AS k2
    FROM sensor_messages
    WHERE topic IN ('weather-sensors', 'particulate-matter') AND value IS NOT NULL
),
objects AS (
    SELECT * FROM env WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'
),
members AS (
    SELECT o.rid, je.key, arg_max(je.type, je.id) AS t, arg_max(json_extract_string(je.value, '$'), je.id) AS v
    FROM objects o, json_each(o.txt) je
    WHERE je.key IN ('sensor_id', 'timestamp', o.k1, o.k2)
    GROUP BY o.rid, je.key
),
typed AS (
    SELECT o.rid, any_value(o.topic) AS topic, any_value(o.part) AS part, any_value(o.off) AS off,
           any_value(o.batch_id) AS batch_id, any_value(o.arrival) AS arrival,
           max(CASE WHEN m.key = 'sensor_id' THEN m.t END) AS t_s, max(CASE WHEN m.key = 'sensor_id' THEN m.v END) AS sensor_id,
           max(CASE WHEN m.key = 'timestamp' THEN m.t END) AS t_t, max(CASE WHEN m.key = 'timestamp' THEN m.v END) AS ts_text,
           max(CASE WHEN m.key = o.k1 THEN m.t END) AS t_1, trim(max(CASE WHEN m.key = o.k1 THEN CASE WHEN m.t <> 'BOOLEAN' THEN m.v WHEN m.v = 'true' THEN '1' ELSE '0' END END)) AS v1,
           max(CASE WHEN m.key = o.k2 THEN m.t END) AS t_2, trim(max(CASE WHEN m.key = o.k2 THEN CASE WHEN m.t <> 'BOOLEAN' THEN m.v WHEN m.v = 'true' THEN '1' ELSE '0' END END)) AS v2
    FROM objects o JOIN members m ON o.rid = m.rid
    GROUP BY o.rid
),
readings AS (
    SELECT topic, part, off, batch_id, arrival, sensor_id,
           TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d\d:\d\d)$') THEN ts_text ELSE ts_text || 'Z' END AS TIMESTAMPTZ) AS event_time,
           TRY_CAST(round(TRY_CAST(v1 AS DECIMAL(30, 10)) * 1000) AS HUGEINT) AS m1k,
           TRY_CAST(round(TRY_CAST(v2 AS DECIMAL(30, 10)) * 1000) AS HUGEINT) AS m2k,
           TRY_CAST(v1 AS DOUBLE) AS m1, TRY_CAST(v2 AS DOUBLE) AS m2
    FROM typed
    WHERE t_s IS NOT NULL AND t_t = 'VARCHAR'
      AND regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?')
      AND (t_1 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') OR (t_1 = 'VARCHAR' AND regexp_full_match(v1, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')))
      AND (t_2 IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') OR (t_2 = 'VARCHAR' AND regexp_full_match(v2, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')))
      AND isfinite(TRY_CAST(v1 AS DOUBLE)) AND isfinite(TRY_CAST(v2 AS DOUBLE))
),
positions AS (
    SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY topic, part, off) = 1
)
"""


def sql_half_up_mean(scaled_sum: str, count: str, scale: int = 1000) -> str:
    """DuckDB expression: the mean of integers scaled by ``scale``, rounded half away from zero, as a double."""
    return (f"(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {count}) // (2 * {count})))::DOUBLE / {scale}")


def sql_window(seconds: int) -> str:
    """DuckDB expression: the event time's window start as yyyy-MM-ddTHH:mm:ssZ."""
    return (f"strftime(make_timestamp(CAST(floor(epoch(event_time) / {seconds}) * {seconds} * 1000000 AS BIGINT)), "
            f"'%Y-%m-%dT%H:%M:%SZ')")


def sql_hour() -> str:
    return "make_timestamp(CAST(floor(epoch(event_time) / 3600) * 3600 * 1000000 AS BIGINT))"


def sql_pearson(x: str, y: str) -> str:
    """DuckDB aggregate: population Pearson r rounded to 4 decimals, null when undefined."""
    return (f"CASE WHEN count({x}) >= 2 AND min({x}) < max({x}) AND min({y}) < max({y}) "
            f"THEN round(corr({x}, {y}), 4) END")
