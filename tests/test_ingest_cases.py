"""Each kind of bad or loose payload gets the expected outcome, and nothing stops the flow."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from airpair.functions.expressions import NUMBER_TEXT_PATTERN, TIMESTAMP_PATTERN, air_quality_level
from airpair.operators.ingest import once_per_position, parse_envelopes, valid_readings

from envelopes import at, envelopes, pm, weather

W, P = "weather-sensors", "particulate-matter"

CASES = [
    # Made-up malformed payloads, one per rejection rule.
    (W, '{"sensor_id": "w-1", "timestamp": "2030-05-01T10:00:0', "not_json"),
    (W, "{'sensor_id': 'w-1', 'timestamp': '2030-05-01T10:00:00Z', 'temperature': 1, 'humidity': 2}", "not_json"),
    (W, "", "not_json"),
    (W, "   ", "not_json"),
    (W, None, "null_value"),
    (W, "null", "not_object"),
    (W, "5", "not_object"),
    (W, "true", "not_object"),
    (W, "[1]", "not_object"),
    (W, '"x"', "not_object"),
    (W, "[" + '{"sensor_id": "w-1", "timestamp": "2030-05-01T10:00:00Z", "temperature": 1, "humidity": 2}' + "]", "not_object"),
    (W, "{}", "missing_key"),
    (W, '{"timestamp": "2030-05-01T10:00:00Z", "temperature": 1, "humidity": 2}', "missing_key"),
    (P, '{"sensor_id": "p-1", "timestamp": "2030-05-01T10:00:00Z", "pm2_5": 1}', "missing_key"),
    (W, weather(0, None, 2), "bad_measure"),
    (W, weather(0, "x", 2), "bad_measure"),
    (W, weather(0, "n/a", 2), "bad_measure"),
    (W, '{"sensor_id": "w-1", "timestamp": "2030-05-01T10:00:00Z", "temperature": NaN, "humidity": 2}', "bad_measure"),
    (W, weather(0, True, 2), None),
    (P, pm(0, 3, False), None),
    (W, weather(0, "true", 2), "bad_measure"),
    (W, json.dumps(weather(0, 1, 2)) + " xyz", "not_json"),
    (W, json.dumps(weather(0, 1, 2)) * 2, "not_json"),
    (W, json.dumps(weather(0, 1, 2)) + "]", "not_json"),
    (W, json.dumps(weather(0, 1, 2)) + "}", "not_json"),
    (W, json.dumps(weather(0, 1, 2)) + ', "w": {}', "not_json"),
    (W, weather(0, 1, 2, extra={"a": [{"b": "} x"}]}), None),
    (W, weather(0, [1], 2), "bad_measure"),
    (W, {"sensor_id": "w-1", "timestamp": None, "temperature": 1, "humidity": 2}, "bad_timestamp"),
    (W, {"sensor_id": "w-1", "timestamp": "bad", "temperature": 1, "humidity": 2}, "bad_timestamp"),
    (W, {"sensor_id": "w-1", "timestamp": "10:00:00", "temperature": 1, "humidity": 2}, "bad_timestamp"),
    (W, {"sensor_id": "w-1", "timestamp": 5, "temperature": 1, "humidity": 2}, "bad_timestamp"),
    (W, {"sensor_id": None, "timestamp": at(0), "temperature": 1, "humidity": 2}, None),
    (W, weather(0, "1.5", 2, extra="kept"), None),
    (P, pm(0, 12.0, 20), None),
]


def test_reasons(spark):
    df = envelopes(spark, [(t, p) for t, p, _ in CASES])
    got = [r.reason for r in parse_envelopes(df).orderBy("offset").collect()]
    assert got == [want for _, _, want in CASES]


def test_loose_values_are_coerced(spark):
    df = envelopes(spark, [(W, weather(0, "1.5", 2)), (W, {"sensor_id": None, "timestamp": at(0), "temperature": 1, "humidity": 2})])
    rows = parse_envelopes(df).orderBy("offset").collect()
    assert rows[0].measure_1 == 1.5 and rows[1].sensor_id is None and rows[1].reason is None


def test_offsets_and_space_separated_times(spark):
    rows = [(W, {"sensor_id": "w", "timestamp": "2030-05-01T12:00:09+02:00", "temperature": 1, "humidity": 1}),
            (W, {"sensor_id": "w", "timestamp": "2030-05-01 10:00:09", "temperature": 1, "humidity": 1})]
    from airpair.operators.ingest import enrich_weather, valid_readings

    out = [r.window_start for r in enrich_weather(valid_readings(envelopes(spark, rows))).collect()]
    assert out == ["2030-05-01T10:00:00Z", "2030-05-01T10:00:00Z"]


@pytest.mark.parametrize("value,level", [(-1.0, "good"), (12.0, "good"), (12.01, "moderate"), (35.4, "moderate"),
                                         (35.41, "unhealthy_sensitive"), (55.4, "unhealthy_sensitive"), (55.41, "unhealthy")])
def test_level_boundaries(spark, value, level):
    from pyspark.sql import functions as F

    assert spark.range(1).select(air_quality_level(F.lit(value))).first()[0] == level


def test_checks_are_worked_out_once(spark):
    """Dropping invalid envelopes doesn't repeat the checks that find them."""
    readings = valid_readings(envelopes(spark, [(W, weather(1, 10, 1))]))
    plan = readings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(TIMESTAMP_PATTERN) == 1 and readings.count() == 1


def test_copies_are_removed_in_as_many_tasks_as_asked(spark):
    rows = spark.range(3000).selectExpr("concat('t', id % 2) AS topic", "id % 2 AS partition", "id % 1000 AS offset").coalesce(1)
    shares = [r["count"] for r in once_per_position(rows, 20).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 1000 and len(shares) == 20


def test_text_of_each_measure_is_judged_once(spark):
    found = valid_readings(envelopes(spark, [("weather-sensors", weather(0, 1.5, " 2e1 "))]))
    assert found._jdf.queryExecution().optimizedPlan().toString().count(NUMBER_TEXT_PATTERN) == 2
    assert [(r.measure_1, r.measure_2) for r in found.collect()] == [(1.5, 20.0)]
