"""Plans over landed files stay in the JVM: no Python evaluation, no RDD scans, no cartesian products."""

from __future__ import annotations

import pytest

from airpair.operators import sensors as ops
from airpair.plans import air_quality_queries, envelope_queries, pipeline_queries, sensor_queries
from airpair.plans.common import readings


def silence_gaps(spark, base):
    return ops.sensor_silence_gaps(readings(spark, base, distinct_positions=True))


def sessions(spark, base):
    return ops.sensor_sessions(readings(spark, base, distinct_positions=True))


def spikes(spark, base):
    return ops.spike_scores(readings(spark, base, distinct_positions=True))


# Per-sensor queries continue from a checkpointed copy of the parsed readings; their operators are
# checked here over the parsed readings themselves.
QUERIES = [
    pipeline_queries.result_json_lines, pipeline_queries.aligned_windows, pipeline_queries.hourly_window_correlation,
    envelope_queries.stream_batch_metrics, envelope_queries.replayed_payloads, silence_gaps, sessions, spikes,
    sensor_queries.asof_weather_for_pm, air_quality_queries.hourly_pm_percentiles, air_quality_queries.lagged_correlation,
    air_quality_queries.air_quality_rollup,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "Scan ExistingRDD", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_has_no_slow_paths(spark, data_dir, query):
    plan = query(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert not [k for k in FORBIDDEN if k in plan]


def test_scan_prunes_columns_and_pushes_topic_filter(spark, data_dir):
    plan = pipeline_queries.aligned_windows(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(topic" in plan
    assert "ReadSchema: struct<value:binary,topic:string,batch_id:bigint>" in plan or "ReadSchema: struct<value:binary,topic:string>" in plan
