"""DuckDB SQL stating what some queries return, collected from beside each query's code.

Each statement reads the landed tables as views named after them.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    from airpair.plans import air_quality_queries as a
    from airpair.plans import envelope_queries as e
    from airpair.plans import feed_queries as f
    from airpair.plans import pipeline_queries as p
    from airpair.plans import report_queries as r
    from airpair.plans import sensor_queries as s
    from airpair.plans import stream_queries as t
    from airpair.plans import tradeoff_queries as o

    return {
        "site_hourly_report": s.SITE_HOURLY_REPORT_SQL,
        "reading_fact_table": s.READING_FACT_TABLE_SQL,
        "window_revisions": t.WINDOW_REVISIONS_SQL,
        "feed_file_backfill": f.FEED_FILE_BACKFILL_SQL,
        "watermark_delay_tradeoff": o.WATERMARK_DELAY_TRADEOFF_SQL,
        "trigger_interval_tradeoff": o.TRIGGER_INTERVAL_TRADEOFF_SQL,
        "hourly_pollution_map": a.HOURLY_POLLUTION_MAP_SQL,
        "payload_field_profile": e.PAYLOAD_FIELD_PROFILE_SQL,
        "run_window_table": r.RUN_WINDOW_TABLE_SQL,
        "top_polluted_windows": a.TOP_POLLUTED_WINDOWS_SQL,
        "top_sensors_by_pm": a.TOP_SENSORS_BY_PM_SQL,
        "stream_batch_metrics": e.STREAM_BATCH_METRICS_SQL,
        "stream_restart_recovery": t.STREAM_RESTART_RECOVERY_SQL,
        "streaming_window_upsert": t.STREAMING_WINDOW_UPSERT_SQL,
        "raw_message_archive": t.RAW_MESSAGE_ARCHIVE_SQL,
        "streaming_dedup_readings": t.STREAMING_DEDUP_READINGS_SQL,
        "streaming_level_alerts": t.STREAMING_LEVEL_ALERTS_SQL,
        "duplicate_envelope_report": e.DUPLICATE_ENVELOPE_REPORT_SQL,
        "topic_offset_ranges": e.TOPIC_OFFSET_RANGES_SQL,
        "late_arrival_profile": e.LATE_ARRIVAL_PROFILE_SQL,
        "split_windows": e.SPLIT_WINDOWS_SQL,
        "replayed_payloads": e.REPLAYED_PAYLOADS_SQL,
        "sensor_activity": s.SENSOR_ACTIVITY_SQL,
        "sensor_silence_gaps": s.SENSOR_SILENCE_GAPS_SQL,
        "latest_reading_per_sensor": s.LATEST_READING_PER_SENSOR_SQL,
        "per_sensor_window_averages": s.PER_SENSOR_WINDOW_AVERAGES_SQL,
        "site_paired_windows": s.SITE_PAIRED_WINDOWS_SQL,
        "site_correlations": s.SITE_CORRELATIONS_SQL,
        "readings_outside_service": s.READINGS_OUTSIDE_SERVICE_SQL,
        "fault_period_readings": s.FAULT_PERIOD_READINGS_SQL,
        "level_transitions": s.LEVEL_TRANSITIONS_SQL,
        "air_quality_level_counts": a.AIR_QUALITY_LEVEL_COUNTS_SQL,
        "air_quality_rollup": a.AIR_QUALITY_ROLLUP_SQL,
        "hourly_pm_percentiles": a.HOURLY_PM_PERCENTILES_SQL,
        "sliding_window_averages": a.SLIDING_WINDOW_AVERAGES_SQL,
        "aligned_windows": p.ALIGNED_WINDOWS_SQL,
        "hourly_window_correlation": p.HOURLY_WINDOW_CORRELATION_SQL,
        "sensor_stream_etl": p.SENSOR_STREAM_ETL_SQL,
        "batch_correlations": p.BATCH_CORRELATIONS_SQL,
        "batch_window_counts": p.BATCH_WINDOW_COUNTS_SQL,
        "unmatched_windows": p.UNMATCHED_WINDOWS_SQL,
        "weather_by_window": p.WEATHER_BY_WINDOW_SQL,
        "pm_by_window": p.PM_BY_WINDOW_SQL,
    }
